"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass maps every node to a leader, the connected node with the lowest random rank, and relabels
the edges. This preserves connectivity and removes a constant fraction of each component's nodes, so
even a chain needs only O(log n) passes. Tasks follow connections beyond direct neighbours within a
bounded chunk of edges, so two or three passes are usually enough.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit, min_by, xxhash64

from skyledger.sources.scratch import materialize, materialize_with_metrics

EDGES_PER_CHUNK = 1_000_000


def local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component, for nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _chunk_leaders(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    local_ids = np.argsort(rank_order)
    leaders = rank_order[
        local_roots(len(ranks), *np.split(local_ids[codes], 2))[local_ids]
    ]
    return pa.record_batch(
        {
            "node": endpoints.dictionary,
            "leader": endpoints.dictionary.take(leaders),
            "rank": ranks[leaders],
        }
    )


def _propose_leaders(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while len(buffer) >= limit:
            yield _chunk_leaders(buffer.slice(0, limit))
            buffer = buffer.slice(limit)
    if buffer:
        yield _chunk_leaders(buffer)


def _leaders(
    edges: DataFrame, edge_count: int, seed: int, edges_per_chunk: int
) -> DataFrame:
    node_type = edges.schema["src"].dataType.simpleString()
    rank_cols = {
        f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in ("src", "dst")
    }
    proposals = (
        edges.sort("src", "dst")
        # Full chunks contract best, so coalesce regardless of the session's shuffle partition count.
        .coalesce(math.ceil(edge_count / edges_per_chunk))
        .withColumns(rank_cols)
        .mapInArrow(
            partial(_propose_leaders, edges_per_chunk),
            f"node {node_type}, leader {node_type}, rank bigint",
        )
    )
    return proposals.groupBy("node").agg(min_by("leader", "rank").alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("src", "one"), "src")
        .join(leaders.toDF("dst", "other"), "dst")
        .filter("one != other")
        .selectExpr("least(one, other) AS src", "greatest(one, other) AS dst")
        .distinct()
    )


def _stored(edges: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(edges, "edges", count=count("*"))
    return materialized, metrics["count"]


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge (``src``, ``dst``) to another.

    The component ID is an arbitrary member node. Edges of high-degree nodes are distributed across
    tasks like any other edges.
    """
    edges, edge_count = _stored(edges.select("src", "dst").filter("src != dst"))
    passes = []
    while edge_count:
        passes.append(
            materialize(
                _leaders(edges, edge_count, len(passes), edges_per_chunk), "leaders"
            )
        )
        edges, edge_count = _stored(_contract_edges(edges, passes[-1]))

    # Compose the mappings from smallest to largest, so the largest is joined only once.
    labels = passes.pop() if passes else edges.toDF("node", "component")
    for leaders in reversed(passes):
        labels = leaders.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``. Isolated nodes form their own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(labels, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )
