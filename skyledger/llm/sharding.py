"""Sharding by balanced label propagation (based on Ugander and Backstrom, WSDM 2013).

Linked documents are first distributed evenly. Each sweep uses a join to find the shard with most of
each document's neighbours, then approves the highest-gain moves subject to shard capacity. Unlinked
documents are then assigned by water-filling to balance the shards, large documents first. Rows are
processed with built-in functions only, and only aggregates per shard pair reach the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log2,
    max_by,
    octet_length,
    pmod,
    row_number,
    split,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.ordering import with_offset
from skyledger.llm.text import digest, has_words, null_to_empty
from skyledger.sources.scratch import materialize

# Moves are approved in buckets, grouped by shard pair, then gain band, then a seeded hash.
GAIN_BANDS = 8
MAX_MOVE_BUCKETS = 2**19
MAX_SHARDS = 256
# Stop after two consecutive sweeps that each move at most this fraction of the linked bytes.
CONVERGENCE_THRESHOLD = 0.005

_LINKED, _LARGE, _SMALL = range(3)


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings. A move may take a shard above the mean load by the fraction ``tolerance``."""

    shards: int = 16
    tolerance: float = 0.01
    max_sweeps: int = 12
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.shards <= MAX_SHARDS:
            raise ValueError(
                f"there can be 1 to {MAX_SHARDS} shards; cut them by slot for more"
            )


def stored_size(text: Column | str) -> Column:
    """Return a text's stored size in bytes: its UTF-8 length (0 for null) plus a separator."""
    return octet_length(null_to_empty(text)).cast("long") + 1


def links_by_equal_value(docs: DataFrame, value: Column | str) -> DataFrame:
    """Link each document (``src``) to the lowest ``doc_id`` (``dst``) with the same string ``value``.

    Null is treated as empty. Each group of duplicates forms a star graph, with one link per member.
    """
    doc_keys = materialize(
        docs.select("doc_id", digest(value).alias("digest")), "link-keys"
    )
    groups = doc_keys.groupBy("digest").agg(
        F.min("doc_id").alias("dst"), F.count("*").alias("members")
    )
    hubs = materialize(groups.filter("members > 1"), "link-hubs")
    return doc_keys.join(hubs, "digest").selectExpr("doc_id AS src", "dst")


def links_by_shared_lines(docs: DataFrame) -> DataFrame:
    """For each shared line, link its documents (``src``) to the lowest ``doc_id`` among them (``dst``).

    Each non-blank line of ``text`` counts once per row and forms a star graph, so documents that
    share more lines get more links. Rows with a null ``doc_id`` have no links.
    """
    lines = docs.select(
        "doc_id", explode(array_distinct(split("text", "\n"))).alias("line")
    )
    hashed_lines = lines.filter(has_words("line")).select(
        "doc_id", digest("line").alias("digest")
    )
    line_keys = materialize(hashed_lines, "line-keys")
    groups = line_keys.groupBy("digest").agg(
        F.min("doc_id").alias("dst"), F.max("doc_id").alias("last")
    )
    hubs = materialize(groups.filter("dst < last").drop("last"), "line-hubs")
    return (
        line_keys.join(hubs, "digest")
        .filter("doc_id != dst")
        .selectExpr("doc_id AS src", "dst")
    )


def _water_fill_shard(loads: Sequence[int], added_size: int) -> Column:
    """Assign each row a shard by ``offset``, spreading ``added_size`` bytes to balance ``loads``."""
    cumulative_loads = accumulate(sorted(loads))
    fill_level = min(
        (total + added_size) / count for count, total in enumerate(cumulative_loads, 1)
    )
    boundaries = list(accumulate(max(fill_level - load, 0.0) for load in loads))[:-1]
    midpoint = col("offset") + col("size") / 2
    return F.size(
        F.filter(lit(boundaries).cast("array<double>"), lambda end: end <= midpoint)
    )


def _shard_loads(assignments: DataFrame, num_shards: int) -> list[int]:
    load_by_shard = dict(assignments.groupBy("shard").sum("size").collect())
    return [load_by_shard.get(shard, 0) for shard in range(num_shards)]


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, config: ShardingConfig, sweep: int
) -> DataFrame:
    """Add a ``target`` shard that reduces the edge cut, and a ``priority`` if the node may move now."""
    node_hash = xxhash64(lit(config.seed), lit(sweep), "node")
    votes = (
        edges.join(
            assignments.selectExpr("node AS neighbor", "shard AS target"), "neighbor"
        )
        .groupBy("node", "target")
        .agg(F.count("*").alias("votes"), F.min("neighbor").alias("first"))
    )
    tie_break = pmod(xxhash64(node_hash, "target"), lit(2**12)) * MAX_SHARDS + col(
        "target"
    )
    candidates = (
        assignments.join(votes, "node", "left")
        .groupBy(*assignments.columns)
        .agg(
            max_by("target", col("votes") * (2**12 * MAX_SHARDS) + tie_break).alias(
                "best"
            ),
            expr("max(votes) - sum(if(target = shard, votes, 0)) AS gain"),
            expr("min(first) < node AS follows"),
        )
    )
    # Neighbours that move simultaneously may just swap shards. The first sweep pins nodes with a lower
    # ID than all their neighbours, co-locating a star in one sweep. Later sweeps pin a random half.
    can_move = col("follows") if sweep == 0 else node_hash < 0
    buckets_per_band = MAX_MOVE_BUCKETS // (GAIN_BANDS * config.shards**2)
    band = least(floor(log2("gain")), lit(GAIN_BANDS - 1))
    priority = (
        band * buckets_per_band + pmod(node_hash, lit(buckets_per_band))
    ) * config.shards + col("shard")
    has_gain = col("gain") > 0
    return candidates.select(
        *assignments.columns,
        when(has_gain, col("best")).alias("target"),
        when(has_gain & can_move, priority).alias("priority"),
    )


def _approve_moves(
    buckets: Sequence[Row], loads: Sequence[int], capacity: float
) -> tuple[list, list[Row]]:
    """Return the updated loads and the move buckets that do not push a shard over capacity.

    All buckets are tentatively approved, then overloaded shards reject their lowest-priority
    incoming buckets. Outgoing moves free up capacity, so full shards can still exchange nodes.
    """
    limits, loads = [max(load, capacity) for load in loads], list(loads)
    incoming = [[] for _ in loads]
    for bucket in sorted(buckets, key=lambda bucket: -bucket.priority):
        incoming[bucket.target].append(bucket)
        loads[bucket.target] += bucket.size
        loads[bucket.shard] -= bucket.size
    unchecked = set(range(len(loads)))
    while unchecked:
        shard = unchecked.pop()
        while loads[shard] > limits[shard]:
            bucket = incoming[shard].pop()
            loads[shard] -= bucket.size
            loads[bucket.shard] += bucket.size
            unchecked.add(bucket.shard)
    return loads, [bucket for approved in incoming for bucket in approved]


def _propagate_labels(
    assignments: DataFrame, edges: DataFrame, capacity: float, config: ShardingConfig
) -> tuple[DataFrame, list[int]]:
    """Return the final shard assignments of the linked nodes and the resulting shard loads."""
    loads = _shard_loads(assignments, config.shards)
    stable_sweeps = 0
    for sweep in range(config.max_sweeps):
        proposals = materialize(
            _propose_moves(assignments, edges, config, sweep), "shard-wishes"
        )
        by_bucket = proposals.filter("target IS NOT NULL").groupBy(
            "shard", "target", "priority"
        )
        buckets = by_bucket.agg(F.sum("size").alias("size")).collect()
        loads, approved = _approve_moves(
            [bucket for bucket in buckets if bucket.priority is not None],
            loads,
            capacity,
        )
        min_priority = {bucket.target: bucket.priority for bucket in approved}
        cutoffs = lit(
            [
                min_priority.get(shard, MAX_MOVE_BUCKETS)
                for shard in range(config.shards)
            ]
        )
        new_shard = when(col("priority") >= get(cutoffs, "target"), col("target"))
        assignments = proposals.withColumn(
            "shard", coalesce(new_shard, "shard")
        ).select(*assignments.columns)
        is_stable = sum(
            bucket.size for bucket in approved
        ) <= CONVERGENCE_THRESHOLD * sum(loads)
        stable_sweeps = stable_sweeps + 1 if is_stable else 0
        if not buckets or stable_sweeps == 2:
            break
    return assignments, loads


def _place_nodes(
    nodes: DataFrame, links: DataFrame, config: ShardingConfig
) -> DataFrame:
    """Assign each node a ``shard`` and starting slot (``offset``), given its ``size`` and ``rows``.

    Rows with a null ``node`` are distinguished by ``variant``.
    """
    symmetric_edges_sql = "stack(2, src, dst, dst, src) AS (node, neighbor)"
    edges = materialize(
        links.filter("src != dst").selectExpr(symmetric_edges_sql), "shard-edges"
    )
    node_count, total_size = nodes.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    linked = edges.selectExpr("node", "true AS linked").distinct()
    size_tier = when(col("size") > total_size / max(node_count, 1), _LARGE).otherwise(
        _SMALL
    )
    tier = when(col("linked"), _LINKED).otherwise(size_tier).alias("tier")
    tiered = nodes.join(linked, "node", "left").select(*nodes.columns, tier)
    key = struct("node", "variant")
    node_offsets = materialize(
        with_offset(tiered, "tier", key, "size", node_count, config.seed), "shard-tiers"
    )
    tier_sizes = dict(node_offsets.groupBy("tier").sum("size").collect())

    def assign_tier(tier: int, loads: Sequence[int]) -> DataFrame:
        shard = _water_fill_shard(loads, tier_sizes.get(tier, 0))
        return node_offsets.filter(col("tier") == tier).select(
            *nodes.columns, shard.alias("shard")
        )

    capacity = total_size / config.shards * (1 + config.tolerance)
    propagated, loads = _propagate_labels(
        assign_tier(_LINKED, [0] * config.shards), edges, capacity, config
    )
    large = assign_tier(_LARGE, loads)
    small = assign_tier(
        _SMALL, [sum(pair) for pair in zip(loads, _shard_loads(large, config.shards))]
    )
    assignments = propagated.union(large).union(small)
    return with_offset(assignments, "shard", key, "rows", node_count, config.seed + 1)


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    size: Column | str,
    config: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns to ``docs``, replacing any existing ones.

    Balances total ``size`` across shards while minimising cross-shard ``links`` (``src`` and ``dst``
    both reference ``doc_id``). A group too large for one shard is split. ``slot`` is the zero-based
    position within a shard, in seeded random order. Results are deterministic, including ties.

    Rows with the same ``doc_id`` get consecutive slots in one shard. Rows with a null ``doc_id``
    have no links and are keyed by a content hash, so they are distributed like other rows. Sizes
    that are null or below 1 are treated as 1. Duplicate links add weight, and links with a null or
    unknown endpoint are ignored. Empty input produces no rows.
    """
    variant = when(isnull("doc_id"), xxhash64(struct("*").cast("string")))
    key_cols = [col("doc_id").alias("node"), variant.alias("variant")]
    doc_sizes = docs.select(*key_cols, greatest(size, lit(1)).alias("size"))
    nodes = doc_sizes.groupBy("node", "variant").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    assignments = _place_nodes(
        materialize(nodes, "shard-nodes"), links.select("src", "dst"), config
    )

    # Structs make the join key null-safe and avoid name collisions with the caller's columns.
    keyed_docs = docs.select(struct(*key_cols).alias("key"), struct("*").alias("row"))
    joined = keyed_docs.join(
        assignments.selectExpr("struct(node, variant) AS key", "shard", "offset"), "key"
    )
    key_window = Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    numbered = joined.withColumn(
        "slot", col("offset") + row_number().over(key_window) - 1
    )
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return numbered.select(*passthrough_cols, "shard", "slot")
