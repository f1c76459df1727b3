"""Verify candidate sets within each cell without enumerating the candidate pairs.

Sets are assigned to block groups (``clan``), which are split into blocks of bounded weight. Each
set is replicated to the blocks of every group it shares a cell with, and the sets to compare for a
pair of blocks form a tile. One matrix product computes all intersection sizes in a tile, so a cell
of any size is spread across bounded tasks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, greatest, lit, struct, when

from skyledger.llm import arrays
from skyledger.llm.jaccard.signatures import PartEnum
from skyledger.operators.components import local_roots
from skyledger.sources.scratch import materialize

SHINGLES_PER_BLOCK = 2**15
SETS_PER_BLOCK = 256


def _incidence_matrix(
    offsets: np.ndarray, columns: np.ndarray, column_mask: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(offsets) - 1, column_mask.sum()))
    row, _ = arrays.ragged_indices(np.diff(offsets))
    entry_mask = column_mask[columns]
    matrix[row[entry_mask], (np.cumsum(column_mask) - 1)[columns[entry_mask]]] = 1
    return matrix


def _intersection_sizes(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return the number of shared shingles for each pair of left and right sets."""
    (left_values, left_offsets), (right_values, right_offsets) = (
        arrays.from_lists(side["shingles"].combine_chunks()) for side in (left, right)
    )
    distinct, columns = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    left_values, right_values = np.split(columns, [len(left_values)])
    shingle_counts = [
        np.bincount(side, minlength=len(distinct))
        for side in (left_values, right_values)
    ]
    in_both = np.all(shingle_counts, axis=0)
    product = (
        _incidence_matrix(left_offsets, left_values, in_both)
        @ _incidence_matrix(right_offsets, right_values, in_both).T
    )
    return product.astype(np.int64)


def _tile_links(scheme: PartEnum, tile: pa.Table) -> pa.Table:
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    overlap = _intersection_sizes(left, right)
    left_sizes = left["size"].to_numpy()[:, None]
    right_sizes = right["size"].to_numpy()
    is_linked = scheme.links(overlap, left_sizes, right_sizes)
    left_idx, right_idx = np.nonzero(
        np.triu(is_linked, 1) if tile["low"][0] == tile["high"][0] else is_linked
    )
    return pa.table(
        {
            "src": left["doc_id"].to_numpy()[left_idx],
            "dst": right["doc_id"].to_numpy()[right_idx],
            "similarity": (overlap / (left_sizes + right_sizes - overlap))[
                left_idx, right_idx
            ],
        }
    )


def _spanning_edges(links: pa.Table) -> pa.Table:
    """Reduce the links to at most one edge per document, preserving connected components."""
    ids, endpoints = np.unique(
        np.stack([links["src"], links["dst"]]), return_inverse=True
    )
    roots = ids[local_roots(len(ids), *endpoints.reshape(2, -1))]
    return pa.table({"src": ids[ids != roots], "dst": roots[ids != roots]})


def _with_block_group(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Add the block group ``clan``, a struct of ``head``, ``settled`` and the ``blocks`` count.

    The unsettled sets of a large cluster have many different ``home`` values, and the whole cluster
    is replicated to every block group. Grouping these sets by their grandparent (the ``home`` of
    their ``home``) yields few block groups with full blocks.
    """
    parents = members.selectExpr("id AS home", "home AS above")
    head = when(col("settled"), col("home")).otherwise(coalesce("above", "home"))
    with_head = materialize(
        members.join(parents, "home", "left").withColumn("head", head), "gathered"
    )
    weight = greatest(col("size") / SHINGLES_PER_BLOCK, lit(1 / sets_per_block))
    block_counts = with_head.groupBy("head", "settled").agg(
        ceil(F.sum(weight)).alias("blocks")
    )
    joined = with_head.join(materialize(block_counts, "clans"), ["head", "settled"])
    return joined.withColumn("clan", struct("head", "settled", "blocks"))


def _visits(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Return each set's ``id``, ``block`` and tile (``low``, ``high``) per block to compare with."""
    with_groups = _with_block_group(members, sets_per_block)
    cell_members = with_groups.selectExpr("id", "clan", "explode(leaders) AS leader")
    cell_groups = materialize(
        cell_members.selectExpr("leader", "clan AS other").distinct(), "cell-clans"
    )
    candidates = cell_members.join(cell_groups, "leader").filter(
        "NOT (clan = other AND clan.settled)"
    )
    block_pairs = (
        candidates.select("id", "clan", "other")
        .distinct()
        .selectExpr(
            "id",
            "xxhash64(clan, pmod(xxhash64(id), clan.blocks)) AS block",
            "explode(transform(sequence(0, other.blocks - 1), n -> xxhash64(other, n))) AS visited",
        )
    )
    return block_pairs.selectExpr(
        "id",
        "block",
        "least(block, visited) AS low",
        "greatest(block, visited) AS high",
    )


def verify_candidates(
    members: DataFrame,
    sets: DataFrame,
    scheme: PartEnum,
    spanning: bool,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``src``, ``dst`` and ``similarity`` for matching documents that share a cell.

    ``members`` has ``id``, ``size``, ``leaders``, ``home`` (the first leader) and a ``settled``
    flag. Settled sets with the same ``home`` are already connected and are not compared. With
    ``spanning``, each tile returns only enough edges to preserve connectivity, without similarity.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        links = _tile_links(scheme, tile)
        return _spanning_edges(links) if spanning else links

    tile_rows = _visits(members, sets_per_block).join(sets, "id")
    # Tile sizes are skewed. Unlike hash partitioning, range partitioning balances rows per task.
    tiles = tile_rows.repartitionByRange("low", "high").groupBy("low", "high")
    return tiles.applyInArrow(
        verify_tile, "src long, dst long" + ", similarity double" * (not spanning)
    )
