"""Near-duplicate detection: find all document pairs whose shingle sets meet a Jaccard threshold.

Each document is ASCII-lowercased, split on ASCII whitespace and represented by its set of distinct
shingles, compared by 64-bit hash. Texts are never truncated. A text shorter than the shingle width
is a single shingle. A null, empty or blank text has an empty set and matches nothing, not even its
exact duplicates. The threshold is inclusive.

Every input row gets a result row, and an empty table yields none. Rows that share an integer
``doc_id`` are one document with the union of their matches. A row without one matches nothing.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    greatest,
    least,
    lit,
    size,
)

from skyledger.llm.jaccard.candidates import assign_candidate_cells, shingle_table
from skyledger.llm.jaccard.screen import prefilter_documents
from skyledger.llm.jaccard.signatures import PartEnum
from skyledger.llm.jaccard.tiles import SETS_PER_BLOCK, verify_candidates
from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import materialize, materialized


class SimilarPairs(NamedTuple):
    """Result of the similarity join.

    ``members`` has ``doc_id``, ``n_shingles`` and ``representative``, the smallest ``doc_id`` with
    the same shingle set. ``links`` has ``left_id`` < ``right_id`` and ``similarity`` for every pair
    of matching representatives.
    """

    members: DataFrame
    links: DataFrame


@contextmanager
def _candidates(docs: DataFrame, scheme: PartEnum) -> Iterator[tuple[DataFrame, ...]]:
    """Yield each row's representative, the candidate shingle sets and their cell assignments."""
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    prefiltered = prefilter_documents(docs, scheme)
    candidates_by_digest = prefiltered.filter(
        "NOT alone AND doc_id IS NOT NULL"
    ).groupBy("digest")
    digest_groups = materialize(
        candidates_by_digest.agg(
            F.min("doc_id").alias("first"), F.min("novelty").alias("novelty")
        ),
        "classes",
    )
    members = prefiltered.join(digest_groups, "digest", "left").selectExpr(
        "doc_id", "n_shingles", "if(first < doc_id, first, doc_id) AS representative"
    )
    representatives = digest_groups.groupBy(col("first").alias("doc_id")).agg(
        F.min("novelty").alias("novelty")
    )
    with materialized(
        shingle_table(lookup_join(docs, representatives, ["doc_id"]), scheme), "sets"
    ) as sets:
        yield members, sets, assign_candidate_cells(sets, scheme).withColumn(
            "home", array_min("leaders")
        )


def similar_pairs(
    docs: DataFrame, scheme: PartEnum = PartEnum(), sets_per_block: int = SETS_PER_BLOCK
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets. Exact duplicates are not expanded, but ``n``
    near duplicates can produce ``n * n / 2`` pairs; ``near_duplicate_groups`` avoids most of those.
    """
    with _candidates(docs, scheme) as (members, sets, cell_assignments):
        candidates = cell_assignments.join(sets.select("id", "size"), "id").withColumn(
            "settled", lit(False)
        )
        verified = verify_candidates(candidates, sets, scheme, False, sets_per_block)
        pairs = verified.filter("src != dst").groupBy(
            least("src", "dst").alias("left_id"),
            greatest("src", "dst").alias("right_id"),
        )
        links = pairs.agg(F.max("similarity").alias("similarity"))
        return SimilarPairs(members, materialize(links, "links"))


def _compare_with_primary_leader(
    cell_assignments: DataFrame, sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Flag a set as ``settled`` if it matches its primary leader, as most near duplicates do."""
    leader_sets = sets.toDF("home", "home_doc_id", "home_size", "home_shingles")
    intersection_size = size(array_intersect("shingles", "home_shingles")).cast("long")
    matches_leader = scheme.links(
        intersection_size, col("size"), col("home_size")
    ).alias("settled")
    joined = cell_assignments.join(sets, "id").join(leader_sets, "home")
    return joined.select(
        "id", "doc_id", "size", "leaders", "home", "home_doc_id", matches_leader
    )


def near_duplicate_groups(
    docs: DataFrame, scheme: PartEnum = PartEnum(), sets_per_block: int = SETS_PER_BLOCK
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's smallest ``doc_id``.

    The connected components are exact. Sets that match the same leader are connected through it and
    not compared with each other, so a dense cluster of any size costs one comparison per member.
    """
    with _candidates(docs, scheme) as (members, sets, cell_assignments):
        candidates = materialize(
            _compare_with_primary_leader(cell_assignments, sets, scheme), "clan-members"
        )
        spanning_edges = materialize(
            verify_candidates(candidates, sets, scheme, True, sets_per_block), "links"
        )
    leader_edges = candidates.filter("settled").select("doc_id", "home_doc_id")
    edges = spanning_edges.union(leader_edges).union(
        members.select("doc_id", "representative")
    )
    labels = materialize(connected_components(edges), "components")
    min_ids = materialize(
        labels.groupBy("component").agg(F.min("node").alias("least")), "least-ids"
    )
    doc_components = labels.join(min_ids, "component").selectExpr(
        "node AS doc_id", "least"
    )
    return (
        members.drop("representative")
        .join(doc_components, "doc_id", "left")
        .selectExpr("doc_id", "n_shingles", "coalesce(least, doc_id) AS component_id")
    )
