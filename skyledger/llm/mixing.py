"""Mix sources to target weights, where a document may belong to several sources.

Spark sums word counts per source membership pattern. A min-cost flow allocates those totals to the
source quotas with minimal repetition, and each sampled word counts towards only one source. Every
document in a pattern is then emitted once per full pass. The final partial pass samples documents
in a seeded order until its word budget is met, to within half a document.

A global sort is never needed. Totals per hash bucket (``lot``) identify the bucket where the pass
ends, and the sizes within that bucket identify the cutoff document (``cut``). Each row is compared
with its pattern's cutoff during the scan, so the mixed corpus is written without a shuffle.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import cycle
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from skyledger.llm.flow import Pattern, Source, capped_targets, min_cost_max_flow
from skyledger.llm.ordering import bucket_of
from skyledger.llm.text import has_words, word_count
from skyledger.sources.scratch import materialize, materialize_with_metrics

# The flow is solved on the driver, and the solution (one row per pattern) is broadcast.
MAX_PATTERNS = 200_000

Weights = Mapping[Source, float] | Sequence[float]

_QUOTAS_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "routed": pa.int64(),
    }
)
_PASSES_SCHEMA = pa.schema(
    {"pattern": pa.string(), "passes": pa.int64(), "rest": pa.int64()}
)


class Mix(NamedTuple):
    """The result of mixing sources.

    ``documents`` has the key, ``sources``, ``size`` and ``copies`` of every input row.

    ``quotas`` has each ``source`` with its ``source_size``, ``target`` and allocated word count
    (``routed``). Allocations fall short only when sources compete for the same documents.

    ``corpus`` is the mixed output: every input row, with all columns, repeated ``copies`` times.
    """

    documents: DataFrame
    quotas: DataFrame
    corpus: DataFrame


def _source_pattern(docs: DataFrame, column: str) -> Column:
    is_array = isinstance(docs.schema[column].dataType, ArrayType)
    names = (col(column) if is_array else array(column)).cast("array<string>")
    sorted_names = when(F.size(names) > 0, array_sort(array_distinct(names)))
    return coalesce(to_json(sorted_names), lit("[null]"))


def _pattern_sizes(df: DataFrame) -> tuple[dict[Pattern, str], dict[Pattern, int], int]:
    """Return each pattern's JSON string and word count, and the total row count."""
    totals = df.groupBy("pattern").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    pattern_rows = totals.orderBy("pattern").limit(MAX_PATTERNS + 1).collect()
    if len(pattern_rows) > MAX_PATTERNS:
        raise ValueError(
            f"over {MAX_PATTERNS} combinations of sources; group the sources first"
        )
    patterns = [tuple(json.loads(row.pattern)) for row in pattern_rows]
    pattern_json = {
        pattern: row.pattern for pattern, row in zip(patterns, pattern_rows)
    }
    sizes = {pattern: row.size for pattern, row in zip(patterns, pattern_rows)}
    return pattern_json, sizes, sum(row.rows for row in pattern_rows)


def _weights_by_source(
    weights: Weights, sources: Sequence[Source]
) -> Mapping[Source, float]:
    if isinstance(weights, Mapping):
        return weights
    return dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(weights))
    )


def _refine_cutoffs(
    df: DataFrame, cutoffs: DataFrame, join_keys: list[str], order_col: str
) -> DataFrame:
    """Find the ``order_col`` value within ``join_keys`` that exhausts each cutoff's word budget.

    Returns one row per pattern that has words, with the budget remaining before that value
    (``rest``) and the value's word count (``total``) and row count (``tied``).
    """
    grouped = df.join(broadcast(cutoffs), join_keys).groupBy(
        *join_keys, order_col, "passes", "rest"
    )
    totals = grouped.agg(F.sum("size").alias("total"), count("*").alias("tied"))
    preceding_total = F.sum("total").over(
        Window.partitionBy("pattern").orderBy(order_col)
    ) - col("total")
    return totals.withColumn("rest", col("rest") - preceding_total).filter(
        "rest >= 0 AND rest < total"
    )


def _with_copies(df: DataFrame, cutoffs: DataFrame, has_ties: bool) -> DataFrame:
    """Add the ``copies`` column. Only rows tied on a cutoff's hash (``draw``) are shuffled."""
    cutoff_structs = cutoffs.select("pattern", struct("*").alias("cut"))
    joined = df.join(broadcast(cutoff_structs), "pattern", "left")
    joined = joined.withColumn("middle", col("cut.total") / 2)
    if has_ties:
        is_tied = expr("draw <=> cut.draw AND cut.tied > 1")
        tie_window = Window.partitionBy("pattern").orderBy(
            "size", expr("xxhash64(string(row))")
        )
        running_total = F.sum("size").over(
            tie_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        tied_rows = joined.filter(is_tied).withColumn(
            "middle", running_total - col("size") / 2
        )
        joined = joined.filter(~is_tied).union(tied_rows)
    in_partial_pass = (
        "if(draw = cut.draw, middle <= cut.rest, (lot, draw) < (cut.lot, cut.draw))"
    )
    return joined.withColumn(
        "copies", expr(f"if(worded, int(cut.passes) + int({in_partial_pass}), 0)")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    sources: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> Mix:
    """Resample documents so that the word counts per source follow ``weights``.

    The target size is ``share`` times the input word count. Each document appears at most
    ``max_repeats`` times, and any source's shortfall is redistributed to the others by weight.
    ``weights`` is either a mapping of source to weight (default 0) or a list that is cycled over
    the sources in sort order, nulls last.

    The ``sources`` column holds a name or an array of names. Null or an empty array maps to the
    null source. Text that is null or has no words has size 0 and is never sampled. Duplicate rows
    are separate documents, and rows with the same ``key`` are adjacent in the seeded order. Rows
    with a null key are hashed by their text instead. Empty input produces an empty mix. Results
    are deterministic regardless of input partitioning.
    """
    annotated = docs.select(
        struct("*").alias("row"),
        xxhash64(lit(seed), key, when(isnull(key), xxhash64("text"))).alias("draw"),
        _source_pattern(docs, sources).alias("pattern"),
        word_count("text").alias("size"),
        has_words("text").alias("worded"),
    )
    projected = annotated.withColumns(
        {"row": col("row")[key], "worded": col("size") > 0}
    )
    doc_sizes = materialize(projected, "mix-sizes")
    pattern_json, sizes, row_count = _pattern_sizes(doc_sizes)
    keys_df, full_df = (
        df.withColumn("lot", bucket_of("draw", row_count))
        for df in (doc_sizes, annotated)
    )

    supply = Counter()
    for pattern, size in sizes.items():
        supply.update(dict.fromkeys(pattern, size))
    caps = {source: max_repeats * size for source, size in supply.items()}
    budget = round(share * sum(sizes.values()))
    targets = capped_targets(_weights_by_source(weights, list(supply)), caps, budget)
    flow = min_cost_max_flow(
        sizes, {name: round(targets[name]) for name in targets}, max_repeats
    )
    allocated = Counter()
    for inflow in flow.values():
        allocated.update(inflow)

    def create_df(schema: pa.Schema, records) -> DataFrame:
        rows = [dict(zip(schema.names, record)) for record in records]
        return docs.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))

    quotas = create_df(
        _QUOTAS_SCHEMA,
        ((s, supply[s], float(targets[s]), flow[s].total()) for s in supply),
    )
    passes = create_df(
        _PASSES_SCHEMA,
        ((pattern_json[p], *divmod(allocated[p], max(sizes[p], 1))) for p in sizes),
    )
    cutoff_buckets = materialize(
        _refine_cutoffs(keys_df, passes, ["pattern"], "lot"), "mix-lots"
    )
    cutoffs, metrics = materialize_with_metrics(
        _refine_cutoffs(keys_df, cutoff_buckets, ["pattern", "lot"], "draw"),
        "mix-cuts",
        ties=count_if(col("tied") > 1),
    )
    keys_df, full_df = (
        _with_copies(df, cutoffs, metrics["ties"] > 0) for df in (keys_df, full_df)
    )
    documents = keys_df.select(
        col("row").alias(key),
        from_json("pattern", "array<string>").alias("sources"),
        "size",
        "copies",
    )
    corpus = full_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )
    return Mix(documents, quotas, corpus)
