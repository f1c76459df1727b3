"""Gaps-and-islands detection: maximal runs of equal state in each city's readings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lag, lead, lit, when

from skyledger.operators.series import block_of

# An input column and an aggregate function that can also merge its own partial results.
RunMetric = tuple[Column, Callable[[str], Column]]


def _merge_adjacent_runs(
    segments: DataFrame,
    partition_col: str,
    max_step: int | None,
    agg_fns: dict[str, Callable],
) -> DataFrame:
    """Merge consecutive segments of the same run within each city and ``partition_col``."""
    window = Window.partitionBy("city_id", partition_col).orderBy("start_epoch")
    continues_run = col("may_join") & col("state").eqNullSafe(lag("state").over(window))
    if max_step is not None:
        continues_run &= col("start_epoch") - lag("end_epoch").over(window) <= max_step
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    boundary_flags = {
        "starts_run": when(continues_run, 0).otherwise(1),
        "is_first": lag("end_epoch").over(window).isNull(),
        "is_last": lead("start_epoch").over(window).isNull(),
    }
    return (
        segments.withColumns(boundary_flags)
        .withColumn("run", F.sum("starts_run").over(cumulative_window))
        .groupBy("city_id", partition_col, "run", "state")
        .agg(
            F.min("start_epoch").alias("start_epoch"),
            F.max("end_epoch").alias("end_epoch"),
            F.sum("readings").alias("readings"),
            bool_or("is_first").alias("is_first"),
            bool_or("is_last").alias("is_last"),
            *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()),
        )
    )


def runs(
    series: DataFrame,
    state: Column,
    max_step: int | None = None,
    keep: Column | None = None,
    **metrics: RunMetric,
) -> DataFrame:
    """Aggregate runs of readings with equal ``state`` that are at most ``max_step`` seconds apart.

    Returns ``city_id``, ``state``, ``start_epoch``, ``end_epoch``, ``readings`` and ``metrics``
    for each run that satisfies ``keep``. Runs are detected within time blocks. Only a block's first
    and last runs can cross its boundaries, so only those are sent to the per-city merge task.
    Input from ``readings_by_block`` keeps its partitions, whose size does not grow with the table.
    """
    keep = lit(True) if keep is None else keep
    agg_fns = {name: agg_fn for name, (_, agg_fn) in metrics.items()}
    initial_segments = series.select(
        "city_id",
        "block" if "block" in series.columns else block_of().alias("block"),
        state.alias("state"),
        col("timestamp_epoch").alias("start_epoch"),
        col("timestamp_epoch").alias("end_epoch"),
        lit(1).alias("readings"),
        lit(True).alias("may_join"),
        *(column.alias(name) for name, (column, _) in metrics.items()),
    )
    is_boundary = col("is_first") | col("is_last")
    block_runs = (
        _merge_adjacent_runs(initial_segments, "block", max_step, agg_fns)
        .filter(is_boundary | keep)
        .withColumns(
            {"lane": when(~is_boundary, col("block")), "may_join": col("is_first")}
        )
    )
    return (
        _merge_adjacent_runs(block_runs, "lane", max_step, agg_fns)
        .filter(keep)
        .select("city_id", "state", "start_epoch", "end_epoch", "readings", *metrics)
    )
