"""Shuffle sizing by row count, which predicts task memory better than compressed size does."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64

ROWS_PER_TASK = 400_000
# Groups with more rows than this are treated as skewed.
CROWDED_ROWS = 100_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Return the task count for a target of ``ROWS_PER_TASK``, with at least one task per core."""
    return max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def reduce_skewed_groups(
    rows: DataFrame, keys: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Apply ``reduce_fn`` to skewed groups only, and return the result and the input row count.

    This lets a job shuffle whole groups once and reduce them afterwards, without sending all of a
    hot key's duplicates to one task. ``reduce_fn`` is that same reduction and must be idempotent.
    Groups are counted first, so each should have many rows. One hash per skewed group is collected
    to the driver.
    """
    group_hash = xxhash64(*keys)
    group_counts = rows.groupBy(group_hash.alias("group")).count()
    skewed_hash = when(col("count") > CROWDED_ROWS, col("group"))
    row_count, skewed_hashes = group_counts.agg(
        F.sum("count"), collect_list(skewed_hash)
    ).first()
    if skewed_hashes:
        is_skewed = group_hash.isin(skewed_hashes)
        rows = rows.filter(~is_skewed).unionByName(reduce_fn(rows.filter(is_skewed)))
    return rows, row_count or 0
