"""Compute running totals in a seeded random order without sorting a whole group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

MIN_BUCKETS = 1024
ROWS_PER_BUCKET = 1_000_000


def bucket_of(hash_col: Column | str, row_count: int) -> Column:
    """Map ``hash_col`` to a bucket, scaling the number of buckets with ``row_count``."""
    return pmod(hash_col, lit(max(MIN_BUCKETS, row_count // ROWS_PER_BUCKET)))


def with_offset(
    df: DataFrame,
    group_col: str,
    key: Column | str,
    weight_col: str,
    row_count: int,
    seed: int,
) -> DataFrame:
    """Add ``offset``, the sum of ``weight_col`` over the preceding rows in the same group.

    The order depends only on ``key`` and ``seed``; rows with the same key are adjacent, in
    ascending weight order. Each group is hashed into buckets, whose number scales with
    ``row_count``. Running totals are computed across buckets and then within each bucket.
    ``group_col`` must not contain nulls, and ``df`` is read twice.
    """
    key_hash = xxhash64(lit(seed), key)
    bucketed = df.withColumn("lot", bucket_of(key_hash, row_count))
    bucket_totals = bucketed.groupBy(group_col, "lot").agg(
        F.sum(weight_col).alias("total")
    )
    preceding_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("lot")
    ) - col("total")
    bucket_offsets = bucket_totals.select(
        group_col, "lot", preceding_total.alias("start")
    )
    bucket_window = Window.partitionBy(group_col, "lot").orderBy(
        key_hash, key, weight_col
    )
    running_total = F.sum(weight_col).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = col("start") + running_total - col(weight_col)
    return bucketed.join(bucket_offsets, [group_col, "lot"]).select(
        *df.columns, offset.alias("offset")
    )
