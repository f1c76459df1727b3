"""Column profiling and load statistics for the processed table."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.types import DataType, NumericType, StringType

from skyledger.functions.times import DAY, utc_date
from skyledger.schemas import SLOT
from skyledger.sources.tables import write_table

LATE_AFTER_SECONDS = 2 * DAY
# The rank error of an approximate quantile is at most group size / LAG_ACCURACY.
LAG_ACCURACY = 5_000
# 2 ** 15 HyperLogLog registers give a 0.6% standard error and use at most 32 kB.
SKETCH_BITS = 15


def _profile_columns_of_type(df: DataFrame, data_type: DataType) -> DataFrame:
    column_names = [field.name for field in df.schema if field.dataType == data_type]
    numeric_expr = (
        "double(value)" if isinstance(data_type, NumericType) else "double(NULL)"
    )
    length_expr = "length(value)" if isinstance(data_type, StringType) else "int(NULL)"
    return (
        df.unpivot([], column_names, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .selectExpr(
            "*",
            "value IS NULL AS absent",
            f"{numeric_expr} AS number",
            f"{length_expr} AS length",
        )
        .drop("value")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts, min/max and max string length per column.

    Columns of the same type are unpivoted and counted together, so each is read once, keeps its
    type, and shuffles only its distinct values.
    """
    data_types = dict.fromkeys(field.dataType for field in df.schema)
    value_counts = reduce(
        DataFrame.union,
        (_profile_columns_of_type(df, data_type) for data_type in data_types),
    )
    # Add zero-count placeholder rows so that every column is reported even for an empty table.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("count")
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(if(absent, count, 0)) AS null_count"),
            expr("count_if(NOT absent) AS distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.max("length").alias("max_length"),
        )
    )


def compute_processing_lag(observations: DataFrame) -> DataFrame:
    """Summarize the lag between event time and processing time per UTC processing date."""
    lag = unix_seconds("processing_time") - col("timestamp_epoch")
    quantiles = percentile_approx("lag", [0.5, 0.99], LAG_ACCURACY)
    return (
        observations.filter("timestamp_epoch IS NOT NULL")
        .withColumn("lag", lag)
        .groupBy(utc_date("processing_time").alias("processing_date"))
        .agg(
            count("*").alias("readings"),
            count_if(col("lag") > LATE_AFTER_SECONDS).alias("late_readings"),
            quantiles[0].alias("p50_lag_s"),
            quantiles[1].alias("p99_lag_s"),
            F.max("lag").alias("max_lag_s"),
        )
    )


def write_coverage_sketches(observations: DataFrame, folder: str) -> DataFrame:
    """Write the row count and HyperLogLog sketches of cities and slots per processing date."""
    sketches = (
        observations.filter("city_id IS NOT NULL AND hour IS NOT NULL")
        .groupBy(utc_date("processing_time").alias("processing_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("city_id"), SKETCH_BITS).alias("cities"),
            hll_sketch_agg(xxhash64(*SLOT), SKETCH_BITS).alias("slots"),
        )
    )
    return write_table(sketches, folder, "coverage_sketches")


def compute_cumulative_coverage(sketches: DataFrame) -> DataFrame:
    """Compute cumulative row, city and slot counts from the sketches alone, one row per day."""
    cumulative_window = Window.orderBy("processing_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "processing_date",
        F.sum("row_count").over(cumulative_window).alias("rows_so_far"),
        hll_sketch_estimate(hll_union_agg("cities").over(cumulative_window)).alias(
            "cities_so_far"
        ),
        hll_sketch_estimate(hll_union_agg("slots").over(cumulative_window)).alias(
            "slots_so_far"
        ),
    )
