"""Detect temperatures that are plausible in isolation but anomalous relative to nearby readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    pmod,
    stddev_samp,
    struct,
)

from skyledger.functions.times import DAY, HOUR
from skyledger.operators.joins import prepare_for_skew_join
from skyledger.operators.runs import runs
from skyledger.operators.series import READING_KEYS, readings, readings_by_block

# Prevents floating-point error from flagging a z-score that is exactly at the threshold.
_EPSILON = 1e-9


def frozen_stretches(observations: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of consecutive hourly readings with an identical temperature."""
    # Readings at the same second of the hour and at most an hour apart are exactly an hour apart.
    state = struct("temperature_c", pmod("timestamp_epoch", lit(HOUR)).alias("second"))
    series = readings_by_block(observations, "temperature_c")
    constant_runs = runs(series, state, HOUR, keep=col("readings") >= min_readings)
    return constant_runs.select("*", "state.temperature_c").drop("state")


def find_temporal_outliers(
    observations: DataFrame,
    lookback_days: int = 14,
    min_samples: int = 5,
    threshold: float = 3.0,
) -> DataFrame:
    """Find readings whose absolute z-score exceeds ``threshold``.

    The baseline is the same time of day over the previous ``lookback_days``. The window is
    partitioned by city and time of day, so each partition holds one row per day of history.
    """
    baseline_window = (
        Window.partitionBy("city_id", "time_of_day")
        .orderBy("timestamp_epoch")
        .rangeBetween(-lookback_days * DAY, -DAY)
    )
    baseline_stats = {
        "baseline_count": count("*").over(baseline_window).cast("int"),
        "baseline_mean": avg("temperature_c").over(baseline_window),
        "baseline_stddev": stddev_samp("temperature_c").over(baseline_window),
    }
    return (
        readings(observations, "temperature_c")
        .withColumn("time_of_day", pmod("timestamp_epoch", lit(DAY)))
        .withColumns(baseline_stats)
        .withColumn(
            "z_score",
            expr("try_divide(temperature_c - baseline_mean, baseline_stddev)"),
        )
        .filter(
            (col("baseline_count") >= min_samples)
            & (F.abs("z_score") > threshold + _EPSILON)
        )
        .drop("time_of_day")
    )


def find_spatial_outliers(
    observations: DataFrame,
    cell_degrees: float = 5,
    min_peers: int = 3,
    threshold: float = 10.0,
) -> DataFrame:
    """Find readings more than ``threshold`` from their grid cell's exact median for that hour.

    The median is computed from counts per distinct temperature, which keeps dense cells small.
    Only cells whose temperature range could contain an outlier are joined back to their readings.
    """
    cell_keys = {
        "north": floor(col("latitude") / cell_degrees),
        "east": floor(col("longitude") / cell_degrees),
        "hour_number": floor(col("timestamp_epoch") / HOUR),
    }
    gridded = readings(
        observations, "temperature_c", "latitude", "longitude"
    ).withColumns(cell_keys)
    cumulative_window = Window.partitionBy(*cell_keys).orderBy("temperature_c")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_median = "min(temperature_c) FILTER (WHERE 2 * up_to >= peers)"
    upper_median = "min(temperature_c) FILTER (WHERE 2 * up_to > peers)"
    cell_stats = (
        gridded.groupBy(*cell_keys, "temperature_c")
        .count()
        .withColumn("up_to", F.sum("count").over(cumulative_window))
        .withColumn("peers", F.sum("count").over(full_window))
        .groupBy(*cell_keys, "peers")
        .agg(
            expr(f"({lower_median} + {upper_median}) / 2 AS area_median"),
            expr("max(temperature_c) - min(temperature_c) AS spread"),
        )
        .filter((col("peers") >= min_peers) & (col("spread") >= threshold))
    )
    deviation = F.round(col("temperature_c") - col("area_median"), 2).alias("deviation")
    return (
        gridded.join(prepare_for_skew_join(cell_stats), list(cell_keys))
        .select(*READING_KEYS, "temperature_c", "peers", "area_median", deviation)
        .filter(F.abs("deviation") > threshold)
    )
