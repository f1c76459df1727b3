"""Per-city time series reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    lag,
    row_number,
    unix_date,
    when,
)

from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.times import DAY, HOUR, calendar_date
from skyledger.operators.runs import runs
from skyledger.operators.series import (
    block_window,
    with_lookback_columns,
    readings,
    readings_by_block,
    value_before,
)


def compute_rolling_24h_stats(observations: DataFrame) -> DataFrame:
    """Return each temperature reading with its trailing 24-hour statistics and 24-hour change."""
    window_24h = block_window().rangeBetween(1 - DAY, 0)
    return with_lookback_columns(
        readings(observations, "temperature_c"),
        DAY,
        readings_24h=count("*").over(window_24h),
        avg_24h=avg("temperature_c").over(window_24h),
        min_24h=F.min("temperature_c").over(window_24h),
        max_24h=F.max("temperature_c").over(window_24h),
        change_24h=col("temperature_c") - value_before("temperature_c", DAY),
    )


def interpolate_short_gaps(
    observations: DataFrame, max_gap_hours: int = 6
) -> DataFrame:
    """Return all temperature readings, filling short gaps hourly by linear interpolation."""
    max_gap_seconds = max_gap_hours * HOUR
    lagged = with_lookback_columns(
        readings(observations, "temperature_c"),
        max_gap_seconds,
        gap=col("timestamp_epoch") - lag("timestamp_epoch").over(block_window()),
        before=lag("temperature_c").over(block_window()),
    )
    # Step 0 is the reading itself; other steps are hourly offsets from the previous reading.
    step_expr = f"explode(sequence(0L, if(gap <= {max_gap_seconds}, gap - 1, 0), {HOUR})) AS step"
    return lagged.selectExpr("*", step_expr).selectExpr(
        "city_id",
        "if(step = 0, timestamp_epoch, timestamp_epoch - gap + step) AS timestamp_epoch",
        "if(step = 0, temperature_c, before + (temperature_c - before) * step / gap) temperature_c",
        "step > 0 AS filled",
    )


def spells_of_rain(observations: DataFrame) -> DataFrame:
    """Find runs of consecutive wet readings. A dry reading or a missing hour ends a run."""
    precipitation = col("precipitation_mm")
    spells = runs(
        readings_by_block(observations, "precipitation_mm"),
        state=precipitation > 0,
        max_step=HOUR,
        keep=col("state"),
        total_mm=(precipitation, F.sum),
        peak_mm=(precipitation, F.max),
    )
    return spells.drop("state")


def find_warm_spells(
    observations: DataFrame, min_days: int = 3, percentile: int = 80
) -> DataFrame:
    """Find runs of consecutive dates whose high reaches ``percentile`` of the city's daily highs.

    The windows process one row per city and date, so the number of dates bounds partition size.
    """
    daily_highs = (
        observations.filter("city_id IS NOT NULL AND temperature_c IS NOT NULL")
        .withColumn("date", evaluate_once(calendar_date("source_date")))
        .filter("date IS NOT NULL")
        .groupBy("city_id", "date")
        .agg(F.max("temperature_c").alias("high"))
    )
    city_window = Window.partitionBy("city_id")
    threshold_rank = ceil(count("*").over(city_window) * percentile / 100)
    high_at_rank = when(
        row_number().over(city_window.orderBy("high")) == threshold_rank, col("high")
    )
    return (
        daily_highs.withColumn("at_rank", high_at_rank)
        .withColumn("threshold", F.max("at_rank").over(city_window))
        .filter("high >= threshold")
        .withColumn(
            "spell", unix_date("date") - row_number().over(city_window.orderBy("date"))
        )
        .groupBy("city_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("days"),
            F.max("threshold").alias("threshold"),
            F.max("high").alias("peak_temp"),
        )
        .filter(col("days") >= min_days)
        .drop("spell")
    )
