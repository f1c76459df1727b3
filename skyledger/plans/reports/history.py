"""Summaries over the full history. Each starts with a map-side partial aggregation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    expr,
    percentile_approx,
    stddev_pop,
    substring,
    trunc,
    try_divide,
    when,
)

from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.times import calendar_date
from skyledger.operators.ranking import top_n_per_group

# Category -> (measure, whether to rank in descending order).
EXTREMES = {
    "hottest": ("temperature_c", True),
    "coldest": ("temperature_c", False),
    "wettest": ("precipitation_mm", True),
    "windiest": ("wind_speed_kph", True),
}

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000


def _with_month(observations: DataFrame) -> DataFrame:
    """Add ``month`` (the first day of the month) and drop rows without a valid date."""
    month = evaluate_once(trunc(calendar_date("source_date"), "month"))
    return observations.withColumn("month", month).filter("month IS NOT NULL")


def _month_text() -> Column:
    return substring(col("month").cast("string"), 1, len("yyyy-MM")).alias("month")


def find_peak_hours(observations: DataFrame) -> DataFrame:
    """Count how often each hour was the first to reach a city's daily high, and average those highs."""
    # Scalar maxima use hash aggregation; the max of a (value, hour) struct would sort the whole table.
    hourly_highs = [
        expr(f"max(if(hour = {n}, temperature_c, NULL))") for n in range(24)
    ]
    peaks = (
        observations.filter("temperature_c IS NOT NULL AND hour BETWEEN 0 AND 23")
        .groupBy("city_name", "source_date")
        .agg(array(*hourly_highs).alias("highs"))
        .selectExpr("city_name", "highs", "array_max(highs) AS peak")
    )
    total_days = F.sum("peak_days").over(Window.partitionBy("city_name"))
    return (
        peaks.groupBy("city_name", expr("int(array_position(highs, peak) - 1) AS hour"))
        .agg(count("*").alias("peak_days"), avg("peak").alias("avg_peak_temp"))
        .withColumn("share", col("peak_days") / total_days)
        .select("city_name", "hour", "peak_days", "share", "avg_peak_temp")
    )


def compute_monthly_rollup(observations: DataFrame) -> DataFrame:
    """Roll up each month by city, region, country and world. Means are over readings at every level."""
    hierarchy = ["country", "region", "city_name"]
    per_id = (
        _with_month(observations)
        .groupBy("month", *hierarchy, "city_id")
        .agg(
            count("*").alias("readings"),
            F.sum("temperature_c").alias("temp_sum"),
            count("temperature_c").alias("temp_count"),
            F.min("temperature_c").alias("min_temp"),
            F.max("temperature_c").alias("max_temp"),
            F.sum("precipitation_mm").alias("rain_sum"),
            count("precipitation_mm").alias("rain_count"),
        )
        .withColumn("month", _month_text())
    )
    grouping_sets = [
        ["month", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    level_expr = "get(array('city', 'region', 'country', 'world'), bit_count(grouping_id())) AS level"
    metrics = {
        "readings_count": F.sum("readings"),
        "cities": count_distinct("city_id"),
        "avg_temp": try_divide(F.sum("temp_sum"), F.sum("temp_count")),
        "min_temp": F.min("min_temp"),
        "max_temp": F.max("max_temp"),
        "avg_precipitation": try_divide(F.sum("rain_sum"), F.sum("rain_count")),
    }
    return (
        per_id.groupingSets(grouping_sets, "month", *hierarchy)
        .agg(
            expr(level_expr), *(metric.alias(name) for name, metric in metrics.items())
        )
        .select("month", "level", *hierarchy, *metrics)
    )


def rank_extreme_cities(observations: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` cities per date and ``EXTREMES`` category, breaking ties by smallest id."""
    aggregations = [
        (F.max if descending else F.min)(measure).alias(category)
        for category, (measure, descending) in EXTREMES.items()
    ]
    candidates = (
        observations.filter("city_id IS NOT NULL")
        .groupBy("source_date", "city_id")
        .agg(*aggregations)
        .unpivot(["source_date", "city_id"], list(EXTREMES), "category", "value")
        .filter("value IS NOT NULL")
    )
    desc_categories = [
        category for category, (_, descending) in EXTREMES.items() if descending
    ]
    sort_key = when(col("category").isin(desc_categories), -col("value")).otherwise(
        col("value")
    )
    return top_n_per_group(
        candidates, ["source_date", "category"], [sort_key, "city_id"], n, "position"
    ).select("source_date", "category", "position", "city_id", "value")


def compute_rain_effect_on_visibility(observations: DataFrame) -> DataFrame:
    """Compute each city's mean visibility in wet and dry hours, and the rainfall-visibility correlation."""
    rain = "precipitation_mm"
    visibility = "visibility_km"
    # Compare min and max: floating-point error can give a constant column a non-zero variance.
    both_vary = (F.min(rain) < F.max(rain)) & (F.min(visibility) < F.max(visibility))
    pearson = try_divide(
        covar_pop(rain, visibility), stddev_pop(rain) * stddev_pop(visibility)
    )
    is_wet = col(rain) > 0
    return (
        observations.filter(f"{rain} >= 0 AND {visibility} >= 0")
        .groupBy("city_name")
        .agg(
            count("*").alias("readings"),
            count_if(is_wet).alias("wet_readings"),
            avg(when(is_wet, col(visibility))).alias("wet_visibility"),
            avg(when(~is_wet, col(visibility))).alias("dry_visibility"),
            when(both_vary, pearson).alias("correlation"),
        )
    )


def compute_temperature_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate p05, p50 and p95 temperature per country and month using mergeable sketches."""
    quantiles = percentile_approx("temperature_c", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        _with_month(observations)
        .filter("temperature_c IS NOT NULL")
        .groupBy("country", "month")
        .agg(count("*").alias("readings"), quantiles.alias("q"))
        .withColumn("month", _month_text())
        .selectExpr(
            "country", "month", "readings", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
        )
    )
