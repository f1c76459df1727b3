"""Data completeness and freshness checks per city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, format_string

from skyledger.functions.times import date_of, hour_of
from skyledger.operators.documents import slot_puts
from skyledger.operators.hours import city_day_bitmasks, hour_gaps
from skyledger.plans.ingestion.settings import city_entries


def temperature_gaps(observations: DataFrame) -> DataFrame:
    """Find ranges of wall-clock hours with no temperature that lie between two covered hours."""
    coverage_masks = city_day_bitmasks(observations.filter("temperature_c IS NOT NULL"))
    gap_start = col("first_missing")
    gap_end = col("last_missing")
    return hour_gaps(coverage_masks, "city_id").select(
        "city_id",
        date_of(gap_start).alias("start_date"),
        hour_of(gap_start).alias("start_hour"),
        date_of(gap_end).alias("end_date"),
        hour_of(gap_end).alias("end_hour"),
        "missing_hours",
    )


def _last_hour_per_day(slots: DataFrame, output_col: str) -> DataFrame:
    highest_bit = "length(bin(hours)) - 1"
    return city_day_bitmasks(slots).selectExpr(
        "city_id", f"unix_date(date) * 24L + {highest_bit} {output_col}"
    )


def _as_wall_time(epoch_hour: Column) -> Column:
    time_suffix = format_string(" %02d:00", hour_of(epoch_hour))
    return concat(date_of(epoch_hour).cast("string"), time_suffix)


def freshness(
    configs: DataFrame, puts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Report the collector count, latest slots and processing lag for each city in any input."""
    configured = city_entries(configs).select("city_id", "config_id").distinct()
    landed = _last_hour_per_day(slot_puts(puts), "landed")
    processed = _last_hour_per_day(observations, "processed")
    return (
        configured.unionByName(landed, allowMissingColumns=True)
        .unionByName(processed, allowMissingColumns=True)
        .groupBy("city_id")
        .agg(
            count("config_id").alias("collectors"),
            F.max("landed").alias("landed"),
            F.max("processed").alias("processed"),
        )
        .select(
            "city_id",
            "collectors",
            _as_wall_time(col("landed")).alias("last_landed"),
            _as_wall_time(col("processed")).alias("last_processed"),
            expr("landed - processed AS hours_behind"),
        )
    )
