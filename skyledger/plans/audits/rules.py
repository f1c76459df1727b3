"""Row-level data quality rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    least,
    timestamp_seconds,
    when,
)

from skyledger.functions.limits import (
    UNIT_TOLERANCE,
    clamp,
    is_plausible,
    temperature_unit_diff,
)
from skyledger.functions.times import DAY, calendar_date, local_time, wall_time
from skyledger.sources.tables import write_split

# Epoch seconds up to this magnitude convert safely to timestamps and cover all four-digit years.
_MAX_EPOCH = 10_000 * 366 * DAY


def violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. Null measurements are not violations."""
    non_negative_cols = (
        "wind_speed_kph",
        "precipitation_mm",
        "visibility_km",
        "uv_index",
    )
    return {
        "no_slot": expr("city_id IS NULL OR hour IS NULL OR hour NOT BETWEEN 0 AND 23"),
        "no_reading": col("timestamp_epoch").isNull(),
        "temperature_range": ~is_plausible("temperature_c"),
        "percent_range": ~is_plausible("humidity") | ~is_plausible("cloud_cover"),
        "pressure_range": ~is_plausible("pressure_mb"),
        "negative_amount": least(*non_negative_cols) < 0,
        "unit_mismatch": F.abs(temperature_unit_diff()) > UNIT_TOLERANCE,
    }


def validate_and_quarantine(observations: DataFrame, output_dir: str) -> DataFrame:
    """Write each row to ``rows/verdict=passed`` or, with its ``broken_rules``, ``=quarantined``."""
    failed_rules = [
        when(condition, rule) for rule, condition in violation_conditions().items()
    ]
    validated = observations.withColumn(
        "broken", concat_ws(",", *failed_rules)
    ).selectExpr(
        *observations.columns,
        "array_remove(split(broken, ','), '') AS broken_rules",
        "if(broken = '', 'passed', 'quarantined') AS verdict",
    )
    return write_split(validated, output_dir, "rows", "verdict")


def count_violations(validated: DataFrame) -> DataFrame:
    """Count checked rows and violations for every date and rule."""
    rules = list(violation_conditions())
    counts = (
        expr(f"count_if(array_contains(broken_rules, '{rule}')) {rule}")
        for rule in rules
    )
    return (
        validated.groupBy("source_date")
        .agg(count("*").alias("checked"), *counts)
        .unpivot(["source_date", "checked"], rules, "rule", "violations")
        .select("source_date", "rule", "checked", "violations")
    )


def _is_known_zone(spark: SparkSession) -> Column:
    """Check ``timezone`` against the JVM's zone IDs, since Spark raises on unknown zones."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join("', '", java.time.ZoneId.getAvailableZoneIds())
    return expr(f"timezone IN ('{zone_ids}')")


def audit_times(observations: DataFrame) -> DataFrame:
    """Count unparseable observation times, slot mismatches and time zone mismatches per city."""
    epoch = col("timestamp_epoch")
    timestamp = timestamp_seconds(clamp(epoch, -_MAX_EPOCH, _MAX_EPOCH))
    zone = when(_is_known_zone(observations.sparkSession), col("timezone"))
    time_cols = {
        "stated": wall_time("observation_time"),
        "slot_date": calendar_date("source_date"),
        "clock": local_time(timestamp, zone),
    }
    in_slot = "date(stated) <=> slot_date AND hour(stated) <=> hour"
    return (
        observations.withColumns(time_cols)
        .groupBy("city_id")
        .agg(
            count("*").alias("row_count"),
            expr("count_if(stated IS NULL) AS bad_time"),
            expr(f"count_if(stated IS NOT NULL AND NOT ({in_slot})) AS slot_mismatch"),
            expr(
                "count_if(clock < stated OR clock >= stated + INTERVAL 1 MINUTE) zone_mismatch"
            ),
        )
    )
