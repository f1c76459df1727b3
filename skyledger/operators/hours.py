"""Hourly coverage and gap detection.

The hours present on each date are stored as an integer bitmask. Map-side aggregation means each
task shuffles one row per key and date, regardless of the number of input rows or duplicates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, explode, expr

from skyledger.functions.times import calendar_date

CITY_DAY = ["source_date", "city_id"]

_FULL_DAY_MASK = 2**24 - 1


def hour_bitmasks(df: DataFrame, *keys: str) -> DataFrame:
    """Build an ``hours`` bitmask per group, with bit ``n`` set if any row has ``hour`` n (0 to 23)."""
    valid_hours = df.filter("hour BETWEEN 0 AND 23")
    return valid_hours.groupBy(*keys).agg(expr("bit_or(shiftleft(1, hour)) AS hours"))


def city_day_bitmasks(slots: DataFrame) -> DataFrame:
    """Return ``hour_bitmasks`` per city and valid ``date``, one row per ``source_date`` string."""
    bitmasks = hour_bitmasks(slots.filter("city_id IS NOT NULL"), *CITY_DAY)
    # Use explode: a filter would be pushed below the aggregation and parse the date for every row.
    valid_date = explode(array_compact(array(calendar_date("source_date"))))
    return bitmasks.select("city_id", valid_date.alias("date"), "hours")


def hour_gaps(daily_masks: DataFrame, key: str) -> DataFrame:
    """Find each maximal run of missing hours between two present hours, per ``key``.

    ``daily_masks`` has the key, ``date`` (duplicates allowed) and ``hours``. Returns the key,
    ``missing_hours``, and ``first_missing`` and ``last_missing`` as hours since the Unix epoch.
    """

    def sql_mask_to_hours(mask_sql: str, full_day_hour: int) -> str:
        hours_sql = f"filter(sequence(0, 23), hour -> getbit({mask_sql}, hour) = 1)"
        return f"if(hours = {_FULL_DAY_MASK}, array({full_day_hour}), {hours_sql})"

    starts = sql_mask_to_hours("hours & ~shiftleft(hours, 1)", full_day_hour=0)
    ends = sql_mask_to_hours("hours & ~shiftright(hours, 1)", full_day_hour=23)
    islands = daily_masks.selectExpr(
        key,
        "unix_date(date) * 24L AS midnight",
        f"inline(arrays_zip({starts}, {ends})) AS (start, end)",
    ).selectExpr(
        key, "midnight + start - 1 AS last_missing", "midnight + end + 1 AS next_hour"
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("last_missing")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        islands.withColumn("first_missing", F.max("next_hour").over(preceding_window))
        .filter("first_missing <= last_missing")
        .withColumn("missing_hours", expr("last_missing - first_missing + 1"))
        .drop("next_hour")
    )
