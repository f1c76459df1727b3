"""Totals per city name and date, in a form that later rows can be merged into."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, hour, try_divide

from skyledger.functions.times import wall_time
from skyledger.operators.ranking import top_n_per_group

CITY_DATE_KEYS = ["city_name", "source_date"]
REPORT_DAYS = 7
DAYTIME_HOURS = (6, 20)

# The columns of the observations that the totals are made from.
AGGREGATION_INPUT_COLUMNS = [
    *CITY_DATE_KEYS,
    "observation_time",
    "processing_time",
    "temperature_c",
    "humidity",
    "precipitation_mm",
    "visibility_km",
]

# Total -> (aggregate over rows, aggregate that merges totals). Means are kept as sum and count.
_AGGREGATIONS = {
    "readings_count": ("count(*)", "sum"),
    "temp_sum": ("sum(temperature_c)", "sum"),
    "temp_count": ("count(temperature_c)", "sum"),
    "min_temp": ("min(temperature_c)", "min"),
    "max_temp": ("max(temperature_c)", "max"),
    "humidity_sum": ("sum(humidity)", "sum"),
    "humidity_count": ("count(humidity)", "sum"),
    "daytime_count": ("count_if(daytime)", "sum"),
    "daily_temp_sum": ("sum(temperature_c) FILTER (WHERE daytime)", "sum"),
    "daily_temp_count": ("count(temperature_c) FILTER (WHERE daytime)", "sum"),
    "min_daily_temp": ("min(temperature_c) FILTER (WHERE daytime)", "min"),
    "max_daily_temp": ("max(temperature_c) FILTER (WHERE daytime)", "max"),
    "precipitation_sum": ("sum(precipitation_mm)", "sum"),
    "precipitation_count": ("count(precipitation_mm)", "sum"),
    "visibility_sum": ("sum(visibility_km)", "sum"),
    "visibility_count": ("count(visibility_km)", "sum"),
    "last_processing_time": ("max(processing_time)", "max"),
}


def compute_daily_totals(observations: DataFrame) -> DataFrame:
    """The totals of each city name and date."""
    return compute_totals_by(observations, *CITY_DATE_KEYS)


def compute_totals_by(observations: DataFrame, *keys: str) -> DataFrame:
    """One row of totals per group. Those that a report does not select are not computed.

    The ``daily_temp`` totals cover daytime only, which goes by the document's own wall time.
    """
    return (
        observations.withColumn("wall_hour", hour(wall_time("observation_time")))
        .withColumn("daytime", col("wall_hour").between(*DAYTIME_HOURS))
        .groupBy(*keys)
        .agg(
            *(expr(f"{total} AS {name}") for name, (total, _) in _AGGREGATIONS.items())
        )
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Combine rows of ``daily_totals`` that agree in every column which is not a total."""
    keys = [name for name in totals.columns if name not in _AGGREGATIONS]
    merged = [
        expr(f"{_AGGREGATIONS[n][1]}({n}) AS {n}")
        for n in totals.columns
        if n in _AGGREGATIONS
    ]
    return totals.groupBy(keys).agg(*merged)


def mean(total: str) -> Column:
    """The mean behind a pair of totals such as ``temp_sum`` and ``temp_count``."""
    return try_divide(f"{total}_sum", f"{total}_count")


def select_latest_dates(per_date: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """Of one row per city name and date, each name's ``days`` greatest dates, with ``day_num``.

    Dates compare as text and count only if they have data. Ranking dates instead of readings
    keeps a name that holds much of the table from filling one task.
    """
    return top_n_per_group(
        per_date, ["city_name"], [desc("source_date")], days, "day_num"
    )
