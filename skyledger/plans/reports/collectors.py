"""Standard reports for each collector, restricted to the cities in its config.

A city shared by many collectors is aggregated once. A collector's latest dates for a city name must
be among the latest dates of one of its cities, so only those aggregates are joined to collectors.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    desc,
    inline,
    lit,
    struct,
)

from skyledger.operators.joins import salted_join
from skyledger.operators.ranking import top_n_per_group
from skyledger.plans.ingestion.settings import city_entries
from skyledger.plans.reports.daily import (
    CITY_DATE_KEYS,
    REPORT_DAYS,
    mean,
    merge_totals,
    compute_totals_by,
)
from skyledger.plans.reports.recent import filter_by_ranked_dates
from skyledger.plans.warehouse.partitions import filter_to_domain
from skyledger.sources.scratch import materialize, materialized
from skyledger.sources.tables import write_split

_CITY_DAY_KEYS = ["city_id", *CITY_DATE_KEYS]
_HOURLY_COLUMNS = [
    "readings_count",
    "temp_sum",
    "temp_count",
    "humidity_sum",
    "humidity_count",
]
_DAILY_COLUMNS = [
    "daytime_count",
    "daily_temp_sum",
    "daily_temp_count",
    "min_daily_temp",
    "max_daily_temp",
    "precipitation_sum",
    "visibility_sum",
    "visibility_count",
]


def _aggregate_city_days(df: DataFrame, days: int) -> DataFrame:
    """Return one row per city id, name and recent date, with the hourly totals in ``hours``."""
    dates = df.select(_CITY_DAY_KEYS).distinct()
    latest = top_n_per_group(
        dates, ["city_id", "city_name"], [desc("source_date")], days, "day_num"
    )
    by_hour = compute_totals_by(
        filter_by_ranked_dates(df, latest, _CITY_DAY_KEYS), *_CITY_DAY_KEYS, "hour"
    )
    hours = collect_list(struct("hour", *_HOURLY_COLUMNS, *_DAILY_COLUMNS)).alias(
        "hours"
    )
    return by_hour.groupBy(_CITY_DAY_KEYS).agg(hours)


def _build_reports(hourly_totals: DataFrame) -> DataFrame:
    per_date = merge_totals(
        hourly_totals.select("config_id", *CITY_DATE_KEYS, *_DAILY_COLUMNS)
    )
    per_hour = merge_totals(
        hourly_totals.select("config_id", "city_name", "hour", *_HOURLY_COLUMNS)
    )
    temperature_report = per_date.filter("daytime_count > 0").select(
        "config_id",
        lit("temperature_trends").alias("report"),
        *CITY_DATE_KEYS,
        lit(None).cast("int").alias("hour"),
        mean("daily_temp").alias("avg_daily_temp"),
        "min_daily_temp",
        "max_daily_temp",
    )
    hourly_report = per_hour.select(
        "config_id",
        lit("peak_hour").alias("report"),
        "city_name",
        "hour",
        mean("temp").alias("avg_temp"),
        mean("humidity").alias("avg_humidity"),
        "readings_count",
    )
    precipitation_report = per_date.select(
        "config_id",
        lit("precip_visibility").alias("report"),
        *CITY_DATE_KEYS,
        col("precipitation_sum").alias("total_daily_precipitation"),
        mean("visibility").alias("avg_daily_visibility"),
    )
    combined = temperature_report.unionByName(hourly_report, allowMissingColumns=True)
    return combined.unionByName(precipitation_report, allowMissingColumns=True)


def publish_collector_reports(
    observations: DataFrame, configs: DataFrame, folder: str, days: int = REPORT_DAYS
) -> DataFrame:
    """Write ``collector_reports``, partitioned by ``report``, and read it back.

    Each collector, valid or not, is reported on using its cities' rows within the partition domain.
    Columns that do not apply to a report are null. Raises an error if no collector lists any city.
    """
    entries = city_entries(configs).select("config_id", "city_id")
    config_cities = materialize(entries.distinct(), "readers")
    city_days = materialize(
        _aggregate_city_days(filter_to_domain(observations, config_cities), days),
        "city-days",
    )
    recency_window = Window.partitionBy("config_id", "city_name").orderBy(
        desc("source_date")
    )
    collector_days = salted_join(city_days, config_cities, "city_id")
    ranked = collector_days.withColumn("day_num", dense_rank().over(recency_window))
    with materialized(
        ranked.filter(col("day_num") <= days), "collector-days"
    ) as recent:
        hourly_totals = recent.select("config_id", *CITY_DATE_KEYS, inline("hours"))
        return write_split(
            _build_reports(hourly_totals), folder, "collector_reports", "report"
        )
