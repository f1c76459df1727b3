"""Reports on each city's latest dates. Duplicate rows and implausible values are included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    try_divide,
    when,
)

from skyledger.operators.joins import lookup_join
from skyledger.plans.reports.daily import (
    CITY_DATE_KEYS,
    REPORT_DAYS,
    compute_daily_totals,
    select_latest_dates,
    mean,
)
from skyledger.sources.scratch import materialized
from skyledger.sources.tables import write_table


def get_recent_rows(observations: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """Return the rows for each city name's latest dates, adding ``day_num`` (1 is the latest)."""
    return filter_by_ranked_dates(
        observations,
        select_latest_dates(observations.select(CITY_DATE_KEYS).distinct(), days),
    )


def build_temperature_report(
    observations: DataFrame, days: int = REPORT_DAYS
) -> DataFrame:
    """Return the daytime mean, minimum and maximum temperature for each city's latest dates."""
    return _summarize_temperatures(
        select_latest_dates(compute_daily_totals(observations), days)
    )


def build_hourly_report(observations: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """Return mean temperature and humidity by hour of day over each city's latest dates."""
    return _summarize_by_hour(get_recent_rows(observations, days))


def build_precipitation_report(
    observations: DataFrame, days: int = REPORT_DAYS
) -> DataFrame:
    """Return total precipitation and mean visibility for each city's latest dates."""
    return _summarize_precipitation(
        select_latest_dates(compute_daily_totals(observations), days)
    )


def publish_reports(
    observations: DataFrame, folder: str, days: int = REPORT_DAYS
) -> None:
    """Write the three standard reports and a daily overview to ``folder`` using two scans."""
    with materialized(
        select_latest_dates(compute_daily_totals(observations), days), "totals"
    ) as totals:
        write_table(_summarize_temperatures(totals), folder, "temperature_trends")
        write_table(
            _summarize_by_hour(filter_by_ranked_dates(observations, totals)),
            folder,
            "peak_hour",
        )
        write_table(_summarize_precipitation(totals), folder, "precip_visibility")
        write_table(_build_overview(totals), folder, "daily_overview")


def compare_recent_periods(
    observations: DataFrame, days: int = REPORT_DAYS
) -> DataFrame:
    """Compare each city's latest ``days`` dates with the preceding ``days`` dates."""
    is_recent = col("day_num") <= days

    def period_mean(measure: str, in_period: Column) -> Column:
        sum_and_count = (
            F.sum(when(in_period, col(f"{measure}_{suffix}")))
            for suffix in ("sum", "count")
        )
        return try_divide(*sum_and_count)

    return (
        select_latest_dates(compute_daily_totals(observations), 2 * days)
        .groupBy("city_name")
        .agg(
            count_if(is_recent).cast("int").alias("recent_dates"),
            count_if(~is_recent).cast("int").alias("prior_dates"),
            period_mean("temp", is_recent).alias("recent_temp"),
            period_mean("temp", ~is_recent).alias("prior_temp"),
            (period_mean("temp", is_recent) - period_mean("temp", ~is_recent)).alias(
                "temp_change"
            ),
            period_mean("precipitation", is_recent).alias("recent_precipitation"),
            period_mean("precipitation", ~is_recent).alias("prior_precipitation"),
        )
    )


def compute_daytime_temperatures(totals: DataFrame) -> DataFrame:
    """Return daytime statistics from ``compute_daily_totals`` output, omitting night-only dates."""
    return totals.filter("daytime_count > 0").select(
        "source_date",
        "city_name",
        col("daytime_count").alias("readings_count"),
        mean("daily_temp").alias("avg_daily_temp"),
        "min_daily_temp",
        "max_daily_temp",
    )


def filter_by_ranked_dates(
    observations: DataFrame, dates: DataFrame, keys: Sequence[str] = CITY_DATE_KEYS
) -> DataFrame:
    """Return the rows that match the ranked ``dates`` on the join ``keys``, adding ``day_num``.

    The dates needed by any city are pushed down to the scan as literals, so others are not read.
    """
    date_metrics = Observation()
    ranked_dates = dates.observe(
        date_metrics, collect_set("source_date").alias("dates")
    )
    joined = lookup_join(observations, ranked_dates.select(*keys, "day_num"), keys)
    return joined.filter(col("source_date").isin(date_metrics.get["dates"]))


def _summarize_temperatures(totals: DataFrame) -> DataFrame:
    report = compute_daytime_temperatures(totals).drop("readings_count")
    return report.orderBy(desc("source_date"), asc_nulls_last("city_name"))


def _summarize_by_hour(observations: DataFrame) -> DataFrame:
    return (
        observations.groupBy("city_name", "hour")
        .agg(
            avg("temperature_c").alias("avg_temp"),
            avg("humidity").alias("avg_humidity"),
            count("*").alias("readings_count"),
        )
        .orderBy(asc_nulls_last("city_name"), asc_nulls_last("hour"))
    )


def _summarize_precipitation(totals: DataFrame) -> DataFrame:
    return (
        _build_overview(totals)
        .select(
            "source_date",
            "city_name",
            "total_daily_precipitation",
            "avg_daily_visibility",
        )
        .orderBy(asc_nulls_last("city_name"), "source_date")
    )


def _build_overview(totals: DataFrame) -> DataFrame:
    return totals.select(
        "source_date",
        "city_name",
        "readings_count",
        mean("daily_temp").alias("avg_daily_temp"),
        "min_daily_temp",
        "max_daily_temp",
        col("precipitation_sum").alias("total_daily_precipitation"),
        mean("visibility").alias("avg_daily_visibility"),
    )
