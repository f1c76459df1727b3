"""Report queries over the observations in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.reports import collectors, history, recent, series
from skyledger.sources.datasets import load
from skyledger.sources.scratch import create_scratch_folder


def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daytime mean, minimum and maximum temperature on each city's seven latest dates."""
    return recent.build_temperature_report(load(spark, data_dir, "observations"))


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature and humidity by hour of day over each city's seven latest dates."""
    return recent.build_hourly_report(load(spark, data_dir, "observations"))


def precip_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precipitation against visibility on each city's seven latest dates."""
    return recent.build_precipitation_report(load(spark, data_dir, "observations"))


def recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rows of each city's seven latest dates, for dashboards."""
    return recent.get_recent_rows(load(spark, data_dir, "observations"))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's seven latest dates with the previous seven."""
    return recent.compare_recent_periods(load(spark, data_dir, "observations"))


def hottest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours of the day at which each city's temperature has peaked."""
    return history.find_peak_hours(load(spark, data_dir, "observations"))


def region_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each month at city, region, country and world level."""
    return history.compute_monthly_rollup(load(spark, data_dir, "observations"))


def daily_extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each date's ten hottest, coldest, wettest and windiest cities."""
    return history.rank_extreme_cities(load(spark, data_dir, "observations"))


def precip_visibility_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much rain lowers visibility in each city."""
    return history.compute_rain_effect_on_visibility(
        load(spark, data_dir, "observations")
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of temperature per country and month."""
    return history.compute_temperature_quantiles(load(spark, data_dir, "observations"))


def rolling_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour statistics and the day-over-day change for each reading."""
    return series.compute_rolling_24h_stats(load(spark, data_dir, "observations"))


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to six hours in each city's hourly temperature series."""
    return series.interpolate_short_gaps(load(spark, data_dir, "observations"))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's continuous rain spells, with their duration, total and peak rainfall."""
    return series.spells_of_rain(load(spark, data_dir, "observations"))


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days that are unusually warm for their city."""
    return series.find_warm_spells(load(spark, data_dir, "observations"))


def collector_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three standard reports for each collector, covering the cities in its config."""
    return collectors.publish_collector_reports(
        load(spark, data_dir, "observations"),
        load(spark, data_dir, "collector_configs"),
        create_scratch_folder(spark, "reports"),
    )
