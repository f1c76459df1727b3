"""Audit queries over the tables in a data directory. Any writes go to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.audits import coverage, drift, reconciliation, rules, suspects
from skyledger.sources.datasets import load
from skyledger.sources.scratch import create_scratch_folder


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail data quality rules, and count violations per date and rule."""
    observations = load(spark, data_dir, "observations")
    return rules.count_violations(
        rules.validate_and_quarantine(
            observations, create_scratch_folder(spark, "quality")
        )
    )


def slot_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per city whose timestamp is inconsistent with their file name or time zone."""
    return rules.audit_times(load(spark, data_dir, "observations"))


def raw_processed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each landed slot's processed rows against its current raw document."""
    return reconciliation.reconcile(
        load(spark, data_dir, "landing_objects"), load(spark, data_dir, "observations")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of the raw documents, and when each was seen."""
    return drift.profile_fields(load(spark, data_dir, "landing_objects"))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's hourly temperature coverage."""
    return coverage.temperature_gaps(load(spark, data_dir, "observations"))


def city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's collector count and the lag between landed and processed data."""
    return coverage.freshness(
        load(spark, data_dir, "collector_configs"),
        load(spark, data_dir, "landing_objects"),
        load(spark, data_dir, "observations"),
    )


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive hours in which a city's temperature is constant."""
    return suspects.frozen_stretches(load(spark, data_dir, "observations"))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag temperature outliers against the city's previous two weeks at the same time of day."""
    return suspects.find_temporal_outliers(load(spark, data_dir, "observations"))


def neighbor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag temperature outliers against nearby cities in the same hour."""
    return suspects.find_spatial_outliers(load(spark, data_dir, "observations"))
