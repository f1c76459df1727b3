"""Table maintenance queries over a data directory. Writes go to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from skyledger.plans.warehouse import (
    compaction,
    lifecycle,
    migration,
    partitions,
    statistics,
)
from skyledger.plans.warehouse.summary import DailySummary
from skyledger.plans.warehouse.widening import WideTable
from skyledger.sources.datasets import load
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.tables import open_processed_table

_SUMMARY_LOADS = 3


def partitioned_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write observations to a partitioned table, read it back and return daily control totals."""
    table = open_processed_table(
        spark, f"{create_scratch_folder(spark, 'import')}/processed"
    )
    table.append(load(spark, data_dir, "observations"))
    return migration.compute_control_totals(table.read())


def storage_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the storage saved per date by converting raw documents to Snappy Parquet."""
    puts = load(spark, data_dir, "landing_objects")
    return compaction.measure_parquet_savings(
        puts, create_scratch_folder(spark, "savings")
    )


def small_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file counts and sizes per date for compaction planning."""
    return compaction.audit_file_sizes(load(spark, data_dir, "processed_files"))


def dedupe_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table by slot and compact it into fewer, larger files."""
    observations = load(spark, data_dir, "observations")
    return compaction.compact(observations, create_scratch_folder(spark, "compaction"))


def daily_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary per city by merging observations in incremental loads."""
    summary = DailySummary(spark, f"{create_scratch_folder(spark, 'summary')}/daily")
    summary.catch_up(load(spark, data_dir, "observations"), _SUMMARY_LOADS)
    return summary.read()


def raw_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire raw objects after 30 days, flagging those that were never processed."""
    return lifecycle.expire_raw(
        load(spark, data_dir, "landing_objects"),
        load(spark, data_dir, "observations"),
        create_scratch_folder(spark, "retention"),
    )


def archive_old_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move rows written more than 90 days ago to an archive tier and summarize both tiers."""
    observations = load(spark, data_dir, "observations")
    tiers = lifecycle.split_tiers(observations, create_scratch_folder(spark, "archive"))
    return lifecycle.summarize_tiers(tiers)


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the table: nulls, distinct values, range and length."""
    return statistics.profile_columns(load(spark, data_dir, "observations"))


def approx_processing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between event time and processing time for each processing date."""
    return statistics.compute_processing_lag(load(spark, data_dir, "observations"))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct city and slot counts as of each processing date."""
    observations = load(spark, data_dir, "observations")
    sketches = statistics.write_coverage_sketches(
        observations, create_scratch_folder(spark, "coverage")
    )
    return statistics.compute_cumulative_coverage(sketches)


def added_fields_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the table and backfill air quality, condition, daylight and snow from raw documents."""
    wide_table = WideTable(
        spark, f"{create_scratch_folder(spark, 'widening')}/processed"
    )
    wide_table.copy(load(spark, data_dir, "observations"))
    wide_table.backfill(load(spark, data_dir, "landing_objects"))
    return wide_table.read()
