"""Maintenance commands for the raw and processed stores."""

import json

from pyspark.sql import SparkSession

from skyledger.commands.common import LAYOUTS, Layout, read_observations
from skyledger.plans.audits import rules
from skyledger.plans.transform.flattening import validate_objects
from skyledger.plans.transform.store import ProcessedStore
from skyledger.plans.warehouse import compaction, lifecycle, migration
from skyledger.plans.warehouse.partitions import register_table
from skyledger.plans.warehouse.summary import DailySummary
from skyledger.plans.warehouse.widening import WideTable
from skyledger.sources.raw_store import (
    ORIGIN_STORED,
    RawStore,
    to_store_rows,
    open_raw_source,
    read_puts,
)


def register(
    spark: SparkSession, *, processed: str, table: str, analyze: bool = False
) -> None:
    """Register the processed table in the catalog, discover new partitions and verify it."""
    catalog_table = register_table(
        spark, table, ProcessedStore(spark, processed).table.path
    )
    if analyze:
        catalog_table.analyze()


def summarize(
    spark: SparkSession, *, processed: str, summary: str, history: str | None = None
) -> None:
    """Refresh the daily summary for rows inserted, updated or deleted since the last run."""
    DailySummary(spark, summary).catch_up(read_observations(spark, processed, history))


def widen(spark: SparkSession, *, raw: str, processed: str, output: str) -> None:
    """Copy the processed table and backfill air quality, sky, daylight and snow from raw data."""
    wide_table = WideTable(spark, output)
    wide_table.copy(read_observations(spark, processed))
    print(
        json.dumps(
            {"backfilled": wide_table.backfill(open_raw_source(spark, raw).puts())}
        )
    )


def screen(spark: SparkSession, *, processed: str, output: str) -> None:
    """Validate rows against physical limits, writing valid and quarantined rows separately."""
    validated = rules.validate_and_quarantine(
        read_observations(spark, processed), output
    )
    rules.count_violations(validated).groupBy("rule").sum("violations").show()


def screen_raw(spark: SparkSession, *, raw: str, output: str) -> None:
    """Write valid raw objects separately from those with an invalid key or body."""
    validate_objects(read_puts(spark, raw), output)


def compact(spark: SparkSession, *, processed: str, output: str) -> None:
    """Deduplicate to one row per slot and write compacted files to a new processed location."""
    compaction.compact(read_observations(spark, processed), output)


def archive(
    spark: SparkSession,
    *,
    processed: str,
    output: str,
    days: int = lifecycle.ARCHIVE_AFTER_DAYS,
) -> None:
    """Write the processed table as an archive tier and a live tier."""
    lifecycle.split_tiers(read_observations(spark, processed), output, days)


def expire(
    spark: SparkSession,
    *,
    raw: str,
    processed: str,
    output: str,
    days: int = lifecycle.RAW_RETENTION_DAYS,
) -> None:
    """Write the list of expired raw objects and a copy of the raw store that excludes them."""
    lifecycle.expire_raw(
        read_puts(spark, raw), read_observations(spark, processed), output, days
    )


def migrate(
    spark: SparkSession, *, legacy: str, processed: str, layout: Layout = "date"
) -> None:
    """Migrate Parquet files with inconsistent column types into a new processed table."""
    migration.migrate(
        spark, legacy, ProcessedStore(spark, processed).table.path, LAYOUTS[layout]
    )


def pack(spark: SparkSession, *, raw: str, output: str) -> None:
    """Upsert a raw store, such as a folder of small files, into a raw table."""
    RawStore(spark, output).upsert(to_store_rows(read_puts(spark, raw), ORIGIN_STORED))
