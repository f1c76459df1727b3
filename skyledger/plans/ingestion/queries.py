"""Ingestion queries over the tables in a data folder. All writes go to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.ingestion import backfill, fetching
from skyledger.sources.datasets import load
from skyledger.sources.raw_store import (
    ORIGIN_FETCHED,
    ORIGIN_STORED,
    RawStore,
    to_store_rows,
)
from skyledger.sources.scratch import create_scratch_folder


def live_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fetch job against recorded responses and return the outcome of each planned call."""
    outcomes = fetching.run_fetch(
        load(spark, data_dir, "collector_configs"),
        load(spark, data_dir, "ingest_requests"),
        fetching.create_replay_provider(load(spark, data_dir, "api_responses")),
        f"{create_scratch_folder(spark, 'fetch')}/responses",
    )
    return outcomes.drop("error", "response_id")


def missed_schedule_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour ranges in which a scheduled collector was not invoked."""
    return backfill.find_missed_runs(load(spark, data_dir, "ingest_requests"))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write backfill requests, of at most 24 jobs each, for the gaps in each city's history."""
    plan = backfill.plan_backfill(
        load(spark, data_dir, "observations"), load(spark, data_dir, "landing_objects")
    )
    _, requests = backfill.write_backfill(
        plan, create_scratch_folder(spark, "backfill")
    )
    return requests.select(plan.columns)
