"""Commands that call the provider API and land its documents in the raw store."""

import json
import math
import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.commands.common import deliver, read_observations
from skyledger.functions.times import instant, now_micros
from skyledger.plans.ingestion import job
from skyledger.plans.ingestion.backfill import plan_backfill, write_backfill
from skyledger.plans.ingestion.events import Schedule
from skyledger.plans.ingestion.fetching import get_failed_calls, run_fetch
from skyledger.plans.ingestion.settings import (
    ENVIRONMENT,
    configs_from_environment,
    require_valid,
    with_account,
)
from skyledger.sources.datasets import read_table
from skyledger.sources.provider import DEFAULT_THREADS, call_provider
from skyledger.sources.raw_store import open_raw_source
from skyledger.sources.scratch import create_scratch_folder


def _read_configs(spark: SparkSession, configs: str, own_account: bool) -> DataFrame:
    configs_df = read_table(spark, configs, "collector_configs")
    if not own_account:
        return configs_df
    return with_account(configs_df, configs_from_environment(spark, os.environ))


def collect(
    spark: SparkSession,
    *,
    event: str = "{}",
    zone: str = Schedule.zone,
    lag_hours: int = Schedule.lag_hours,
    as_files: bool = False,
    responses: str | None = None,
) -> None:
    """Fetch and land one event for the collector configured by environment variables."""
    configs = configs_from_environment(spark, os.environ)
    require_valid(configs)
    now = now_micros()
    schedule = Schedule(zone, lag_hours)
    request = configs.select(
        lit(now).alias("request_id"),
        "config_id",
        instant(now).alias("invoked_at"),
        lit(event).alias("payload"),
    )
    log_path = responses or f"{create_scratch_folder(spark, 'collect')}/responses"
    responses_df = run_fetch(configs, request, call_provider, log_path, schedule)
    raw = os.environ[ENVIRONMENT["raw_bucket"]]
    outcome = job.run_ingestion(
        configs, request, responses_df, raw, schedule, strict=True, as_files=as_files
    )
    failures = (
        get_failed_calls(responses_df)
        .drop("request_id")
        .sort("q", "dt", "hour")
        .collect()
    )
    print(
        json.dumps(
            outcome.first().asDict() | {"failures": [f.asDict() for f in failures]}
        )
    )


def fetch(
    spark: SparkSession,
    *,
    configs: str,
    requests: str,
    responses: str,
    output: str | None = None,
    own_account: bool = False,
    threads: int = DEFAULT_THREADS,
    calls_per_second: float = math.inf,
) -> None:
    """Call the provider for a table of requests, log the responses and list the failed calls."""
    responses_df = run_fetch(
        _read_configs(spark, configs, own_account),
        read_table(spark, requests, "ingest_requests"),
        partial(call_provider, threads=threads, calls_per_second=calls_per_second),
        responses,
    )
    deliver(get_failed_calls(responses_df), output)


def ingest(
    spark: SparkSession,
    *,
    configs: str,
    requests: str,
    responses: str,
    raw: str,
    output: str | None = None,
    own_account: bool = False,
    strict: bool = False,
    as_files: bool = False,
) -> None:
    """Land the logged responses for a table of requests and report each request's outcome."""
    outcomes = job.run_ingestion(
        _read_configs(spark, configs, own_account),
        read_table(spark, requests, "ingest_requests"),
        read_table(spark, responses, "api_responses"),
        raw,
        strict=strict,
        as_files=as_files,
    )
    deliver(outcomes, output)


def find_holes(spark: SparkSession, *, raw: str, processed: str, output: str) -> None:
    """Write 'configs' and 'requests' for the missing hours, to fetch with --own-account."""
    backfill_plan = plan_backfill(
        read_observations(spark, processed), open_raw_source(spark, raw).puts()
    )
    write_backfill(backfill_plan, output)


def backfill(
    spark: SparkSession,
    *,
    raw: str,
    processed: str,
    responses: str,
    output: str | None = None,
    threads: int = DEFAULT_THREADS,
    calls_per_second: float = math.inf,
) -> None:
    """Fetch and land each city's missing hours, using the API key from the environment."""
    backfill_plan = plan_backfill(
        read_observations(spark, processed), open_raw_source(spark, raw).puts()
    )
    collectors, requests = write_backfill(
        backfill_plan, create_scratch_folder(spark, "backfill")
    )
    account = configs_from_environment(
        spark, {**os.environ, ENVIRONMENT["raw_bucket"]: raw}
    )
    configs = with_account(collectors, account)
    require_valid(configs)
    provider = partial(
        call_provider, threads=threads, calls_per_second=calls_per_second
    )
    responses_df = run_fetch(configs, requests, provider, responses)
    deliver(job.run_ingestion(configs, requests, responses_df, raw), output)
