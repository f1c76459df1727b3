"""Commands for querying data: standard reports, ad hoc SQL and named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.commands.common import deliver, read_observations
from skyledger.commands.upkeep import register
from skyledger.plans.audits import queries as audits
from skyledger.plans.ingestion import queries as ingestion
from skyledger.plans.ingestion.settings import (
    ENVIRONMENT,
    city_entries,
    configs_from_environment,
)
from skyledger.plans.models import queries as models
from skyledger.plans.places import queries as places
from skyledger.plans.reports import queries as reports
from skyledger.plans.reports.collectors import publish_collector_reports
from skyledger.plans.reports.daily import REPORT_DAYS
from skyledger.plans.reports.recent import publish_reports
from skyledger.plans.transform import queries as transform
from skyledger.plans.warehouse import queries as warehouse
from skyledger.plans.warehouse.partitions import run_sql
from skyledger.sources.datasets import read_table
from skyledger.streaming import queries as streaming

_COMMAND_MODULES = (
    ingestion,
    transform,
    warehouse,
    reports,
    audits,
    places,
    models,
    streaming,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions that run on a data folder, keyed by name."""
    return {
        name: function
        for module in _COMMAND_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def report(
    spark: SparkSession,
    *,
    processed: str,
    output: str,
    days: int = REPORT_DAYS,
    history: str | None = None,
) -> None:
    """Publish reports covering each city's most recent dates."""
    publish_reports(read_observations(spark, processed, history), output, days)


def collector_reports(
    spark: SparkSession,
    *,
    processed: str,
    configs: str,
    output: str,
    days: int = REPORT_DAYS,
) -> None:
    """Publish reports for each collector, covering its configured cities."""
    collectors = read_table(spark, configs, "collector_configs")
    publish_collector_reports(
        read_observations(spark, processed), collectors, output, days
    )


def city_sql(
    spark: SparkSession,
    *,
    processed: str,
    statement: str,
    cities: str | None = None,
    configs: str | None = None,
    output: str | None = None,
) -> None:
    """Run SQL within the partition domain, for cities given directly or in collector configs."""
    collectors = configs_from_environment(spark, {ENVIRONMENT["cities"]: cities or ""})
    if configs is not None:
        collectors = collectors.union(read_table(spark, configs, "collector_configs"))
    cities_df = city_entries(collectors)
    # CLI city lists are small, and passing them as literals enables partition and row group pruning.
    city_filter = (
        [row.city_id for row in cities_df.collect()] if configs is None else cities_df
    )
    deliver(
        run_sql(statement, read_observations(spark, processed), city_filter), output
    )


def sql(
    spark: SparkSession,
    *,
    processed: str,
    statement: str,
    table: str | None = None,
    output: str | None = None,
) -> None:
    """Run SQL on the full processed table, registering it first if a table name is given."""
    read_observations(spark, processed).createOrReplaceTempView("processed")
    if table is not None:
        register(spark, processed=processed, table=table)
    deliver(spark.sql(statement), output)


def query(
    spark: SparkSession, *, name: str, data: str, output: str | None = None
) -> None:
    """Run a named query over a data folder; show its first rows, or write all to a new folder."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    deliver(queries[name](spark, data), output)
