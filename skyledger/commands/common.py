"""Option help text and input/output helpers shared by the CLI commands."""

import json
from dataclasses import asdict
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.transform.store import LoadReport, ProcessedStore
from skyledger.sources.datasets import read_table
from skyledger.sources.tables import PARTITION_BY_DATE, PARTITION_BY_SLOT

Layout = Literal["date", "slot"]
LAYOUTS = {"date": PARTITION_BY_DATE, "slot": PARTITION_BY_SLOT}

# Each option has the same meaning across commands. Locations are paths or URIs.
OPTIONS = {
    "analyze": "also store column statistics in the catalog",
    "as_files": "land one JSON file per document instead of a table",
    "buckets": "of a new table; a batch rewrites only the buckets of its cities",
    "calls_per_second": "limit for the whole cluster",
    "cities": "city names, separated by commas",
    "configs": "Parquet table of collector settings",
    "data": "folder with a NAME.parquet per table, or with the stores 'raw' and 'processed'",
    "days": "length of the period, in days",
    "event": "JSON event: {}, one date and hour, or a list of jobs",
    "history": "Parquet table of further rows that count as processed, such as an archive",
    "lag_hours": "hours by which a scheduled event looks back",
    "lateness": "drop rows later than this, such as '2 days', to bound the state",
    "layout": "of a new table: a folder per date, or per date, city and hour",
    "legacy": "folder of Parquet files with inferred column types",
    "location": "folder that holds all of the job's tables and its progress",
    "max_days": "dates with pending documents that one run takes",
    "name": "the query",
    "output": "folder to write to",
    "own_account": "collectors without a key use the account in the environment variables",
    "processed": "folder that holds the processed table and its quarantine",
    "raw": "raw store: a table, or a folder of JSON files",
    "requests": "Parquet table of invocations",
    "responses": "Parquet log of the provider's responses",
    "run_id": "name of the run; repeat it to resume that run",
    "statement": "Spark SQL over the view 'processed'",
    "strict": "fail if any request is rejected",
    "summary": "folder of the daily summary",
    "table": "name in the catalog: TABLE or DATABASE.TABLE",
    "threads": "concurrent calls per task",
    "zone": "time zone of a scheduled event",
}


def read_history(spark: SparkSession, history_path: str | None) -> DataFrame | None:
    """Read the table given by the ``history`` option, or return None if it is not set."""
    return (
        None
        if history_path is None
        else read_table(spark, history_path, "observations")
    )


def read_observations(
    spark: SparkSession, processed_path: str, history_path: str | None = None
) -> DataFrame:
    """Read observations for read-only commands, raising if there is no table and no history."""
    store = ProcessedStore(
        spark, processed_path, history=read_history(spark, history_path)
    )
    if history_path is None and not store.table.exists():
        raise ValueError(f"there is no processed table at {store.table.path}")
    return store.observations()


def deliver(df: DataFrame, output_path: str | None) -> None:
    """Write all rows as Parquet to a new directory, or show the first few if no path is given."""
    if output_path is None:
        df.show(truncate=60)
    else:
        df.write.parquet(output_path)


def print_reports(*reports: LoadReport) -> None:
    """Print each run's counts as a line of JSON."""
    for report in reports:
        print(json.dumps(asdict(report)))
