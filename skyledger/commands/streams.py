"""Commands that run a streaming job on the data added since its last run, then stop."""

from pyspark.sql import SparkSession

from skyledger.commands.common import LAYOUTS, Layout
from skyledger.plans.transform.store import ProcessedStore
from skyledger.sources.datasets import stream_table
from skyledger.sources.raw_folder import RawFolder
from skyledger.sources.raw_store import is_json_folder
from skyledger.streaming.base import DEFAULT_BUCKETS
from skyledger.streaming.monitoring import FetchHealth, Outages, RequestCompletion
from skyledger.streaming.transform import StreamingTransform
from skyledger.streaming.weather import LatestConditions, TemperatureTrends


def stream_transform(
    spark: SparkSession, *, raw: str, processed: str, layout: Layout = "date"
) -> None:
    """Transform new files in a raw folder: JSON documents or Parquet files of put records."""
    if is_json_folder(spark, raw):
        puts = RawFolder(spark, raw).stream(f"{processed}/raw_manifest")
    else:
        puts = stream_table(spark, raw, "landing_objects")
    StreamingTransform(ProcessedStore(spark, processed, LAYOUTS[layout])).run(puts)


def stream_trends(
    spark: SparkSession,
    *,
    processed: str,
    location: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Update the temperature report from a processed table, which must be append-only."""
    observations = stream_table(
        spark, ProcessedStore(spark, processed).table.path, "observations"
    )
    TemperatureTrends(spark, location, buckets).run(observations)


def stream_conditions(
    spark: SparkSession,
    *,
    responses: str,
    location: str,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Update each city's current weather from the new responses."""
    LatestConditions(spark, location, buckets).run(
        stream_table(spark, responses, "api_responses")
    )


def stream_health(
    spark: SparkSession, *, responses: str, location: str, lateness: str | None = None
) -> None:
    """Update the provider's failure rate and latency from the new responses."""
    FetchHealth(spark, location).run(
        stream_table(spark, responses, "api_responses"), lateness
    )


def stream_outages(
    spark: SparkSession, *, responses: str, location: str, lateness: str | None = None
) -> None:
    """Update each city's outage incidents from the new responses."""
    Outages(spark, location).run(
        stream_table(spark, responses, "api_responses"), lateness
    )


def stream_completion(
    spark: SparkSession, *, requests: str, responses: str, location: str
) -> None:
    """Update each invocation's completion status from the new requests and responses."""
    RequestCompletion(spark, location).run(
        stream_table(spark, requests, "ingest_requests"),
        stream_table(spark, responses, "api_responses"),
    )
