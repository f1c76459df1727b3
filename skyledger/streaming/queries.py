"""Run the streaming jobs on the tables of a data folder, restarting after every batch."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.reports.daily import AGGREGATION_INPUT_COLUMNS
from skyledger.plans.transform.store import ProcessedStore
from skyledger.sources.datasets import load
from skyledger.sources.scratch import create_scratch_folder
from skyledger.streaming.monitoring import FetchHealth, Outages, RequestCompletion
from skyledger.streaming.replay import Playback, replay
from skyledger.streaming.transform import StreamingTransform
from skyledger.streaming.weather import LatestConditions, TemperatureTrends


def _create_response_playback(spark: SparkSession, data_dir: str) -> Playback:
    return Playback(load(spark, data_dir, "api_responses"), "received_at")


def _create_status_playback(spark: SparkSession, data_dir: str) -> Playback:
    return Playback(load(spark, data_dir, "api_responses").drop("body"), "received_at")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform on a stream of puts, writing each slot from its first readable put."""
    store = ProcessedStore(spark, create_scratch_folder(spark, "stream"))
    puts = Playback(load(spark, data_dir, "landing_objects"), "last_modified")
    replay(StreamingTransform(store).run, puts)
    return store.observations()


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each city's latest weather conditions from the response stream."""
    job = LatestConditions(spark, create_scratch_folder(spark, "conditions"))
    replay(job.run, _create_response_playback(spark, data_dir))
    return job.read()


def stream_temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daytime temperature report as observations arrive."""
    job = TemperatureTrends(spark, create_scratch_folder(spark, "trends"))
    observations = load(spark, data_dir, "observations").select(
        AGGREGATION_INPUT_COLUMNS
    )
    replay(job.run, Playback(observations, "processing_time"))
    return job.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the provider's failure rate and latency over sliding one-hour windows."""
    job = FetchHealth(spark, create_scratch_folder(spark, "health"))
    replay(job.run, _create_response_playback(spark, data_dir))
    return job.read()


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's failed calls into incidents as they arrive."""
    job = Outages(spark, create_scratch_folder(spark, "outages"))
    replay(job.run, _create_status_playback(spark, data_dir))
    return job.read()


def stream_request_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join invocations with responses to count the calls completed within the two-minute limit."""
    job = RequestCompletion(spark, create_scratch_folder(spark, "completion"))
    requests = Playback(
        load(spark, data_dir, "ingest_requests").drop("payload"), "invoked_at"
    )
    replay(job.run, requests, _create_status_playback(spark, data_dir))
    return job.read()
