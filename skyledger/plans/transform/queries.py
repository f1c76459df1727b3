"""Transform queries over the tables in a data directory. Writes go to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.times import instant
from skyledger.operators.documents import current_documents
from skyledger.plans.transform import discovery, flattening
from skyledger.plans.transform.corrections import apply_corrections
from skyledger.plans.transform.job import TransformJob
from skyledger.plans.transform.refresh import RefreshPipeline
from skyledger.plans.transform.store import ProcessedStore
from skyledger.schemas import SLOT
from skyledger.sources.datasets import load
from skyledger.sources.scratch import create_scratch_folder


def _transform(spark: SparkSession, data_dir: str) -> TransformJob:
    """Build a transform job that uses the existing observations as read-only history."""
    history = load(spark, data_dir, "observations")
    store = ProcessedStore(
        spark, create_scratch_folder(spark, "transform"), history=history
    )
    return TransformJob(load(spark, data_dir, "landing_objects"), store)


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw object key with its slot, or the reason the transform skips it."""
    return discovery.build_inventory(load(spark, data_dir, "landing_objects"))


def path_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every slot key and flag those that are not in the standard format."""
    return discovery.parse_keys(load(spark, data_dir, "landing_objects"))


def landing_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document for each slot, across all variants of its object key."""
    latest_df = current_documents(load(spark, data_dir, "landing_objects"))
    return latest_df.select(*SLOT, "object_key", "put_id", "last_modified", "body")


def processed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify processed slots using only the file listing."""
    return discovery.get_processed_slots(load(spark, data_dir, "processed_files"))


def pending_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the full backlog: landed slots without a data file in the processed listing."""
    return discovery.find_unprocessed_slots(
        load(spark, data_dir, "landing_objects"),
        load(spark, data_dir, "processed_files"),
    )


def pending_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the dates in the next transform run, with the backlog size for each."""
    return discovery.count_backlog_by_date(
        load(spark, data_dir, "landing_objects"), load(spark, data_dir, "observations")
    )


def nested_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw documents to one row per slot, without writing any output."""
    return flattening.flatten_slots(load(spark, data_dir, "landing_objects"))


def flatten_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every hourly entry in each raw document, not just the first."""
    return flattening.flatten_hourly_entries(load(spark, data_dir, "landing_objects"))


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the current raw objects and return the rejected ones with a rejection reason."""
    puts = load(spark, data_dir, "landing_objects")
    return flattening.validate_objects(
        puts, create_scratch_folder(spark, "screening")
    ).rejected


def transform_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily transform once and return the rows it added."""
    job = _transform(spark, data_dir)
    return job.store.written_by(job.run())


def transform_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily transform until the backlog is empty and summarize each run by date."""
    job = _transform(spark, data_dir)
    job.catch_up()
    return job.catch_up_summary()


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the partitioned table from all raw documents and return it."""
    store = ProcessedStore(spark, create_scratch_folder(spark, "rebuild"))
    TransformJob(load(spark, data_dir, "landing_objects"), store).rebuild()
    return store.observations()


def reprocess_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the table corrected with documents re-ingested after processing."""
    table = ProcessedStore(spark, create_scratch_folder(spark, "corrections")).table
    table.append(load(spark, data_dir, "observations"))
    report = apply_corrections(load(spark, data_dir, "landing_objects"), table)
    is_corrected = col("processing_time") == instant(report.run_time)
    return table.read().withColumn("corrected", is_corrected).drop("processing_time")


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the land, transform and publish stages and return the daily overview report."""
    history = load(spark, data_dir, "observations")
    pipeline = RefreshPipeline(
        spark, create_scratch_folder(spark, "refresh"), history=history
    )
    pipeline.run(
        "first",
        load(spark, data_dir, "api_responses"),
        load(spark, data_dir, "landing_objects"),
    )
    return pipeline.report("daily_overview")
