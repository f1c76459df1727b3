"""Commands that transform raw documents and load them into the processed table."""

from pyspark.sql import SparkSession

from skyledger.commands.common import LAYOUTS, Layout, print_reports, read_history
from skyledger.plans.transform.corrections import apply_corrections
from skyledger.plans.transform.discovery import DEFAULT_MAX_DAYS
from skyledger.plans.transform.job import TransformJob, run_transform
from skyledger.plans.transform.refresh import RefreshPipeline
from skyledger.plans.transform.store import ProcessedStore
from skyledger.sources.datasets import read_table
from skyledger.sources.raw_store import open_raw_source


def transform(
    spark: SparkSession,
    *,
    raw: str,
    processed: str,
    max_days: int = DEFAULT_MAX_DAYS,
    layout: Layout = "date",
    history: str | None = None,
) -> None:
    """Load pending documents for the most recent dates into the processed table."""
    history_df = read_history(spark, history)
    print_reports(
        run_transform(spark, raw, processed, max_days, LAYOUTS[layout], history_df)
    )


def catch_up(
    spark: SparkSession,
    *,
    raw: str,
    processed: str,
    max_days: int = DEFAULT_MAX_DAYS,
    layout: Layout = "date",
    history: str | None = None,
) -> None:
    """Repeat the transform until no documents are pending."""
    store = ProcessedStore(
        spark, processed, LAYOUTS[layout], read_history(spark, history)
    )
    print_reports(
        *TransformJob(open_raw_source(spark, raw), store, max_days).catch_up()
    )


def rebuild(
    spark: SparkSession, *, raw: str, processed: str, layout: Layout = "date"
) -> None:
    """Reprocess every slot that has a raw document, leaving other slots unchanged."""
    TransformJob(
        open_raw_source(spark, raw), ProcessedStore(spark, processed, LAYOUTS[layout])
    ).rebuild()


def correct(spark: SparkSession, *, raw: str, processed: str) -> None:
    """Replace the rows for slots whose document was re-ingested after processing."""
    table = ProcessedStore(spark, processed).table
    print_reports(apply_corrections(open_raw_source(spark, raw).puts(), table))


def refresh(
    spark: SparkSession,
    *,
    responses: str,
    location: str,
    run_id: str,
    max_days: int = DEFAULT_MAX_DAYS,
    layout: Layout = "date",
) -> None:
    """Land and transform responses, then publish the reports, in a single run."""
    job = RefreshPipeline(spark, location, max_days, LAYOUTS[layout])
    print_reports(job.run(run_id, read_table(spark, responses, "api_responses")))
