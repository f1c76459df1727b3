"""End-to-end refresh pipeline: land fetched documents, transform them and publish reports."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.ingestion.responses import as_puts
from skyledger.plans.reports import recent
from skyledger.plans.transform.discovery import DEFAULT_MAX_DAYS
from skyledger.plans.transform.job import TransformJob
from skyledger.plans.transform.store import LoadReport, ProcessedStore
from skyledger.sources.journal import Journal
from skyledger.sources.raw_store import (
    ORIGIN_FETCHED,
    ORIGIN_STORED,
    RawStore,
    to_store_rows,
    last_fetch_per_slot,
)
from skyledger.sources.tables import PARTITION_BY_DATE


class RefreshPipeline:
    """Refreshes ``raw``, ``processed``, ``quarantine`` and ``reports`` under one location."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_days: int = DEFAULT_MAX_DAYS,
        layout: Sequence[str] = PARTITION_BY_DATE,
        history: DataFrame | None = None,
    ):
        self.spark = spark
        self.location = location
        self.max_days = max_days
        self.raw = RawStore(spark, f"{location}/raw")
        self.store = ProcessedStore(spark, location, layout, history)

    def run(
        self, run_id: str, responses: DataFrame, imported_puts: DataFrame | None = None
    ) -> LoadReport:
        """Run the stages not yet completed for ``run_id`` and return the load report.

        ``imported_puts`` are imported from another raw store. Fetched documents take precedence.
        """
        journal = Journal(self.spark, f"{self.location}/refreshes/{run_id}")
        journal.once("land", lambda: self._land(responses, imported_puts))
        # Checkpoint the dates so a resumed run does not select new ones in place of completed ones.
        dates = journal.once("choose_dates", lambda: self._transform().next_dates())
        load_result = journal.once(
            "transform", lambda: asdict(self._transform().load_dates(dates))
        )
        journal.once("publish", self._publish)
        return LoadReport(**load_result)

    def report(self, name: str) -> DataFrame:
        """Read a report written by ``publish_reports``."""
        return self.spark.read.parquet(f"{self.location}/reports/{name}")

    def _land(self, responses: DataFrame, imported_puts: DataFrame | None) -> None:
        updates_df = to_store_rows(as_puts(responses), ORIGIN_FETCHED)
        if imported_puts is not None:
            updates_df = updates_df.union(to_store_rows(imported_puts, ORIGIN_STORED))
        self.raw.upsert(updates_df, last_fetch_per_slot)

    def _transform(self) -> TransformJob:
        return TransformJob(self.raw, self.store, self.max_days)

    def _publish(self) -> None:
        recent.publish_reports(self.store.observations(), f"{self.location}/reports")
