"""The transform job, supporting daily runs, backlog catch-up and full rebuilds.

All failures propagate. An unreadable table is never treated as empty, since that would append a
duplicate row for every slot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, create_map, lit, unix_micros

from skyledger.functions.times import calendar_date, instant, now_micros
from skyledger.operators.documents import current_documents, slot_puts
from skyledger.plans.transform import discovery
from skyledger.plans.transform.discovery import DEFAULT_MAX_DAYS
from skyledger.plans.transform.flattening import flatten_slots
from skyledger.plans.transform.store import LoadReport, ProcessedStore, parsed
from skyledger.schemas import LANDING_OBJECTS, SLOT
from skyledger.sources.journal import Journal
from skyledger.sources.raw_source import (
    VERSION_COLUMNS,
    UnpartitionedRawSource,
    RawSource,
)
from skyledger.sources.raw_store import open_raw_source
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import PARTITION_BY_DATE


class TransformJob:
    """Loads pending documents from a raw store into a processed store, newest dates first.

    Pending documents are identified from keys alone, and only their bodies are read.
    """

    def __init__(
        self,
        raw: RawSource | DataFrame,
        store: ProcessedStore,
        max_days: int = DEFAULT_MAX_DAYS,
    ):
        is_dataframe = isinstance(raw, DataFrame)
        self.raw = (
            UnpartitionedRawSource(raw.select(LANDING_OBJECTS.names))
            if is_dataframe
            else raw
        )
        self.store = store
        self.max_days = discovery.validate_max_days(max_days)
        self.runs = Journal(store.spark, f"{store.location}/runs")

    def run(self) -> LoadReport:
        """Load the newest ``max_days`` dates that have pending documents."""
        return self._load(*self._discover(), now_micros())

    def next_dates(self) -> list[str]:
        """Return the dates that the next run will process."""
        return self._discover()[1]

    def load_dates(self, dates: Sequence[str]) -> LoadReport:
        """Load pending documents for ``dates``, reading only those dates from both stores."""
        self.store.table.recover()
        return self._load(self._pending(dates), dates, now_micros())

    def catch_up(self) -> list[LoadReport]:
        """Resume any interrupted run, then repeat daily runs until the backlog is empty.

        Pending keys are discovered once, and each run reads only its own documents. A run's dates
        and timestamp are journaled before it writes, so a resumed run reuses the same values.
        """
        self.store.table.recover()
        sorted_pending = self._pending(self.raw.dates()).sortWithinPartitions(
            "source_date"
        )
        backlog, pending_dates = discovery.materialize_slots_with_dates(sorted_pending)
        remaining_dates, reports = set(pending_dates), []
        for step in self.runs.open_steps():
            remaining_dates -= set(self.runs.facts(step)["dates"])
            reports.append(self._complete(step, backlog))
        next_run_number = len(self.runs.done_steps()) + 1
        for run_number, dates in enumerate(
            discovery.batch_dates_newest_first(remaining_dates, self.max_days),
            next_run_number,
        ):
            step = f"run-{run_number:06d}"
            self.runs.begin(step, number=run_number, dates=dates, run_time=now_micros())
            reports.append(self._complete(step, backlog))
        return reports

    def catch_up_summary(self) -> DataFrame:
        """Count the store's written and quarantined rows per catch-up run and calendar date."""
        completed_runs = [self.runs.facts(step) for step in self.runs.done_steps()]
        map_literals = (
            lit(run[key]) for run in completed_runs for key in ("run_time", "number")
        )
        run_number = create_map(*map_literals).cast("map<bigint, int>")[
            unix_micros("processing_time")
        ]
        group_columns = [
            calendar_date("source_date").alias("calendar_date"),
            run_number.alias("run_number"),
        ]
        written = self.store.table.read().select(
            *group_columns, lit(True).alias("readable")
        )
        quarantined = self.store.quarantine.read().select(
            *group_columns, lit(False).alias("readable")
        )
        return (
            written.union(quarantined)
            .filter("run_number IS NOT NULL")
            .groupBy("calendar_date", "run_number")
            .agg(
                count_if("readable").alias("written"),
                count_if(~col("readable")).alias("quarantined"),
            )
        )

    def rebuild(self) -> None:
        """Rebuild each landed slot from its current document, dropping it if that is unreadable.

        Slots without a raw document keep their rows in either partition layout. An interrupted
        rebuild loses no data.
        """
        table = self.store.table
        puts = self.raw.puts()
        run_time = now_micros()
        new_rows = flatten_slots(puts).withColumn("processing_time", instant(run_time))
        if not table.exists():
            table.replace_partitions(new_rows)
            return
        table.recover()
        landed_slots = materialize(
            slot_puts(puts).select(SLOT).distinct(), "landed-slots"
        )
        existing_rows = table.read(only=discovery.collect_source_dates(landed_slots))
        partition_columns = list(table.partition_by)
        affected_rows = (
            existing_rows.join(landed_slots, SLOT, "left_semi")
            if partition_columns == SLOT
            else existing_rows
        )
        unchanged_rows = affected_rows.join(landed_slots, SLOT, "left_anti")
        table.commit(
            f"rebuild-{run_time}",
            unchanged_rows.unionByName(new_rows),
            instead_of=affected_rows,
        )

    def _pending(self, dates: Sequence[str]) -> DataFrame:
        """Return the slot and version, without the body, of each pending document for ``dates``."""
        latest_versions = current_documents(
            self.raw.puts_on(dates).select(VERSION_COLUMNS)
        )
        candidates = self.store.without_quarantined(latest_versions)
        return discovery.exclude_processed_slots(
            candidates, self.store.observations_on(dates)
        )

    def _discover(self) -> tuple[DataFrame, list[str]]:
        self.store.table.recover()
        return discovery.find_latest_pending(self.raw, self.max_days, self._pending)

    def _load(
        self, pending: DataFrame, dates: Sequence[str], run_time: int
    ) -> LoadReport:
        if not dates:
            return LoadReport(run_time)
        with parsed(
            self.raw.with_bodies(discovery.filter_by_dates(pending, dates), dates)
        ) as documents:
            return self.store.load(documents, run_time)

    def _complete(self, step: str, backlog: DataFrame) -> LoadReport:
        run_metadata = self.runs.facts(step)
        report = self._load(backlog, run_metadata["dates"], run_metadata["run_time"])
        self.runs.finish(step)
        return report


def run_transform(
    spark: SparkSession,
    raw_location: str,
    processed_location: str,
    max_days: int = DEFAULT_MAX_DAYS,
    layout: Sequence[str] = PARTITION_BY_DATE,
    history: DataFrame | None = None,
) -> LoadReport:
    """Run one daily load from a raw table or a folder of JSON files into a processed location."""
    store = ProcessedStore(spark, processed_location, layout, history)
    return TransformJob(open_raw_source(spark, raw_location), store, max_days).run()
