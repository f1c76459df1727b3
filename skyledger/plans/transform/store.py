"""Storage for processed data: the observations table and a quarantine for malformed documents."""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, expr

from skyledger.functions.times import instant
from skyledger.operators.documents import flatten
from skyledger.plans.transform.discovery import filter_by_dates
from skyledger.schemas import INT, LANDING_OBJECTS, STRING, TIMESTAMP, struct_of
from skyledger.sources.raw_source import VERSION_COLUMNS
from skyledger.sources.scratch import materialized
from skyledger.sources.tables import PARTITION_BY_DATE, Table, open_processed_table

log = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = struct_of(
    *LANDING_OBJECTS,
    processing_time=TIMESTAMP,
    source_date=STRING,
    city_id=STRING,
    hour=INT,
)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for one run. ``run_time`` (microseconds) is its rows' ``processing_time``."""

    run_time: int
    written: int = 0
    failed: int = 0


@dataclass(frozen=True)
class ParsedBatch:
    """Flattened documents with their ``source_date`` values and readable/unreadable counts."""

    rows: DataFrame
    dates: list[str]
    readable: int
    unreadable: int


@contextmanager
def parsed(documents: DataFrame) -> Iterator[ParsedBatch]:
    """Parse slot puts once for reuse within the context. Only malformed rows keep ``body``."""
    flattened_df = flatten(documents).withColumn(
        "body", expr("if(readable, NULL, body)")
    )
    metrics = Observation()
    observed_df = flattened_df.observe(
        metrics,
        collect_set("source_date").alias("dates"),
        count_if("readable").alias("readable"),
        count_if(~col("readable")).alias("unreadable"),
    )
    with materialized(observed_df, "documents") as materialized_df:
        yield ParsedBatch(materialized_df, **metrics.get)


class ProcessedStore:
    """Manages the ``processed`` and ``quarantine`` tables under one location.

    ``history`` holds read-only rows that count as processed but are stored elsewhere, such as an
    archive tier or a table imported from another system.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: Sequence[str] = PARTITION_BY_DATE,
        history: DataFrame | None = None,
    ):
        self.spark = spark
        self.location = location
        self.history = history
        self.table = open_processed_table(spark, f"{location}/processed", layout)
        self.quarantine = Table(spark, f"{location}/quarantine", _QUARANTINE_SCHEMA)

    def observations(self) -> DataFrame:
        """Return all processed rows, including history."""
        df = self.table.read()
        return df if self.history is None else df.unionByName(self.history)

    def observations_on(self, dates: Collection[str]) -> DataFrame:
        """Return processed rows for the given source dates without listing other partitions."""
        df = self.table.read(only=dates)
        return (
            df
            if self.history is None
            else df.unionByName(filter_by_dates(self.history, dates))
        )

    def written_by(self, report: LoadReport) -> DataFrame:
        """Read back the rows that the given run wrote to the table."""
        return self.table.read().filter(
            col("processing_time") == instant(report.run_time)
        )

    def without_quarantined(self, puts: DataFrame) -> DataFrame:
        """Exclude quarantined puts. A new version of the same object key is still processed."""
        return puts.join(
            self.quarantine.read().select(VERSION_COLUMNS), VERSION_COLUMNS, "left_anti"
        )

    def set_aside(self, malformed_df: DataFrame) -> None:
        """Append documents to the quarantine table, rebalancing to avoid small files."""
        self.quarantine.append(malformed_df.hint("rebalance"))

    def load(self, documents: ParsedBatch, run_time: int) -> LoadReport:
        """Append readable documents to the processed table and quarantine the rest.

        Each document produces one row in one of the two tables, and that row is its only completion
        marker. An interrupted run therefore leaves only the unwritten documents pending.
        """
        timestamped_df = documents.rows.withColumn("processing_time", instant(run_time))
        written = documents.readable
        failed = documents.unreadable
        if written:
            self.table.append(timestamped_df.filter("readable"))
        if failed:
            self.set_aside(timestamped_df.filter("NOT readable"))
        dates = ", ".join(sorted(documents.dates))
        log.info(
            "wrote %d rows and quarantined %d documents of %s", written, failed, dates
        )
        return LoadReport(run_time, written, failed)
