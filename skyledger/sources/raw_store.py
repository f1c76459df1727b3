"""The raw store: a date-partitioned table with last-write-wins semantics per key.

At scale this replaces the folder with one small file per document. Ingestion appends files. A
superseded document stays on disk and is filtered out on read, until enough of its date partition
is superseded to make compaction worthwhile.
"""

from collections.abc import Callable, Collection
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, expr, lit, max_by, struct
from pyspark.sql.types import BooleanType

from skyledger.functions.keys import RAW_FOLDER, key_date, canonical_slot_key
from skyledger.functions.times import date_partition
from skyledger.operators.documents import PUT_ORDER, current_objects
from skyledger.operators.joins import lookup_join
from skyledger.operators.ranking import latest_per_group
from skyledger.schemas import LANDING_OBJECTS, STRING, struct_of
from skyledger.sources import filesystem
from skyledger.sources.raw_folder import RawFolder
from skyledger.sources.raw_source import (
    VERSION_COLUMNS,
    UnpartitionedRawSource,
    RawSource,
    day_of,
    filter_by_date_prefix,
    parse_partition_dates,
)
from skyledger.sources.scratch import materialize, materialized
from skyledger.sources.tables import Table

# A date partition is compacted once this fraction of its stored documents is superseded.
MAX_SUPERSEDED_RATIO = 0.25

ORIGIN_STORED = "stored"
ORIGIN_FETCHED = "fetched"

_SCHEMA = struct_of(*LANDING_OBJECTS, origin=STRING, is_new=BooleanType(), dt=STRING)


def is_json_folder(spark: SparkSession, location: str) -> bool:
    """Return whether a raw location is a folder of JSON files rather than a table."""
    return filesystem.exists(spark, f"{location}/{RAW_FOLDER}")


def open_raw_source(spark: SparkSession, location: str) -> RawSource:
    """Open a raw location as a JSON folder, a date-partitioned table or any other table of puts."""
    if is_json_folder(spark, location):
        return RawFolder(spark, location)
    store = RawStore(spark, location)
    child_name = filesystem.find_any_child(spark, location) or ""
    if child_name.startswith("dt=") or store.table.journal.open_steps():
        return store
    return UnpartitionedRawSource(spark.read.schema(LANDING_OBJECTS).parquet(location))


def read_puts(spark: SparkSession, location: str) -> DataFrame:
    """Read the puts at a raw location, excluding superseded ones that await compaction.

    Tables not written by ``land`` have no ``origin``, so all of their versions are returned.
    """
    source = open_raw_source(spark, location)
    if not isinstance(source, RawStore):
        return source.puts().select(LANDING_OBJECTS.names)
    rows = source.table.read().withColumn(
        "version", expr("if(origin IS NULL, put_id, NULL)")
    )
    return latest_per_group(rows, ["object_key", "version"], *PUT_ORDER).select(
        LANDING_OBJECTS.names
    )


def to_store_rows(puts: DataFrame, origin: str) -> DataFrame:
    """Convert puts to the store's schema. ``origin`` marks them as imported or fetched."""
    return puts.select(
        *LANDING_OBJECTS.names,
        lit(origin).alias("origin"),
        lit(origin == ORIGIN_FETCHED).alias("is_new"),
        date_partition(key_date()).alias("dt"),
    )


def _deduplicate_writes(
    writes: DataFrame, dedup_key: Column, *order_by: str
) -> DataFrame:
    write_struct = struct(*LANDING_OBJECTS.names, "origin", "dt")
    return (
        writes.withColumn("fetched", col("origin") == ORIGIN_FETCHED)
        .groupBy(dedup_key)
        .agg(
            max_by(write_struct, struct(*order_by)).alias("write"),
            bool_and("is_new").alias("is_new"),
        )
        .select("write.*", "is_new")
    )


def last_write_per_key(writes: DataFrame) -> DataFrame:
    """Return the latest write per key. Ties prefer fetched writes, then the highest ``put_id``."""
    return _deduplicate_writes(
        writes, col("object_key"), "last_modified", "fetched", "put_id"
    )


def last_fetch_per_slot(writes: DataFrame) -> DataFrame:
    """Return one write per slot, preferring fetched over imported regardless of age or key."""
    return _deduplicate_writes(
        writes, canonical_slot_key(), "fetched", "last_modified", "put_id"
    )


DedupRule = Callable[[DataFrame], DataFrame]

_STORED_VERSION_COLUMNS = [*VERSION_COLUMNS, "origin", "is_new", "dt"]


def _find_dates_to_compact(stored: DataFrame, current_versions: DataFrame) -> list[str]:
    """Return dates with many superseded documents, or with one that no later put of its key masks."""
    order_expr = "struct(last_modified, put_id)"
    is_current = " AND ".join(
        f"stored.{name} <=> winner.{name}" for name in _STORED_VERSION_COLUMNS
    )
    joined = (
        stored.withColumn("order", expr(order_expr))
        .alias("stored")
        .join(
            current_versions.withColumn("winning_order", expr(order_expr)).alias(
                "winner"
            ),
            expr("stored.object_key = winner.object_key"),
            "left",
        )
    )
    date_stats = joined.groupBy("stored.dt").agg(
        expr(f"avg(int(NOT ({is_current}))) AS replaced"),
        expr(f"every(({is_current}) OR (winning_order > order) IS TRUE) AS hidden"),
    )
    to_compact = date_stats.filter(
        (col("replaced") >= MAX_SUPERSEDED_RATIO) | ~col("hidden")
    )
    return [row.dt for row in to_compact.collect()]


class RawStore(RawSource):
    """A date-partitioned table of raw documents."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _SCHEMA, ["dt"], ["object_key"])

    def read(self) -> DataFrame:
        """Return each key's current document, with ``origin`` and ``is_new`` (never imported)."""
        return current_objects(self.table.read()).drop("dt")

    def dates(self) -> list[str]:
        self.table.recover()
        folders = (f"dt={value}" for value in self.table.partitions())
        days = map(day_of, parse_partition_dates(folders, self.table.path))
        pad_widths = [
            (month_width, day_width) for month_width in (1, 2) for day_width in (1, 2)
        ]
        return sorted(
            {
                f"{d.year:04}-{d.month:0{m}}-{d.day:0{n}}"
                for d in days
                for m, n in pad_widths
            }
        )

    def puts(self) -> DataFrame:
        return self.table.read().select(LANDING_OBJECTS.names)

    def puts_on(self, dates: Collection[str]) -> DataFrame:
        days = sorted({str(day_of(date_str)) for date_str in dates})
        rows = self.table.read(only=days).filter(col("dt").isin(days))
        return filter_by_date_prefix(rows, dates).select(LANDING_OBJECTS.names)

    def upsert(
        self, writes: DataFrame, deduplicate: DedupRule = last_write_per_key
    ) -> None:
        """Idempotently merge rows from ``to_store_rows`` into the affected date partitions.

        Versions are chosen from metadata alone; stored bodies are read only to compact a partition.
        """
        if not self.table.exists():
            self.table.replace_partitions(deduplicate(writes))
            return
        self.table.recover()
        with materialized(deduplicate(writes), "writes") as incoming:
            dates = [row.dt for row in incoming.select("dt").distinct().collect()]
            stored = self.table.read(only=dates)
            candidates = stored.unionByName(incoming).withColumn("body", lit(""))
            current_versions = materialize(
                deduplicate(candidates).select(_STORED_VERSION_COLUMNS), "winners"
            )
            if dates_to_compact := _find_dates_to_compact(stored, current_versions):
                merged = stored.unionByName(incoming).filter(
                    col("dt").isin(dates_to_compact)
                )
                self.table.commit(f"upsert-{uuid4().hex}", deduplicate(merged))
            new_versions = current_versions.subtract(
                self.table.read(only=dates).select(_STORED_VERSION_COLUMNS)
            )
            self.table.append(
                lookup_join(
                    incoming.drop("is_new"),
                    new_versions,
                    [*VERSION_COLUMNS, "origin", "dt"],
                )
            )


def land(puts: DataFrame, location: str, as_files: bool = False) -> None:
    """Upsert fetched documents into a raw location by key.

    A new location is created as a table, or as a folder of JSON files if ``as_files`` is set. An
    existing location keeps its format.
    """
    writes = to_store_rows(puts, ORIGIN_FETCHED)
    spark = puts.sparkSession
    if is_json_folder(spark, location) or (
        as_files and not filesystem.find_any_child(spark, location)
    ):
        RawFolder(spark, location).write(last_write_per_key(writes))
    else:
        RawStore(spark, location).upsert(writes)
