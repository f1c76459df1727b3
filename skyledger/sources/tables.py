"""Plain Snappy Parquet tables, written so that a job can be interrupted at any point and rerun.

A table supports one writer at a time and is readable by any Parquet reader.
"""

import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from skyledger.schemas import OBSERVATIONS, SLOT
from skyledger.sources import filesystem
from skyledger.sources.journal import Journal

# Layouts of the processed table. A slot partition holds about one row, so it suits small fleets.
PARTITION_BY_DATE = ("source_date",)
PARTITION_BY_SLOT = tuple(SLOT)

FILES_PER_BATCH = 100_000
# By default a file stream ignores files that are a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "100000000d"


@dataclass(frozen=True)
class Table:
    """A Parquet table with a fixed schema, partition columns and a sort order within files."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    @property
    def journal(self) -> Journal:
        """The log of steps applied by ``commit``."""
        return Journal(self.spark, f"{self.path}/_journal")

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return filesystem.exists(self.spark, self.path)

    def partitions(self) -> list[str]:
        """Return the values of the first partition column, as they appear in folder names."""
        prefix = f"{self.partition_by[0]}="
        names = filesystem.list_child_names(self.spark, self.path)
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{self.path} is not partitioned by {self.partition_by[0]}"
            )
        return [name.removeprefix(prefix) for name in names]

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """Read the table as if any interrupted commit had completed. A missing table reads as empty.

        ``only`` prunes the read to the given ``partitions``, such as dates, so the files of other
        partitions are not listed.
        """
        rows = self._stored(only)
        for step in self.journal.open_steps():
            metadata = self.journal.facts(step)
            staged = self._staged(metadata["folder"])
            if only is not None:
                staged = staged.filter(col(self.partition_by[0]).isin(list(only)))
            partition_key = struct(*self.partition_by)
            staged_keys = staged.select(*self.partition_by)
            emptied_keys = self.spark.createDataFrame(
                metadata.get("emptied", []), staged_keys.schema
            )
            replaced_keys = (
                staged_keys.union(emptied_keys)
                .select(partition_key.alias("replaced"))
                .distinct()
            )
            unchanged = rows.join(
                replaced_keys, partition_key == col("replaced"), "left_anti"
            )
            rows = unchanged.unionByName(staged)
        return rows.selectExpr(*self.schema.names)

    def append(self, rows: DataFrame) -> None:
        """Append rows. An interrupted write may be partial, but never writes a row twice."""
        # With the default attempt id, this write would also commit leftover output of a killed one.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30))
        }
        self._writer(rows).options(**attempt_options).mode("append").save(self.path)

    def replace_partitions(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Overwrite only the partitions present in ``rows``.

        The rows must not be derived from this table; use ``commit`` in that case.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        writer = self._writer(rows, rebalance).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self.path)

    def commit(
        self,
        step: str,
        rows: DataFrame,
        instead_of: DataFrame | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite partitions with rows derived from them. Call ``recover`` before reading them.

        Partition overwrite is not atomic, so the rows are staged first. From then on the step can
        always be completed, even if the old partitions are lost. ``instead_of`` holds the stored
        rows being replaced; any of its partitions with no new rows are moved to ``_retired/STEP``.
        ``rebalance`` is unnecessary if the rows are already clustered by partition in small tasks.
        """
        with filesystem.work_folder(
            self.spark, f"{self.path}/_staged", "step"
        ) as folder:
            rows.selectExpr(*self.schema.names).write.parquet(f"{folder}/rows")
            name = folder.rpartition("/")[2]
            emptied_keys = []
            if instead_of is not None:
                staged_keys = self._staged(name).select(*self.partition_by).distinct()
                previous_keys = instead_of.select(*self.partition_by).distinct()
                emptied_keys = previous_keys.subtract(staged_keys).collect()
            self.journal.begin(step, folder=name, emptied=emptied_keys)
            self._publish(step, rebalance)

    def recover(self) -> None:
        """Complete any interrupted commit."""
        for step in self.journal.open_steps():
            self._publish(step)

    def merge(
        self,
        step: str,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        expand_partitions: Callable[[list[str]], list[str]] = list,
    ) -> None:
        """Upsert ``changes`` exactly once per ``step``, rewriting only the affected partitions.

        ``combine`` reduces the union of those partitions' stored rows and the changes to the new
        rows. The table must have a single low-cardinality partition column, such as a date or bucket.
        If changes also affect other partitions, ``expand_partitions`` maps the changed partitions to
        all affected ones.
        """
        (partition_column,) = self.partition_by
        self.recover()
        changes.persist()
        try:
            # A replayed micro-batch must still be fully evaluated so that its state is committed.
            changed_partitions = [
                str(row[0])
                for row in changes.select(partition_column).distinct().collect()
            ]
            if changed_partitions and not self.journal.is_done(step):
                stored = self.read(only=expand_partitions(changed_partitions))
                self.commit(step, combine(stored.unionByName(changes)))
        finally:
            changes.unpersist()

    def _stored(self, only: Collection[str] | None) -> DataFrame:
        if only is None:
            folders = [self.path] if self.exists() else []
        else:
            existing_partitions = sorted(set(only).intersection(self.partitions()))
            folders = [
                f"{self.path}/{self.partition_by[0]}={value}"
                for value in existing_partitions
            ]
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        rows = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return restore_empty_date(rows) if "source_date" in self.partition_by else rows

    def _staged(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/_staged/{folder}/rows"
        )

    def _publish(self, step: str, rebalance: bool = True) -> None:
        metadata = self.journal.facts(step)
        self.replace_partitions(self._staged(metadata["folder"]), rebalance)
        for values in metadata.get("emptied", []):
            folder = filesystem.partition_folder(
                self.spark, dict(zip(self.partition_by, values))
            )
            stale_path = f"{self.path}/{folder}"
            retired_path = f"{self.path}/_retired/{step}/{folder}"
            if filesystem.exists(self.spark, stale_path):
                filesystem.move(self.spark, stale_path, retired_path)
        self.journal.finish(step)

    def _writer(self, rows: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        projected = rows.selectExpr(*self.schema.names)
        return _clustered_writer(projected, self.partition_by, self.sort_by, rebalance)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Stream the files added to a Parquet folder, regardless of file age."""
    limits = {"maxFilesPerTrigger": FILES_PER_BATCH, "maxFileAge": _UNLIMITED_FILE_AGE}
    reader = spark.readStream.schema(schema).options(**limits, **options)
    return reader.parquet(path).selectExpr(*schema.names)


def restore_empty_date(rows: DataFrame) -> DataFrame:
    """Convert a null ``source_date`` back to an empty string.

    Partition folder names do not distinguish the two, and ``source_date`` is never null.
    """
    return rows.withColumn("source_date", coalesce("source_date", lit("")))


def _clustered_writer(
    rows: DataFrame,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    rebalance: bool = True,
) -> DataFrameWriter:
    """Build a Parquet writer that clusters and sorts partitioned output.

    Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
    """
    if partition_by:
        sort_columns = dict.fromkeys([*partition_by, *sort_by])
        clustered = rows.hint("rebalance", *partition_by) if rebalance else rows
        rows = clustered.sortWithinPartitions(*sort_columns)
    return (
        rows.write.format("parquet")
        .option("compression", "snappy")
        .partitionBy(*partition_by)
    )


def open_processed_table(
    spark: SparkSession, path: str, layout: Sequence[str] = PARTITION_BY_DATE
) -> Table:
    """Open the observations table. Files are sorted by city, so a city filter skips row groups.

    ``layout`` applies only to a new table. An existing one keeps its own, as mixed layouts cannot
    be read.
    """
    date_folder = filesystem.find_any_child(spark, path)
    if date_folder and (
        child_name := filesystem.find_any_child(spark, f"{path}/{date_folder}")
    ):
        layout = (
            PARTITION_BY_SLOT
            if child_name.startswith("city_id=")
            else PARTITION_BY_DATE
        )
    return Table(spark, path, OBSERVATIONS, layout, SLOT)


def _validate_output_path(rows: DataFrame, folder: str, name: str) -> str:
    """Validate and return an output path, creating a marker for it if it is new.

    An existing path must be a previous output and must not be an input of ``rows``.
    """
    spark = rows.sparkSession
    path = f"{folder}/{name}"
    marker = f"{folder}/_outputs/{name}"
    if not filesystem.exists(spark, path):
        filesystem.make_folder(spark, marker)
    elif not filesystem.exists(spark, marker):
        raise ValueError(
            f"{path} exists and is not an earlier output; choose another folder"
        )
    elif filesystem.contains_any(spark, path, rows.inputFiles()):
        raise ValueError(f"{path} is an input of this job; choose another folder")
    return path


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    rebalance: bool = True,
) -> DataFrame:
    """Fully overwrite the output table ``name`` in the job's folder, and read it back.

    ``rebalance`` is unnecessary if the rows are already clustered by partition in small tasks.
    """
    path = _validate_output_path(rows, folder, name)
    writer = _clustered_writer(rows, partition_by, sort_by, rebalance)
    writer.option("partitionOverwriteMode", "static").mode("overwrite").save(path)
    return Table(rows.sparkSession, path, rows.schema, partition_by).read()


def write_split(
    rows: DataFrame, folder: str, name: str, partition_column: str
) -> DataFrame:
    """Write a partitioned output in a single pass without a shuffle, and read it back."""
    path = _validate_output_path(rows, folder, name)
    writer = rows.write.option("partitionOverwriteMode", "static").mode("overwrite")
    writer.parquet(path, partitionBy=partition_column, compression="snappy")
    return Table(rows.sparkSession, path, rows.schema, [partition_column]).read()
