"""Register the processed folder as an external table so SQL users can query it by name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, regexp_extract, substring_index

from skyledger.functions.text import percent_decode
from skyledger.schemas import OBSERVATIONS
from skyledger.sources import filesystem
from skyledger.sources.listing import list_files
from skyledger.sources.tables import (
    PARTITION_BY_DATE,
    open_processed_table,
    restore_empty_date,
)

_MAX_REPORTED_PROBLEMS = 10


def _date_folder() -> Column:
    return substring_index("partition", "/", 1)


class TableMismatchError(RuntimeError):
    """Raised when a table's catalog metadata does not match its files."""


class ExternalTable:
    """An external (unmanaged) catalog table, named ``table`` or ``database.table``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        layout: Sequence[str] = PARTITION_BY_DATE,
    ):
        self.spark = spark
        self.name = ".".join(
            "`" + part.replace("`", "``") + "`" for part in name.split(".")
        )
        self.location = location.rstrip("/")
        self.layout = open_processed_table(spark, location, layout).partition_by

    def declare(self) -> None:
        """Create the database and table if they do not exist."""
        database = self.name.rpartition(".")[0]
        if database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        columns_ddl = ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATIONS
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet "
            f"OPTIONS (compression 'snappy') PARTITIONED BY ({', '.join(self.layout)}) "
            "LOCATION :location",
            args={"location": filesystem.qualified_path(self.spark, self.location)},
        )

    def discover(self) -> list[str]:
        """Sync catalog partitions with storage, adding new ones and dropping deleted ones.

        Returns the date folders that contain newly registered partitions.
        """
        existing_partitions = self._registered()
        self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        added_df = (
            self._registered()
            .subtract(existing_partitions)
            .select(_date_folder())
            .distinct()
        )
        return sorted(folder for (folder,) in added_df.collect())

    def verify(self, folders: Sequence[str] | None = None) -> None:
        """Raise ``TableMismatchError`` if the schema or partitions do not match storage.

        Lists every file and reads its footer, unless restricted to the given date ``folders``.
        """
        registered_df = self._registered()
        if folders is None:
            folders = filesystem.list_child_names(self.spark, self.location)
        else:
            registered_df = registered_df.filter(_date_folder().isin(list(folders)))
        problems = self._column_problems(folders) + self._partition_problems(
            folders, registered_df
        )
        if problems:
            raise TableMismatchError(
                f"{self.name} differs from its folder: {'; '.join(problems)}"
            )

    def analyze(self) -> None:
        """Compute table and column statistics for the optimizer and store them in the catalog."""
        self.spark.sql(f"ANALYZE TABLE {self.name} COMPUTE STATISTICS FOR ALL COLUMNS")

    def read(self) -> DataFrame:
        """Read all registered partitions."""
        return restore_empty_date(self.spark.table(self.name)).selectExpr(
            *OBSERVATIONS.names
        )

    def _registered(self) -> DataFrame:
        return self.spark.sql(f"SHOW PARTITIONS {self.name}")

    def _column_problems(self, folders: Sequence[str]) -> list[str]:
        expected_types = {
            field.name: field.dataType.simpleString() for field in OBSERVATIONS
        }
        types_by_source = {"catalog": dict(self.spark.table(self.name).dtypes)}
        if folders:
            reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
            parquet_df = reader.parquet(
                *(f"{self.location}/{folder}" for folder in folders)
            )
            partition_types = {name: expected_types[name] for name in self.layout}
            # Ignore extra columns in the files, such as the ``copies`` count added by compaction.
            file_types = (
                column for column in parquet_df.dtypes if column[0] in expected_types
            )
            types_by_source["files"] = partition_types | dict(file_types)
        return [
            f"{name} is {actual_types.get(name, 'missing')} in the {source}"
            for source, actual_types in types_by_source.items()
            for name in sorted(expected_types.keys() | actual_types.keys())
            if actual_types.get(name) != expected_types.get(name)
        ]

    def _partition_problems(
        self, folders: Sequence[str], registered_df: DataFrame
    ) -> list[str]:
        partitions_df = registered_df.select("*", lit("catalog"))
        if folders:
            partition_path = regexp_extract("object_key", r"(?s)\A(.*)/", 1)
            files_df = list_files(self.spark, self.location, *folders)
            partitions_df = partitions_df.union(
                files_df.select(partition_path, lit("folder"))
            )
        mismatches = (
            partitions_df.toDF("partition", "place")
            .groupBy(percent_decode("partition"))
            .agg(collect_set("place").alias("places"))
            .filter("size(places) = 1")
            .take(_MAX_REPORTED_PROBLEMS)
        )
        return [
            f"{partition} is only in the {source}"
            for partition, (source,) in mismatches
        ]
