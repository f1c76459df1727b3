"""Migrate legacy Parquet files whose inferred schemas drifted between runs.

Spark cannot read a column stored as both ``bigint`` and ``double`` in a single scan. Instead,
executors read the footers, files are grouped by schema, and each group is scanned separately.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    pmod,
    raise_error,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField

from skyledger.schemas import OBSERVATIONS
from skyledger.sources import filesystem
from skyledger.sources.listing import list_files
from skyledger.sources.scratch import materialized
from skyledger.sources.tables import PARTITION_BY_DATE, open_processed_table

# Limits the size of the path list used to plan each scan.
FILES_PER_BATCH = 100_000


class MigrationError(RuntimeError):
    """Raised when the target is not empty or its final row count differs from the source."""


def _read_footers(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = filesystem.task_filesystem(uri)
    declared_types = {field.name: field.dataType for field in OBSERVATIONS}

    def read_file_metadata(key: str) -> dict:
        footer = pq.read_metadata(f"{root}/{key}", filesystem=fs)
        stored_types = {
            f.name: from_arrow_type(f.type) for f in footer.schema.to_arrow_schema()
        }
        ddl_fields = (
            f"{name} {(declared_types | stored_types)[name].simpleString()}"
            for name in declared_types
        )
        return {
            "object_key": key,
            "types": ", ".join(ddl_fields),
            "row_count": footer.num_rows,
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [read_file_metadata(key) for key in batch["object_key"].to_pylist()]
        )


def _load_footer_metadata(spark: SparkSession, legacy_path: str) -> DataFrame:
    return (
        list_files(spark, legacy_path)
        .where(col("object_key").endswith(".parquet"))
        .select("object_key")
        .mapInArrow(
            partial(_read_footers, filesystem.qualified_uri(spark, legacy_path)),
            "object_key string, types string, row_count bigint",
        )
    )


def _cast_to_declared_type(field: StructField) -> Column:
    """Cast a column to its declared type, failing the job if the cast is lossy."""
    column = col(field.name)
    target_type = OBSERVATIONS[field.name].dataType
    if field.dataType == target_type:
        return column
    is_lossless = (
        column.try_cast(target_type).try_cast(field.dataType).eqNullSafe(column)
    )
    cast_error = raise_error(
        f"a value of {field.name} does not fit {target_type.simpleString()}"
    )
    return (
        when(is_lossless, column.try_cast(target_type))
        .otherwise(cast_error)
        .alias(field.name)
    )


def _scan(files: DataFrame, legacy_path: str) -> list[DataFrame]:
    escaped_key = regexp_replace("object_key", r"[\\*?\[\]{}]", r"\\$0")
    scans = []
    for schema_ddl, keys in (
        files.groupBy("types").agg(collect_list(escaped_key)).collect()
    ):
        reader = files.sparkSession.read.schema(schema_ddl).option(
            "basePath", legacy_path
        )
        df = reader.parquet(*(f"{legacy_path}/{key}" for key in keys))
        scans.append(df.select([_cast_to_declared_type(field) for field in df.schema]))
    return scans


def migrate(
    spark: SparkSession,
    legacy_path: str,
    target_path: str,
    layout: Sequence[str] = PARTITION_BY_DATE,
    files_per_pass: int = FILES_PER_BATCH,
) -> DataFrame:
    """Copy a legacy directory, partitioned or not, into a new table with the declared schema.

    Returns the new table after validating its row count against the legacy Parquet footers.
    """
    table = open_processed_table(spark, target_path, layout)
    if not table.read().isEmpty():
        raise MigrationError(
            f"{target_path} already holds rows; migrate into a new folder"
        )
    with materialized(_load_footer_metadata(spark, legacy_path), "footers") as footers:
        num_files, expected_count = footers.selectExpr(
            "count(*)", "coalesce(sum(row_count), 0)"
        ).first()
        num_batches = -(-num_files // files_per_pass)
        for batch_index in range(num_batches):
            batch_files = footers.where(
                pmod(xxhash64("object_key"), lit(num_batches)) == batch_index
            )
            if scans := _scan(batch_files, legacy_path):
                table.append(reduce(DataFrame.unionByName, scans))
    migrated_df = table.read()
    if (actual_count := migrated_df.count()) != expected_count:
        raise MigrationError(
            f"{legacy_path} holds {expected_count} rows but {target_path} holds {actual_count}"
        )
    return migrated_df


def compute_control_totals(observations: DataFrame) -> DataFrame:
    """Compute per-date counts and sums of columns with type drift, for migration reconciliation."""
    return observations.groupBy("source_date").agg(
        count("*").alias("row_count"),
        count("temperature_c").alias("temperature_count"),
        F.sum("temperature_c").alias("temperature_sum"),
        F.sum("humidity").alias("humidity_sum"),
        F.sum("cloud_cover").alias("cloud_cover_sum"),
    )
