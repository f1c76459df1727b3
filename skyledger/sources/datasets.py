"""Input table readers. A missing table raises an error instead of reading as empty."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import TABLES
from skyledger.sources import filesystem
from skyledger.sources.listing import list_files
from skyledger.sources.raw_store import read_puts
from skyledger.sources.tables import open_processed_table, stream_parquet


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder using the schema of table ``name``."""
    return spark.read.schema(TABLES[name]).parquet(path).selectExpr(*TABLES[name].names)


def stream_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream files added to a Parquet folder using the schema of table ``name``."""
    return stream_parquet(spark, path, TABLES[name])


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of ``schemas.TABLES`` from ``data_dir``.

    Reads ``NAME.parquet``, falling back to the ``raw`` or ``processed`` store written by the jobs.
    """
    path, raw_path, processed_path = (
        f"{data_dir}/{n}" for n in (f"{name}.parquet", "raw", "processed")
    )
    if not filesystem.exists(spark, path):
        if name == "landing_objects" and filesystem.exists(spark, raw_path):
            return read_puts(spark, raw_path)
        if name == "observations" and filesystem.exists(spark, processed_path):
            return open_processed_table(spark, processed_path).read()
        if name == "processed_files" and filesystem.exists(spark, processed_path):
            return _list_processed_files(spark, data_dir)
    return read_table(spark, path, name)


def _list_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    if (
        "city_id"
        not in open_processed_table(spark, f"{data_dir}/processed").partition_by
    ):
        raise ValueError(
            "a listing tells the processed slots only if each slot has its own folder"
        )
    return list_files(spark, data_dir, "processed")
