"""File listings for folders written by Spark."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from skyledger.functions.text import percent_decode
from skyledger.sources import filesystem

# Cap the task count: Spark derives it from file sizes, but a listing reads no file contents.
_MAX_TASKS = 64


def list_files(spark: SparkSession, root: str, *folders: str) -> DataFrame:
    """List the non-hidden files under ``root``, optionally restricted to ``folders``.

    Returns each file's key relative to ``root``, its size and its modification time.
    """
    depth = urlsplit(filesystem.qualified_uri(spark, root)).path.count("/")
    root_pattern = rf"\A[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/"
    paths = [f"{root}/{folder}" for folder in folders or [""]]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    relative_path = regexp_replace("_metadata.file_path", root_pattern, "")
    return files_df.select(
        percent_decode(relative_path).alias("object_key"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("last_modified"),
    ).coalesce(_MAX_TASKS)
