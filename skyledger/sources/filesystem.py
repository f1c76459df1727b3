"""Helpers for marker files and folders on any file system accessible to the Spark session."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow.fs
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Storage errors propagate instead of returning ``False``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of a path, without a trailing slash."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString().rstrip("/")


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the unencoded absolute path with its scheme, as Spark's readers and catalog expect."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def contains_any(spark: SparkSession, folder: str, uris: Iterable[str]) -> bool:
    """Return whether any of the URIs is under ``folder``, at any depth."""
    root = urlsplit(f"{qualified_uri(spark, folder)}/")
    parsed_uris = map(urlsplit, uris)
    return any(
        uri.netloc == root.netloc and uri.path.startswith(root.path)
        for uri in parsed_uris
    )


def _iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, hadoop_path = _resolve(spark, folder)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        if not (name := status.getPath().getName()).startswith((".", "_")):
            yield name


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden children, or ``[]`` if it does not exist."""
    return sorted(_iter_visible_names(spark, folder))


def find_any_child(spark: SparkSession, folder: str) -> str | None:
    """Return the name of any non-hidden child of the folder, or ``None`` if there is none."""
    return next(_iter_visible_names(spark, folder), None)


def partition_folder(spark: SparkSession, values: Mapping[str, object]) -> str:
    """Return the relative path Spark uses for the partition with these column values."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    spec = {
        name: None if value is None else str(value) for name, value in values.items()
    }
    return "/".join(
        catalog_utils.getPartitionPathString(name, value)
        for name, value in spec.items()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")
    return path


def create_unique_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under ``parent``."""
    return make_folder(spark, f"{parent}/{label}-{uuid4().hex}")


def create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a temporary folder that is deleted when the application exits."""
    path = create_unique_folder(spark, parent, label)
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def work_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a new working folder that is deleted on success and retained on failure."""
    path = create_unique_folder(spark, parent, label)
    yield path
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def task_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a ``qualified_uri``, for use on executors."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
