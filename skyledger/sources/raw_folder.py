"""Raw store backed by a folder of JSON files, one per object key.

Spark's built-in readers list the whole tree in one process, and skip or fail on empty files and on
names with a colon or a leading dot or underscore, all of which can occur in city names. Tasks
therefore list, read and write the files directly, accessing only the requested date folders.
"""

import hashlib
import json
import logging
import math
import os
import re
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.functions.keys import RAW_FOLDER, is_slot_key
from skyledger.schemas import LANDING_OBJECTS, PROCESSED_FILES
from skyledger.sources import filesystem
from skyledger.sources.raw_source import RawSource, parse_partition_dates
from skyledger.sources.scratch import materialize_with_metrics
from skyledger.sources.tables import Table, stream_parquet

log = logging.getLogger(__name__)

FILES_PER_TASK = 5_000
_MAX_CONCURRENT_READS = 8

# Keys that are not valid paths (e.g. the city contains a slash) are stored in this subfolder of
# their date folder. The file is named after the key's hash, and its first line holds the key.
_ESCAPED_FOLDER = ".escaped"
_KEY_PATTERN = re.compile(rf"{RAW_FOLDER}/(dt=[^/]*)/(.*)", re.DOTALL)
_MAX_NAME_BYTES = 255


def _is_valid_file_name(name: str) -> bool:
    is_reserved = (
        name in ("", ".", "..", _ESCAPED_FOLDER) or "/" in name or "\0" in name
    )
    return not is_reserved and len(name.encode()) <= _MAX_NAME_BYTES


def _key_to_path(key: str) -> str:
    """Return a key's path relative to the root: the key itself if valid, else a hashed path."""
    match = _KEY_PATTERN.fullmatch(key)
    has_valid_folder = match and _is_valid_file_name(match[1])
    if has_valid_folder and _is_valid_file_name(match[2]):
        return key
    folder = match[1] if has_valid_folder else "dt="
    return f"{RAW_FOLDER}/{folder}/{_ESCAPED_FOLDER}/{hashlib.sha256(key.encode()).hexdigest()}"


def _read_bytes(system: FileSystem, path: str) -> bytes:
    with system.open_input_stream(path, compression=None) as file:
        return file.read()


def _iter_files(system: FileSystem, folder: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield ``(path, size, mtime_ns)`` per file, or nothing if the folder is missing.

    PyArrow loads a full listing at once, so local folders are scanned lazily with ``os.scandir``.
    """
    if not isinstance(system, LocalFileSystem):
        entries = system.get_file_info(
            FileSelector(folder, allow_not_found=True, recursive=True)
        )
        yield from (
            (entry.path, entry.size, entry.mtime_ns)
            for entry in entries
            if entry.is_file
        )
        return
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            if entry.is_dir():
                yield from _iter_files(system, entry.path)
            elif entry.is_file():
                with suppress(FileNotFoundError):
                    stat = entry.stat()
                    yield entry.path, stat.st_size, stat.st_mtime_ns


def _list_file_batches(
    uri: str, folders: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    system, root = filesystem.task_filesystem(uri)

    def path_to_key(path: str) -> str:
        if path.split("/")[-2] == _ESCAPED_FOLDER:
            return json.loads(_read_bytes(system, path).partition(b"\n")[0])
        return path[len(root) + 1 :]

    for folder in (
        folders[index] for batch in batches for index in batch["id"].to_pylist()
    ):
        for files in batched(
            _iter_files(system, f"{root}/{RAW_FOLDER}/{folder}"), FILES_PER_TASK
        ):
            columns = [
                [path_to_key(path) for path, _, _ in files],
                [size for _, size, _ in files],
                [mtime_ns // 1_000_000 * 1_000 for _, _, mtime_ns in files],
            ]
            yield pa.record_batch(columns, to_arrow_schema(PROCESSED_FILES))


def _read_document(system: FileSystem, root: str, key: str) -> str:
    path = _key_to_path(key)
    try:
        content = _read_bytes(system, f"{root}/{path}")
    except FileNotFoundError:
        return ""
    return (content if path == key else content.partition(b"\n")[2]).decode(
        errors="replace"
    )


def _write_documents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    system, root = filesystem.task_filesystem(uri)
    for batch in batches:
        keys = batch["object_key"].to_pylist()
        paths = list(map(_key_to_path, keys))
        for folder in {path.rpartition("/")[0] for path in paths}:
            system.create_dir(f"{root}/{folder}")
        for key, path, body in zip(keys, paths, batch["body"].to_pylist()):
            with system.open_output_stream(f"{root}/{path}", compression=None) as file:
                file.write(
                    (body if path == key else f"{json.dumps(key)}\n{body}").encode()
                )
        yield batch.select(["object_key"])


def _repartition_for_file_io(files: DataFrame) -> DataFrame:
    """Materialize the rows and repartition them to about ``FILES_PER_TASK`` files per task."""
    materialized_df, metrics = materialize_with_metrics(
        files, "raw-files", files=count("*")
    )
    return materialized_df.repartition(
        max(math.ceil(metrics["files"] / FILES_PER_TASK), 1), "object_key"
    )


@dataclass(frozen=True)
class RawFolder(RawSource):
    """Raw source over ``root/historical``. Each file holds one document, possibly multiline."""

    spark: SparkSession
    root: str

    cheap_to_search = False

    def dates(self) -> list[str]:
        return parse_partition_dates(self._folders(), self.root)

    def puts(self) -> DataFrame:
        return self._as_puts(_repartition_for_file_io(self._listing(self._folders())))

    def puts_on(self, dates: Collection[str]) -> DataFrame:
        listing = self._listing([f"dt={date}" for date in dates])
        invalid_key = when(~is_slot_key(), col("object_key"))
        files, metrics = materialize_with_metrics(
            listing, "listing", n=count(invalid_key), first=F.min(invalid_key)
        )
        if metrics["n"]:
            log.warning(
                "skipping %(n)d files that name no slot, such as %(first)s", metrics
            )
        return self._as_puts(files)

    def with_bodies(self, selected_df: DataFrame, dates: Collection[str]) -> DataFrame:
        return self._with_body(_repartition_for_file_io(selected_df))

    def write(self, documents: DataFrame) -> int:
        """Write one file per object key and return the number written.

        Spark's writers cannot set file names, so tasks write the files directly; task retries are
        idempotent. Any key is accepted, and unsafe keys are escaped to prevent path traversal.
        """
        filesystem.make_folder(self.spark, f"{self.root}/{RAW_FOLDER}")
        files = _repartition_for_file_io(documents.select("object_key", "body"))
        return files.mapInArrow(
            partial(_write_documents, self._uri), "object_key string"
        ).count()

    def stream(self, manifest_path: str) -> DataFrame:
        """Stream the current files as puts, emitting each version once regardless of its age.

        Appends unseen files to the manifest table at ``manifest_path`` and streams from that table.
        """
        manifest = Table(
            self.spark,
            filesystem.make_folder(self.spark, manifest_path),
            PROCESSED_FILES,
        )
        new_files = _repartition_for_file_io(
            self._listing(self._folders()).subtract(manifest.read())
        )
        if not new_files.isEmpty():
            manifest.append(new_files)
        return self._as_puts(stream_parquet(self.spark, manifest_path, PROCESSED_FILES))

    @property
    def _uri(self) -> str:
        return filesystem.qualified_uri(self.spark, self.root)

    def _folders(self) -> list[str]:
        system, root = filesystem.task_filesystem(self._uri)
        entries = system.get_file_info(FileSelector(f"{root}/{RAW_FOLDER}"))
        return sorted(
            entry.base_name for entry in entries if entry.type == FileType.Directory
        )

    def _listing(self, folders: list[str]) -> DataFrame:
        folder_indices = self.spark.range(
            len(folders), numPartitions=max(len(folders), 1)
        )
        return folder_indices.mapInArrow(
            partial(_list_file_batches, self._uri, folders), PROCESSED_FILES
        )

    def _as_puts(self, files: DataFrame) -> DataFrame:
        puts_df = files.withColumn("put_id", xxhash64("object_key", "size_bytes"))
        return self._with_body(puts_df).select(*LANDING_OBJECTS.names, "size_bytes")

    def _with_body(self, files: DataFrame) -> DataFrame:
        """Add a ``body`` column, read only if used. Files deleted since listing read as empty."""
        uri = self._uri

        @arrow_udf("string")
        def read_body(keys: pa.Array) -> pa.Array:
            read = partial(_read_document, *filesystem.task_filesystem(uri))
            with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
                return pa.array(pool.map(read, keys.to_pylist()), pa.string())

        return files.withColumn("body", read_body("object_key"))
