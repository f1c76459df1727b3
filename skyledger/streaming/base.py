"""Shared streaming utilities: available-now execution, exactly-once upserts and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from skyledger.session import configured
from skyledger.sources.journal import Journal
from skyledger.sources.tables import Table

DEFAULT_BUCKETS = 8

# Streams without a watermark keep every id in state, which would not fit on the heap. Session
# settings take precedence over these defaults.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    stream: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all available input with ``handle_batch`` and stop. Raise if the query fails."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    spark = stream.sparkSession
    settings = {
        name: spark.conf.get(name, value) for name, value in _ROCKSDB_STATE_CONF.items()
    }
    with configured(spark, settings):
        query = writer.foreachBatch(handle_batch).trigger(availableNow=True).start()
    query.awaitTermination()


def _deduplicate_within_batches(
    identity: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch[identity], return_index=True)[1])


def deduplicate_stream(
    stream: DataFrame, identity: str, time_column: str, lateness: str | None
) -> DataFrame:
    """Drop duplicate rows within and across micro-batches.

    Without ``lateness``, late rows are always accepted and ids are kept on disk indefinitely. A
    value such as ``"2 days"`` sets a watermark, which drops later rows and bounds the state.
    """
    # Streaming deduplication has no map-side step and would shuffle all duplicates to a single task.
    stream = stream.mapInArrow(
        partial(_deduplicate_within_batches, identity), stream.schema
    )
    if lateness is not None:
        stream = stream.withWatermark(time_column, lateness)
    return stream.dropDuplicates([identity, time_column])


class UpsertJob(ABC):
    """A streaming job that merges each micro-batch into a table exactly once.

    Subclasses define ``combine`` and the table's ``schema``, with the partition column last.
    """

    schema: StructType

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table(
            spark, f"{location}/table", self.schema, self.schema.names[-1:]
        )
        self.checkpoint = f"{location}/checkpoint"

    def changes(self, batch: DataFrame) -> DataFrame:
        """Convert a micro-batch to rows in the table's schema."""
        return batch

    @abstractmethod
    def combine(self, rows: DataFrame) -> DataFrame:
        """Reduce stored rows and changes to the rows that replace them."""

    def reach(self, changed_partitions: list[str]) -> list[str]:
        """Return the stored partitions that changes in ``changed_partitions`` can affect."""
        return changed_partitions

    def consume(self, stream: DataFrame, output_mode: str = "append") -> None:
        """Merge the available micro-batches of ``stream`` into the table."""
        run_available_now(stream, self.checkpoint, self._merge, output_mode)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(
            f"batch-{batch_id}", self.changes(batch), self.combine, self.reach
        )


class BucketedUpsertJob(UpsertJob):
    """An ``UpsertJob`` with a few rows per city, hash-partitioned by city.

    Each batch rewrites the buckets of its cities, so use more buckets for a large fleet with small
    batches. An existing table keeps its original bucket count.
    """

    def __init__(
        self, spark: SparkSession, location: str, buckets: int = DEFAULT_BUCKETS
    ):
        if buckets < 1:
            raise ValueError(f"buckets must be at least 1, not {buckets}")
        super().__init__(spark, location)
        self.buckets = Journal(spark, f"{location}/settings").once(
            "buckets", lambda: buckets
        )

    def bucket(self, key: str) -> Column:
        """Return the hash bucket of the ``key`` column, used as the partition value."""
        return pmod(F.hash(key), lit(self.buckets)).alias("bucket")
