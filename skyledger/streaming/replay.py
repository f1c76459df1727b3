"""Replay stored tables in time order to backfill a new streaming job."""

from collections.abc import Callable
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, lit, unix_micros

from skyledger.operators.slicing import time_slice_bounds
from skyledger.sources import filesystem
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.tables import stream_parquet

DEFAULT_BATCHES = 3


class Playback:
    """Splits a table into batches by a timestamp column and feeds them to ``stream`` one at a time."""

    def __init__(
        self, rows: DataFrame, time_column: str, num_batches: int = DEFAULT_BATCHES
    ):
        self._spark = rows.sparkSession
        self._held = f"{create_scratch_folder(self._spark, 'playback')}/held"
        self._inbox = create_scratch_folder(self._spark, "inbox")
        bounds = time_slice_bounds(rows, time_column, num_batches)
        batch_index = sum(
            ((unix_micros(time_column) > bound).cast("int") for bound in bounds), lit(0)
        )
        rows.withColumn("batch", format_string("%06d", batch_index)).write.parquet(
            self._held, partitionBy="batch"
        )
        self.batches = filesystem.list_child_names(self._spark, self._held)
        self.stream = stream_parquet(
            self._spark, self._inbox, rows.schema, recursiveFileLookup=True
        )

    def deliver(self, batch: str) -> None:
        """Move one of ``batches`` into the stream's input folder."""
        filesystem.move(self._spark, f"{self._held}/{batch}", f"{self._inbox}/{batch}")


def replay(run_job: Callable[..., None], *playbacks: Playback) -> None:
    """Deliver each playback's next batch and call ``run_job`` on their streams, until exhausted."""
    for next_batches in zip_longest(*(playback.batches for playback in playbacks)):
        for playback, batch in zip(playbacks, next_batches):
            if batch is not None:
                playback.deliver(batch)
        run_job(*(playback.stream for playback in playbacks))
