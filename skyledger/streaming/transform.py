"""Streaming version of the transform from raw puts to observations."""

from pyspark.sql import DataFrame

from skyledger.functions.times import instant, now_micros
from skyledger.operators.documents import PUT_ORDER, slot_puts
from skyledger.operators.ranking import earliest_per_group
from skyledger.plans.transform.discovery import exclude_processed_slots
from skyledger.plans.transform.store import ProcessedStore, parsed
from skyledger.schemas import SLOT
from skyledger.streaming.base import run_available_now


class StreamingTransform:
    """Writes each slot once, from its first readable put. Unreadable puts leave it unprocessed.

    Processed slots are looked up in the target table, so no streaming state grows with them, and a
    batch replayed after an interruption appends only the missing rows.
    """

    def __init__(self, store: ProcessedStore):
        self.store = store

    def run(self, puts: DataFrame) -> None:
        """Load the available puts from the stream."""
        run_available_now(puts, f"{self.store.location}/checkpoint", self._load)

    def _load(self, puts: DataFrame, _batch_id: int) -> None:
        store = self.store
        store.table.recover()
        with parsed(slot_puts(puts)) as batch:
            rows = batch.rows.withColumn("processing_time", instant(now_micros()))
            if batch.readable:
                first_readable = earliest_per_group(
                    rows.filter("readable"), SLOT, *PUT_ORDER
                )
                store.table.append(
                    exclude_processed_slots(
                        first_readable, store.observations_on(batch.dates)
                    )
                )
            if batch.unreadable:
                store.set_aside(store.without_quarantined(rows.filter("NOT readable")))
