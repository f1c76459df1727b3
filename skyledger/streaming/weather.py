"""Weather tables that are updated incrementally as data arrives."""

from pyspark.sql import DataFrame

from skyledger.functions.text import city_id
from skyledger.operators.documents import flatten
from skyledger.operators.ranking import latest_per_group
from skyledger.plans.ingestion.responses import is_answered
from skyledger.plans.reports.daily import (
    compute_daily_totals,
    select_latest_dates,
    mean,
    merge_totals,
)
from skyledger.plans.reports.recent import compute_daytime_temperatures
from skyledger.schemas import (
    BIGINT,
    DOUBLE,
    ENTRY_FIELDS,
    INT,
    STRING,
    TIMESTAMP,
    struct_of,
)
from skyledger.streaming.base import BucketedUpsertJob


class LatestConditions(BucketedUpsertJob):
    """Each city's latest reading, taken directly from the responses. Backfills never overwrite it."""

    schema = struct_of(
        city_id=STRING,
        response_id=BIGINT,
        city_name=STRING,
        **{name: data_type for name, (_, data_type) in ENTRY_FIELDS.items()},
        received_at=TIMESTAMP,
        bucket=INT,
    )

    def run(self, responses: DataFrame) -> None:
        """Process the available responses from the stream."""
        self.consume(responses.filter(is_answered()))

    def read(self) -> DataFrame:
        """Return one row per city."""
        return self.table.read().drop("received_at", "bucket")

    def changes(self, batch: DataFrame) -> DataFrame:
        calls = batch.select(
            city_id("q").alias("city_id"), "response_id", "received_at", "body"
        )
        readings = flatten(calls).filter("timestamp_epoch IS NOT NULL")
        return self.combine(readings).select(
            *self.schema.names[:-1], self.bucket("city_id")
        )

    def combine(self, rows: DataFrame) -> DataFrame:
        return latest_per_group(
            rows, ["city_id"], "timestamp_epoch", "received_at", "response_id"
        )


class TemperatureTrends(BucketedUpsertJob):
    """The daytime temperature report, stored as daily totals for each city's latest dates.

    A city's window of latest dates only moves forward, so an evicted date is never needed again
    and the table is bounded at seven rows per city.
    """

    schema = struct_of(
        source_date=STRING,
        city_name=STRING,
        daytime_count=BIGINT,
        daily_temp_sum=DOUBLE,
        daily_temp_count=BIGINT,
        min_daily_temp=DOUBLE,
        max_daily_temp=DOUBLE,
        avg_daily_temp=DOUBLE,
        bucket=INT,
    )

    def run(self, observations: DataFrame) -> None:
        """Process the available observations from the stream."""
        self.consume(observations)

    def read(self) -> DataFrame:
        """Return the report as of the last batch."""
        return compute_daytime_temperatures(self.table.read())

    def changes(self, batch: DataFrame) -> DataFrame:
        return self._as_table_rows(compute_daily_totals(batch))

    def combine(self, rows: DataFrame) -> DataFrame:
        totals = merge_totals(rows.drop("avg_daily_temp", "bucket"))
        return self._as_table_rows(select_latest_dates(totals))

    def _as_table_rows(self, totals: DataFrame) -> DataFrame:
        derived_columns = {
            "avg_daily_temp": mean("daily_temp"),
            "bucket": self.bucket("city_name"),
        }
        return totals.withColumns(derived_columns).select(self.schema.names)
