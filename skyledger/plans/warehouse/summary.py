"""Incrementally maintained daily summary table, aggregated by city and date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from skyledger.functions.times import calendar_date, date_partition, instant, now_micros
from skyledger.operators.slicing import time_slice_bounds
from skyledger.plans.reports.daily import compute_daily_totals, mean, merge_totals
from skyledger.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, struct_of
from skyledger.sources.tables import Table

_SCHEMA = struct_of(
    source_date=STRING,
    city_name=STRING,
    readings_count=BIGINT,
    temp_sum=DOUBLE,
    temp_count=BIGINT,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
    precipitation_sum=DOUBLE,
    visibility_sum=DOUBLE,
    visibility_count=BIGINT,
    last_processing_time=TIMESTAMP,
    week=STRING,
)
_WATERMARK_PREFIX = "through_"


def _week() -> Column:
    return date_partition(trunc(calendar_date("source_date"), "week"))


def _compute_totals(df: DataFrame) -> DataFrame:
    return compute_daily_totals(df).withColumn("week", _week()).select(_SCHEMA.names)


class DailySummary:
    """Mergeable daily totals, partitioned by week so late data rewrites only the affected weeks."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _SCHEMA, ["week"], ["source_date", "city_name"])

    def merge(self, load_id: str, observations: DataFrame) -> None:
        """Merge a batch of observations into the summary. Idempotent per ``load_id``."""
        self.table.merge(load_id, _compute_totals(observations), merge_totals)

    def catch_up(self, observations: DataFrame, num_batches: int = 1) -> None:
        """Merge rows newer than the watermark in ``num_batches`` batches, oldest first.

        Each batch's load ID holds its maximum ``processing_time``, which is also the watermark a
        restart resumes from, so run this between transform runs, not during one. Dates whose merged
        rows have since been corrected, rebuilt or removed by compaction are recomputed.
        """
        self.table.recover()
        watermark_steps = [
            step
            for step in self.table.journal.done_steps()
            if step.startswith(_WATERMARK_PREFIX)
        ]
        processing_time = col("processing_time")
        if watermark_steps:
            watermark = instant(
                max(
                    int(step.removeprefix(_WATERMARK_PREFIX))
                    for step in watermark_steps
                )
            )
            self._forget_removed(observations.filter(processing_time <= watermark))
            observations = observations.filter(processing_time > watermark)
        for cutoff in time_slice_bounds(observations, "processing_time", num_batches):
            self.merge(
                f"{_WATERMARK_PREFIX}{cutoff}",
                observations.filter(processing_time <= instant(cutoff)),
            )
            observations = observations.filter(processing_time > instant(cutoff))

    def _forget_removed(self, merged_df: DataFrame) -> None:
        """Recompute dates that lost rows after being merged. The count scans only one column."""
        stored_counts = (
            self.table.read().groupBy("source_date", "week").sum("readings_count")
        )
        current_counts = (
            merged_df.groupBy("source_date")
            .count()
            .select("source_date", _week(), "count")
        )
        if stale_rows := stored_counts.subtract(current_counts).collect():
            is_stale = col("source_date").isin([row.source_date for row in stale_rows])
            existing_df = self.table.read(only={row.week for row in stale_rows})
            updated_df = existing_df.filter(~is_stale).unionByName(
                _compute_totals(merged_df.filter(is_stale))
            )
            self.table.commit(
                f"recount-{now_micros()}", updated_df, instead_of=existing_df
            )

    def read(self) -> DataFrame:
        """Return the summary, equivalent to a full recomputation over all merged rows."""
        return self.table.read().select(
            "source_date",
            "city_name",
            "readings_count",
            mean("temp").alias("avg_temp"),
            "min_temp",
            "max_temp",
            col("precipitation_sum").alias("total_precipitation"),
            mean("visibility").alias("avg_visibility"),
            "last_processing_time",
        )
