"""Provider and collector monitoring based on the request and response streams.

Rows may be duplicated or out of order. Late rows are kept by default; see ``deduplicate_stream``.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, unix_micros, window
from pyspark.sql.types import BooleanType

from skyledger.functions.text import city_id
from skyledger.functions.times import date_partition, utc_date
from skyledger.operators.ranking import latest_per_group
from skyledger.plans.ingestion.responses import is_answered, is_good
from skyledger.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, struct_of
from skyledger.sources.tables import Table
from skyledger.streaming.base import UpsertJob, deduplicate_stream

INCIDENT_GAP_MINUTES = 90
INVOCATION_LIMIT_SECONDS = 120

_REQUEST_COLUMNS = ["request_id", "config_id", "invoked_at"]
_CALL_LOG_SCHEMA = struct_of(
    response_id=BIGINT,
    request_id=BIGINT,
    received_at=TIMESTAMP,
    answered=BooleanType(),
    day=STRING,
)


def _day_partition(time_column: str) -> Column:
    return date_partition(utc_date(time_column)).alias("day")


class FetchHealth(UpsertJob):
    """Failure and latency metrics of API calls over one-hour windows sliding every 15 minutes."""

    schema = struct_of(
        window_start=TIMESTAMP,
        calls=BIGINT,
        failed_calls=BIGINT,
        timeouts=BIGINT,
        failure_rate=DOUBLE,
        avg_elapsed_ms=DOUBLE,
        max_elapsed_ms=INT,
        day=STRING,
    )

    def run(self, responses: DataFrame, lateness: str | None = None) -> None:
        """Process the available responses and upsert the affected windows."""
        calls = responses.select(
            "response_id",
            "received_at",
            "http_status",
            "elapsed_ms",
            is_good().alias("good"),
        )
        window_metrics = (
            deduplicate_stream(calls, "response_id", "received_at", lateness)
            .groupBy(window("received_at", "1 hour", "15 minutes"))
            .agg(
                count("*").alias("calls"),
                expr("count_if(NOT good) AS failed_calls"),
                expr("count_if(http_status IS NULL) AS timeouts"),
                expr("count_if(NOT good) / count(*) AS failure_rate"),
                avg("elapsed_ms").alias("avg_elapsed_ms"),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
            )
            .withColumns(
                {
                    "window_start": col("window.start"),
                    "day": _day_partition("window.start"),
                }
            )
        )
        self.consume(window_metrics.select(self.schema.names), "update")

    def read(self) -> DataFrame:
        """Return one row per window with at least one response."""
        return self.table.read().drop("day")

    def combine(self, rows: DataFrame) -> DataFrame:
        return latest_per_group(rows, ["window_start"], "calls")


class Outages(UpsertJob):
    """Sessionizes each city's failed calls into incidents, using ``INCIDENT_GAP_MINUTES`` as the gap.

    Failures in one tumbling window as long as the gap always share an incident, so they are
    pre-aggregated. The per-city window function then sees only a few rows per day, however many
    calls fail. Incidents are partitioned by end date, so a batch does not rewrite earlier ones.
    """

    schema = struct_of(
        city_id=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        failures=BIGINT,
        timeouts=BIGINT,
        day=STRING,
    )

    def run(self, responses: DataFrame, lateness: str | None = None) -> None:
        """Process the available responses. A late failure can merge two incidents into one."""
        failures = responses.filter(~is_answered()).select(
            "response_id", "received_at", "http_status", city_id("q").alias("city_id")
        )
        self.consume(
            deduplicate_stream(failures, "response_id", "received_at", lateness)
        )

    def read(self) -> DataFrame:
        """Return one row per incident, including ongoing ones."""
        return self.table.read().filter("failures > 0").drop("day")

    def changes(self, batch: DataFrame) -> DataFrame:
        return (
            batch.groupBy(
                "city_id", window("received_at", f"{INCIDENT_GAP_MINUTES} minutes")
            )
            .agg(
                F.min("received_at").alias("started_at"),
                F.max("received_at").alias("ended_at"),
                count("*").alias("failures"),
                expr("count_if(http_status IS NULL) AS timeouts"),
            )
            .select(*self.schema.names[:-1], _day_partition("ended_at"))
        )

    def reach(self, changed_partitions: list[str]) -> list[str]:
        start_day = str(date.fromisoformat(min(changed_partitions)) - timedelta(days=1))
        return [day for day in self.table.partitions() if day >= start_day]

    def combine(self, rows: DataFrame) -> DataFrame:
        city_window = Window.partitionBy("city_id").orderBy("started_at", "ended_at")
        previous_end = F.max("ended_at").over(
            city_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = unix_micros("started_at") - unix_micros(previous_end)
        incidents = (
            rows.filter("failures > 0")
            .withColumn("opens", gap_micros > INCIDENT_GAP_MINUTES * 60_000_000)
            .withColumn("incident", count_if("opens").over(city_window))
            .groupBy("city_id", "incident")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("failures").alias("failures"),
                F.sum("timeouts").alias("timeouts"),
            )
            .withColumn("day", _day_partition("ended_at"))
        )
        # If all of a day's incidents moved to the next day, a placeholder row forces its overwrite.
        emptied_days = rows.select("day").subtract(incidents.select("day"))
        return incidents.unionByName(emptied_days, allowMissingColumns=True)


def _with_offset_days(days: list[str], offset: int) -> list[str]:
    """Return ``days`` plus each of them shifted by ``offset`` days."""
    return [
        *days,
        *(str(date.fromisoformat(day) + timedelta(days=offset)) for day in days),
    ]


def _collect_distinct_days(rows: DataFrame) -> list[str]:
    return [row.day for row in rows.select("day").distinct().collect()]


class RequestCompletion(UpsertJob):
    """Joins requests with responses to count each invocation's calls within its time limit.

    Requests are written to the table immediately and responses to a separate call log, both
    partitioned by day. Each batch recomputes the counts of the affected requests, which the time
    limit confines to two days of either table. The stream is therefore stateless and never drops
    late data.
    """

    schema = struct_of(
        request_id=BIGINT,
        config_id=BIGINT,
        invoked_at=TIMESTAMP,
        calls=BIGINT,
        answered=BIGINT,
        last_received_at=TIMESTAMP,
        day=STRING,
    )

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.calls = Table(
            spark, f"{location}/calls", _CALL_LOG_SCHEMA, ["day"], ["request_id"]
        )

    def run(self, requests: DataFrame, responses: DataFrame) -> None:
        """Process the available data of both streams. A response may arrive before its request."""
        invocations = requests.select(*_REQUEST_COLUMNS, _day_partition("invoked_at"))
        enriched = responses.withColumns(
            {"answered": is_answered(), "day": _day_partition("received_at")}
        )
        calls = enriched.select(_CALL_LOG_SCHEMA.names)
        self.consume(invocations.unionByName(calls, allowMissingColumns=True))

    def read(self) -> DataFrame:
        """Return one row per request, including those without responses."""
        return self.table.read().drop("day")

    def changes(self, batch: DataFrame) -> DataFrame:
        self.table.recover()
        days = _collect_distinct_days(batch)
        new_calls = batch.filter("response_id IS NOT NULL")
        # A replayed batch is appended again and deduplicated on read, like any duplicate delivery.
        self.calls.append(new_calls)
        stored_requests = self.table.read(only=_with_offset_days(days, -1))
        updated_requests = stored_requests.join(
            new_calls.select("request_id").distinct(), "request_id", "left_semi"
        )
        new_requests = batch.filter("response_id IS NULL").select(
            *_REQUEST_COLUMNS, "day"
        )
        affected_requests = new_requests.union(
            updated_requests.select(*_REQUEST_COLUMNS, "day")
        ).distinct()

        call_log = (
            self.calls.read(only=_with_offset_days(_with_offset_days(days, -1), 1))
            .drop("day")
            .distinct()
        )
        join_condition = expr(
            "request_id = caller AND received_at >= invoked_at"
            f" AND received_at <= invoked_at + INTERVAL {INVOCATION_LIMIT_SECONDS} SECONDS"
        )
        matched = affected_requests.join(
            call_log.withColumnRenamed("request_id", "caller"), join_condition
        )
        call_counts = matched.groupBy(*_REQUEST_COLUMNS, "day").agg(
            count("*").alias("calls"),
            count_if("answered").alias("answered"),
            F.max("received_at").alias("last_received_at"),
        )
        return call_counts.union(
            new_requests.selectExpr("*", "0L", "0L", "timestamp(NULL)")
        )

    def combine(self, rows: DataFrame) -> DataFrame:
        return latest_per_group(rows, _REQUEST_COLUMNS, "calls")
