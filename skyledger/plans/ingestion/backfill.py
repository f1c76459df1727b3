"""Detect missed collector runs and plan backfill requests for missing hours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    floor,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    to_json,
    transform,
    translate,
    unix_seconds,
    xxhash64,
)

from skyledger.functions.times import HOUR, date_of, hour_of, instant, now_micros
from skyledger.operators.documents import slot_puts
from skyledger.operators.hours import city_day_bitmasks, hour_gaps, hour_bitmasks
from skyledger.plans.ingestion.events import is_scheduled
from skyledger.plans.ingestion.settings import ACCOUNT, DEFAULT_MAX_JOBS
from skyledger.schemas import COLLECTOR_CONFIGS, SLOT
from skyledger.sources.tables import write_table


def find_missed_runs(requests: DataFrame) -> DataFrame:
    """Return the gaps, in UTC hours, between each collector's consecutive scheduled runs."""
    epoch_hour = floor(unix_seconds("invoked_at") / HOUR)
    scheduled_runs = requests.filter(is_scheduled()).withColumns(
        {"date": date_of(epoch_hour), "hour": hour_of(epoch_hour)}
    )
    return hour_gaps(
        hour_bitmasks(scheduled_runs, "config_id", "date"), "config_id"
    ).select(
        "config_id",
        timestamp_seconds(col("first_missing") * HOUR).alias("gap_start"),
        col("missing_hours").alias("missed_hours"),
    )


def plan_backfill(
    observations: DataFrame, puts: DataFrame, batch_size: int = DEFAULT_MAX_JOBS
) -> DataFrame:
    """Batch each city's missing hours (neither processed nor landed) into list events, oldest first.

    Gaps stay as ranges while they are indexed and split at batch boundaries. They are expanded to
    individual hours only within a batch.
    """
    existing_slots = observations.select(SLOT).union(slot_puts(puts).select(SLOT))
    gaps = hour_gaps(city_day_bitmasks(existing_slots), "city_id")
    city_window = Window.partitionBy("city_id").orderBy("last_missing")
    batch_indices = f"sequence(start DIV {batch_size}, (stop - 1) DIV {batch_size})"
    batch_ranges = (
        gaps.withColumn("stop", F.sum("missing_hours").over(city_window))
        .withColumn("start", col("stop") - col("missing_hours"))
        .selectExpr("*", f"explode({batch_indices}) AS n")
        .selectExpr(
            "city_id",
            "int(n + 1) AS batch",
            f"first_missing + greatest(n * {batch_size} - start, 0) AS first_hour",
            f"last_missing - greatest(stop - (n + 1) * {batch_size}, 0) AS last_hour",
        )
    )
    hours = sort_array(flatten(collect_list(sequence("first_hour", "last_hour"))))
    jobs = transform(
        "hours",
        lambda n: struct(
            date_of(n).cast("string").alias("date"), hour_of(n).alias("hour")
        ),
    )
    return (
        batch_ranges.groupBy("city_id", "batch")
        .agg(hours.alias("hours"))
        .select(
            "city_id",
            "batch",
            size("hours").alias("job_count"),
            to_json(struct(jobs.alias("jobs"))).alias("payload"),
        )
    )


def build_backfill_requests(plan: DataFrame) -> DataFrame:
    """Add request columns to the plan, assigning each batch to its city's backfill collector."""
    return plan.withColumns(
        {
            "request_id": xxhash64("city_id", "payload"),
            "config_id": xxhash64("city_id"),
            "invoked_at": instant(now_micros()),
        }
    )


def build_backfill_configs(plan: DataFrame) -> DataFrame:
    """Build the collector configs for ``build_backfill_requests``.

    There is one collector per city, so a request fetches only its own city. The API key, provider
    and raw store are left null so the configs are safe to persist; see ``with_account``.
    """
    collectors = plan.groupBy(xxhash64("city_id").alias("config_id")).agg(
        translate(F.min("city_id"), "_", " ").alias("cities"),
        F.max("job_count").cast("string").alias("max_backfill_events"),
    )
    null_account_cols = dict.fromkeys(ACCOUNT, lit(None).cast("string"))
    return collectors.withColumns(null_account_cols).select(COLLECTOR_CONFIGS.names)


def write_backfill(plan: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the plan as the ``configs`` and ``requests`` tables for the fetch and landing jobs."""
    requests = write_table(build_backfill_requests(plan), folder, "requests")
    return write_table(build_backfill_configs(requests), folder, "configs"), requests
