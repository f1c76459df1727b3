"""Discover pending work by comparing landed documents with processed data."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lit,
    octet_length,
    row_number,
    struct,
    substring_index,
    when,
)

from skyledger.functions import keys
from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.text import percent_decode, parse_unsigned_int
from skyledger.functions.times import calendar_date
from skyledger.operators.documents import PUT_ORDER, current_documents, slot_puts
from skyledger.operators.hours import CITY_DAY, hour_bitmasks
from skyledger.schemas import SLOT
from skyledger.sources.raw_folder import RawFolder
from skyledger.sources.raw_source import RawSource, day_of
from skyledger.sources.scratch import materialize, materialize_with_metrics

DEFAULT_MAX_DAYS = 7


def build_inventory(puts: DataFrame) -> DataFrame:
    """Return one row per raw key with its put count, latest put, status and slot, if valid."""
    slot_columns = {
        name: when(col("status") == "ok", column)
        for name, column in keys.parse_slot_key().items()
    }
    return (
        puts.withColumn(
            "size_bytes", evaluate_once(octet_length("body").cast("bigint"))
        )
        .groupBy("object_key")
        .agg(
            count("*").alias("puts"),
            F.max(struct(*PUT_ORDER, "size_bytes")).alias("last"),
        )
        .select(
            "object_key", "puts", "last.put_id", "last.last_modified", "last.size_bytes"
        )
        .withColumn("status", keys.key_status())
        .withColumns(slot_columns)
    )


def parse_keys(puts: DataFrame) -> DataFrame:
    """Parse each distinct slot key and flag whether it matches its slot's ``standard_key``.

    A non-standard key, such as one without zero padding, creates a duplicate for its city and hour.
    """
    parsed = slot_puts(puts.select("object_key").distinct())
    padded_date = calendar_date("source_date").cast("string")
    return parsed.select(
        "object_key",
        substring_index("object_key", "/", -1).alias("file_name"),
        *SLOT,
        keys.slot_key(padded_date, "city_id", "hour").alias("standard_key"),
    ).withColumn("is_standard", col("object_key") == col("standard_key"))


def get_processed_slots(listing: DataFrame) -> DataFrame:
    """Return the slots that have data files in a listing of the processed folder.

    Partition values are percent-decoded first, or an escaped city would never count as processed.
    """
    return (
        listing.filter(keys.is_data_file())
        .withColumns(keys.partition_values())
        .filter(
            (col("source_date") != keys.NULL_PARTITION)
            & (col("city_id") != keys.NULL_PARTITION)
        )
        .groupBy(
            percent_decode("source_date").alias("source_date"),
            percent_decode("city_id").alias("city_id"),
            parse_unsigned_int("hour").alias("hour"),
        )
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("last_modified").alias("last_modified"),
        )
        .filter("hour IS NOT NULL")
    )


def find_unprocessed_slots(puts: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the latest put of each landed slot that has no data file in the listing."""
    pending = current_documents(puts).join(
        get_processed_slots(listing), SLOT, "left_anti"
    )
    return pending.select(*SLOT, "object_key", "put_id", "last_modified")


def collect_source_dates(slots: DataFrame) -> list[str]:
    """Collect the slots' distinct ``source_date`` strings (up to four per calendar date)."""
    return [row.source_date for row in slots.select("source_date").distinct().collect()]


def filter_by_dates(df: DataFrame, source_dates: Iterable[str]) -> DataFrame:
    """Filter to ``source_dates``, using literals to prune partitions and row groups."""
    date_literals = ", ".join(f"'{source_date}'" for source_date in source_dates)
    return df.filter(f"source_date IN ({date_literals})" if date_literals else "false")


def filter_by_slot_dates(observations: DataFrame, slots: DataFrame) -> DataFrame:
    """Filter observations to the dates of landed ``slots``, pruning years of data to weeks."""
    return filter_by_dates(observations, collect_source_dates(slots))


def exclude_processed_slots(slots: DataFrame, observations: DataFrame) -> DataFrame:
    """Return rows whose slot has no observation, deduplicating observations before the shuffle."""
    return slots.join(observations.select(SLOT).distinct(), SLOT, "left_anti")


def find_pending_hours(landed_slots: DataFrame, observations: DataFrame) -> DataFrame:
    """Return a bitmask of unprocessed hours for each date and city with pending slots.

    Subtracting ``hour_bitmasks`` shuffles one row per city and date instead of one per slot.
    """
    processed = hour_bitmasks(observations, *CITY_DAY).withColumnRenamed(
        "hours", "processed"
    )
    return (
        hour_bitmasks(landed_slots, *CITY_DAY)
        .join(processed, CITY_DAY, "left")
        .selectExpr(*CITY_DAY, "hours & ~coalesce(processed, 0) AS hours")
        .filter("hours != 0")
    )


def count_backlog_by_date(
    puts: DataFrame, observations: DataFrame, max_days: int = DEFAULT_MAX_DAYS
) -> DataFrame:
    """Count pending slots for each of the latest ``max_days`` calendar dates that have any."""
    landed_slots = slot_puts(puts)
    latest_dates = (
        find_pending_hours(
            landed_slots, filter_by_slot_dates(observations, landed_slots)
        )
        .groupBy(calendar_date("source_date").alias("calendar_date"))
        .agg(
            F.sum(bit_count("hours")).alias("pending_slots"),
            count_distinct("city_id").alias("cities"),
        )
        .orderBy(desc("calendar_date"))
        .limit(max_days)
    )
    # Unpartitioned windows are safe here because the limit bounds their input.
    date_window = Window.orderBy(desc("calendar_date"))
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return latest_dates.select(
        "calendar_date",
        row_number().over(date_window).alias("date_rank"),
        "pending_slots",
        "cities",
        F.sum("pending_slots").over(unbounded_window).alias("total_pending"),
    )


def validate_max_days(max_days: int) -> int:
    """Return ``max_days``, raising ``ValueError`` if it is less than 1."""
    if max_days < 1:
        raise ValueError(f"max_days must be at least 1, not {max_days}")
    return max_days


def batch_dates_newest_first(
    source_dates: Iterable[str], max_days: int
) -> list[list[str]]:
    """Group date strings into batches of up to ``max_days`` calendar dates, newest first."""
    dates_by_day: dict[date, list[str]] = {}
    for source_date in sorted(source_dates):
        dates_by_day.setdefault(day_of(source_date), []).append(source_date)
    days = sorted(dates_by_day, reverse=True)
    return [
        [
            source_date
            for day in days[start : start + max_days]
            for source_date in dates_by_day[day]
        ]
        for start in range(0, len(days), max_days)
    ]


def materialize_slots_with_dates(slots: DataFrame) -> tuple[DataFrame, list[str]]:
    """Materialize landed slots and return them with their distinct ``source_date`` values."""
    materialized_slots, metrics = materialize_with_metrics(
        slots, "pending", dates=collect_set("source_date")
    )
    return materialized_slots, list(metrics["dates"])


def find_latest_pending(
    raw: RawSource, max_days: int, find_pending: Callable[[list[str]], DataFrame]
) -> tuple[DataFrame, list[str]]:
    """Return pending rows and their dates for the latest ``max_days`` calendar dates with any.

    Dates go to ``find_pending`` newest first, in batches of the number still needed, so no date
    older than the last one selected is scanned. If the source is cheap to search, the second batch
    covers all remaining dates instead.
    """
    remaining_days, batch_size = (
        batch_dates_newest_first(raw.dates(), 1) or [[]],
        max_days,
    )
    pending_batches, pending_dates = [], []
    while remaining_days and batch_size > 0:
        slots, dates = materialize_slots_with_dates(
            find_pending(
                [
                    source_date
                    for day in remaining_days[:batch_size]
                    for source_date in day
                ]
            )
        )
        pending_batches.append(slots)
        pending_dates += dates
        remaining_days, batch_size = remaining_days[batch_size:], max_days - len(
            batch_dates_newest_first(pending_dates, 1)
        )
        if batch_size > 0 and raw.cheap_to_search:
            batch_size = len(remaining_days)
    selected_dates = next(iter(batch_dates_newest_first(pending_dates, max_days)), [])
    return (
        filter_by_dates(reduce(DataFrame.union, pending_batches), selected_dates),
        selected_dates,
    )


def find_pending_files(
    folder: RawFolder, listing: DataFrame, max_days: int = DEFAULT_MAX_DAYS
) -> DataFrame:
    """Return raw files whose slot has no data file in ``listing``.

    Only the latest ``max_days`` dates with such files are included; older date folders are not
    opened. Rows are puts in the format ``TransformJob`` accepts, plus their slot, ``size_bytes``
    and ``date_rank`` (1 is the latest date).
    """
    validate_max_days(max_days)
    processed_slots = materialize(
        get_processed_slots(listing).select(SLOT), "listed-slots"
    )

    def find_pending(dates: list[str]) -> DataFrame:
        files = slot_puts(folder.puts_on(dates).drop("body"))
        return files.join(filter_by_dates(processed_slots, dates), SLOT, "left_anti")

    files, dates = find_latest_pending(folder, max_days, find_pending)
    sorted_days = lit(
        [str(day_of(day[0])) for day in batch_dates_newest_first(dates, 1)]
    ).cast("array<date>")
    date_rank = array_position(sorted_days, calendar_date("source_date")).cast("int")
    return folder.with_bodies(files.withColumn("date_rank", date_rank), dates)
