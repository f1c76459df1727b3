"""Helpers for dates, wall-clock times and epoch hours, independent of the session time zone."""

import time

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_seconds,
    when,
)

HOUR = 3_600
DAY = 86_400
DAY_MICROS = DAY * 1_000_000

DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_WALL_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d"


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast only on a full pattern match; a plain cast also accepts ``2024`` or trailing text."""
    column = col(text) if isinstance(text, str) else text
    return when(column.rlike(rf"\A{pattern}\z"), column.try_cast(data_type))


def calendar_date(text: Column | str) -> Column:
    """Parse a ``yyyy-M-d`` date with optional zero padding; return null if it is invalid."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def wall_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm`` as ``timestamp_ntz``, so DST gaps cannot shift the value."""
    return _cast_if_matches(text, _WALL_TIME_PATTERN, "timestamp_ntz")


def local_time(timestamp: Column | str, zone: Column | str) -> Column:
    """Convert ``timestamp`` to local time in ``zone`` (a column or a literal time zone name)."""
    local_seconds = unix_seconds(from_utc_timestamp(timestamp, lit(zone)))
    return expr("TIMESTAMP_NTZ '1970-01-01'") + local_seconds * expr(
        "INTERVAL 1 SECOND"
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def date_partition(date: Column) -> Column:
    """Return a non-null partition value with bounded cardinality: the date, or ``undated``."""
    return coalesce(date.cast("string"), lit("undated"))


def date_of(epoch_hour: Column) -> Column:
    """Return the date of an epoch hour (hours since 1970, at 24 per day)."""
    return date_from_unix_date(floor(epoch_hour / 24).cast("int"))


def hour_of(epoch_hour: Column) -> Column:
    """Return the hour of day of an epoch hour (hours since 1970)."""
    return pmod(epoch_hour, lit(24)).cast("int")


def now_micros() -> int:
    """Return current epoch microseconds. Call once per run so retries and later writes match."""
    return time.time_ns() // 1_000


def instant(micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp literal."""
    return timestamp_micros(lit(micros).cast("bigint"))
