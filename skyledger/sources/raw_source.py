"""Common interface the transform uses to read a raw store, regardless of storage format."""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from skyledger.functions import keys
from skyledger.functions.times import DATE_PATTERN
from skyledger.operators.joins import lookup_join

log = logging.getLogger(__name__)

# Columns that uniquely identify a put (one version of an object).
VERSION_COLUMNS = ["object_key", "last_modified", "put_id"]

# Above this many dates, testing each key against every prefix costs more than data skipping saves.
_MAX_PREFIXES = 32


def day_of(spelling: str) -> date | None:
    """Parse a ``yyyy-M-d`` date with optional zero padding, returning ``None`` if it is invalid."""
    if not re.fullmatch(DATE_PATTERN, spelling, re.ASCII):
        return None
    try:
        return date(*map(int, spelling.split("-")))
    except ValueError:
        return None


def parse_partition_dates(folders: Iterable[str], location: str) -> list[str]:
    """Extract dates from ``dt=DATE`` folder names, skipping other folders with a warning."""
    dates = []
    for name in folders:
        if name.startswith("dt=") and day_of(name[3:]):
            dates.append(name[3:])
        else:
            log.warning(
                "skipping the folder %s of %s, which names no date", name, location
            )
    return dates


class RawSource(ABC):
    """A source of puts that can be read by date. Dates are given as they appear in object keys."""

    # Whether scanning many dates at once costs little more than scanning one.
    cheap_to_search = True

    @abstractmethod
    def dates(self) -> list[str]:
        """Return the dates that may have documents."""

    @abstractmethod
    def puts(self) -> DataFrame:
        """Return all puts, including superseded versions and those with invalid keys."""

    @abstractmethod
    def puts_on(self, dates: Collection[str]) -> DataFrame:
        """Return the puts for the given dates without scanning other date folders."""

    def with_bodies(self, selected_df: DataFrame, dates: Collection[str]) -> DataFrame:
        """Add ``body`` to the selected puts from these dates without shuffling any other bodies."""
        return lookup_join(
            self.puts_on(dates).select(*VERSION_COLUMNS, "body"),
            selected_df,
            VERSION_COLUMNS,
        )


def filter_by_date_prefix(puts_df: DataFrame, dates: Iterable[str]) -> DataFrame:
    """Filter puts to the given dates by key prefix, which enables data skipping in the scan."""
    prefixes = [f"{keys.RAW_PREFIX}{date_str}" for date_str in dates]
    if len(prefixes) > _MAX_PREFIXES:
        return puts_df.filter(
            f"substring_index(object_key, '/', 2) IN {tuple(prefixes)}"
        )
    return puts_df.filter(
        " OR ".join(f"startswith(object_key, '{p}/')" for p in prefixes) or "false"
    )


@dataclass(frozen=True)
class UnpartitionedRawSource(RawSource):
    """Raw source over a table of puts with no date partitioning. Dates are parsed from the keys."""

    rows: DataFrame

    def dates(self) -> list[str]:
        source_date = when(keys.is_slot_key(), keys.parse_slot_key()["source_date"])
        counts_by_date = dict(self.rows.groupBy(source_date).count().collect())
        if invalid_count := counts_by_date.pop(None, 0):
            log.warning(
                "skipping %d puts whose keys name no slot; see landing_inventory",
                invalid_count,
            )
        return list(counts_by_date)

    def puts(self) -> DataFrame:
        return self.rows

    def puts_on(self, dates: Collection[str]) -> DataFrame:
        return filter_by_date_prefix(self.rows, dates)
