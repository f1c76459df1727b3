"""String helpers for config values: trimming, number parsing, city lists and city IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    contains,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    transform,
    try_url_decode,
    when,
)

_OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def trimmed(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITE_SPACE, "")


def parse_unsigned_int(text: Column | str) -> Column:
    """Parse a string of ASCII digits as an int; return null for other input or on overflow."""
    return regexp_substr(text, lit(r"\A\d+\z")).try_cast("int")


def city_names(city_list: Column | str) -> Column:
    """Split on commas into trimmed, non-empty entries, preserving order and duplicates."""
    entries = transform(split(coalesce(city_list, lit("")), ","), trimmed)
    return F.filter(entries, lambda entry: entry != "")


def city_id(name: Column | str) -> Column:
    """Derive a city's ID by lowercasing its name and replacing spaces with underscores."""
    return replace(lower(name), lit(" "), lit("_"))


def percent_decode(text: Column | str) -> Column:
    """Decode each ``%XX`` escape once, preserving plus signs and other percent signs."""
    escaped = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    decoded = try_url_decode(replace(escaped, lit("+"), lit("%2B")))
    return coalesce(when(contains(text, lit("%")), decoded), text)
