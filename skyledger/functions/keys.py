"""Build, validate and parse object keys for the raw store and the processed folder.

Each key is validated with a single regex match. Its components are then extracted by delimiter,
which is much cheaper than running a regex for each component.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, format_string, regexp_replace, when

from skyledger.functions.text import city_id
from skyledger.functions.times import DATE_PATTERN
from skyledger.schemas import SLOT

# Key formats written by collectors and earlier loads.
RAW_FOLDER = "historical"
RAW_PREFIX = f"{RAW_FOLDER}/dt="
_LANDING_KEY = RAW_PREFIX + "%s/%s_%02d.json"
_RAW_KEY_PATTERN = rf"\A{RAW_PREFIX}[^/]*/[^/]*\z"
_DATED_KEY_PATTERN = rf"\A{RAW_PREFIX}{DATE_PATTERN}/[^/]*\z"
_SLOT_KEY_PATTERN = rf"\A{RAW_PREFIX}({DATE_PATTERN})/([^/]+)_0*(1?\d|2[0-3])\.json\z"
_DATA_FILE_PATTERN = (
    r"\Aprocessed/source_date=[^/]+/city_id=[^/]+/hour=[^/]+/[^/._][^/]*\.parquet\z"
)
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_value(key: str, depth: int, name: str) -> Column:
    """Extract the value after ``name=`` from the key's path segment at ``depth`` (1-based)."""
    segment = f"substring_index(substring_index({key}, '/', {depth}), '/', -1)"
    return expr(f"substring({segment}, length('{name}=') + 1)")


def slot_key(date: Column | str, city: Column | str, hour: Column | str) -> Column:
    """The key of a date, a city id and an hour: ``historical/dt=DATE/CITY_HH.json``."""
    return format_string(_LANDING_KEY, date, city, hour)


def landing_key() -> Column:
    """Build a fetched document's object key from the API call's ``dt``, ``q`` and ``hour``."""
    return slot_key("dt", city_id("q"), "hour")


def key_date(key: str = "object_key") -> Column:
    """Return a raw key's partition date, or null if it has no valid one."""
    return when(
        col(key).rlike(_DATED_KEY_PATTERN),
        _partition_value(key, 2, "dt").try_cast("date"),
    )


def is_slot_key(key: str = "object_key") -> Column:
    """Check whether a raw key has a valid date, a non-empty city and an hour from 0 to 23."""
    return (
        col(key).rlike(_SLOT_KEY_PATTERN)
        & _partition_value(key, 2, "dt").try_cast("date").isNotNull()
    )


def parse_slot_key(key: str = "object_key") -> dict[str, Column]:
    """Parse a key that passes ``is_slot_key`` into slot columns, keeping date and city verbatim."""
    filename = f"substring_index({key}, '/', -1)"
    suffix = f"substring_index({key}, '_', -1)"
    return {
        "source_date": _partition_value(key, 2, "dt"),
        "city_id": expr(f"left({filename}, length({filename}) - length({suffix}) - 1)"),
        "hour": expr(f"try_cast(substring_index({suffix}, '.', 1) AS int)"),
    }


def canonical_slot_key(key: str = "object_key") -> Column:
    """Normalize slot keys so ``x_5.json`` and ``x_05.json`` match; other keys are unchanged."""
    return regexp_replace(key, _SLOT_KEY_PATTERN, RAW_PREFIX + "$1/$2_$3.json")


def key_status(key: str = "object_key") -> Column:
    """Return ``ok`` for a valid slot key, otherwise the first reason the transform skips it."""
    return (
        when(is_slot_key(key), "ok")
        .when(~col(key).rlike(_RAW_KEY_PATTERN), "outside")
        .when(key_date(key).isNull(), "bad_date")
        .when(~col(key).endswith(".json"), "not_json")
        .otherwise("bad_name")
    )


def is_data_file(key: str = "object_key") -> Column:
    """Check if a processed key is a slot partition's Parquet file, not a marker or temp file."""
    return col(key).rlike(_DATA_FILE_PATTERN)


def partition_values(key: str = "object_key") -> dict[str, Column]:
    """Extract the three partition values from a data file's key without unescaping them."""
    return {
        name: _partition_value(key, depth, name)
        for depth, name in enumerate(SLOT, start=2)
    }
