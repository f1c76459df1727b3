"""Data retention and archival. Both jobs write new tables and leave their input unchanged.

Age is measured from the latest write in the input, so reruns are deterministic and a stalled
collector does not cause all data to expire.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    unix_micros,
    when,
)

from skyledger.functions.keys import key_date
from skyledger.functions.times import DAY_MICROS, date_partition, instant
from skyledger.operators.documents import slot_puts
from skyledger.operators.hours import CITY_DAY, hour_bitmasks
from skyledger.plans.transform import discovery
from skyledger.schemas import SLOT
from skyledger.sources.tables import write_table

RAW_RETENTION_DAYS = 30
ARCHIVE_AFTER_DAYS = 90


def _latest_micros(df: DataFrame, column: str) -> int:
    return df.agg(unix_micros(F.max(column))).first()[0] or 0


def expire_raw(
    puts: DataFrame,
    observations: DataFrame,
    folder: str,
    retention_days: int = RAW_RETENTION_DAYS,
) -> DataFrame:
    """Write the ``expired`` keys and the ``remaining`` puts, and return the expired keys.

    An expired key is flagged ``unprocessed`` if its slot was never loaded, indicating data loss.
    """
    as_of_micros = _latest_micros(puts, "last_modified")
    is_expired = col("last_modified") < instant(
        as_of_micros - retention_days * DAY_MICROS
    )
    candidate_observations = discovery.filter_by_slot_dates(
        observations, slot_puts(puts.filter(is_expired))
    )
    expired_inventory = (
        discovery.build_inventory(puts)
        .filter(is_expired)
        # Invalid keys all have a null slot, so fall back to the object key to avoid join skew.
        .withColumn("city_id", coalesce("city_id", "object_key"))
        .join(hour_bitmasks(candidate_observations, *CITY_DAY), CITY_DAY, "left")
        .selectExpr(
            "object_key",
            "last_modified",
            "size_bytes",
            f"int(({as_of_micros} - unix_micros(last_modified)) DIV {DAY_MICROS}) AS age_days",
            "status = 'ok' AND getbit(coalesce(hours, 0), hour) = 0 AS unprocessed",
        )
    )
    expired_df = write_table(expired_inventory, folder, "expired")
    remaining_df = puts.join(expired_df, "object_key", "left_anti")
    dated_df = remaining_df.withColumn("dt", date_partition(key_date()))
    write_table(dated_df, folder, "remaining", ["dt"], ["object_key"])
    return expired_df


def split_tiers(
    observations: DataFrame, folder: str, archive_after_days: int = ARCHIVE_AFTER_DAYS
) -> DataFrame:
    """Write the tables ``tiers/tier=archive`` and ``tiers/tier=live``, each by date; return both.

    One write makes both, so the table is read once and a rerun replaces the pair.
    """
    cutoff = instant(
        _latest_micros(observations, "processing_time")
        - archive_after_days * DAY_MICROS
    )
    tier = when(col("processing_time") < cutoff, "archive").otherwise("live")
    tiered_df = observations.withColumn("tier", tier)
    return write_table(tiered_df, folder, "tiers", ["tier", "source_date"], SLOT)


def summarize_tiers(tiers: DataFrame) -> DataFrame:
    """Return the row count, city count and processing time range per tier and date."""
    return tiers.groupBy("tier", "source_date").agg(
        count("*").alias("row_count"),
        count_distinct("city_id").alias("cities"),
        F.min("processing_time").alias("first_processing_time"),
        F.max("processing_time").alias("last_processing_time"),
    )
