"""Backfill existing rows with the provider fields that the transform drops.

Only date partitions that still have raw documents are rewritten. Files in other partitions lack
the new columns, which read as null. Within a rewritten partition, only rows that may match a
document are shuffled; the rest are copied without a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BooleanType

from skyledger.functions.times import now_micros
from skyledger.operators.documents import current_documents, with_document
from skyledger.operators.joins import bitmap_prefilter
from skyledger.plans.transform.discovery import collect_source_dates
from skyledger.schemas import BIGINT, DOUBLE, INT, OBSERVATIONS, SLOT, STRING, struct_of
from skyledger.session import configured
from skyledger.sources.scratch import materialized
from skyledger.sources.tables import PARTITION_BY_DATE, Table

# New column -> (field path in the document's hourly entry, data type).
ADDED_FIELDS = {
    "pm2_5": ("air_quality.pm2_5", DOUBLE),
    "o3": ("air_quality.o3", DOUBLE),
    "condition_text": ("condition.text", STRING),
    "condition_code": ("condition.code", INT),
    "is_day": ("is_day", INT),
    "snow_cm": ("snow_cm", DOUBLE),
}

_ENTRY_SCHEMA = struct_of(
    time_epoch=BIGINT,
    air_quality=struct_of(pm2_5=DOUBLE, o3=DOUBLE),
    condition=struct_of(text=STRING, code=INT),
    is_day=INT,
    snow_cm=DOUBLE,
)
_DOCUMENT_SCHEMA = struct_of(
    forecast=struct_of(forecastday=ArrayType(struct_of(hour=ArrayType(_ENTRY_SCHEMA))))
)
_WIDE_SCHEMA = struct_of(
    *OBSERVATIONS,
    **{name: dtype for name, (_, dtype) in ADDED_FIELDS.items()},
    backfilled=BooleanType(),
)
_READING_KEYS = [*SLOT, "timestamp_epoch"]
# Keep splits small: each write task sorts its input, which takes about 30x its Parquet size.
_SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
}


def _extract_first_entries(puts_df: DataFrame) -> DataFrame:
    """Extract the first hourly ``entry`` of each slot's latest document, if it has a timestamp."""
    entry_expr = "get(get(document.forecast.forecastday, 0).hour, 0)"
    return (
        with_document(current_documents(puts_df), _DOCUMENT_SCHEMA)
        .selectExpr(
            *SLOT,
            f"{entry_expr}.time_epoch AS timestamp_epoch",
            f"{entry_expr} AS entry",
        )
        .filter("timestamp_epoch IS NOT NULL")
    )


def _with_entries(df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Left join each row to its ``entry``, keeping each date's rows in a small number of tasks."""
    joined_df = bitmap_prefilter(df, entries_df, _READING_KEYS).join(
        entries_df.hint("merge"), _READING_KEYS, "left"
    )
    unmatched_df = bitmap_prefilter(df, entries_df, _READING_KEYS, "left_anti")
    return joined_df.hint("rebalance", *PARTITION_BY_DATE).unionByName(
        unmatched_df, allowMissingColumns=True
    )


class WideTable:
    """A date-partitioned copy of the processed table, extended with ``ADDED_FIELDS``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _WIDE_SCHEMA, PARTITION_BY_DATE, SLOT)
        self._narrow = Table(spark, path, OBSERVATIONS, PARTITION_BY_DATE, SLOT)

    def copy(self, observations: DataFrame) -> None:
        """Copy the observations into the table unchanged, unless the copy already completed."""
        journal = self.table.journal
        if not journal.is_done("claim") and self.table.partitions():
            raise ValueError(
                f"{self.table.path} holds another table; choose another folder"
            )
        journal.once("claim", lambda: None)
        journal.once("copy", lambda: self._narrow.replace_partitions(observations))

    def backfill(self, puts_df: DataFrame) -> int:
        """Backfill rows whose timestamp matches their slot's latest document and return the count.

        Idempotent: backfilled rows keep their values, even after their document expires. Slots
        missing from the table are not inserted.
        """
        self.table.recover()
        with materialized(_extract_first_entries(puts_df), "entries") as entries_df:
            pending_df = self.table.read(only=collect_source_dates(entries_df)).filter(
                "backfilled IS NOT TRUE"
            )
            candidates_df = bitmap_prefilter(pending_df, entries_df, _READING_KEYS)
            matched_df = candidates_df.join(
                entries_df.hint("merge"), _READING_KEYS, "left_semi"
            )
            counts_by_date = dict(matched_df.groupBy("source_date").count().collect())
            if counts_by_date:
                updates = {
                    name: expr(f"if(backfilled, {name}, entry.{field})")
                    for name, (field, _) in ADDED_FIELDS.items()
                }
                updates["backfilled"] = expr("backfilled IS TRUE OR entry IS NOT NULL")
                updated_df = _with_entries(
                    self.table.read(only=counts_by_date), entries_df
                ).withColumns(updates)
                with configured(self.table.spark, _SMALL_SPLITS):
                    self.table.commit(
                        f"backfill-{now_micros()}", updated_df, rebalance=False
                    )
        return sum(counts_by_date.values())

    def read(self) -> DataFrame:
        """Read all rows with the wide schema. ``backfilled`` flags rows with filled new columns."""
        return self.table.read().fillna(False, "backfilled")
