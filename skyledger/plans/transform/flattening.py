"""Flatten the whole raw store into rows or hourly entries, and validate its documents."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, desc, expr, when

from skyledger.functions.json_values import is_json_object
from skyledger.functions.keys import is_slot_key
from skyledger.operators import documents
from skyledger.operators.ranking import top_n_per_group
from skyledger.operators.series import READING_KEYS
from skyledger.schemas import DOCUMENT_COLUMNS, MEASURES, SLOT
from skyledger.sources.tables import write_split

log = logging.getLogger(__name__)


def flatten_objects(puts: DataFrame) -> DataFrame:
    """Return one row for each put that has a slot key and contains a JSON object."""
    flattened = documents.flatten(documents.slot_puts(puts)).filter("readable")
    return flattened.select("object_key", *SLOT, *DOCUMENT_COLUMNS)


def flatten_slots(puts: DataFrame) -> DataFrame:
    """Return one row per slot whose latest put is a JSON object, with no fallback to older puts."""
    flattened = documents.flatten(documents.current_documents(puts)).filter("readable")
    return flattened.select(*DOCUMENT_COLUMNS, *SLOT)


def flatten_hourly_entries(puts: DataFrame) -> DataFrame:
    """Explode the current documents into hourly entries, deduplicated by city and timestamp.

    Among duplicates, keep the first entry of the latest document.
    """
    entries = (
        documents.with_document(documents.current_documents(puts))
        .selectExpr(
            "*", "posexplode(document.forecast.forecastday) AS (day_number, day)"
        )
        .selectExpr("*", "posexplode(day.hour) AS (entry_number, entry)")
        .selectExpr(
            "city_id",
            *documents.PUT_ORDER,
            "day_number",
            "entry_number",
            *documents.document_columns("day", "entry"),
        )
        .filter("timestamp_epoch IS NOT NULL")
    )
    dedup_order = [*map(desc, documents.PUT_ORDER), "day_number", "entry_number"]
    return top_n_per_group(entries, READING_KEYS, dedup_order, 1, "rank").select(
        *READING_KEYS,
        "put_id",
        "city_name",
        "forecast_date",
        "observation_time",
        *MEASURES,
    )


@dataclass(frozen=True)
class ValidationResult:
    """The two outputs of ``validate_objects``, read back from storage, and their row counts."""

    accepted: DataFrame
    rejected: DataFrame
    accepted_count: int
    rejected_count: int


def validate_objects(puts: DataFrame, folder: str) -> ValidationResult:
    """Write each key's latest put to ``objects/verdict=accepted`` or, with why, ``=rejected``."""
    rejection_reason = (
        when(~is_slot_key(), "bad_key")
        .when(col("body") == "", "empty_body")
        .when(~is_json_object("body"), "not_json_object")
    )
    counts = Observation()
    validated = (
        documents.current_objects(puts)
        .select(
            "object_key",
            "put_id",
            "last_modified",
            rejection_reason.alias("reason"),
            "body",
        )
        .withColumn("verdict", expr("if(reason IS NULL, 'accepted', 'rejected')"))
        .observe(
            counts,
            expr("count_if(reason IS NULL) AS good"),
            expr("count(reason) AS bad"),
        )
    )
    written = write_split(validated, folder, "objects", "verdict")
    accepted_count = counts.get["good"]
    rejected_count = counts.get["bad"]
    log.info("accepted %d raw objects and rejected %d", accepted_count, rejected_count)
    return ValidationResult(
        written.filter("verdict = 'accepted'").drop("verdict", "reason"),
        written.filter("verdict = 'rejected'").drop("verdict"),
        accepted_count,
        rejected_count,
    )
