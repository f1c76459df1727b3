"""Reconciliation of the processed table against the raw store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, struct, when

from skyledger.operators.documents import current_documents, flatten
from skyledger.operators.joins import bitmap_prefilter
from skyledger.plans.transform.discovery import filter_by_slot_dates
from skyledger.schemas import DOCUMENT_COLUMNS, SLOT
from skyledger.sources.scratch import materialize


def reconcile(puts: DataFrame, observations: DataFrame) -> DataFrame:
    """Count each landed slot's table rows and how many of them match its current document.

    Uses an inner join and adds slots with no rows afterwards, so that AQE can split heavily
    duplicated slots. It cannot split skewed partitions on the right side of a left outer join.
    Rows whose documents have expired are filtered out before the join's shuffle.
    """
    document_values = struct(*DOCUMENT_COLUMNS)
    slot_cols = [*SLOT, "put_id", "readable"]
    expected = flatten(current_documents(puts)).select(
        *slot_cols, document_values.alias("expected")
    )
    expected = materialize(expected, "expected-rows")
    is_match = col("readable") & document_values.eqNullSafe(col("expected"))
    candidates = bitmap_prefilter(
        filter_by_slot_dates(observations, expected), expected, SLOT
    )
    joined = candidates.join(expected.hint("merge"), SLOT)
    status = (
        when(~col("readable"), "unreadable")
        .when(col("table_rows") == 0, "pending")
        .when(col("matching_rows") == col("table_rows"), "match")
        .when(col("matching_rows") > 0, "mixed")
        .otherwise("differs")
    )
    return (
        joined.select(*slot_cols, is_match.alias("matches"))
        .unionByName(expected.select(slot_cols), allowMissingColumns=True)
        .groupBy(slot_cols)
        .agg(
            count("matches").alias("table_rows"),
            count_if("matches").alias("matching_rows"),
        )
        .withColumn("status", status)
        .drop("readable")
    )
