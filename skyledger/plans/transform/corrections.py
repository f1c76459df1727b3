"""Apply corrections from documents re-landed after processing, which the daily transform skips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import instant, now_micros
from skyledger.operators.documents import current_documents, flatten, slot_puts
from skyledger.plans.transform import discovery
from skyledger.plans.transform.store import LoadReport
from skyledger.schemas import DOCUMENT_COLUMNS, SLOT
from skyledger.sources.scratch import materialized
from skyledger.sources.tables import Table


def get_corrected_rows(puts: DataFrame, observations: DataFrame) -> DataFrame:
    """Return a new row per slot whose current document is readable and newer than all its rows."""
    processed = (
        discovery.filter_by_slot_dates(observations, slot_puts(puts))
        .groupBy(SLOT)
        .agg(F.max("processing_time").alias("processed_at"))
    )
    updated = (
        current_documents(puts)
        .join(processed, SLOT)
        .filter("last_modified > processed_at")
    )
    return flatten(updated).filter("readable").select(*DOCUMENT_COLUMNS, *SLOT)


def apply_corrections(puts: DataFrame, table: Table) -> LoadReport:
    """Replace each corrected slot's rows with one new row, rewriting only affected partitions.

    Idempotent: new rows are stamped with the run time, so a rerun finds nothing to correct.
    """
    table.recover()
    run_time = now_micros()
    existing_rows = table.read()
    with materialized(
        get_corrected_rows(puts, existing_rows), "corrections"
    ) as corrections:
        counts_by_date = dict(corrections.groupBy("source_date").count().collect())
        if counts_by_date:
            partition_columns = list(table.partition_by)
            partition_rows = discovery.filter_by_dates(existing_rows, counts_by_date)
            if partition_columns != ["source_date"]:
                affected_partitions = corrections.select(partition_columns).distinct()
                partition_rows = partition_rows.join(
                    affected_partitions, partition_columns, "left_semi"
                )
            new_rows = corrections.withColumn("processing_time", instant(run_time))
            merged_rows = partition_rows.join(
                corrections, SLOT, "left_anti"
            ).unionByName(new_rows)
            table.commit(f"corrections-{run_time}", merged_rows)
    return LoadReport(run_time, written=sum(counts_by_date.values()))
