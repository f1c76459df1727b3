"""Storage audits, deduplication and compaction for the processed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from skyledger.functions.keys import partition_values, is_data_file
from skyledger.operators import sizing
from skyledger.operators.documents import current_documents, flatten
from skyledger.schemas import DOCUMENT_COLUMNS, OBSERVATIONS, SLOT
from skyledger.sources.listing import list_files
from skyledger.sources.scratch import materialize_with_metrics
from skyledger.sources.tables import PARTITION_BY_DATE, write_table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def audit_file_sizes(
    listing: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Report data file counts and sizes per date partition, along with the target file count."""
    total_bytes = F.sum("size_bytes")
    return (
        listing.filter(is_data_file())
        .withColumns(partition_values())
        .groupBy(SLOT)
        .agg(count("*").alias("in_folder"), total_bytes.alias("size_bytes"))
        .groupBy("source_date")
        .agg(
            F.sum("in_folder").alias("files"),
            total_bytes.alias("total_bytes"),
            count("*").alias("folders"),
            count_if(col("in_folder") > 1).alias("crowded_folders"),
            (total_bytes / F.sum("in_folder")).alias("avg_bytes"),
            greatest(ceil(total_bytes / target_bytes), lit(1)).alias("target_files"),
        )
    )


def measure_parquet_savings(puts: DataFrame, folder: str) -> DataFrame:
    """Write readable current documents to ``trial`` and compare JSON and Parquet sizes per date.

    ``saving`` can be negative for dates with few documents, as a Parquet footer takes kilobytes.
    """
    readable_df = flatten(current_documents(puts)).filter("readable")
    trial_df = readable_df.select(
        *DOCUMENT_COLUMNS, *SLOT, octet_length("body").alias("json_bytes")
    )
    json_sizes = (
        write_table(trial_df, folder, "trial", PARTITION_BY_DATE, SLOT)
        .groupBy("source_date")
        .agg(count("*").alias("documents"), F.sum("json_bytes").alias("json_bytes"))
    )
    parquet_sizes = (
        list_files(puts.sparkSession, f"{folder}/trial")
        .groupBy(
            regexp_extract("object_key", "source_date=([^/]+)/", 1).alias("source_date")
        )
        .agg(F.sum("size_bytes").alias("parquet_bytes"))
    )
    savings_ratio = 1 - col("parquet_bytes") / col("json_bytes")
    return json_sizes.join(parquet_sizes, "source_date").withColumn(
        "saving", savings_ratio
    )


def deduplicate_slots(observations: DataFrame) -> DataFrame:
    """Return the latest processed row per slot, with the slot's original row count as ``copies``.

    Ties go to the row with the greatest document values. A single shuffle clusters rows by date
    for writing. Only skewed city/date groups are pre-aggregated, so that a hot key does not
    overload a task.
    """
    counted_df = observations.select(
        *OBSERVATIONS.names, lit(1).cast("long").alias("copies")
    )
    preaggregated_df, _ = sizing.reduce_skewed_groups(
        counted_df, ["source_date", "city_id"], _select_latest_per_slot
    )
    return _select_latest_per_slot(_repartition_by_date(preaggregated_df), "part")


def _select_latest_per_slot(rows: DataFrame, *dealt_by: str) -> DataFrame:
    """Keep each slot's latest row. Pass partitioning columns as ``dealt_by`` to avoid a shuffle."""
    return (
        rows.groupBy(*SLOT, *dealt_by)
        .agg(
            F.max(struct("processing_time", *DOCUMENT_COLUMNS)).alias("kept"),
            F.sum("copies").alias("copies"),
        )
        .select("*", "kept.*")
        .select(*OBSERVATIONS.names, "copies")
    )


def _repartition_by_date(rows: DataFrame) -> DataFrame:
    """Range-partition by date, salting oversized dates with ``part`` to bound the task size."""
    date_counts = rows.groupBy(col("source_date").alias("date")).count()
    date_counts, metrics = materialize_with_metrics(
        date_counts, "date-sizes", total=F.sum("count")
    )
    salt = pmod(xxhash64(*SLOT), ceil(col("count") / sizing.ROWS_PER_TASK))
    num_partitions = sizing.tasks_for(rows.sparkSession, metrics["total"] or 0)
    return (
        rows.join(broadcast(date_counts), col("source_date").eqNullSafe(col("date")))
        .select(*rows.columns, salt.alias("part"))
        .repartitionByRange(num_partitions, "source_date", "part")
    )


def compact(observations: DataFrame, folder: str) -> DataFrame:
    """Write a deduplicated ``processed`` table, routing rows without a slot to ``set_aside``.

    Returns the new table. The source is never modified, so it stays intact if the job fails.
    """
    has_slot = col("city_id").isNotNull() & col("hour").isNotNull()
    write_table(observations.filter(~has_slot).hint("rebalance"), folder, "set_aside")
    deduplicated_df = deduplicate_slots(observations.filter(has_slot))
    return write_table(
        deduplicated_df, folder, "processed", PARTITION_BY_DATE, SLOT, rebalance=False
    )
