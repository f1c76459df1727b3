"""Exact deduplication against a persistent index of digests.

The index is a Parquet table, bucketed and sorted by digest. A new batch is aggregated to one row
per digest and anti-joined with the index by sort-merge, and the remaining rows are appended. Only
the batch's digests are shuffled. The texts and the index are never shuffled, regardless of size.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from skyledger.llm.text import ascii_lower, digest
from skyledger.sources import filesystem
from skyledger.sources.scratch import materialize, materialized


class DigestIndex:
    """Persistent index that maps each text's digest to the id of the retained document.

    ``buckets`` bounds the parallelism of every later batch and is fixed when the index is created;
    it defaults to the session's number of shuffle partitions. Any session can reopen the index
    from its ``location``. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        bucket_count_path = f"{filesystem.make_folder(spark, location)}/buckets.txt"
        if not filesystem.exists(spark, bucket_count_path):
            num_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            filesystem.create_text_file(spark, bucket_count_path, str(num_buckets))
        self.buckets = int(filesystem.read_text(spark, bucket_count_path))
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index at {location} has {self.buckets} buckets, not {buckets}"
            )

        table_path = filesystem.qualified_path(
            spark, filesystem.make_folder(spark, f"{location}/rows")
        )
        self.table = (
            f"digest_index_{hashlib.sha256(table_path.encode()).hexdigest()[:24]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION :folder""",
            args={"folder": table_path},
        )

    def entries(self) -> DataFrame:
        """Return the ``digest`` and ``keep_id`` of every text in the index."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, groups: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        return self._merged(groups, "left_anti")

    def _merged(self, groups: DataFrame, how: str) -> DataFrame:
        repartitioned = groups.repartition(self.buckets, "digest")
        return repartitioned.join(self.entries().hint("merge"), "digest", how)

    def admit(self, docs: DataFrame) -> DataFrame:
        """Add a batch of documents to the index and flag the rows to keep.

        Texts are duplicates if they are identical after ASCII lowercasing; null counts as empty.
        An already indexed text keeps its existing document. A new text keeps the document with the
        largest ``doc_id``, with null ids ranking lowest. Duplicate rows are each counted and get
        the same result. An empty batch is a no-op. The operation is idempotent: rerunning a batch,
        even after a partial failure, gives the same result.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the batch's rows with this text), ``kept``
        and ``digest``.
        """
        hashed = docs.select("doc_id", digest(ascii_lower(col("text"))).alias("digest"))
        doc_digests = materialize(hashed, "digests")
        aggregated = doc_digests.groupBy("digest").agg(
            F.max("doc_id").alias("largest_id"), count("*").alias("group_size")
        )
        with materialized(aggregated, "digest-groups") as groups:
            self.unseen(groups.select("digest", "largest_id")).write.insertInto(
                self.table
            )
            # Materialize so the join below has two plain shuffles and a skewed digest can be split.
            indexed_groups = materialize(
                self._merged(groups.drop("largest_id"), "inner"), "keepers"
            )
        is_kept = col("doc_id").eqNullSafe(col("keep_id"))
        return doc_digests.join(indexed_groups, "digest").select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
        )
