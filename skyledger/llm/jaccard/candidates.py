"""Join signatures into candidate cells, such that any two similar sets share at least one cell.

Signatures are ordered by the number of sets that contain them. The first signature that two
similar sets share is within the first ``quota`` signatures of each (prefix filtering), so a set is
assigned only to the cells of its rarest signatures, and boilerplate generates no candidates. A cell
is keyed by its *leader*, the smallest set id with the signature. The hundreds of signatures shared
by a group of near duplicates therefore collapse into one cell.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_set, count, desc

from skyledger.llm import arrays
from skyledger.llm.jaccard.signatures import PartEnum
from skyledger.sources.scratch import materialize, materialized

_SHINGLES_PER_SLICE = 2**17


def shingle_table(docs: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return ``id``, ``doc_id``, ``size`` and ``shingles``; ``docs`` needs a ``novelty`` column.

    Ids increase with novelty, so that a leader is near the centre of its group. They are unique,
    but stable only once the table is materialized.
    """

    @arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = map(scheme.shingle_sets, arrays.slices(texts))
        return pa.concat_arrays(
            [
                arrays.as_lists(hashes.view(np.int64), offsets)
                for hashes, offsets in sets
            ]
        )

    return docs.withColumn("shingles", hash_shingles("text")).selectExpr(
        "shiftleft(bigint(novelty * 127), 56) + monotonically_increasing_id() AS id",
        "doc_id",
        "bigint(size(shingles)) AS size",
        "shingles",
    )


def _compute_signatures(
    scheme: PartEnum, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in arrays.runs(
            batch["size"].to_numpy() + 32, _SHINGLES_PER_SLICE
        ):
            hashes, offsets = arrays.from_lists(batch["shingles"][start:end])
            band_signatures = scheme.sign(hashes.view(np.uint64), offsets)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(start + band_signatures.owner),
                    "visiting": band_signatures.visiting > 0,
                    "surplus": band_signatures.surplus,
                    "signatures": arrays.as_lists(
                        band_signatures.signatures.view(np.int64),
                        band_signatures.offsets,
                    ),
                }
            )


def assign_candidate_cells(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return ``id`` and the ``leaders`` of its cells for every set that may have a match."""
    band_signatures = sets.select("id", "size", "shingles").mapInArrow(
        partial(_compute_signatures, scheme),
        "id long, visiting boolean, surplus long, signatures array<long>",
    )
    postings = band_signatures.selectExpr(
        "id", "visiting", "surplus", "explode(signatures) AS signature"
    )
    signature_counts = postings.groupBy("signature").agg(
        count("*").alias("holders"), F.min("id").alias("leader")
    )
    # Materialize so the join has two plain shuffles and a skewed signature can be split.
    with materialized(
        signature_counts.filter("holders > 1"), "shared-signatures"
    ) as shared_signatures:
        shared_postings = postings.join(shared_signatures, "signature")
        grouped = shared_postings.groupBy(
            "id", "visiting", "surplus", "holders", "leader"
        )
        frequency_window = Window.partitionBy("id", "visiting").orderBy(
            desc("holders"), desc("leader")
        )
        cumulative_counts = grouped.count().withColumn(
            "passed", F.sum("count").over(frequency_window)
        )
        cells_by_set = cumulative_counts.filter("passed > surplus").groupBy("id")
        return materialize(
            cells_by_set.agg(collect_set("leader").alias("leaders")), "cells"
        )
