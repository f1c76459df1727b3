"""Finding short benchmark items inside long documents, with built-in functions only.

An item's containment in a document is the share of its distinct word shingles that the document
has too. Its MinHash sketch is its smallest shingle hashes, and the share of the sketch found in a
document estimates that containment whatever the document's length.

Items are partitioned by size, in powers of two. A partition's sketches are a little longer than
the number of shingles that its largest item may lack and still reach the threshold. So a
contained item always shows in its sketch, and the search misses nothing. Candidates are then
verified on the shingles themselves. A shingle is shuffled only if some item has its hash.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyledger.operators.joins import lookup_join, prepare_for_skew_join
from skyledger.sources.scratch import materialize, materialized

# Sketch entries beyond those that may be missing; one stock phrase then makes no candidate.
MIN_SKETCH_HITS = 3
# The session's partitions suit the corpus, and would cut a benchmark into files of a few rows.
ITEM_BYTES_PER_TASK = 2**20

_WORD = r"[\p{L}\p{M}\p{N}]+"


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD), 0)


def _shingles(
    rows: DataFrame, width: int, narrower: Sequence[int] = ()
) -> tuple[DataFrame, Column, Column]:
    """A row per width and place in each ``text``, and expressions for that shingle and its hash."""
    rows = rows.withColumn("words", _words())
    parts = [get("words", col("place") + step) for step in range(width)]
    span = lit(width)
    if narrower:
        rows, span = rows.withColumn("span", explode(lit([*narrower, width]))), col(
            "span"
        )
        parts = [when(span > step, part) for step, part in enumerate(parts)]
    last = greatest(F.size("words") - span, lit(0))
    places = explode(when(F.size("words") > 0, sequence(lit(0), last)))
    exploded = rows.withColumn("place", places)
    return (
        exploded,
        concat_ws(" ", *parts).alias("shingle"),
        xxhash64(*parts).alias("hash"),
    )


def _max_missing_shingles(size: str, threshold: Fraction) -> Column:
    spare = 1 - threshold
    return expr(f"({size}) * {spare.numerator} div {spare.denominator}")


def _benchmark_task_count(benchmark: DataFrame) -> int:
    """How many tasks, and so files, the tables that derive from the benchmark alone are worth."""
    (total,) = benchmark.agg(F.sum(octet_length("text"))).first()
    return 1 + (total or 0) // ITEM_BYTES_PER_TASK


def _short_item_widths(benchmark: DataFrame, width: int) -> list[int]:
    """The different word counts of the items that do not fill a shingle."""
    counts = benchmark.select(F.size(_words()).alias("words"))
    short = counts.filter(col("words").between(1, width - 1)).distinct()
    return sorted(row.words for row in short.collect())


def _item_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    """Every distinct ``shingle`` of every ``item``, with its ``hash`` and the item's ``size``."""
    item = struct("item_id", xxhash64("text").alias("version")).alias("item")
    places, shingle, hashed = _shingles(benchmark.select(item, "text"), width)
    distinct = places.select("item", shingle, hashed).distinct()
    return distinct.withColumn("size", count("*").over(Window.partitionBy("item")))


def _sketches(items: DataFrame, threshold: Fraction, tasks: int) -> DataFrame:
    """Each item's smallest hashes, and how many of them a document containing it ``must_hit``.

    Wording that items share, such as a prompt, comes last. It would pair each of those items with
    every document that has it, and any choice of shingles keeps the search exact.
    """
    holders = prepare_for_skew_join(
        items.groupBy("hash").agg(count("*").alias("holders")).coalesce(tasks)
    )
    largest_in_partition = "shiftleft(1L, length(bin(size))) - 1"
    length = least(
        _max_missing_shingles(largest_in_partition, threshold) + MIN_SKETCH_HITS, "size"
    )
    rank = row_number().over(Window.partitionBy("item").orderBy("holders", "hash"))
    must_hit = length - _max_missing_shingles("size", threshold)
    sketched = (
        items.join(holders, "hash")
        .withColumn("rank", rank)
        .filter(col("rank") <= length)
    )
    return sketched.select("hash", "item", must_hit.alias("must_hit")).coalesce(tasks)


def _candidates(
    docs: DataFrame, sketches: DataFrame, width: int, narrower: Sequence[int]
) -> DataFrame:
    places, _, hashed = _shingles(docs, width, narrower)
    hits = lookup_join(places.select("doc_id", hashed), sketches, ["hash"]).distinct()
    counted = hits.groupBy("doc_id", "item", "must_hit").count()
    return counted.filter(col("count") >= col("must_hit")).select("doc_id", "item")


def _count_shared_shingles(
    docs: DataFrame,
    items: DataFrame,
    hashes: DataFrame,
    candidates: DataFrame,
    width: int,
    narrower: Sequence[int],
) -> DataFrame:
    """How many shingles each candidate pair has ``shared``. ``hashes`` are those of all items."""
    suspects = lookup_join(docs, candidates.select("doc_id").distinct(), ["doc_id"])
    places, shingle, hashed = _shingles(suspects, width, narrower)
    document = struct("doc_id").alias("document")
    quoted = lookup_join(
        places.select(document, shingle, hashed), hashes, ["hash"]
    ).drop("hash")
    wanted = candidates.join(items, "item").select("*", document)
    present = wanted.join(quoted, ["document", "shingle"], "left_semi")
    return present.groupBy("doc_id", "item", "size").agg(count("*").alias("shared"))


def find_contained_items(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` wherever that reaches the ``threshold``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits, whatever
    their case and punctuation, and texts of any length are searched whole. An item of fewer than
    ``width`` words is one shingle, and matches wherever a document has those words in a row.
    A null, empty or wordless text matches nothing, and an empty table gives no rows. Repeated rows
    count once. Rows that share a ``doc_id``, null included, are searched as one document.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    share = Fraction(threshold).limit_denominator(10_000)
    docs = docs.select("doc_id", "text")
    tasks = _benchmark_task_count(benchmark)
    narrower = _short_item_widths(benchmark, width)
    with materialized(
        _item_shingles(benchmark, width).coalesce(tasks), "item-shingles"
    ) as items:
        sketches = _sketches(items, share, tasks)
        candidates = materialize(
            _candidates(docs, sketches, width, narrower), "candidates"
        )
        hashes = items.select("hash").distinct().coalesce(tasks)
        counted = _count_shared_shingles(
            docs, items, hashes, candidates, width, narrower
        )
        verified = counted.filter(
            col("size") - col("shared") <= _max_missing_shingles("size", share)
        )
        found = verified.selectExpr(
            "doc_id", "item.item_id", "shared / size AS containment"
        )
        return materialize(found, "contained-items")


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``contaminated``, ``n_items`` and the highest
    ``containment`` among its ``matches`` (from ``contained_items``), which is 0 if it is clean.
    """
    found = matches.groupBy(col("doc_id").alias("found_id")).agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return (
        docs.select("doc_id")
        .join(found, expr("doc_id <=> found_id"), "left")
        .selectExpr(
            "doc_id", "n_items IS NOT NULL AS contaminated", "n_items", "containment"
        )
        .fillna(0, ["n_items", "containment"])
    )
