"""Pipeline that turns raw documents into sharded training data.

Run it as ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT``. The data folder contains
``documents.parquet`` and ``benchmark.parquet``. Each stage reads the previous stage's output,
materialized in the cluster's shared storage, and preserves all input columns.
All stages handle text of any length without truncation and return empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, xxhash64

from skyledger.llm.decontamination import find_contained_items
from skyledger.llm.jaccard.join import near_duplicate_groups
from skyledger.llm.language import train_language_model
from skyledger.llm.mixing import mix_sources
from skyledger.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from skyledger.llm.sharding import assign_shards, links_by_shared_lines, stored_size
from skyledger.operators.joins import lookup_join, anti_join
from skyledger.operators.ranking import earliest_per_group
from skyledger.session import build_session
from skyledger.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.65


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages labeled in ``lang``.

    Texts that are null, contain no letters or score below the threshold are dropped. A document's
    own ``lang`` may be null, and duplicate rows get the same prediction. If there are no labels
    to train on, all texts containing a letter are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(model.predict("text")["score"] >= MIN_LANGUAGE_SCORE)


def _drop_duplicate_rows(docs: DataFrame) -> DataFrame:
    row = struct("*")
    key = struct("doc_id", xxhash64(to_json(row)).alias("content"))
    keyed_docs = docs.select(key.alias("key"), row.alias("row"))
    return earliest_per_group(keyed_docs, ["key"], "key.content").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each group of exact and near duplicates.

    Identical rows are reduced to one. Rows with no words or no ID belong to no group and are kept.
    """
    id_counts = near_duplicate_groups(docs).groupBy("doc_id", "component_id").count()
    duplicates = materialize(
        id_counts.filter("doc_id != component_id OR count > 1"), "duplicates"
    )
    repeated_ids = duplicates.filter("doc_id <=> component_id").select("doc_id")
    deduplicated = _drop_duplicate_rows(lookup_join(docs, repeated_ids, ["doc_id"]))
    return anti_join(docs, duplicates, ["doc_id"]).union(deduplicated)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the data folder's benchmark table.

    Null and empty texts never match. Rows sharing a ``doc_id``, even null, are dropped together.
    """
    matches = find_contained_items(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return anti_join(docs, matches.select("doc_id"), ["doc_id"])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document zero to three times.

    Null is treated as its own source, rows with no words are dropped, and duplicates each count.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).corpus


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard``, one of 16 balanced by byte size, and a ``slot`` within it.

    Deduplication has already run, so every shared line links documents. Linked documents are
    co-located as far as balance allows, so per-shard tools can detect the repetition. A line can
    still span shards if its documents are too many or are linked elsewhere. Null text is treated as
    empty, rows with the same ``doc_id`` share a shard, and rows with no ID are spread by content.
    """
    links = links_by_shared_lines(docs)
    return assign_shards(docs, links, stored_size("text"))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the data folder's documents, materializing the output of each."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Write the training data as Parquet, partitioned by shard and sorted by slot."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shards of training data."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    sharded = run(build_session("corpus pipeline"), args.data)
    sharded.sort("shard", "slot").write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
