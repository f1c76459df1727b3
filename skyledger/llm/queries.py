"""Queries that run the corpus operators on a data directory's tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from skyledger.llm.decontamination import find_contained_items, contamination_report
from skyledger.llm.exact_dedup import DigestIndex
from skyledger.llm.identifiers import KINDS
from skyledger.llm.jaccard.join import near_duplicate_groups
from skyledger.llm.language import train_language_model
from skyledger.llm.license_templates import PHRASES
from skyledger.llm.licenses import build_license_index
from skyledger.llm.mixing import mix_sources
from skyledger.llm.quality import train_quality_model
from skyledger.llm.sanitisation import sanitise
from skyledger.llm.sharding import assign_shards, links_by_equal_value, stored_size
from skyledger.llm.text import in_fold, null_to_empty
from skyledger.llm.url_templates import is_junk_page, classify_urls
from skyledger.llm.urls import ALLOW, BLOCK, Rule
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _filter_by_field(array_col: str, field: str, *values: str) -> Column:
    return F.filter(array_col, lambda item: item[field].isin(*values))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold("doc_id", 2, 4)
    prediction = train_language_model(docs.filter(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).selectExpr("doc_id", "held_out", "guess.lang AS lang_pred", "guess.score")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence phrases and notices in each document, with the highest match score."""
    docs = read_corpus_table(spark, data_dir)
    scanned = docs.select(
        "doc_id", build_license_index(docs).scan("text").alias("scan")
    )
    phrases = _filter_by_field(
        "scan.matches", "label", *(phrase.label for phrase in PHRASES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "scan.n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases["word"]).alias("first_word"),
        array_max(phrases["word"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(col("scan.matches")).alias("labels"),
        coalesce(array_max("scan.matches.score"), lit(0.0)).alias("score"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, co-locating identical texts."""
    docs = read_corpus_table(spark, data_dir)
    doc_sizes = docs.select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
    )
    return assign_shards(
        doc_sizes, links_by_equal_value(docs, "text"), "size"
    ).selectExpr(
        *doc_sizes.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least 75% of any benchmark item."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return contamination_report(docs, find_contained_items(docs, benchmark))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are near duplicates, directly or transitively."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    held_out = in_fold("doc_id", 0, 5)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .dropna()
    )
    model = train_quality_model(lookup_join(docs, labels.filter(~held_out), ["doc_id"]))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal identifiers (PII) in each document and the terms that would reveal them."""

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return sanitise(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(_filter_by_field("spans", "kind", kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in KINDS
        ),
        sha2(format_spans(_filter_by_field("spans", "kind", *KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the documents to a new digest index and flag the one kept in each duplicate group."""
    index = DigestIndex(spark, create_scratch_folder(spark, "digest-index"))
    return index.admit(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights and report the sampled word count per document."""
    mix = mix_sources(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS)
    return mix.documents.join(
        broadcast(mix.quotas), expr("sources[0] <=> source")
    ).selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by rule, falling back to the junk rate of its path template."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), is_junk_page("html"), URL_RULES
    )
