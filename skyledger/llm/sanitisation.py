"""PII redaction for direct identifiers and the terms that disclose them (Sánchez and Batet, 2016).

The protected entities are the direct identifiers in the corpus. Masking an identifier is not enough
if a nearby name or number rarely occurs without it. For each entity ``e`` and term ``t``, document
frequencies are used to estimate the fraction of the entity's information that the term discloses::

    PMI(e; t) / IC(e) = log(p(e | t) / p(e)) / -log p(e)

Each entity is scored against every term in the texts that mention it. Rare terms can co-occur with
an entity by chance, so when few distinct texts contain both, the estimate backs off to proximity::

    p(e | t) = (trust * documents with both + (1 - trust) * their closeness) / documents with t

``trust`` increases with the number of distinct texts and is capped at 1. ``closeness`` is a
per-document proximity score: 1 for a name or number anywhere in the document and for any term near
an identifier, and decaying with distance for all other terms.

In documents that mention an entity, terms that reach the threshold are generalised or removed.
Documents without identifiers contribute to the estimates but are neither modified nor shuffled.
"""

import math
import re
import string
from bisect import bisect
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    regexp_extract_all,
)

from skyledger.functions.evaluation import evaluate_once
from skyledger.llm.identifiers import identifiers
from skyledger.llm.text import ascii_lower, digest
from skyledger.operators.joins import lookup_join
from skyledger.operators.ranking import earliest_per_group
from skyledger.sources.scratch import materialize

TERM = "term"
# With at least this many distinct texts, co-occurrences get full weight regardless of distance.
MIN_SUPPORT_TEXTS = 3
# Proximity is 1 within this many code points of an identifier, and 0.5 at twice the distance.
PROXIMITY_CHARS = 50

# Terms are delimited by ASCII and Latin-1 symbols and general punctuation, in both Java and Python.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\xBF\u2000-\u206F]+"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SPANS = "array<struct<kind: string, start: long, end: long>>"
_ARROW_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_ARROW_TERMS = pa.list_(pa.struct({"term": pa.string(), "closeness": pa.float64()}))

Span = tuple[str, int, int]


def _terms() -> Column:
    return array_distinct(
        regexp_extract_all(ascii_lower(col("text")), lit(_TERM_PATTERN), 0)
    )


def _term_proximity(text: str, identifier_spans: list[Span]) -> dict[str, float]:
    """Return each term's highest proximity score to any identifier in the text."""
    starts = [*(start for _, start, _ in identifier_spans), math.inf]
    ends = [-math.inf, *accumulate((end for _, _, end in identifier_spans), max)]
    scores = {}
    for match in re.finditer(_TERM_PATTERN, text):
        idx = bisect(starts, match.start())
        term = match[0].translate(_LOWER)
        distance = min(match.start() - ends[idx], starts[idx] - match.end())
        score = (
            1.0
            if distance <= PROXIMITY_CHARS or _generalise(TERM, match[0])
            else PROXIMITY_CHARS / distance
        )
        scores[term] = max(score, scores.get(term, 0.0))
    return scores


def _terms_with_proximity() -> Column:
    @arrow_udf("array<struct<term: string, closeness: double>>")
    def score_batch(texts: pa.Array, identifier_spans: pa.Array) -> pa.Array:
        results = (
            list(
                _term_proximity(
                    text, [(span["kind"], span["start"], span["end"]) for span in spans]
                ).items()
            )
            for text, spans in zip(texts.to_pylist(), identifier_spans.to_pylist())
        )
        # Convert one text at a time: a batch of terms uses far more memory in Python than in Arrow.
        chunks = [pa.array([terms], _ARROW_TERMS) for terms in results]
        return pa.chunked_array(chunks, _ARROW_TERMS).combine_chunks()

    return score_batch("text", "found")


def _texts_with_entities(pii_docs: DataFrame) -> DataFrame:
    """Return ``digest``, ``copies``, ``circles`` and ``terms`` per distinct text with an entity.

    A ``circle`` groups entities that occur in exactly the same texts and so have the same estimates.
    This avoids pairing every address with every term in texts such as duplicated contact lists.
    """
    doc_entities = pii_docs.selectExpr(
        "digest", "explode(array_distinct(found.entity)) AS entity"
    )
    mentions = doc_entities.groupBy("digest", "entity").agg(count("*").alias("copies"))
    entities = mentions.groupBy("entity").agg(
        expr(
            "struct(bit_xor(xxhash64(digest)) AS circle, sum(copies) AS with_entity) AS circle"
        ),
    )
    entity_groups = (
        mentions.join(materialize(entities, "entities"), "entity")
        .groupBy("digest")
        .agg(F.max("copies").alias("copies"), collect_set("circle").alias("circles"))
    )
    joined = lookup_join(
        pii_docs.select("digest", "text", "found"), entity_groups, ["digest"]
    )
    distinct_texts = earliest_per_group(joined, ["digest"], "copies")
    return distinct_texts.select(
        "digest", "copies", "circles", _terms_with_proximity().alias("terms")
    )


def _find_disclosing_terms(
    docs: DataFrame, pii_docs: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``digest`` and disclosing ``terms`` of each text that has any."""
    entity_texts = materialize(_texts_with_entities(pii_docs), "exposed-texts")
    text_groups = entity_texts.select("digest", "copies", "terms", inline("circles"))
    text_group_terms = text_groups.select(
        "digest", "copies", "circle", "with_entity", inline("terms")
    )
    pair_stats = text_group_terms.groupBy("circle", "with_entity", "term").agg(
        F.sum("copies").alias("meetings"),
        F.sum(col("copies") * col("closeness")).alias("closeness"),
        least(count("*") / MIN_SUPPORT_TEXTS, lit(1.0)).alias("trust"),
    )
    smoothed_count_sql = "meetings - (1 - trust) * (meetings - closeness) AS with_both"
    smoothed = pair_stats.selectExpr(
        "circle", "with_entity", "term", smoothed_count_sql
    )
    cooccurrences = materialize(smoothed, "co-occurrences")

    corpus_terms = docs.select(explode(_terms()).alias("term"))
    occurrences = lookup_join(
        corpus_terms, cooccurrences.select("term").distinct(), ["term"]
    )
    doc_frequencies = occurrences.groupBy("term").agg(count("*").alias("with_term"))
    information_content = log(docs.count() / col("with_entity"))
    pmi = log(col("with_both") / col("with_term")) + information_content
    is_disclosing = (information_content > 0) & (pmi >= threshold * information_content)
    disclosing_pairs = cooccurrences.join(
        materialize(doc_frequencies, "term-counts"), "term"
    ).filter(is_disclosing)
    disclosing_terms = text_group_terms.join(
        disclosing_pairs, ["circle", "term"], "left_semi"
    )
    return disclosing_terms.groupBy("digest").agg(collect_set("term").alias("terms"))


def _gaps(spans: list[Span], length: int) -> Iterator[tuple[int, int, Span | None]]:
    """Yield ``(start, end, next span)`` for the gaps before the sorted spans and after the last."""
    covered_end = 0
    for span in spans:
        if span[1] >= covered_end:
            yield covered_end, span[1], span
        covered_end = max(covered_end, span[2])
    yield covered_end, length, None


def _generalise(kind: str, value: str) -> str:
    if kind != TERM:
        return f"<{kind.upper()}>"
    if any(map(str.isdigit, value)):
        return "<NUMBER>"
    return "<NAME>" if value[0].isupper() else ""


def redact(
    text: str, identifier_spans: list[Span], terms: set[str]
) -> tuple[str, list[Span]]:
    """Redact the identifiers and ``terms``, returning the new text and all redacted spans."""
    lowered = text.translate(_LOWER) if terms else ""
    pattern = re.compile(_TERM_PATTERN)
    term_spans = [
        (TERM, *match.span())
        for start, end, _ in _gaps(identifier_spans, len(text))
        for match in pattern.finditer(lowered, start, end)
        if match[0] in terms
    ]
    spans = sorted(identifier_spans + term_spans, key=lambda span: span[1])
    pieces = [
        text[start:end]
        + (_generalise(span[0], text[span[1] : span[2]]) if span else "")
        for start, end, span in _gaps(spans, len(text))
    ]
    return "".join(pieces), spans


def _redact_column() -> Column:
    @arrow_udf(f"text string, spans {_SPANS}")
    def redact_batch(
        texts: pa.Array, identifier_spans: pa.Array, terms: pa.Array
    ) -> pa.Array:
        results = [
            redact(
                text,
                [(span["kind"], span["start"], span["end"]) for span in spans],
                set(doc_terms or ()),
            )
            for text, spans, doc_terms in zip(
                texts.to_pylist(), identifier_spans.to_pylist(), terms.to_pylist()
            )
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "spans": _ARROW_SPANS})
        )

    return redact_batch("text", "found", "terms")


def sanitise(docs: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text`` and the redacted ``spans`` for each row.

    Each span has a ``kind`` (an identifier kind or ``term``) and ``start`` and ``end`` code point
    offsets into the original text. Spans are sorted by start, then in ``identifiers.KINDS`` order.
    Identifiers are replaced with a placeholder such as ``<EMAIL>``; overlapping ones share a single
    placeholder. A disclosing term is replaced with ``<NUMBER>`` or ``<NAME>`` if it looks like one,
    and is removed otherwise.

    A single text is enough for a term to disclose an entity. Duplicate texts and rows count towards
    the probabilities but do not increase ``trust``. Texts are scanned without truncation, null or
    empty texts are returned unchanged, and empty input produces no rows.
    """
    docs = docs.select("doc_id", "text")
    scanned = docs.withColumn("found", evaluate_once(identifiers("text")))
    with_identifiers = scanned.filter("size(found) > 0").withColumn(
        "digest", digest("text")
    )
    pii_docs = materialize(with_identifiers, "marked-texts")
    terms = materialize(
        _find_disclosing_terms(docs, pii_docs, threshold), "disclosing-terms"
    )
    redacted = pii_docs.join(terms, "digest", "left").select(
        "doc_id", _redact_column().alias("result")
    )
    unchanged = scanned.filter("size(found) = 0").select(
        "doc_id", "text", array().cast(_SPANS)
    )
    return redacted.select("doc_id", "result.*").union(unchanged)
