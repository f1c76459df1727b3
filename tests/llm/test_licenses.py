"""Test the license scan against a word-by-word reference search."""

import random
import re

import pytest

from skyledger.llm import queries
from skyledger.llm.license_templates import NOTICES, Template
from skyledger.llm.licenses import build_license_index
from tests.llm.corpus import (
    make_arrow_table,
    ascii_lower,
    index_by_id,
    write_data_folder,
    make_df,
    generate_text,
    read,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_phrase_search(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def assert_phrases_found(spark, data_dir):
    results = index_by_id(queries.license_scan(spark, data_dir))
    assert {doc_id: row[1:6] for doc_id, row in results.items()} == {
        doc["doc_id"]: reference_phrase_search(doc["text"]) for doc in read(data_dir)
    }
    for row in results.values():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def collect_matches(spark, texts, **options) -> list[list]:
    docs = make_df(spark, enumerate(texts))
    scanned = docs.select(
        "doc_id", build_license_index(docs, **options).scan("text")["matches"]
    )
    return [matches for _, matches in sorted(scanned.collect())]


def test_finds_phrases_in_sample_data(spark, sample_dir):
    assert_phrases_found(spark, sample_dir)


def test_finds_phrases_in_edge_case_texts(spark, tmp_path):
    rng = random.Random(1)
    tokens = (
        "CC by BY- cc_ general PUBLIC license all rights reserved. é ccé 4 \n".split(
            " "
        )
    )
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(200))) for _ in range(200)]
    texts += [None, "", "cc", "by", "all rights", "reserved", "cc by " * 10_000]
    texts += [generate_text(1, 200_000) + " All Rights Reserved"] * 2
    assert_phrases_found(
        spark, write_data_folder(tmp_path, documents=make_arrow_table(enumerate(texts)))
    )


def test_finds_every_notice_embedded_in_text(spark):
    texts = [
        f"{generate_text(1, 40)} {notice.text} {generate_text(2, 9)}"
        for notice in NOTICES
    ]
    for notice, matches in zip(NOTICES, collect_matches(spark, texts)):
        assert (notice.label, 1.0) in {(match.label, match.score) for match in matches}


def test_fuzzy_match_requires_exact_key_phrases(spark):
    mit_notice = (
        "Permission is hereby granted, {} to any good person obtaining a copy of this library and "
        "associated documentation files (the Software), to deal in the Software without restriction"
    )
    scattered_text = (
        f"Released under the {generate_text(1, 30)} MIT {generate_text(2, 30)} License"
    )
    texts = [
        mit_notice.format("free of charge,"),
        mit_notice.format("for a charge,"),
        scattered_text,
    ]
    fuzzy_matches, *other_matches = collect_matches(spark, texts)
    assert [(match.label, match.word) for match in fuzzy_matches] == [("mit", 0)]
    assert 0.7 < fuzzy_matches[0].score < 1 and other_matches == [[], []]


def test_indexes_templates_by_rare_corpus_words(spark):
    docs = make_df(spark, [(None, "under the act")] * 50)
    index = build_license_index(docs, [Template("made-up", "under the [zebra act]")])
    assert index.postings[:, 2].tolist() == [2]


def test_accepts_empty_table_and_rejects_template_without_key_phrase(spark):
    assert collect_matches(spark, []) == []
    with pytest.raises(ValueError, match="key phrase"):
        collect_matches(spark, ["text"], templates=[Template("made-up", "no brackets")])
