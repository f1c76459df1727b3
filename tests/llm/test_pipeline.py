"""Tests for the corpus pipeline, per stage on synthetic edge cases and end to end."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline
from tests.compare import values
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    make_arrow_table,
    write_data_folder,
    replace_words,
    make_df,
    generate_text,
)

BENCHMARK_TEXT = generate_text(-1, 30)
CLEAN_DOCS = [
    (n, generate_text(n, 100, lang), lang, f"s{n % 3}")
    for n, lang in enumerate(["en", "de"] * 30)
]
EDGE_CASE_DOCS = [
    (100, None, None, None),
    (101, "", "en", "s0"),
    (102, "12 34", "en", "s0"),
    (103, CLEAN_DOCS[0][1], "en", "s1"),
    (104, replace_words(CLEAN_DOCS[2][1], 1, 0), None, "s1"),
    (105, f"{generate_text(105, 30_000)} {BENCHMARK_TEXT}", "en", "s2"),
    (106, generate_text(106, 100), None, None),
    (106, generate_text(106, 100), None, None),
    (None, generate_text(107, 100), "en", "s0"),
]


@pytest.fixture
def data(tmp_path) -> str:
    benchmark = make_arrow_table([(1, BENCHMARK_TEXT)], BENCHMARK_SCHEMA)
    return write_data_folder(
        tmp_path,
        documents=make_arrow_table(CLEAN_DOCS + EDGE_CASE_DOCS),
        benchmark=benchmark,
    )


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (pipeline.identify_language, [100, 101, 102]),
        (pipeline.drop_near_duplicates, [103, 104, 106]),
        (pipeline.drop_contaminated, [105]),
    ],
)
def test_filter_stage_drops_only_expected_rows(spark, data, stage, dropped):
    docs_df = make_df(spark, CLEAN_DOCS + EDGE_CASE_DOCS)
    filtered_df = stage(spark, docs_df, data)
    assert filtered_df.dtypes == docs_df.dtypes
    before = Counter(docs_df.collect())
    after = Counter(filtered_df.collect())
    assert (
        sorted(row.doc_id for row in (before - after).elements()) == dropped
        and after <= before
    )


def test_mixing_downsamples_and_upsamples_whole_rows(spark, data):
    docs_df = make_df(spark, CLEAN_DOCS + EDGE_CASE_DOCS[:2] + EDGE_CASE_DOCS[-3:])
    mixed_df = pipeline.mix_to_weights(spark, docs_df, data)
    rows = mixed_df.collect()
    assert mixed_df.dtypes == docs_df.dtypes and set(rows) < set(docs_df.collect())
    # The null source (weight 5) is capped at 3x its 200 words; the rest split 5,700 words 5:2:1.
    assert Counter(row.source for row in rows) == {"s0": 36, "s1": 14, "s2": 7, None: 6}


def test_sharding_preserves_rows_and_colocates_shared_passages(spark, data):
    overlapping_docs = [
        (200 + n, f"{generate_text(n, 3)}\n{generate_text(-2, 20)}", "en", "s0")
        for n in range(6)
    ]
    rows = pipeline.shard(
        spark, make_df(spark, CLEAN_DOCS + EDGE_CASE_DOCS + overlapping_docs), data
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        CLEAN_DOCS + EDGE_CASE_DOCS + overlapping_docs
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert len({row.shard for row in rows if (row.doc_id or 0) >= 200}) == 1


def test_sharding_colocates_documents_when_shared_line_is_not_longest(spark, data):
    overlapping_docs = [
        (200 + n, f"{generate_text(200 + n, 40)}\n\n{generate_text(-2, 8)}", "en", "s0")
        for n in range(6)
    ]
    rows = pipeline.shard(
        spark, make_df(spark, CLEAN_DOCS + overlapping_docs), data
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(CLEAN_DOCS + overlapping_docs)
    assert len({row.shard for row in rows if row.doc_id >= 200}) == 1


def test_pipeline_runs_end_to_end(spark, data):
    result_df = pipeline.run(spark, data)
    assert result_df.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    ids = values(result_df, "doc_id")
    assert not set(ids) & set(range(100, 106)) and len(ids) == 62
    assert set(values(result_df, "shard")) == set(range(16))


def test_empty_corpus_returns_no_rows(spark, data):
    assert (
        pipeline.run(
            spark, write_data_folder(data, documents=make_arrow_table([]))
        ).count()
        == 0
    )
