"""Test the containment search against a brute-force comparison of all item-document pairs."""

import random
import re
from fractions import Fraction

import pytest

from skyledger.llm import decontamination, queries, sql
from skyledger.llm.decontamination import find_contained_items, contamination_report
from tests.compare import assert_tables_equal, to_records, run_sql
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    make_arrow_table,
    write_data_folder,
    replace_words,
    make_df,
    generate_text,
)


def shingles(text: str | None, width: int = 5) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def phrases(text: str | None) -> set:
    return set().union(*(shingles(text, width) for width in range(1, 6)))


@pytest.mark.parametrize("threshold", [0.75, 0.5, 1.0])
def test_contained_items_match_brute_force(spark, threshold):
    rng = random.Random(threshold)
    items = [
        generate_text(-n, size)
        for n, size in enumerate((5, 6, 8, 12, 19, 20, 36, 67, 68, 300), 1)
    ]
    texts = [
        None,
        "",
        "?!",
        "Two words",
        "two words and more than that",
        " ".join(items),
    ]
    texts.append(f"{generate_text(0, 100_000)} {items[3].upper().replace(' ', ', ')}")
    for n, item in enumerate(items * 12):
        words = replace_words(item, rng.randrange(3), n).split()
        excerpt = " ".join(words[: len(words) - rng.randrange(len(words) // 3 + 1)])
        texts.append(
            f"{generate_text(n, rng.randrange(200))} {excerpt} {generate_text(n + 1, 30)}"
        )
    items += [None, "", "two words"]

    shingled_items = [
        (n, shingles(item)) for n, item in enumerate(items) if shingles(item)
    ]
    expected = [
        (doc_id, item_id, len(item_shingles & doc_ngrams) / len(item_shingles))
        for doc_id, doc_ngrams in enumerate(map(phrases, texts))
        for item_id, item_shingles in shingled_items
        if len(item_shingles & doc_ngrams) >= threshold * len(item_shingles)
    ]
    docs = make_df(spark, enumerate(texts))
    benchmark = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    assert (
        to_records(find_contained_items(docs, benchmark, threshold=threshold))
        == expected
    )
    assert 12 < len(expected) < 120


def test_finds_short_items_in_longer_documents(spark, tmp_path):
    items = ["a", "b c", "d e f", "g h i j", "k l m n o", "", None]
    texts = [
        "A x x x x x b, c",
        "x x x d e f x x",
        "x x g h i j",
        "x a",
        "a k l m n o a",
    ]
    texts += ["c b x d e x f g h i", "d e", None]
    data_dir = write_data_folder(
        tmp_path,
        documents=make_arrow_table(enumerate(texts)),
        benchmark=make_arrow_table(enumerate(items), BENCHMARK_SCHEMA),
    )
    report = queries.benchmark_contamination(spark, data_dir)
    assert to_records(report.select("doc_id", "n_items")) == list(
        enumerate([2, 1, 1, 1, 2, 0, 0, 0])
    )
    assert_tables_equal(report, run_sql(sql.BENCHMARK_CONTAMINATION, data_dir))


def test_threshold_boundary_duplicate_rows_and_null_ids(spark):
    item = generate_text(1, 24)
    at_threshold, below_threshold = (
        " ".join(item.split()[:num_words]) for num_words in (19, 18)
    )
    docs = make_df(
        spark, [(1, at_threshold)] * 2 + [(2, below_threshold), (None, item), (3, None)]
    )
    matches = find_contained_items(
        docs, make_df(spark, [(None, item), (7, item), (7, item)], BENCHMARK_SCHEMA)
    )
    assert to_records(contamination_report(docs, matches)) == [
        (None, True, 2, 1.0),
        (1, True, 2, 0.75),
        (1, True, 2, 0.75),
        (2, False, 0, 0.0),
        (3, False, 0, 0.0),
    ]


def test_sketches_exclude_prompt_shared_by_all_items(spark):
    prompt = generate_text(-1, 30)
    benchmark = make_df(
        spark,
        [(n, f"{prompt} {generate_text(n, 30)}") for n in range(20)],
        BENCHMARK_SCHEMA,
    )
    item_shingles = decontamination._item_shingles(benchmark, 5)
    hash_counts = (
        decontamination._sketches(item_shingles, Fraction(3, 4), 2)
        .groupBy("hash")
        .count()
    )
    assert to_records(hash_counts.select("count").distinct()) == [(1,)]


def test_task_count_scales_with_benchmark_bytes(spark):
    for num_items, expected_tasks in ((0, 1), (10, 1), (5000, 5)):
        benchmark = spark.range(num_items).selectExpr("repeat('x', 1000) AS text")
        assert decontamination._benchmark_task_count(benchmark) == expected_tasks


@pytest.mark.parametrize("docs, items", [([], [(1, "text")]), ([(1, "text")], [])])
def test_empty_tables(spark, docs, items):
    assert (
        find_contained_items(
            make_df(spark, docs), make_df(spark, items, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sql.BENCHMARK_CONTAMINATION, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(queries.benchmark_contamination(spark, sample_dir), expected)
