"""Test exact deduplication with the digest index across batches and sessions."""

import pytest

from skyledger.llm import queries, sql
from skyledger.llm.exact_dedup import DigestIndex
from skyledger.llm.text import digest
from tests.compare import assert_tables_equal, to_records, run_sql
from tests.llm.corpus import make_arrow_table, write_data_folder, make_df, generate_text


def admit_records(spark, index: DigestIndex, rows) -> list[tuple]:
    return to_records(index.admit(make_df(spark, rows)).drop("digest"))


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sql.EXACT_DUPLICATES, sample_dir)
    assert_tables_equal(queries.exact_duplicates(spark, sample_dir), expected)


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    long_text = generate_text(1, 200_000, "de")
    texts = [
        None,
        "",
        " ",
        "Ab",
        "aB",
        "ab ",
        "É b",
        "é B",
        "É B",
        "K",
        "\u212a",
        long_text,
        long_text + ".",
    ]
    data_dir = write_data_folder(
        tmp_path, documents=make_arrow_table(enumerate([*texts, long_text]))
    )
    assert_tables_equal(
        queries.exact_duplicates(spark, data_dir),
        run_sql(sql.EXACT_DUPLICATES, data_dir),
    )


def test_deduplicates_against_earlier_batches_in_new_catalog(spark, folder):
    location = f"{folder}/it's 100% an index"
    index = DigestIndex(spark, location, buckets=3)
    assert admit_records(spark, index, [(1, "a"), (2, "A")]) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
    ]
    spark.sql(f"DROP TABLE {index.table}")

    reopened = DigestIndex(spark, location)
    for _ in range(2):
        actual = admit_records(spark, reopened, [(8, "a"), (9, "b")])
        assert actual == [(8, 2, 1, False), (9, 9, 1, True)]
    assert admit_records(spark, reopened, []) == []
    assert reopened.entries().count() == 2 and reopened.buckets == 3
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, location, buckets=4)


def test_duplicate_rows_and_null_ids(spark, folder):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b")]
    assert admit_records(spark, DigestIndex(spark, folder), rows) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, True),
        (1, 1, 3, True),
    ]


def test_anti_join_does_not_shuffle_bucketed_index(spark, folder):
    index = DigestIndex(spark, folder, buckets=3)
    docs = make_df(spark, [(1, "a"), (2, "b")])
    index.admit(docs)
    unseen = index.unseen(docs.select(digest("text").alias("digest")))
    plan = unseen._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and unseen.count() == 0
