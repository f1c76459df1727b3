"""Tests for source mixing: targets, min-cost flow against brute force, and document sampling."""

from collections import Counter, defaultdict
from itertools import combinations, cycle, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.flow import STEPS_PER_PASS, capped_targets, min_cost_max_flow
from skyledger.llm.mixing import mix_sources
from tests.compare import to_records
from tests.llm.corpus import (
    make_arrow_table,
    index_by_id,
    write_data_folder,
    make_df,
    read,
)

SUBSETS = [subset for count in (1, 2, 3) for subset in combinations("abc", count)]
TAGGED_DOCS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "tags": pa.list_(pa.string())}
)


def reference_capped_targets(weights: dict, sizes: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_valid_mixture(spark, data_dir):
    rows_by_id = index_by_id(queries.source_mix(spark, data_dir))
    rows_by_source = defaultdict(list)
    for doc in read(data_dir):
        row = rows_by_id.pop(doc["doc_id"])
        assert row.size == len((doc["text"] or "").encode().split())
        assert row.taken in [copies * row.size for copies in range(4)]
        rows_by_source[doc["source"]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    for source, target in reference_capped_targets(
        dict(zip(sorted_sources, cycle((5, 2, 1)))), sizes
    ).items():
        rows = rows_by_source[source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(r.size for r in rows) / 2 + 1
        )
    assert not rows_by_id


def test_sample_mixture_meets_targets(spark, sample_dir):
    assert_valid_mixture(spark, sample_dir)


def test_edge_case_sources_meet_targets(spark, tmp_path):
    sources = ["hot"] * 200 + ["Z", "é", "", 'a"b', None, None, "null"] * 9 + ["tiny"]
    rows = [
        (n, "word\t" * (1 + n % 17), None, source) for n, source in enumerate(sources)
    ]
    rows += [
        (-1, None, None, "blank"),
        (-2, " ", None, "Z"),
        (-3, "w " * 100_000, None, "hot"),
    ]
    assert_valid_mixture(
        spark, write_data_folder(tmp_path, documents=make_arrow_table(rows))
    )


def test_capped_targets_handles_excess_budget_and_unweighted_sources():
    targets = capped_targets({"a": 1, "b": 3}, {"a": 5, "b": 6, "c": 9}, 99)
    assert targets == {"a": 5, "b": 6, "c": 0}


@settings(max_examples=150, deadline=None)
@given(
    st.sets(st.sampled_from(SUBSETS), min_size=1, max_size=3),
    st.tuples(*[st.integers(0, 9)] * 3),
)
def test_min_cost_max_flow_matches_brute_force(patterns, quota_values):
    quotas = dict(zip("abc", quota_values))
    sizes = dict.fromkeys(sorted(patterns), STEPS_PER_PASS)
    flow = min_cost_max_flow(sizes, quotas, max_repeats=2)
    assert all(flow[source].total() <= quotas[source] for source in quotas)
    assert all(source in pattern for source in flow for pattern in flow[source])

    def is_feasible(allocation) -> bool:
        return all(
            sum(
                amount
                for pattern, amount in zip(sizes, allocation)
                if {*pattern} <= {*subset}
            )
            <= sum(quotas[source] for source in subset)
            for subset in SUBSETS
        )

    def objective(allocation) -> tuple:
        return sum(allocation), -sum(amount**2 for amount in allocation)

    feasible = filter(
        is_feasible, product(range(2 * STEPS_PER_PASS + 1), repeat=len(sizes))
    )
    assert objective(sum(flow.values(), Counter()).values()) == max(
        map(objective, feasible)
    )


def test_multi_source_documents_are_assigned_to_minimise_repetition(spark):
    tag_lists = (
        [["web"]] * 60
        + [["web", "code"], ["code", "web", "code"]] * 15
        + [["code"]] * 10
    )
    docs_df = make_df(
        spark,
        [(n, "w " * 10, tags) for n, tags in enumerate(tag_lists)],
        TAGGED_DOCS_SCHEMA,
    )
    mix = mix_sources(docs_df, {"web": 1, "code": 1}, share=0.8, sources="tags")
    assert to_records(mix.quotas) == [
        ("code", 400, 400.0, 400),
        ("web", 900, 400.0, 400),
    ]
    assert to_records(mix.documents.groupBy("sources", "copies").count()) == [
        (["code"], 1, 10),
        (["code", "web"], 1, 30),
        (["web"], 0, 20),
        (["web"], 1, 40),
    ]


def test_sampling_depends_only_on_seed_with_ties_duplicates_and_null_ids(spark):
    rows = [(n, "two words", None, "a") for n in [*range(40), 1, 1, None, None]]

    def sample_documents(input_rows, seed):
        return to_records(
            mix_sources(make_df(spark, input_rows), [1], share=0.5, seed=seed).documents
        )

    baseline = sample_documents(rows, 0)
    assert len(baseline) == 44 and sum(row[-1] for row in baseline) == 22
    assert sample_documents(rows[::-1], 0) == baseline != sample_documents(rows, 1)


def test_empty_input_returns_empty_outputs(spark):
    assert [df.count() for df in mix_sources(make_df(spark, []), [1])] == [0, 0, 0]


def test_rows_with_null_ids_are_sampled_individually(spark):
    rows = [(n if n % 3 else None, f"document {n}", None, "a") for n in range(900)]
    sampled_df = mix_sources(make_df(spark, rows), [1], share=0.5).documents.filter(
        "copies = 1"
    )
    assert sampled_df.count() == 450
    assert 120 < sampled_df.filter("doc_id IS NULL").count() < 180


@pytest.mark.parametrize(
    "ids", [range(90), [7] * 90, [None] * 90], ids=["own", "shared", "none"]
)
def test_corpus_row_counts_match_assigned_copies(spark, ids):
    rows = [
        (doc_id, "w " * (n % 5), f"{n % 2}", "ab"[n % 3 % 2])
        for n, doc_id in enumerate(ids)
    ]
    rows += [(-1, None, None, "a"), (-2, " ", None, "blank")]
    docs_df = make_df(spark, rows)
    mix = mix_sources(docs_df, {"a": 1, "b": 1})
    expected = Counter()
    for row in mix.documents.collect():
        expected[row.doc_id, row.sources[0], row.size] += row.copies
    mixed_rows = mix.corpus.collect()
    assert (
        Counter((row.doc_id, row.source, len(row.text.split())) for row in mixed_rows)
        == expected
    )
    assert mix.corpus.dtypes == docs_df.dtypes and set(mixed_rows) < set(
        docs_df.collect()
    )
    for source in "ab":
        assert (
            abs(
                sum(len(row.text.split()) for row in mixed_rows if row.source == source)
                - 90
            )
            <= 2
        )
    reordered_mix = mix_sources(
        make_df(spark, rows[::-1]).repartition(3), {"a": 1, "b": 1}
    )
    assert Counter(reordered_mix.corpus.collect()) == Counter(mixed_rows)


def test_corpus_uses_broadcast_join_without_shuffle(spark, capsys):
    docs_df = make_df(spark, [(n, "two words", None, "ab"[n % 2]) for n in range(5000)])
    mixed_df = mix_sources(docs_df, [3, 1]).corpus
    assert to_records(mixed_df.groupBy("source").count()) == [("a", 3750), ("b", 1250)]
    mixed_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan and "regexp_extract_all" not in plan
