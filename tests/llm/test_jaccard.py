"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import arrays, queries
from skyledger.llm.jaccard import join, tiles
from skyledger.llm.jaccard.screen import prefilter_documents
from skyledger.llm.jaccard.signatures import PartEnum
from tests.compare import to_records
from tests.llm.corpus import replace_words, make_df, generate_text, read

SCHEMES = [
    PartEnum(),
    PartEnum(threshold=0.5),
    PartEnum(2, 0.9, 4, 2),
    PartEnum(parts=1, spare=0),
]


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[i : i + width]) for i in starts)


def brute_force_similar_pairs(shingle_sets: dict) -> dict:
    postings = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            postings[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in postings.values() for pair in combinations(ids, 2)
    )
    similarity = {
        (a, b): n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {pair: value for pair, value in similarity.items() if value >= 0.75}


def brute_force_clusters(texts: dict) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in brute_force_similar_pairs(shingle_sets):
        merged = clusters[left] | clusters[right]
        clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    )


@pytest.fixture(scope="module")
def texts() -> dict:
    base = generate_text(1, 150)
    passage = generate_text(2, 70)
    long_text = generate_text(3, 60_000)
    chain_words = generate_text(4, 400).split()
    corpus = [replace_words(base, n % 8, n) for n in range(90)]
    corpus += [f"{generate_text(n, 5 + n % 30)} {passage}" for n in range(100, 160)]
    corpus += [
        " ".join(chain_words[:length])
        for length in (5, 6, 7, 8, 9, 28, 36, 46, 60, 78, 102, 136)
    ]
    corpus += [
        " ".join(chain_words[start : start + 100]) for start in range(200, 300, 13)
    ]
    corpus += [generate_text(n, 80) for n in range(200, 230)]
    corpus += [
        long_text,
        replace_words(long_text, 500, 1),
        long_text[: len(long_text) // 2],
        base.upper(),
        base,
    ]
    corpus += [
        None,
        "",
        " \n",
        " \n",
        "one",
        "ONE\t",
        "one two",
        "É",
        "é",
        "a " * 50,
        "A " * 7,
    ]
    random.Random(0).shuffle(corpus)
    return dict(enumerate(corpus, start=-5))


@given(
    st.lists(st.none() | st.text("abA \n", max_size=30), max_size=6), st.integers(1, 5)
)
def test_hashing_preserves_shingle_set_sizes_and_overlaps(input_texts, width):
    hashes, offsets = PartEnum(width).shingle_sets(pa.array(input_texts, pa.string()))
    hashed = arrays.as_lists(hashes, offsets).to_pylist()
    expected = [shingles(text, width) for text in input_texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    for i, j in combinations(range(len(input_texts)), 2):
        assert len({*hashed[i]} & {*hashed[j]}) == len(expected[i] & expected[j])


@settings(max_examples=400, deadline=None)
@given(
    st.sampled_from(SCHEMES),
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([64, 58]),
)
def test_pairs_at_threshold_share_more_signatures_than_surplus(
    scheme, num_shared, split_ratio, hash_bits
):
    numerator, denominator = scheme.ratio
    num_differing = num_shared * (denominator - numerator) // numerator
    # Hashes with fewer bits are skewed into a few parts, which leaves most signatures empty.
    elements = arrays.mix64(
        np.arange(num_shared + num_differing) + num_shared
    ) >> np.uint64(64 - hash_bits)
    split_index = round(num_differing * split_ratio)
    sets = [
        np.sort(elements[: num_shared + split_index]),
        np.sort(elements[split_index:]),
    ]
    result = scheme.sign(
        np.concatenate(sets),
        arrays.lengths_to_offsets([len(hashes) for hashes in sets]),
    )
    signature_sets = list(
        map(set, arrays.as_lists(result.signatures, result.offsets).to_pylist())
    )
    assert any(
        len(signature_sets[i] & signature_sets[j])
        > max(result.surplus[i], result.surplus[j])
        for i, j in combinations(range(len(signature_sets)), 2)
    )


@pytest.mark.parametrize("sets_per_block", [256, 4])
def test_clusters_match_brute_force(spark, texts, sets_per_block):
    clusters = join.near_duplicate_groups(
        make_df(spark, texts.items()), PartEnum(), sets_per_block
    )
    assert to_records(clusters) == brute_force_clusters(texts)


def test_finds_all_similar_pairs_of_distinct_sets(spark, texts):
    min_id_by_set = {
        shingles(texts[doc_id]): doc_id for doc_id in sorted(texts, reverse=True)
    }
    members, pairs = join.similar_pairs(
        make_df(spark, texts.items()), sets_per_block=16
    )
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()}
    )
    assert {
        (left, right): similarity for left, right, similarity in pairs.collect()
    } == expected
    assert pairs.count() == len(expected) > 500
    for doc_id, size, representative in members.collect():
        assert representative == (
            min_id_by_set[shingles(texts[doc_id])] if size else doc_id
        )


def test_sample_data_clusters_match_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        {doc["doc_id"]: doc["text"] for doc in read(sample_dir)}
    )
    assert to_records(queries.jaccard_groups(spark, sample_dir)) == expected


def test_prefilter_prunes_documents_sharing_only_boilerplate(spark):
    rows = [(n, f"{generate_text(n, 200)} {generate_text(-1, 40)}") for n in range(200)]
    docs = make_df(spark, [*rows, (200, replace_words(rows[0][1], 3, 0))]).select(
        "doc_id", "text"
    )
    assert to_records(
        prefilter_documents(docs, PartEnum()).filter("NOT alone").select("doc_id")
    ) == [(0,), (200,)]


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    visits, plan_visits = [], tiles._visits

    def record_visits(*args):
        visits.append(plan_visits(*args))
        return visits[-1]

    monkeypatch.setattr(tiles, "_visits", record_visits)
    base = generate_text(1, 300)
    docs = make_df(spark, [(n, replace_words(base, n % 3, n)) for n in range(1500)])
    assert to_records(
        join.near_duplicate_groups(docs).groupBy("component_id").count()
    ) == [(0, 1500)]
    assert visits[0].count() < 3000


def test_duplicate_and_null_ids(spark):
    text_a = generate_text(1, 20)
    text_b = generate_text(2, 20)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (3, text_b),
        (7, text_a),
        (None, text_a),
        (None, None),
    ]
    assert to_records(join.near_duplicate_groups(make_df(spark, rows))) == [
        (None, 0, None),
        (None, 16, None),
        *((doc_id, 16, 3) for doc_id in (3, 5, 5, 5, 7)),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_table_and_empty_texts(spark, rows):
    clusters = join.near_duplicate_groups(make_df(spark, rows))
    assert to_records(clusters) == [(doc_id, 0, doc_id) for doc_id, _ in rows]
