"""Tests for the quality classifier: text statistics, fit against NumPy, and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.quality import FourierFeatures, fit_isotonic, train_quality_model
from skyledger.llm.statistics import FEATURE_NAMES, compute_statistics
from tests.llm.corpus import index_by_id, make_df, generate_text, read

LABELLED_SCHEMA = pa.schema({"text": pa.string(), "quality": pa.int32()})

# Low-quality texts are synthetic: a single repeated word, or words separated by runs of symbols.
HIGH_QUALITY_TEXTS = [generate_text(n, 20 + 9 * n) for n in range(40)]
LOW_QUALITY_TEXTS = [f"{generate_text(n, 1)} " * (30 + 9 * n) for n in range(10)]
LOW_QUALITY_TEXTS += [
    generate_text(n, 30 + 20 * n).replace(" ", "### ") for n in range(10)
]
TRAINING_EXAMPLES = [
    (text, 1) for text in HIGH_QUALITY_TEXTS + HIGH_QUALITY_TEXTS[:3]
] + [(text, 0) for text in [*LOW_QUALITY_TEXTS, None]]


def collect_scores(spark, model, texts) -> list[float]:
    scored_df = make_df(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


def test_text_statistics_are_independent_of_other_rows_in_batch():
    text = "a b A\na b A\n7!"
    stats = dict(
        zip(FEATURE_NAMES, compute_statistics(pa.array(["a b", None, text, ""]))[2])
    )
    assert list(stats.values()) == compute_statistics(pa.array([text]))[0].tolist()
    expected_ratios = {"upper_case": 2 / 15, "digits": 1 / 15, "repeated_words": 4 / 7}
    expected_ratios |= {
        "commonest_word": 3 / 7,
        "repeated_word_triples": 1 / 5,
        "repeated_lines": 1 / 3,
    }
    assert {name: stats[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((30, 4))
    features = FourierFeatures.draw(np.zeros(4), np.full(4, 2.0), 20_000, seed=1)(
        points
    )[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert np.abs(features @ features.T - np.exp(-squared_distances / 8)).max() < 0.03


def test_isotonic_fit_pools_adjacent_violators_and_ties():
    knots, probabilities = fit_isotonic(
        [(1, 0.0, 0), (1, 0.1, 1), (3, 0.6, 0), (2, 1.6, 2), (2, 1.8, 2)]
    )
    assert knots.tolist() == pytest.approx(
        [0, 0.175, 0.85]
    ) and probabilities.tolist() == [0, 0.25, 1]


def test_distributed_fit_matches_ridge_solution_and_scores_edge_cases(spark):
    model = train_quality_model(
        make_df(spark, [*TRAINING_EXAMPLES, ("unlabelled", None)], LABELLED_SCHEMA)
    )
    texts, labels = zip(*TRAINING_EXAMPLES)
    design = model.features(compute_statistics(pa.array(texts)))
    gram = design.T @ design + 0.1 * np.eye(design.shape[1])
    assert model.weights == pytest.approx(
        np.linalg.solve(gram, design.T @ labels), abs=1e-8
    )

    good_score, junk_score, null_score, empty_score, long_score = collect_scores(
        spark,
        model,
        [generate_text(99, 150), "again " * 70, None, "", generate_text(1, 200_000)],
    )
    assert (
        good_score > 0.9
        and junk_score < 0.1
        and null_score == empty_score
        and 0 <= long_score <= 1
    )
    assert collect_scores(spark, model, []) == []


@pytest.mark.parametrize(
    "examples, expected", [([], 0.5), ([("text", 1)], 1), ([("", 0)] * 3, 0)]
)
def test_empty_or_single_class_training_set_gives_constant_score(
    spark, examples, expected
):
    model = train_quality_model(make_df(spark, examples, LABELLED_SCHEMA))
    assert collect_scores(spark, model, ["any text", None]) == [expected] * 2


def test_predicts_held_out_labels(spark, sample_dir):
    rows_by_id = index_by_id(queries.quality_scores(spark, sample_dir))
    assert len(rows_by_id) == len(read(sample_dir))
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labelled = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in read(sample_dir, "labels")
    ]
    held_out = [(row, label) for row, label in labelled if row.held_out]
    assert np.mean([row.predicted == label for row, label in held_out]) > 0.95
    assert np.mean([(row.score - label) ** 2 for row, label in held_out]) < 0.03
