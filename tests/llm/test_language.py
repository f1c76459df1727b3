"""Test language identification against a reference naive Bayes model and on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.language import CharacterGrams, train_language_model
from tests.llm.corpus import SYLLABLES, index_by_id, make_df, generate_text, read

LABELLED_DOCS = [
    (n, generate_text(n, 30, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 4 + ["en"])
]


def grams(text: str) -> Counter:
    padded = f" {text.lower()} "
    return Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )


def collect_predictions(spark, model, texts) -> list[tuple]:
    predictions = make_df(spark, enumerate(texts)).select(
        "doc_id", model.predict("text").alias("guess")
    )
    return [tuple(prediction) for _, prediction in sorted(predictions.collect())]


def test_posterior_matches_reference_naive_bayes(spark):
    invalid_rows = [(90, None, "en"), (91, "without label", None), (None, None, None)]
    model = train_language_model(
        make_df(spark, LABELLED_DOCS + LABELLED_DOCS[:2] + invalid_rows)
    )
    texts = ["Ger", "st ei", "h", "ün er", "zz"]
    for text, (lang, score) in zip(texts, collect_predictions(spark, model, texts)):
        joint = {}
        for label in SYLLABLES:
            class_texts = [
                row[1] for row in LABELLED_DOCS + LABELLED_DOCS[:2] if row[2] == label
            ]
            counts = sum(map(grams, class_texts), Counter())
            total = counts.total() + 0.1 * model.grams.buckets
            log_likelihood = sum(
                np.log((counts[ngram] + 0.1) / total)
                for ngram in grams(text).elements()
            )
            joint[label] = len(class_texts) * np.exp(log_likelihood / 3)
        assert lang == max(joint, key=joint.get)
        assert score == pytest.approx(joint[lang] / sum(joint.values()), rel=1e-4)


def test_predictions_for_edge_case_texts(spark):
    model = train_language_model(make_df(spark, LABELLED_DOCS))
    mostly_russian = generate_text(1, 20_000) + " " + generate_text(2, 60_000, "ru")
    predictions = collect_predictions(
        spark, model, [None, "", " 12 ?! ", mostly_russian, "КАТЬ", "КАТЬ"]
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [lang for lang, _ in predictions[3:]] == ["ru"] * 3


def test_breaks_ties_alphabetically(spark):
    model = train_language_model(make_df(spark, [(1, "same", "b"), (2, "same", "a")]))
    assert collect_predictions(spark, model, ["same"]) == [("a", 0.5)]


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    model = train_language_model(make_df(spark, []))
    assert collect_predictions(spark, model, ["words"]) == [("und", 0.0)]
    assert collect_predictions(spark, model, []) == []


def test_counts_each_ngram_once_across_windows_and_texts():
    featurizer = CharacterGrams()
    texts = ["ab", "x" * (2**17 - 7), "", "y" * 300_000, "é"]
    ngram_counts = np.zeros(len(texts), int)
    for rows, starts, columns in featurizer.sparse_blocks(pa.array(texts)):
        ngram_counts[rows] += np.add.reduceat(
            columns < featurizer.buckets, starts, dtype=int
        )
    assert ngram_counts.tolist() == [3 * len(text) + 3 for text in texts]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = index_by_id(queries.language_id(spark, sample_dir))
    docs = read(sample_dir)
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.97
    )
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
