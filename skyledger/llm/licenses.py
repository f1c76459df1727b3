"""Detect licence notices using a positional inverted index of rare words.

One pass over the corpus computes the inverse document frequency (IDF) of every template word. Each
template is indexed by just enough of its rarest words that any match must contain at least one.
The scan looks up only those words. Each posting implies a template start position, postings with
the same start form one candidate, and the surrounding text is checked for the rest of the template
and its required key phrases. Only word counts are shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from skyledger.llm import arrays
from skyledger.llm.license_templates import NOTICES, PHRASES, Template

# Word characters are digits, letters and all non-ASCII bytes.
_LETTERS = arrays.byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_OOV_TOKEN = -1
_CANDIDATES_PER_STEP = 2**12
_SCAN_SCHEMA = (
    "n_words long, matches array<struct<label: string, word: long, score: double>>"
)
_MATCHES_TYPE = pa.list_(
    pa.struct({"label": pa.string(), "word": pa.int64(), "score": pa.float64()})
)


def _word_hashes(*texts: str) -> np.ndarray:
    return arrays.hash_words(pa.array(texts, pa.string()), _LETTERS)[0]


def _tokenise(vocabulary: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text's words as indices into the sorted vocabulary, returning a ragged array."""
    hashes, offsets = arrays.hash_words(texts, _LETTERS)
    token_ids = np.searchsorted(vocabulary, hashes) % len(vocabulary)
    return (
        np.where(vocabulary[token_ids] == hashes, token_ids, _OOV_TOKEN).astype(
            np.int32
        ),
        offsets,
    )


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template's ``tokens``, their normalised IDF ``weights``, its key ``phrases`` as position
    ranges, and the positions of the rare words used to index it (``anchors``).
    """

    label: str
    tokens: np.ndarray
    weights: np.ndarray
    phrases: list[range]
    anchors: np.ndarray

    @classmethod
    def of(
        cls,
        template: Template,
        vocabulary: np.ndarray,
        idf: np.ndarray,
        min_score: float,
    ):
        offsets = arrays.lengths_to_offsets(
            [len(_word_hashes(part)) for part in re.split(r"[][]", template.text)]
        )
        phrases = [
            range(start, end)
            for start, end in zip(offsets[1::2], offsets[2::2])
            if start < end
        ]
        if not phrases:
            raise ValueError(f"a template of {template.label} has no [key phrase]")
        tokens = np.searchsorted(vocabulary, _word_hashes(template.text))
        weights = idf[tokens] / idf[tokens].sum()
        rarest_first = np.argsort(-weights, kind="stable")
        is_required = np.isin(rarest_first, np.concatenate(phrases))
        is_sufficient = is_required | (np.cumsum(weights[rarest_first]) > 1 - min_score)
        return cls(
            template.label,
            tokens,
            weights,
            phrases,
            rarest_first[: is_sufficient.argmax() + 1],
        )

    def verify(self, windows: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's score and a mask of the shifts where the first key phrase matches.

        The mask is all false for windows that are missing any key phrase.
        """
        token_matches = (
            sliding_window_view(windows, 2 * slack + 1, axis=1) == self.tokens[:, None]
        )
        shift_masks = [token_matches[:, phrase].all(axis=1) for phrase in self.phrases]
        has_all_phrases = np.all([mask.any(axis=1) for mask in shift_masks], axis=0)
        return (
            1 - ~token_matches.any(axis=2) @ self.weights,
            shift_masks[0] & has_all_phrases[:, None],
        )


@dataclass(frozen=True)
class LicenseIndex:
    """Inverted template index. ``postings`` has (word, template, position) rows sorted by word."""

    vocabulary: np.ndarray
    entries: list[_IndexedTemplate]
    postings: np.ndarray
    min_score: float
    slack: int

    def scan(self, text: Column | str) -> Column:
        """Return a struct of the total word count, ``n_words``, and ``matches`` sorted by position.

        Each match has the template's ``label``, the zero-based ``word`` index of its first key
        phrase, and a ``score``: the fraction of the template's weight that matched. Matches may
        overlap, and position ties are ordered by label. Null or empty text has no matches.
        """

        @arrow_udf(_SCAN_SCHEMA)
        def search(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._search(chunk) for chunk in arrays.slices(texts)]
            )

        return search(text)

    def _candidates(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the distinct (template, text, start) candidates implied by rare-word postings."""
        posting_offsets = np.searchsorted(
            self.postings[:, 0], np.arange(len(self.vocabulary) + 1)
        )
        posting_counts = np.append(np.diff(posting_offsets), 0)
        hits = np.flatnonzero(posting_counts[tokens])
        hit_idx, posting_idx = arrays.ragged_indices(posting_counts[tokens[hits]])
        _, template_idx, position = self.postings[
            posting_offsets[tokens[hits]][hit_idx] + posting_idx
        ].T
        text_idx = np.searchsorted(offsets, hits, "right")[hit_idx] - 1
        return np.unique(
            np.column_stack([template_idx, text_idx, hits[hit_idx] - position]), axis=0
        )

    def _verified(self, tokens: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        candidates = self._candidates(tokens, offsets)
        batch_ids = (
            np.arange(len(candidates)) // _CANDIDATES_PER_STEP + candidates[:, 0]
        )
        for batch in filter(
            len, np.split(candidates, np.flatnonzero(np.diff(batch_ids)) + 1)
        ):
            entry = self.entries[batch[0, 0]]
            text_idx = batch[:, 1]
            start = batch[:, 2] - self.slack
            positions = start[:, None] + np.arange(len(entry.tokens) + 2 * self.slack)
            in_bounds = (positions >= offsets[text_idx, None]) & (
                positions < offsets[text_idx + 1, None]
            )
            windows = np.where(
                in_bounds, tokens.take(positions, mode="clip"), _OOV_TOKEN
            )
            score, shift_mask = entry.verify(windows, self.slack)
            row, shift = np.nonzero(shift_mask & (score >= self.min_score)[:, None])
            word_idx = (
                start[row] + entry.phrases[0].start + shift - offsets[text_idx[row]]
            )
            for match in zip(
                text_idx[row].tolist(), word_idx.tolist(), score[row].tolist()
            ):
                yield *match, entry.label

    def _search(self, texts: pa.Array) -> pa.StructArray:
        tokens, offsets = _tokenise(self.vocabulary, texts)
        best_scores = {}
        for text_idx, word_idx, score, label in self._verified(tokens, offsets):
            best_scores[text_idx, word_idx, label] = max(
                score, best_scores.get((text_idx, word_idx, label), 0)
            )
        matches = [[] for _ in range(len(texts))]
        for (text_idx, word_idx, label), score in sorted(best_scores.items()):
            matches[text_idx].append((label, word_idx, score))
        columns = [np.diff(offsets), pa.array(matches, _MATCHES_TYPE)]
        return pa.StructArray.from_arrays(columns, ["n_words", "matches"])


def _count_document_frequencies(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each word's document frequency in a partition; the last entry counts all texts."""
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in batches:
        counts[-1] += len(batch)
        for texts in arrays.slices(batch["text"]):
            tokens, offsets = _tokenise(vocabulary, texts)
            hits = np.flatnonzero(tokens != _OOV_TOKEN)
            pairs = np.unique(
                np.searchsorted(offsets, hits, "right") * len(counts) + tokens[hits]
            )
            counts += np.bincount(pairs % len(counts), minlength=len(counts))
    yield pa.record_batch({"word": np.flatnonzero(counts), "n": counts[counts > 0]})


def build_license_index(
    docs: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    min_score: float = 0.7,
    slack: int = 3,
) -> LicenseIndex:
    """Index the templates, weighting their words by inverse document frequency in ``docs``.

    A match requires every key phrase and words totalling at least ``min_score`` of the template's
    weight, each within ``slack`` words of its expected position. Null texts and duplicate rows
    count as documents. If ``docs`` is empty, all words have equal weight.
    """
    vocabulary = np.unique(_word_hashes(*(template.text for template in templates)))
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(
        partial(_count_document_frequencies, vocabulary), "word long, n long"
    )
    counts = np.zeros(len(vocabulary) + 1)
    for token_id, count in partial_counts.groupBy("word").sum("n").collect():
        counts[token_id] = count
    idf = np.log((counts[-1] + 2) / (counts[:-1] + 1))

    entries = [
        _IndexedTemplate.of(template, vocabulary, idf, min_score)
        for template in templates
    ]
    postings = sorted(
        (entry.tokens[position], template_idx, position)
        for template_idx, entry in enumerate(entries)
        for position in entry.anchors
    )
    return LicenseIndex(vocabulary, entries, np.array(postings), min_score, slack)
