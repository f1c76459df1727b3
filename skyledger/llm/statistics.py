"""Text quality features that distinguish prose from junk in any space-delimited language."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from skyledger.llm import arrays

# Byte classes whose ratios are used as features. Each byte belongs to the first class it matches.
_BYTE_KINDS = {
    "lower_case": rb"[a-z]",
    "upper_case": rb"[A-Z]",
    "beyond_ascii": rb"[\x80-\xFF]",
    "digits": rb"[0-9]",
    "line_breaks": rb"\n",
    "spaces": rb"\s",
    "stops": rb"\.",
    "pauses": rb"[,;:]",
    "exclamations": rb"[!?]",
    "symbols": rb".",
}
_KIND_OF_BYTE = bytes(
    [
        bool(re.fullmatch(pattern, bytes([code]))) for pattern in _BYTE_KINDS.values()
    ].index(True)
    for code in range(256)
)
_NOT_LINE_BREAK = arrays.byte_class(rb"[^\n]")

FEATURE_NAMES = (
    "log_words",
    "log_bytes_per_word",
    "log_words_per_line",
    *_BYTE_KINDS,
    "repeated_words",
    "commonest_word",
    "repeated_word_triples",
    "repeated_lines",
)


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's duplicate ratio over all hashes and for its most frequent hash alone."""
    lengths = np.diff(offsets)
    row_ids = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    keys, counts = np.unique(
        row_ids << np.uint64(48) | hashes >> np.uint64(16), return_counts=True
    )
    row_ids = (keys >> np.uint64(48)).astype(np.intp)
    max_repeats = np.zeros(len(lengths), np.int64)
    np.maximum.at(max_repeats, row_ids, counts - 1)
    total_repeats = np.bincount(row_ids, counts - 1, len(lengths))
    return total_repeats / np.maximum(lengths, 1), max_repeats / np.maximum(lengths, 1)


def _trigram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(np.diff(offsets) - 2, 0)
    row_ids, positions = arrays.ragged_indices(counts)
    rolling_hashes = (
        arrays.mix64(arrays.mix64(word_hashes[:-2]) + word_hashes[1:-1])
        + word_hashes[2:]
    )
    return rolling_hashes[offsets[row_ids] + positions], arrays.lengths_to_offsets(
        counts
    )


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURE_NAMES`` values per text in a slice, treating null as empty.

    Ratios are square-root transformed to stabilise their variance.
    """
    data, offsets = arrays.concat_utf8(texts)
    sizes = np.diff(offsets)
    num_kinds = len(_BYTE_KINDS)
    bin_ids = np.repeat(np.arange(len(texts)) * num_kinds, sizes)
    bin_ids += np.frombuffer(data.translate(_KIND_OF_BYTE), np.uint8)
    byte_ratios = (
        np.bincount(bin_ids, minlength=len(texts) * num_kinds).reshape(-1, num_kinds).T
        / sizes
    )

    words = arrays.hash_words(texts)
    lines = arrays.hash_words(texts, _NOT_LINE_BREAK)
    word_count = np.diff(words[1]) + 1
    line_count = np.diff(lines[1]) + 1
    lengths = [word_count, sizes / word_count, word_count / line_count]
    repeat_ratios = [
        *_repetition_ratios(*words),
        _repetition_ratios(*_trigram_hashes(*words))[0],
        _repetition_ratios(*lines)[0],
    ]
    return np.vstack([np.log(lengths), np.sqrt(byte_ratios), np.sqrt(repeat_ratios)]).T


def statistics(text: Column | str) -> Column:
    """Return an array column of features computed over the full text."""

    @arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [compute_statistics(chunk) for chunk in arrays.slices(texts)]
        ).ravel()
        return arrays.as_lists(
            values, np.arange(0, len(values) + 1, len(FEATURE_NAMES))
        )

    return compute_features(text)
