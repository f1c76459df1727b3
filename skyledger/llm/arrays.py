"""NumPy views of Arrow text batches, for the operators that compute inside tasks.

A ragged array is a flat array and ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**19
# What a row weighs besides its text, so that slices of empty texts are bounded too.
ROW_BYTES = 512

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """A table for ``bytes.translate`` that gives 1 for the bytes matching ``pattern``, else 0."""
    return bytes(
        re.fullmatch(pattern, bytes([code])) is not None for code in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def runs(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Start and end of consecutive runs of rows that weigh at most ``limit`` beyond their first."""
    cuts = np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    return pairwise([0, *cuts.tolist(), len(weights)])


def slice_bounds(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """The ``runs`` of whole texts by their bytes."""
    return runs(pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, limit)


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices small enough that arrays per character stay in the processor's cache."""
    return (texts[start:end] for start, end in slice_bounds(texts, SLICE_BYTES))


def lengths_to_offsets(lengths) -> np.ndarray:
    """The offsets of a ragged array whose rows have these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of a ragged array, its row and its position in that row."""
    row = np.repeat(np.arange(len(lengths)), lengths)
    return row, np.arange(len(row)) - lengths_to_offsets(lengths)[row]


def as_lists(flat, offsets: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow column."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), flat)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow column of lists without nulls as a ragged array."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the output function of SplitMix64."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts in UTF-8, each followed by a line break, and their offsets; null is empty."""
    each = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    return b"\n".join([*each, b""]), lengths_to_offsets(
        [len(text) + 1 for text in each]
    )


def hash_words(
    texts: pa.Array, letters: bytes = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of each text's words, as a ragged array.

    A word is a run of the ``byte_class`` ``letters``, which must exclude the line break, after
    lower-casing A to Z. Words are hashed eight bytes at a time.
    """
    data, offsets = concat_utf8(texts)
    data = data.lower()
    inside = np.frombuffer(data.translate(letters), np.bool_)
    starts, ends = np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).T
    pieces = (ends - starts + 7) // 8
    word, number = ragged_indices(pieces)
    at = starts[word] + 8 * number
    left = ends[word] - at
    eights = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    values = eights[at] << (8 * np.maximum(8 - left, 0)).astype(np.uint64)
    scrambled = mix64(values ^ (left.astype(np.uint64) * _GOLDEN_GAMMA))
    return np.add.reduceat(scrambled, lengths_to_offsets(pieces)[:-1]), np.searchsorted(
        starts, offsets
    )
