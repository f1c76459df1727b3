"""Test the NumPy helpers against pure Python equivalents."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import arrays

TEXTS = st.lists(
    st.none() | st.text("aAbé\0 \t\n\x0b\x1f\xa0", max_size=40), max_size=8
)


@given(TEXTS)
def test_hashes_are_equal_iff_normalized_words_are_equal(texts):
    hashes, offsets = arrays.hash_words(pa.array(texts, pa.string()))
    tokenized = [(text or "").encode().lower().split() for text in texts]
    assert (
        offsets.tolist()
        == arrays.lengths_to_offsets([len(words) for words in tokenized]).tolist()
    )
    pairs = set(
        zip(
            (word for words in tokenized for word in words),
            hashes.tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_slices_are_bounded_and_preserve_all_rows():
    texts = pa.array([None, ""] * 3000 + ["x" * 3 * arrays.SLICE_BYTES] + ["word"] * 10)
    chunks = list(arrays.slices(texts))
    assert pa.concat_arrays(chunks) == texts
    assert max(map(len, chunks)) <= arrays.SLICE_BYTES // arrays.ROW_BYTES
