"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Sets are compared within size bands, where a Jaccard threshold bounds the number of elements in
which two partners differ. A band cuts the range of shingle hashes into groups, and each group into
``parts``. A signature is a set's content in one group without ``spare`` of its parts, for every
choice of those. Each differing element spoils only a few signatures, so a set has a *quota*: any
that many of its signatures include one that a partner has too.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyledger.llm import arrays

# Band b holds the sizes of b bits, and the first band all smaller ones too.
_FIRST_BAND = 5
# Groups per group that is strictly needed; the surplus lets a set pass over its common signatures.
_HEADROOM = 1.5


class BandSignatures(NamedTuple):
    """A row for each set and band that it takes part in, with a ragged array of ``signatures``.

    A pair meets in the band of its smaller set, so a set may also be ``visiting`` the band below
    its own. ``surplus`` is how many signatures it has beyond its quota.
    """

    owner: np.ndarray
    visiting: np.ndarray
    surplus: np.ndarray
    signatures: np.ndarray
    offsets: np.ndarray


def _band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes)[1], _FIRST_BAND).astype(np.int64)


@dataclass(frozen=True)
class PartEnum:
    """Sets of ``width``-word shingles, linked from a Jaccard similarity of ``threshold``."""

    width: int = 5
    threshold: float = 0.75
    parts: int = 3
    spare: int = 1

    def __post_init__(self):
        if not (
            0.5 <= self.threshold <= 1
            and 0 <= self.spare < self.parts
            and self.width > 0
        ):
            raise ValueError(
                "need 0.5 <= threshold <= 1, 0 <= spare < parts and width > 0"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a fraction, so that a pair exactly on it is linked."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def links(self, shared, one_size, other_size):
        """Whether two sets with so many elements in common link; takes arrays or columns."""
        above, below = self.ratio
        return shared * below >= (one_size + other_size - shared) * above

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The distinct 64-bit shingle hashes of each text, sorted, as a ragged array."""
        words, offsets = arrays.hash_words(texts)
        lengths = np.diff(offsets)
        # Zeros after each text make its only shingle of a text shorter than the width.
        padded = np.insert(words, np.repeat(offsets[1:], self.width - 1), 0)
        places = max(len(padded) - self.width + 1, 0)
        factors = arrays.mix64(np.arange(self.width)) | np.uint64(1)
        rolled = arrays.mix64(
            sum(padded[at : at + places] * by for at, by in enumerate(factors))
        )
        starts = offsets[:-1] + (self.width - 1) * np.arange(len(lengths))
        counts = np.maximum(lengths - self.width + 1, np.minimum(lengths, 1))
        text, place = arrays.ragged_indices(counts)
        hashes = rolled[starts[text] + place]
        for start, end in pairwise(arrays.lengths_to_offsets(counts)):
            hashes[start:end].sort()
        new = (place == 0) | (hashes != np.roll(hashes, 1))
        return hashes[new], arrays.lengths_to_offsets(
            np.bincount(text[new], minlength=len(lengths))
        )

    def _differences(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """The most elements in which a set can differ from a partner that it meets in the band."""
        above, below = self.ratio
        top = (1 << bands) - 1
        largest_partner = np.where(sizes <= top, sizes * below // above, top)
        return (sizes + largest_partner) * (below - above) // (below + above)

    def _groups(self, bands: np.ndarray) -> np.ndarray:
        needed = (self._differences((1 << bands) - 1, bands) + 1) / (self.spare + 1)
        return np.ceil(_HEADROOM * needed).astype(np.int64) + 2 ** (_FIRST_BAND - 2)

    def _quota(self, differences: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """One more than the signatures that are spoiled at worst: by evenly spread differences."""
        intact = [
            comb(self.parts - hits, self.spare - hits) for hits in range(self.spare + 1)
        ]
        spoiled = intact[0] - np.array([*intact, 0])
        each, extra = np.divmod(differences, groups)
        return (groups - extra) * spoiled[each] + extra * spoiled[each + 1] + 1

    def sign(self, hashes: np.ndarray, offsets: np.ndarray) -> BandSignatures:
        """The signatures of the sets that are not empty."""
        above, below = self.ratio
        all_sizes = np.diff(offsets)
        visits = _band(-(-all_sizes * above // below)) < _band(all_sizes)
        owner, visiting = np.nonzero(np.column_stack([all_sizes > 0, visits]))
        sizes = all_sizes[owner]
        bands = _band(sizes) - visiting
        groups = self._groups(bands)
        first_group = arrays.lengths_to_offsets(groups)

        row, place = arrays.ragged_indices(sizes)
        elements = hashes[offsets[owner][row] + place]
        part = (elements >> np.uint64(33)).astype(np.int64) * (groups * self.parts)[
            row
        ] >> 31
        contents = np.zeros((first_group[-1], self.parts), np.uint64)
        np.add.at(contents.ravel(), (first_group * self.parts)[row] + part, elements)

        subsets = list(combinations(range(self.parts), self.parts - self.spare))
        projections = np.column_stack(
            [sum(contents[:, p] for p in subset) for subset in subsets]
        )
        row, group = arrays.ragged_indices(groups)
        where = arrays.mix64(group << 6 | bands[row])[:, None] + arrays.mix64(
            np.arange(len(subsets))
        )

        quota = self._quota(self._differences(sizes, bands), groups)
        used = _select_signatures(
            projections.ravel() != 0, groups * len(subsets), quota
        )
        counts = np.diff(arrays.lengths_to_offsets(used)[first_group * len(subsets)])
        signatures = (projections + where).ravel()[used]
        return BandSignatures(
            owner,
            visiting,
            counts - quota,
            signatures,
            arrays.lengths_to_offsets(counts),
        )


def _select_signatures(
    filled: np.ndarray, lengths: np.ndarray, quota: np.ndarray
) -> np.ndarray:
    """Which signatures to use. Most sets share the empty ones, so those only complete a quota."""
    offsets = arrays.lengths_to_offsets(lengths)
    missing = quota - np.diff(arrays.lengths_to_offsets(filled)[offsets])
    for row in np.flatnonzero(missing > 0):
        own = filled[offsets[row] : offsets[row + 1]]
        own[np.flatnonzero(~own)[: missing[row]]] = True
    return filled
