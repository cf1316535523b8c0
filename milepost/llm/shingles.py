"""Sets of word shingles, and the links among a bounded number of them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm import setsketch
from milepost.llm.batches import hash_strings, mix64, split_words

_HASH_MULTIPLIER = 0xD1342543DE82EF95


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if their sets of ``words``-word shingles reach this Jaccard ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a ratio of small integers, so that a pair exactly on it is linked."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def reached(self, shared, size, other_size):
        """Whether sets of these sizes with this intersection are linked; for arrays and columns alike."""
        ratio = self.ratio
        return ratio.denominator * shared >= ratio.numerator * (
            size + other_size - shared
        )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A-Z is lower-cased, and ASCII white space separates words. A text of fewer than ``width`` words
    has the one shingle of them all, and a text without words has none.
    """
    rows, words = split_words(pc.ascii_lower(texts))

    # Zeros follow every text, so that a shingle never reaches into the next one.
    padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words)) + width * rows] = hash_strings(words.dictionary)[
        words.indices.to_numpy()
    ]
    shingles = np.zeros(len(padded) - width, np.uint64)
    for place in range(width):
        shingles *= _HASH_MULTIPLIER
        shingles += padded[place : place + len(shingles)]
    shingles = mix64(shingles)

    sets = []
    for row, (first, end) in enumerate(
        pairwise(np.searchsorted(rows, np.arange(len(texts) + 1)).tolist())
    ):
        start = first + width * row
        count = max(end - first - width + 1, min(end - first, 1))
        own = np.sort(shingles[start : start + count])
        sets.append(np.concatenate([own[:1], own[1:][own[1:] != own[:-1]]]))
    return sets


def find_spanning_edges(
    sets: list[np.ndarray],
    registers: np.ndarray,
    probes: int,
    similarity: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Enough links to connect each of the first ``probes`` sets with all that it is linked to.

    A pair must agree in a band, be plausible by its joint estimate, and pass on the full sets. Sets
    that are connected already are not compared, so a crowd of near copies costs one pass.
    """
    sizes = np.array([len(own) for own in sets])
    group = np.arange(len(sets))
    band_width = setsketch.registers_per_band(similarity.threshold)
    bands = registers[:, : setsketch.NUM_REGISTERS // band_width * band_width].reshape(
        len(sets), -1, band_width
    )
    bands = bands.astype(np.uint64) @ mix64(
        np.arange(1, band_width + 1, dtype=np.uint64)
    )
    bitmaps = None
    for row in range(min(probes, len(sets) - 1)):
        others = row + 1 + np.flatnonzero(group[row + 1 :] != group[row])
        others = others[(bands[others] == bands[row]).any(axis=1)]
        if not len(others):
            continue
        estimate = setsketch.SketchComparison(
            registers[row], sizes[row], registers[others], sizes[others]
        )
        others = others[estimate.may_reach(similarity.threshold)]
        if not len(others):
            continue
        bitmaps = _build_shared_shingle_bitmaps(sets) if bitmaps is None else bitmaps
        shared = np.bitwise_count(bitmaps[others] & bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        linked = others[similarity.reached(shared, sizes[row], sizes[others])]
        joined, first_of_each = np.unique(group[linked], return_index=True)
        yield from ((row, other) for other in linked[first_of_each].tolist())
        group[np.isin(group, joined)] = group[row]


def _build_shared_shingle_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A bitmap per set over the shingles that more than one set has."""
    owners = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    _, shingles, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingles] > 1
    bits = np.cumsum(counts > 1)[shingles[is_shared]]
    bitmaps = np.zeros((len(sets), np.count_nonzero(counts > 1) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (owners[is_shared], bits // 64),
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps
