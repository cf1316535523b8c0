"""SetSketch registers (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each set element is hashed to one exponentially distributed value per register. A register stores the
minimum over the set, quantized to the exponent ``floor(1 - log_BASE(minimum))``. Two sets' registers
collide with probability at least their Jaccard similarity, and their union's sketch is the element-wise maximum.
"""

from __future__ import annotations

import math

import numpy as np

from milepost.llm.batches import mix64

NUM_REGISTERS = 192
REGISTER_TYPE = np.dtype("<u2")
BASE = 1.001
RATE = 20.0

# False negative rate of LSH banding, or of the likelihood ratio test, for a pair exactly at the threshold.
MISS_RATE = 1e-6

_SEED_INCREMENT = 0x9E3779B97F4A7C15
_MAX_POINTS_PER_BATCH = 256


def build_sketches(
    set_indices: np.ndarray, hashes: np.ndarray, num_sets: int
) -> np.ndarray:
    """Build one row of registers per set from element hashes and the set index of each element.

    Each element generates exponentially spaced points in ascending order, each assigned to a random
    register. Generation stops once the points exceed the set's largest minimum, so a large set costs
    about one point per element rather than one per element and register. An empty set is all zeros.
    """
    minima = np.full((num_sets, NUM_REGISTERS), np.inf)
    last_points, num_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        batch_size = min(max(num_drawn, 1), _MAX_POINTS_PER_BATCH)
        random_bits = mix64(
            hashes
            + np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * _SEED_INCREMENT
        )
        spacings = -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40) / (
            RATE * NUM_REGISTERS
        )
        points = last_points + np.cumsum(spacings, axis=0)
        registers = (random_bits & 0xFFFFFF).view(np.int64) * NUM_REGISTERS >> 24
        np.minimum.at(
            minima.reshape(-1),
            (set_indices * NUM_REGISTERS + registers).ravel(),
            points.ravel(),
        )
        active = points[-1] < minima.max(axis=1)[set_indices]
        set_indices = set_indices[active]
        hashes = hashes[active]
        last_points = points[-1][active]
        num_drawn = num_drawn + batch_size
    exponents = np.floor(1 - np.log(minima) / math.log(BASE))
    return np.clip(exponents, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their sets' union."""
    return np.maximum(left, right)


def registers_per_band(threshold: float) -> int:
    """Return the largest LSH band width with a false negative rate of at most ``MISS_RATE`` at ``threshold``."""
    widths = [
        r
        for r in range(1, NUM_REGISTERS + 1)
        if (1 - threshold**r) ** (NUM_REGISTERS // r) <= MISS_RATE
    ]
    if not widths:
        raise ValueError(
            f"{NUM_REGISTERS} registers can't reliably find a similarity as low as {threshold}"
        )
    return max(widths)


class SketchComparison:
    """Estimates the Jaccard similarity of one set to several others from their sketches and cardinalities."""

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ) -> None:
        self._above = np.count_nonzero(registers > other_registers, axis=1)
        self._below = np.count_nonzero(registers < other_registers, axis=1)
        self._equal = NUM_REGISTERS - self._above - self._below
        self._u = size / (size + other_sizes)
        self._v = 1 - self._u

    def similarity(self) -> np.ndarray:
        """Return the maximum likelihood Jaccard estimate, using the closed form for a base near 1."""
        u, v = self._u, self._v
        left = u**2 * (self._equal + self._below)
        right = v**2 * (self._equal + self._above)
        root = np.sqrt(
            (left - right) ** 2 + 4 * self._above * self._below * (u * v) ** 2
        )
        return (left + right - root) / (2 * NUM_REGISTERS * u * v)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the joint log-likelihood of the larger, smaller and equal register counts at ``similarity``."""
        p_above = _larger_register_probability(self._u - self._v * similarity)
        p_below = _larger_register_probability(self._v - self._u * similarity)
        terms = (
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in terms)

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return False where the set sizes or the likelihood ratio rule out a similarity of at least ``threshold``."""
        passes_size_filter = np.minimum(self._u, self._v) >= (
            threshold - 1e-9
        ) * np.maximum(self._u, self._v)
        estimate = self.similarity()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        return passes_size_filter & (
            (estimate >= threshold) | (log_ratio <= -math.log(MISS_RATE))
        )


def _larger_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the larger register, given the fraction of the union unique to it."""
    return -np.log1p(-np.clip(exclusive_fraction, 0, 1) * (BASE - 1) / BASE) / math.log(
        BASE
    )
