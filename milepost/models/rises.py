"""Exact branch-and-bound search for accident surges in one road's segment-by-day count matrix.

A period's log-likelihood ratio (LLR) is convex in its observed and expected counts. The best period for
a span of consecutive segments therefore also maximizes ``slope * observed - expected`` for some slope
between 0 and 1, a maximum subarray problem solved in one pass over prefix sums. Slope intervals are
split while the upper bound at the intersection of their two tangents allows for a better period.
Most spans converge in a few passes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

_CELLS_PER_BATCH = 2**17


class Surge(NamedTuple):
    """A surge's inclusive segment and day index ranges in the count matrix, and its statistics."""

    first_segment: int
    last_segment: int
    first_day: int
    last_day: int
    accidents: int
    expected: float
    log_likelihood_ratio: float


def find_surges(
    counts: np.ndarray,
    share_before: np.ndarray,
    share_through: np.ndarray,
    threshold: float,
) -> Iterator[Surge]:
    """Yield the strongest surge, then each one above ``threshold`` that overlaps no earlier result, by descending LLR.

    ``share_before`` and ``share_through`` are the cumulative shares of network-wide accidents at each day
    in ``counts``, excluding and including that day respectively.
    """
    scanner = _RoadScanner(counts, share_before, share_through)
    best = scanner.best_periods(np.arange(len(scanner.first)), threshold, floor=0.0)
    while (max_llr := best[:, -1].max()) > (threshold if scanner.taken else 1e-9):
        span = best[:, -1].argmax()
        first_day, last_day, observed, expected, _ = best[span].tolist()
        segments = int(scanner.first[span]), int(scanner.last[span])
        scanner.taken.append(
            surge := Surge(
                *segments,
                int(first_day),
                int(last_day),
                round(observed),
                expected,
                max_llr,
            )
        )
        yield surge
        stale = (
            scanner.crosses(surge)
            & (best[:, 0] <= last_day)
            & (best[:, 1] >= first_day)
            & (best[:, -1] > threshold)
        )
        best[span, -1] = 0
        best[stale] = scanner.best_periods(
            np.flatnonzero(stale), threshold, floor=threshold
        )


def log_likelihood_ratio(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the one-sided Poisson LLR, which is zero unless ``observed`` exceeds ``expected``."""
    observed = np.maximum(observed, expected)
    return observed * np.log(observed / expected) - observed + expected


class _RoadScanner:
    """Searches all segment spans of a road, tracking the surges selected so far in ``taken``."""

    def __init__(
        self, counts: np.ndarray, share_before: np.ndarray, share_through: np.ndarray
    ) -> None:
        self.first, self.last = np.triu_indices(len(counts))
        self.taken: list[Surge] = []
        self._sums = np.pad(
            counts.cumsum(axis=0).cumsum(axis=1), ((1, 0), (1, 0))
        ).astype(float)
        self._before = share_before
        self._through = share_through

    def crosses(
        self, surge: Surge, spans: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return (self.first[spans] <= surge.last_segment) & (
            self.last[spans] >= surge.first_segment
        )

    def best_periods(
        self, spans: np.ndarray, threshold: float, floor: float
    ) -> np.ndarray:
        """Return each span's best period that does not overlap a selected surge.

        Each row holds the first day, last day, observed count, expected count and LLR. Results are exact
        for the top span if its LLR exceeds ``floor``, and for every span whose LLR exceeds ``threshold``.
        """
        batch_size = max(_CELLS_PER_BATCH // len(self._before), 1)
        results = [np.zeros((0, 5))]
        for start in range(0, len(spans), batch_size):
            results.append(
                self._search(spans[start : start + batch_size], threshold, floor)
            )
            floor = min(max(floor, results[-1][:, -1].max()), threshold)
        return np.concatenate(results)

    def _search(self, spans: np.ndarray, threshold: float, floor: float) -> np.ndarray:
        prefix_sums = self._sums[self.last[spans] + 1] - self._sums[self.first[spans]]
        totals = prefix_sums[:, -1:]
        expected_before, expected_through = (
            totals * self._before,
            totals * self._through,
        )
        min_expected = (expected_through - expected_before).min(axis=1)
        for surge in self.taken:
            # Exclude days in a selected surge with a per-day penalty larger than the span's total count.
            overlap_days = np.clip(
                np.arange(prefix_sums.shape[1]) - surge.first_day,
                0,
                surge.last_day + 1 - surge.first_day,
            )
            penalty = (totals + 1) * self.crosses(surge, spans)[:, None] * overlap_days
            expected_before, expected_through = (
                expected_before + penalty[:, :-1],
                expected_through + penalty[:, 1:],
            )
        best = np.zeros((len(spans), 5))

        def evaluate_slope(rows: np.ndarray, slope: np.ndarray) -> np.ndarray:
            """Return the slope, observed and expected counts of each row's max-gain period; update ``best`` if improved."""
            scaled_sums = slope[:, None] * prefix_sums[rows]
            prefix_gain = scaled_sums[:, :-1] - expected_before[rows]
            running_min = np.minimum.accumulate(prefix_gain, axis=1)
            end = (scaled_sums[:, 1:] - expected_through[rows] - running_min).argmax(
                axis=1
            )
            start = (
                running_min == running_min[np.arange(len(rows)), end, None]
            ).argmax(axis=1)
            observed = prefix_sums[rows, end + 1] - prefix_sums[rows, start]
            expected = expected_through[rows, end] - expected_before[rows, start]
            candidates = np.column_stack(
                [
                    start,
                    end,
                    observed,
                    expected,
                    log_likelihood_ratio(observed, expected),
                ]
            )
            np.maximum.at(best[:, -1], rows, candidates[:, -1])
            is_best = candidates[:, -1] >= best[rows, -1]
            best[rows[is_best]] = candidates[is_best]
            has_gain = slope * observed > expected
            return np.array([slope, observed * has_gain, expected * has_gain])

        rows = np.arange(len(spans))
        low, high = np.zeros((3, len(rows))), evaluate_slope(rows, np.ones(len(rows)))
        while len(rows):
            gain_low, gain_high = (
                slope * observed - expected for slope, observed, expected in (low, high)
            )
            vertex_observed = (gain_high - gain_low) / np.maximum(
                high[0] - low[0], 1e-15
            )
            vertex_expected = np.maximum(
                low[0] * vertex_observed - gain_low, min_expected[rows]
            )
            upper_bound = log_likelihood_ratio(
                (gain_high + vertex_expected) / high[0], vertex_expected
            )
            floor = min(max(floor, best[:, -1].max()), threshold)
            is_active = (upper_bound > np.maximum(best[rows, -1], floor) + 1e-9) & (
                high[1] - low[1] > 1
            )
            rows, low, high = rows[is_active], low[:, is_active], high[:, is_active]
            middle = evaluate_slope(rows, (high[2] - low[2]) / (high[1] - low[1]))
            is_new = (low[1] < middle[1]) & (middle[1] < high[1])
            rows, middle = np.tile(rows[is_new], 2), middle[:, is_new]
            low, high = np.hstack([low[:, is_new], middle]), np.hstack(
                [middle, high[:, is_new]]
            )
        return best


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
