"""Weekly accidents per state, a year ahead.

Most states are too small to show their own season, so trend and season are estimated once from the
whole country, and each state gets its share of that curve.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, floor, lit, sequence

from milepost.functions.numeric import floor_div
from milepost.sources.scratch import materialize

HORIZON_WEEKS = 52

_WEEKS_PER_YEAR = 365.25 / 7
# All history counts, but a week this old counts half, and one twice as old a fifth.
_HALF_LIFE_WEEKS = 3 * _WEEKS_PER_YEAR
# When the whole country has had no accident for this long, records are missing and the weeks are not zeros.
_MAX_GAP_WEEKS = 26
_TREND_DAMPING_YEARS = 20
_HARMONICS = (1, 2)
# Keeps trend and season near zero when the history is too short to tell them apart.
_RIDGE_PENALTY = 5.0
_FIT_ITERATIONS = 20


def forecast_weekly_accidents(silver: DataFrame, first_monday: date) -> DataFrame:
    """Each state's forecast for the 52 weeks from ``first_monday``, learned only from earlier accidents.

    The forecast is the median count, which has the least absolute error. It comes with the week's
    ``actual`` count, as far as silver has it, and the ``baseline`` count of 52 weeks earlier.
    """
    if first_monday.weekday() != 0:
        raise ValueError(f"weeks start on Monday, and {first_monday} is none")
    week = (
        floor_div(datediff("data_inversa", lit(first_monday)), 7)
        .cast("int")
        .alias("week")
    )
    weekly = materialize(silver.filter("uf IS NOT NULL").groupBy("uf", week).count())

    past = weekly.filter("week < 0")
    country = dict(past.groupBy("week").agg(F.sum("count")).collect())
    per_past_accident = _forecast_national_counts(country) / (
        sum(count * _decay_weight(week) for week, count in country.items()) or 1
    )

    mean = col("weighted") * lit(per_past_accident.tolist())[col("week")]
    return (
        past.groupBy("uf")
        .agg(F.sum(col("count") * _decay_weight(col("week"))).alias("weighted"))
        .withColumn("week", explode(sequence(lit(0), lit(HORIZON_WEEKS - 1))))
        .join(
            weekly.selectExpr("uf", "week", "count AS actual"), ["uf", "week"], "left"
        )
        .join(
            weekly.selectExpr(
                "uf", f"week + {HORIZON_WEEKS} AS week", "count AS baseline"
            ),
            ["uf", "week"],
            "left",
        )
        .fillna(0, ["actual", "baseline"])
        .select(
            "uf",
            date_add(lit(first_monday), col("week") * 7).alias("week_start"),
            "actual",
            "baseline",
            # The median of a Poisson distribution with this mean.
            floor(mean + 1 / 3).cast("double").alias("forecast"),
        )
    )


def _forecast_national_counts(counts: dict[int, int]) -> np.ndarray:
    """The country's expected accidents in the weeks from 0, given its counts in the weeks before 0.

    A log-linear trend and season is fitted with clipped residuals, so that a single mass accident
    does not come back every year.
    """
    if not counts:
        return np.zeros(HORIZON_WEEKS)
    weeks = np.unique(
        np.add.outer(list(counts), np.arange(_MAX_GAP_WEEKS + 1)).clip(max=-1)
    )
    observed = np.array([counts.get(week, 0) for week in weeks], dtype=float)
    terms = _build_design_matrix(weeks)
    recency = _decay_weight(weeks) / _decay_weight(weeks).max()
    penalty = np.diag([0.0] + [_RIDGE_PENALTY] * (terms.shape[1] - 1))

    weights = np.zeros(terms.shape[1])
    weights[0] = np.log(np.average(observed, weights=recency))
    for _ in range(_FIT_ITERATIONS):
        residuals = observed / np.exp(terms @ weights) - 1
        limit = 3 * np.median(np.abs(residuals))
        gradient = (
            terms.T @ (recency * np.clip(residuals, -limit, limit)) - penalty @ weights
        )
        weights += np.linalg.solve((terms.T * recency) @ terms + penalty, gradient)
    return np.exp(_build_design_matrix(np.arange(HORIZON_WEEKS)) @ weights)


def _build_design_matrix(weeks: np.ndarray) -> np.ndarray:
    years = weeks / _WEEKS_PER_YEAR
    waves = [
        wave(2 * np.pi * harmonic * years)
        for harmonic in _HARMONICS
        for wave in (np.sin, np.cos)
    ]
    # The trend levels off in the distant past, so that a mistyped year has no leverage on it.
    return np.column_stack(
        [
            np.ones(len(weeks)),
            _TREND_DAMPING_YEARS * np.tanh(years / _TREND_DAMPING_YEARS),
            *waves,
        ]
    )


def _decay_weight(week):
    """The weight of a past week, for numbers, arrays and columns alike."""
    return 1 / (1 + (week / _HALF_LIFE_WEEKS) ** 2)
