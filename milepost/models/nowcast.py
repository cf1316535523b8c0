"""Estimate final accident counts for recent months, adjusting for late-arriving reports."""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide

from milepost.functions.calendar import month_number, start_of_month, utc_date
from milepost.functions.numeric import numeric_array_literal
from milepost.sources.scratch import materialize

# Up to one record in this many can have a mistyped date or arrive very late without shifting the cutoffs.
_RECORDS_PER_OUTLIER = 1000


def nowcast(silver: DataFrame, as_of: date | None = None) -> DataFrame:
    """Estimate each state's totals for incomplete months, with a cutoff at the end of the ``as_of`` month.

    The cutoff defaults to the latest accident month, excluding outliers and records dated after their
    own arrival. A month is complete once its age exceeds the maximum reporting delay, also excluding
    outliers.

    ``reported`` counts the accidents that arrived by the cutoff. ``usual_share`` is the fraction that
    complete months had reported at the same age, and ``estimated`` is ``reported / usual_share``. Rows
    that arrived after the cutoff are excluded from the estimate; ``known_now`` includes them for validation.
    """
    arrival = month_number(utc_date(col("processed_at"))).alias("arrival")
    counts = materialize(
        silver.groupBy(
            "uf", month_number(col("data_inversa")).alias("month"), arrival
        ).count()
    )
    delay = col("arrival") - col("month")
    valid_counts = counts.filter(delay >= 0)
    cutoff = (
        as_of.year * 12 + as_of.month - 1
        if as_of
        else _max_excluding_outliers(_collect_histogram(valid_counts, col("month")))
    )
    age = cutoff - col("month")
    had_arrived = col("arrival") <= cutoff
    max_delay = _max_excluding_outliers(
        _collect_histogram(valid_counts.filter(had_arrived), delay)
    )

    delay_histogram = _collect_histogram(
        counts.filter(had_arrived & (age > max_delay)), greatest(delay, lit(0))
    )
    arrived_by_age = numeric_array_literal(
        accumulate(delay_histogram.get(months, 0) for months in range(max_delay + 1)),
        "bigint",
    )
    return (
        counts.filter(age.between(0, max_delay))
        .groupBy("uf", "month")
        .agg(
            F.sum(col("count") * had_arrived.cast("int")).alias("reported"),
            F.sum("count").alias("known_now"),
        )
        .withColumn(
            "usual_share",
            try_divide(arrived_by_age[age], lit(sum(delay_histogram.values()))),
        )
        .select(
            "uf",
            start_of_month(col("month")).alias("month_start"),
            "reported",
            "usual_share",
            try_divide("reported", "usual_share").alias("estimated"),
            "known_now",
        )
    )


def _collect_histogram(counts: DataFrame, months: Column) -> dict[int, int]:
    """Collect accident counts by ``months`` in ascending key order. The date range bounds the result size."""
    return dict(sorted(counts.groupBy(months).agg(F.sum("count")).collect()))


def _max_excluding_outliers(histogram: dict[int, int]) -> int:
    """Return the largest value after trimming upper-tail outliers, or 0 for an empty histogram."""
    total = sum(histogram.values())
    cumulative_counts = zip(histogram, accumulate(histogram.values()))
    return next(
        (
            value
            for value, count in cumulative_counts
            if (total - count) * _RECORDS_PER_OUTLIER <= total
        ),
        0,
    )
