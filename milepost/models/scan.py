"""Detect accident surges by road span and period with a space-time scan statistic.

Under the null hypothesis, a span of consecutive segments has the same share of its accidents in a period
as the whole network, which controls for seasonality and the overall trend. Candidates are scored by
their log-likelihood ratio against that expectation, as in the space-time permutation scan of Kulldorff
et al. (2005).

Spark aggregates accidents to counts per segment and day. The size of a road's count matrix is then
bounded by road length and date range, regardless of accident volume, so one task scans the whole road.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, exp, least, lit, unix_date
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.functions.roads import (
    ROAD_KEYS,
    SEGMENT_KM,
    filter_with_road_position,
    segment_start,
)
from milepost.models.rises import find_surges
from milepost.sources.scratch import materialize

_SURGES_SCHEMA = """uf string, br string, km_from int, km_to int, first_day date, last_day date, accidents bigint,
    expected double, relative_risk double, log_likelihood_ratio double"""


def detect_road_surges(silver: DataFrame, significance: float = 0.05) -> DataFrame:
    """Return each road's strongest surge, plus every significant surge that does not overlap a stronger result.

    ``p_value`` is a Chernoff bound with a Bonferroni correction over all spans and periods on all roads.
    It is therefore conservative: the probability of any false positive in ``significant`` (the family-wise
    error rate) stays below ``significance``.
    """
    day = unix_date("data_inversa").alias("day")
    cells = materialize(
        filter_with_road_position(silver)
        .groupBy(*ROAD_KEYS, segment_start(), day)
        .count()
    )
    daily_totals = cells.groupBy("day").agg(F.sum("count")).toArrow().sort_by("day")
    all_days, daily_counts = (column.to_numpy() for column in daily_totals.columns)
    cumulative_shares = np.cumsum([0, *daily_counts]) / max(daily_counts.sum(), 1)

    segments_per_road = cells.groupBy(*ROAD_KEYS).agg(
        count_distinct("km_start").alias("segments")
    )
    (num_spans,) = segments_per_road.selectExpr(
        "coalesce(sum(segments * (segments + 1) / 2), 1)"
    ).first()
    num_candidates = num_spans * max(len(all_days) * (len(all_days) + 1) / 2, 1)
    threshold = math.log(num_candidates / significance)
    schema = to_arrow_schema(StructType.fromDDL(_SURGES_SCHEMA))

    def scan_road(road_key: tuple, table: pa.Table) -> pa.Table:
        km_starts, segment_idx = np.unique(
            table["km_start"].to_numpy(), return_inverse=True
        )
        days, day_idx = np.unique(table["day"].to_numpy(), return_inverse=True)
        counts = np.zeros((len(km_starts), len(days)), np.int64)
        share_idx = np.searchsorted(all_days, days)
        counts[segment_idx, day_idx] = table["count"].to_numpy()
        records = []
        for surge in find_surges(
            counts,
            cumulative_shares[share_idx],
            cumulative_shares[share_idx + 1],
            threshold,
        ):
            km_range = (
                int(km_starts[surge.first_segment]),
                int(km_starts[surge.last_segment]) + SEGMENT_KM,
            )
            period = int(days[surge.first_day]), int(days[surge.last_day])
            metrics = (
                surge.accidents,
                surge.expected,
                surge.accidents / surge.expected,
                surge.log_likelihood_ratio,
            )
            records.append(
                dict(zip(schema.names, (*road_key, *km_range, *period, *metrics)))
            )
        return pa.Table.from_pylist(records, schema)

    # The scan is CPU-heavy for its input size, so set the partition count to stop AQE from coalescing into few tasks.
    num_partitions = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    surges = (
        cells.repartition(num_partitions, *ROAD_KEYS)
        .groupBy(*ROAD_KEYS)
        .applyInArrow(scan_road, _SURGES_SCHEMA)
    )
    p_value = least(num_candidates * exp(-col("log_likelihood_ratio")), lit(1.0))
    return surges.withColumn("p_value", p_value).withColumn(
        "significant", col("p_value") < significance
    )
