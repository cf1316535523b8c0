"""Hotspot detection and risk analysis for road segments.

Accidents are always pre-aggregated per segment. Window functions then run over a road's or state's segments,
so partition size is bounded by the road network rather than the number of accidents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    rank,
    row_number,
    struct,
    when,
    year,
)

from milepost.analytics.totals import accident_and_death_aggs
from milepost.functions.numeric import ceil_div, floor_div, to_wide_decimal
from milepost.functions.roads import (
    ROAD_KEYS,
    SEGMENT_KEYS,
    filter_with_road_position,
    segment_start,
    to_km,
    to_metres,
)
from milepost.operators.joins import lookup_join
from milepost.operators.shaping import group_consecutive_runs, grand_total, sum_columns
from milepost.schema import DIM_LOCATION, FACTS, UNKNOWN
from milepost.sources.scratch import materialize
from milepost.sources.tables import TableSource

# Accident attributes used to diagnose a segment's safety problems.
RISK_FACTOR_COLUMNS = (
    "tipo_acidente",
    "fase_dia",
    "condicao_metereologica",
    "sentido_via",
)


def rank_critical_segments(star: TableSource, top_n: int = 10) -> DataFrame:
    """Return each state's ``top_n`` segments by fatalities, breaking ties by serious injuries and then accidents."""
    metric_columns = ("accidents", "total_mortos", "total_feridos_graves")
    rank_window = Window.partitionBy("uf").orderBy(
        desc("total_mortos"),
        desc("total_feridos_graves"),
        desc("accidents"),
        "br",
        "km_start",
    )
    return (
        star.read(FACTS)
        .groupBy(DIM_LOCATION.key)
        .agg(
            *accident_and_death_aggs(),
            F.sum("feridos_graves").alias("total_feridos_graves"),
        )
        .join(filter_with_road_position(star.read(DIM_LOCATION)), DIM_LOCATION.key)
        .groupBy(*ROAD_KEYS, segment_start())
        .agg(*sum_columns(*metric_columns))
        .select(
            "uf",
            row_number().over(rank_window).alias("state_rank"),
            "br",
            "km_start",
            *metric_columns,
        )
        .filter(col("state_rank") <= top_n)
    )


def find_densest_stretches(silver: DataFrame, length_m: int = 5000) -> DataFrame:
    """Find the sliding window of ``length_m`` metres with the most accidents per road and year.

    Each road is partitioned into blocks of that length. A block contains its own kilometre marks and the
    next block's, and a stretch's total is the difference of two running sums.
    """
    road_year_keys = [*ROAD_KEYS, "ano"]
    block_index = floor_div(col("metre"), length_m)
    km_marks = (
        filter_with_road_position(silver)
        .groupBy(
            *ROAD_KEYS,
            year("data_inversa").alias("ano"),
            to_metres(col("km")).alias("metre"),
        )
        .agg(*accident_and_death_aggs())
        .withColumn("block", explode(array(block_index - 1, block_index)))
    )
    block_window = Window.partitionBy(*road_year_keys, "block").orderBy("metre")

    def sum_over_stretch(column: str) -> Column:
        sum_to_end = F.sum(column).over(
            block_window.rangeBetween(Window.unboundedPreceding, length_m - 1)
        )
        return (sum_to_end - F.sum(column).over(block_window) + col(column)).alias(
            column
        )

    stretch = struct(
        sum_over_stretch("accidents"),
        sum_over_stretch("total_mortos"),
        (-col("metre")).alias("minus_start"),
    )
    return (
        km_marks.withColumn("stretch", stretch)
        .filter(col("block") == block_index)
        .groupBy(*road_year_keys)
        .agg(F.max("stretch").alias("best"), F.sum("accidents").alias("road_accidents"))
        .select(
            *road_year_keys,
            to_km(-col("best.minus_start")).alias("km_start"),
            "best.accidents",
            "best.total_mortos",
            "road_accidents",
        )
    )


def find_hotspot_corridors(silver: DataFrame) -> DataFrame:
    """Find runs of consecutive kilometres that each have at least 1.5 times their road's mean accident count."""
    road_window = Window.partitionBy(*ROAD_KEYS)
    is_hotspot = 2 * to_wide_decimal("accidents") * count("*").over(
        road_window
    ) >= 3 * F.sum("accidents").over(road_window)
    cells = (
        filter_with_road_position(silver)
        .groupBy(*ROAD_KEYS, floor("km").cast("int").alias("cell"))
        .agg(*accident_and_death_aggs())
    )
    return (
        group_consecutive_runs(
            cells.withColumn("is_hot", is_hotspot).filter("is_hot"), ROAD_KEYS, "cell"
        )
        .agg(
            F.min("cell").alias("first_km"),
            F.max("cell").alias("last_km"),
            *sum_columns("accidents", "total_mortos"),
            expr("min_by(cell, struct(-accidents, cell)) AS peak_km"),
        )
        .drop("run")
    )


def find_persistent_hotspots(silver: DataFrame, min_years: int = 3) -> DataFrame:
    """Find runs of consecutive years in which a segment ranks in its state's top decile by accident count."""
    state_year_window = Window.partitionBy("uf", "ano")
    ranking_columns = {
        "rank": rank().over(state_year_window.orderBy(desc("accidents"))),
        "last_critical_rank": ceil_div(count("*").over(state_year_window), 10),
    }
    by_segment_year = filter_with_road_position(silver).groupBy(
        *ROAD_KEYS, segment_start(), year("data_inversa").alias("ano")
    )
    hotspots = (
        by_segment_year.agg(*accident_and_death_aggs())
        .withColumns(ranking_columns)
        .filter("rank <= last_critical_rank")
    )
    return (
        group_consecutive_runs(hotspots, SEGMENT_KEYS, "ano")
        .agg(
            F.min("ano").alias("first_year"),
            F.max("ano").alias("last_year"),
            *sum_columns("accidents", "total_mortos"),
            F.min("rank").alias("best_rank"),
        )
        .filter(col("last_year") - col("first_year") + 1 >= min_years)
        .drop("run")
    )


def find_heavy_hitter_segments(
    silver: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find segments that account for at least ``1 / share_denominator`` of all accidents.

    Counts are exact. Segment cardinality is low enough that each task's partial counts are as small as a sketch.
    """
    segments = (
        filter_with_road_position(silver)
        .groupBy(*ROAD_KEYS, segment_start())
        .agg(count("*").alias("accidents"))
    )
    with_total = segments.withColumn(
        "all_accidents", grand_total(segments, "accidents")
    )
    return with_total.filter(
        col("accidents") * share_denominator >= col("all_accidents")
    )


def estimate_serious_accidents(silver: DataFrame) -> DataFrame:
    """Estimate serious accidents per segment using empirical Bayes shrinkage toward the road's mean.

    The lower a road's overdispersion relative to a Poisson distribution, the more ``weight`` its mean gets.
    """
    road_window = Window.partitionBy(*ROAD_KEYS)
    segment_count = to_wide_decimal(count("*").over(road_window))
    road_total = to_wide_decimal(F.sum("observed").over(road_window))
    # Scale the mean and variance by the squared segment count so that they can be compared exactly.
    scaled_mean = segment_count * road_total
    scaled_variance = (
        segment_count
        * F.sum(to_wide_decimal("observed") * to_wide_decimal("observed")).over(
            road_window
        )
        - road_total * road_total
    )
    return (
        filter_with_road_position(silver)
        .groupBy(*ROAD_KEYS, segment_start())
        .agg(expr("count_if(mortos > 0 OR feridos_graves > 0) AS observed"))
        .select(
            "*",
            avg("observed").over(road_window).alias("road_mean"),
            when(
                scaled_variance > scaled_mean,
                scaled_mean.cast("double") / scaled_variance,
            )
            .otherwise(1.0)
            .alias("weight"),
        )
        .selectExpr("*", "weight * road_mean + (1 - weight) * observed AS expected")
    )


def find_overrepresented_factors(
    silver: DataFrame,
    attributes: Sequence[str] = RISK_FACTOR_COLUMNS,
    min_accidents: int = 5,
    min_z_score: float = 3,
) -> DataFrame:
    """Find attribute values, such as night or rain, that are overrepresented on a segment relative to its state.

    These suggest countermeasures, such as lighting or high-friction surfacing. ``z_score`` is the excess over
    the expected count in binomial standard deviations. Unknown attribute values are excluded.
    """
    counts = materialize(
        filter_with_road_position(silver)
        .select("*", segment_start())
        .unpivot(list(SEGMENT_KEYS), list(attributes), "attribute", "trait")
        .filter(col("trait") != UNKNOWN)
        .groupBy(*SEGMENT_KEYS, "attribute", "trait")
        .agg(count("*").alias("accidents"))
    )
    state_factor_keys = ["uf", "attribute", "trait"]
    share = col("accidents") / F.sum("accidents").over(
        Window.partitionBy("uf", "attribute")
    )
    state_shares = (
        counts.groupBy(*state_factor_keys)
        .agg(*sum_columns("accidents"))
        .select(*state_factor_keys, share.alias("state_share"))
    )
    return (
        lookup_join(counts, state_shares, state_factor_keys, spread="km_start")
        .withColumn(
            "segment_accidents",
            F.sum("accidents").over(Window.partitionBy(*SEGMENT_KEYS, "attribute")),
        )
        .selectExpr(
            *counts.columns,
            "segment_accidents",
            "segment_accidents * state_share AS expected",
            "try_divide(accidents - expected, sqrt(expected * (1 - state_share))) AS z_score",
        )
        .filter((col("accidents") >= min_accidents) & (col("z_score") >= min_z_score))
    )
