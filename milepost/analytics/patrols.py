"""Police unit analyses: coverage history, workload and patrol base placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    expr,
    inline,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    size,
    struct,
    when,
)

from milepost.analytics.totals import accident_and_death_aggs
from milepost.functions.numeric import round_div, null_to_zero, to_wide_decimal
from milepost.functions.roads import (
    ROAD_KEYS,
    filter_with_road_position,
    to_km,
    to_metres,
)
from milepost.operators.joins import lookup_join
from milepost.operators.shaping import sum_columns
from milepost.schema import LOCATION_KEY, UNKNOWN
from milepost.sources.scratch import materialize, materialize_with_totals

UNIT_HIERARCHY = ("regional", "delegacia", "uop")


def build_unit_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the police post covering each location.

    Rows are deduplicated to one per location and day, keeping the highest id, before the window is applied.
    """
    history_window = Window.partitionBy(*LOCATION_KEY).orderBy("valid_from")
    return (
        filter_with_road_position(silver)
        .filter("municipio IS NOT NULL AND uop IS NOT NULL")
        .groupBy(*LOCATION_KEY, col("data_inversa").alias("valid_from"))
        .agg(max_by("uop", "id").alias("uop"))
        .withColumn("previous", lag("uop").over(history_window))
        .filter("uop IS DISTINCT FROM previous")
        .select(
            *LOCATION_KEY,
            row_number().over(history_window).alias("version_no"),
            "uop",
            "valid_from",
            lead("valid_from").over(history_window).alias("valid_to"),
        )
    )


def compute_unit_workload(silver: DataFrame) -> DataFrame:
    """Compute accident totals, active days and the peak day per post, station and region, and overall."""
    grouping_sets = [
        [*UNIT_HIERARCHY[:depth], "data_inversa"]
        for depth in range(len(UNIT_HIERARCHY) + 1)
    ]
    return (
        silver.fillna(UNKNOWN, list(UNIT_HIERARCHY))
        .groupBy(*grouping_sets[-1])
        .agg(*accident_and_death_aggs())
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(*sum_columns("accidents", "total_mortos"))
        .groupBy(*UNIT_HIERARCHY)
        .agg(
            *sum_columns("accidents", "total_mortos"),
            count("*").alias("active_days"),
            expr("min_by(data_inversa, struct(-accidents, data_inversa)) AS peak_day"),
            F.max("accidents").alias("peak_accidents"),
        )
        .select(size(array_compact(array(*UNIT_HIERARCHY))).alias("depth"), "*")
    )


def place_bases(
    silver: DataFrame, num_bases: int = 3, iterations: int = 10
) -> DataFrame:
    """Place patrol bases along each road using k-means, starting from evenly spaced centroids.

    All roads are processed together in exact integer metres, with one weighted row per kilometre mark. Each
    iteration is a join and a partial aggregation, so no task has to hold an entire road's data.
    """
    base_columns = [f"base_{base_no}" for base_no in range(1, num_bases + 1)]
    mark_counts = materialize(
        filter_with_road_position(silver)
        .groupBy(*ROAD_KEYS, to_metres(col("km")).alias("metre"))
        .count()
    )
    min_metre = F.min("metre")
    max_metre = F.max("metre")
    initial_centroids = (
        round_div(
            2 * num_bases * min_metre + (2 * index + 1) * (max_metre - min_metre),
            2 * num_bases,
        ).alias(name)
        for index, name in enumerate(base_columns)
    )
    centroids, totals = materialize_with_totals(
        mark_counts.groupBy(*ROAD_KEYS).agg(*initial_centroids), roads=count("*")
    )

    distances = array(*(F.abs(col("metre") - col(name)) for name in base_columns))
    assignment_columns = {
        "distance": array_min(distances),
        "base_no": array_position(distances, array_min(distances)),
    }

    def assign_and_group(current_centroids: DataFrame) -> GroupedData:
        joined = lookup_join(
            mark_counts,
            current_centroids,
            ROAD_KEYS,
            spread="metre",
            row_bound=totals["roads"],
        )
        return joined.withColumns(assignment_columns).groupBy(*ROAD_KEYS, *base_columns)

    centroid_updates, base_summaries = [], []
    for base_no, name in enumerate(base_columns, start=1):
        weight = when(col("base_no") == base_no, col("count"))
        centroid_updates.append(
            coalesce(
                round_div(F.sum(to_wide_decimal(weight) * col("metre")), F.sum(weight)),
                name,
            )
        )
        base_summaries.append(
            struct(
                lit(base_no).alias("base_no"),
                to_km(col(name)).alias("base_km"),
                null_to_zero(F.sum(weight)).alias("accidents"),
                to_km(
                    null_to_zero(F.sum(to_wide_decimal(weight) * col("distance"))),
                    "decimal(24,3)",
                ).alias("total_distance_km"),
            )
        )
    updated_centroids = struct(
        *(update.alias(name) for update, name in zip(centroid_updates, base_columns))
    ).alias("moved")
    for _ in range(iterations):
        centroids = materialize(
            assign_and_group(centroids)
            .agg(updated_centroids)
            .select(*ROAD_KEYS, "moved.*")
        )
    return (
        assign_and_group(centroids)
        .agg(array(*base_summaries).alias("bases"))
        .select(*ROAD_KEYS, inline("bases"))
    )
