"""Geospatial analyses: heat grids, density clustering and imputation of missing positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
)

from milepost.analytics.totals import accident_and_death_aggs
from milepost.functions.geo import COORDINATES, grid_cell, has_coordinates
from milepost.functions.numeric import floor_div, to_wide_decimal
from milepost.functions.roads import ROAD_KEYS, filter_with_road_position
from milepost.operators.components import connected_components
from milepost.operators.joins import lookup_join
from milepost.operators.nearest import find_nearest_sites
from milepost.operators.neighbours import with_nearest_known_positions
from milepost.operators.ordering import lower_medians
from milepost.operators.proximity import FORWARD_OFFSETS
from milepost.operators.shaping import sum_columns
from milepost.operators.sizing import with_actual_size
from milepost.schema import DIM_LOCATION
from milepost.sources.scratch import materialize, materialize_with_totals

# Grid resolutions in cells per degree. Each must evenly divide the finest resolution.
RESOLUTIONS = (1, 10, 100)
_FINEST_RESOLUTION = max(RESOLUTIONS)

_KM_MARK_KEYS = (*ROAD_KEYS, "km")


def build_heat_grid(silver: DataFrame) -> DataFrame:
    """Count accidents and victims per grid cell at every resolution, rolling up coarser grids from the finest."""
    finest_grid = (
        silver.filter(has_coordinates())
        .groupBy(*grid_cell(_FINEST_RESOLUTION))
        .agg(
            *accident_and_death_aggs(),
            expr("count_if(mortos > 0) AS fatal_accidents"),
            F.sum("feridos_graves").alias("total_feridos_graves"),
        )
    )
    scaled_indices = (
        floor_div(col(axis) * col("cells_per_degree"), _FINEST_RESOLUTION)
        .cast("int")
        .alias(axis)
        for axis in ("cell_y", "cell_x")
    )
    return (
        finest_grid.withColumn("cells_per_degree", explode(lit(list(RESOLUTIONS))))
        .groupBy("cells_per_degree", *scaled_indices)
        .agg(
            *sum_columns(
                "accidents", "fatal_accidents", "total_mortos", "total_feridos_graves"
            )
        )
    )


def cluster_dense_areas(silver: DataFrame) -> DataFrame:
    """Return finest-grid cells with at least the mean accident count, each with its cluster of adjacent dense cells."""
    cells, totals = materialize_with_totals(
        silver.filter(has_coordinates())
        .groupBy(*grid_cell(_FINEST_RESOLUTION))
        .agg(*accident_and_death_aggs()),
        cells=count("*"),
        accidents=F.sum("accidents"),
    )
    # Assign node ids in row-major order, padding each row so that adjacency doesn't wrap around the grid edge.
    row_stride = 1000 * _FINEST_RESOLUTION
    dense_cells = cells.filter(
        to_wide_decimal("accidents") * totals["cells"] >= lit(totals["accidents"])
    ).withColumn("node", col("cell_y").cast("bigint") * row_stride + col("cell_x"))
    neighbours = array(
        *(col("node") + dy * row_stride + dx for dy, dx in FORWARD_OFFSETS)
    )
    edges = dense_cells.select(
        col("node").alias("source"), explode(neighbours).alias("target")
    ).join(dense_cells.select(col("node").alias("target")), "target", "left_semi")
    labelled = dense_cells.join(connected_components(edges), "node", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    cluster_aggs = {
        "cluster_y": min_by("cell_y", "node"),
        "cluster_x": min_by("cell_x", "node"),
        "cluster_cells": count("*"),
        "cluster_accidents": F.sum("accidents"),
        "cluster_mortos": F.sum("total_mortos"),
    }
    clusters = labelled.groupBy("component").agg(
        *(agg.alias(name) for name, agg in cluster_aggs.items())
    )
    enriched = lookup_join(labelled, clusters, ["component"], spread="node")
    return enriched.select("cell_y", "cell_x", "accidents", *cluster_aggs)


def interpolate_coordinates(silver: DataFrame) -> DataFrame:
    """Linearly interpolate missing accident coordinates between the nearest kilometre marks with known coordinates.

    A mark's position is the median of its accidents' coordinates, which is robust to swapped and mistyped values.
    """
    accidents = filter_with_road_position(silver).withColumn(
        "placed", has_coordinates()
    )
    km_marks = materialize(
        accidents.groupBy(*_KM_MARK_KEYS).agg(
            bool_or("placed").alias("any_placed"),
            bool_and("placed").alias("all_placed"),
        )
    )
    gaps = materialize(
        with_nearest_known_positions(
            km_marks, ROAD_KEYS, "km", col("any_placed"), block_size=10
        )
        .filter("NOT all_placed")
        .selectExpr(*_KM_MARK_KEYS, "below AS km_below", "above AS km_above")
    )
    anchor_marks = gaps.select(
        *ROAD_KEYS, explode(array("km_below", "km_above")).alias("km")
    ).distinct()
    anchors = materialize(
        _compute_median_positions(
            lookup_join(
                accidents.filter("placed"),
                anchor_marks,
                _KM_MARK_KEYS,
                "id",
                how="left_semi",
            )
        )
    )
    for side in ("below", "above"):
        side_anchors = anchors.select(
            *ROAD_KEYS, col("km").alias(f"km_{side}"), struct(*COORDINATES).alias(side)
        )
        gaps = lookup_join(gaps, side_anchors, [*ROAD_KEYS, f"km_{side}"], spread="km")

    def interpolate_axis(axis: str) -> Column:
        fraction = "coalesce(try_divide(double(km - km_below), double(km_above - km_below)), 0)"
        return expr(
            f"double(below.{axis}) + double(above.{axis} - below.{axis}) * {fraction} AS {axis}"
        )

    positions = with_actual_size(
        gaps.select(
            *_KM_MARK_KEYS, "km_below", "km_above", *map(interpolate_axis, COORDINATES)
        )
    )
    return lookup_join(
        accidents.filter("NOT placed").select("id", *_KM_MARK_KEYS),
        positions,
        _KM_MARK_KEYS,
        spread="id",
    ).drop(*_KM_MARK_KEYS)


def snap_to_locations(
    silver: DataFrame, locations: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Find the nearest known location for each accident that has coordinates but lacks a road or kilometre mark."""
    location_key = DIM_LOCATION.key
    unlocated_accidents = (
        silver.filter(has_coordinates())
        .filter("br IS NULL OR km IS NULL")
        .select("id", *COORDINATES)
    )
    known_locations = filter_with_road_position(locations).filter(has_coordinates())
    nearest_locations = materialize(
        find_nearest_sites(unlocated_accidents, known_locations, location_key, radius_m)
    )
    snapped = lookup_join(
        unlocated_accidents, nearest_locations, COORDINATES, spread="id"
    )
    enriched = lookup_join(
        snapped,
        known_locations.select(location_key, *ROAD_KEYS, "km"),
        [location_key],
        spread="id",
    )
    return enriched.select("id", location_key, *ROAD_KEYS, "km", "distance_m")


def _compute_median_positions(accidents: DataFrame) -> DataFrame:
    """Compute the median latitude and median longitude of each kilometre mark."""
    coordinate_values = accidents.unpivot(
        ["id", *_KM_MARK_KEYS], list(COORDINATES), "axis", "degrees"
    )
    return (
        lower_medians(
            coordinate_values, [*_KM_MARK_KEYS, "axis"], "degrees", spread="id"
        )
        .groupBy(*_KM_MARK_KEYS)
        .agg(
            *(
                expr(f"max(degrees) FILTER (WHERE axis = '{axis}') AS {axis}")
                for axis in COORDINATES
            )
        )
    )
