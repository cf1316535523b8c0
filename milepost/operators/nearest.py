"""Exact nearest-neighbour search by great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    struct,
)

from milepost.functions.geo import (
    COORDINATES,
    cartesian_coordinates,
    haversine_distance_to,
)
from milepost.operators.joins import lookup_join
from milepost.operators.shaping import union_all
from milepost.sources.scratch import materialize, materialize_with_totals

# A grid cell with more sites than this is subdivided instead of searched exhaustively.
SITES_PER_CELL = 32

_AXES = ("x", "y", "z")
_DIVISIONS = 4
# Coordinate precision is about a millimetre, so subdividing smaller cells would not separate any sites.
_MIN_CELL_SIZE_M = 0.001
# Well above the rounding error of the cartesian coordinates, so pruning never discards a tied site.
_TOLERANCE_M = 1e-6


def find_nearest_sites(
    points_df: DataFrame, sites_df: DataFrame, key: str, radius_m: float
) -> DataFrame:
    """Find the nearest site within ``radius_m`` of each distinct point, breaking ties by lowest key.

    Both inputs need ``latitude`` and ``longitude``. Returns the point's coordinates, the site's ``key``
    and ``distance_m``. Points with no site within the radius are dropped.

    Each point probes the up to eight 3D grid cells that its radius overlaps. Dense cells are
    subdivided level by level, and a cell is pruned once another is guaranteed to hold a nearer site.
    This keeps the number of comparisons low even in dense clusters, and the result remains exact.
    """
    sites_df = materialize(
        sites_df.groupBy(*COORDINATES)
        .agg(F.min(key).alias(key))
        .withColumns(cartesian_coordinates())
    )
    cell_size = 2 * (radius_m + _TOLERANCE_M)
    probes_df = _explode_nearby_cells(
        points_df.select(*COORDINATES).distinct().withColumns(cartesian_coordinates()),
        cell_size,
    )
    parent_cell_size = cell_size
    candidate_pair_dfs = []
    while True:
        is_dense = (
            col("sites") > SITES_PER_CELL
            if cell_size > _MIN_CELL_SIZE_M
            else lit(False)
        )
        cells_df = sites_df.groupBy(
            _grid_cell(parent_cell_size).alias("outer"),
            _grid_cell(cell_size).alias("cube"),
        ).agg(
            count("*").alias("sites"),
            *(
                expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
                for axis in _AXES
                for agg_func in ("min", "max")
            ),
        )
        candidate_cells_df = _prune_candidate_cells(
            lookup_join(probes_df, cells_df, ["outer"], spread="x", how="inner"),
            radius_m,
        )
        candidate_cells_df, totals = materialize_with_totals(
            candidate_cells_df, crowded=count_if(is_dense)
        )

        site_cells_df = sites_df.withColumn("cube", _grid_cell(cell_size))
        sparse_sites_df = lookup_join(
            site_cells_df,
            cells_df.filter(is_dense).select("cube"),
            ["cube"],
            spread=key,
            how="left_anti",
        )
        site_lookup_df = sparse_sites_df.select(
            "cube", key, struct(*COORDINATES).alias("site")
        )
        candidate_pair_dfs.append(
            lookup_join(
                candidate_cells_df.filter(~is_dense),
                site_lookup_df,
                ["cube"],
                spread="x",
                how="inner",
            )
        )
        if not totals["crowded"]:
            break
        probes_df = candidate_cells_df.filter(is_dense).select(
            *COORDINATES, *_AXES, col("cube").alias("outer")
        )
        dense_cells_df = candidate_cells_df.filter(is_dense).select("cube").distinct()
        sites_df = materialize(
            lookup_join(
                site_cells_df, dense_cells_df, ["cube"], spread=key, how="left_semi"
            ).drop("cube")
        )
        parent_cell_size = cell_size
        cell_size = cell_size / _DIVISIONS

    return (
        union_all(candidate_pair_dfs)
        .withColumn(
            "distance_m",
            haversine_distance_to(col("site.latitude"), col("site.longitude")),
        )
        .filter(col("distance_m") <= radius_m)
        .groupBy(*COORDINATES)
        .agg(F.min(struct("distance_m", key)).alias("nearest"))
        .select(*COORDINATES, f"nearest.{key}", "nearest.distance_m")
    )


def _grid_cell(cell_size: float) -> Column:
    return array(*(floor(col(axis) / cell_size) for axis in _AXES))


def _explode_nearby_cells(points_df: DataFrame, cell_size: float) -> DataFrame:
    for axis in _AXES:
        centre = col(axis) / cell_size
        points_df = points_df.withColumn(
            f"cube_{axis}", explode(sequence(floor(centre - 0.5), floor(centre + 0.5)))
        )
    return points_df.select(
        *COORDINATES, *_AXES, array(*(f"cube_{axis}" for axis in _AXES)).alias("outer")
    )


def _prune_candidate_cells(candidate_cells_df: DataFrame, radius_m: float) -> DataFrame:
    """Keep only the cells whose bounding box of sites could contain the point's nearest site."""
    min_dist_sq = " + ".join(
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0), 2)"
        for axis in _AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({axis} - min_{axis}, max_{axis} - {axis}), 2)" for axis in _AXES
    )
    upper_bound = least(
        expr(f"min(sqrt({max_dist_sq}))").over(Window.partitionBy(*COORDINATES)),
        lit(radius_m),
    )
    return (
        candidate_cells_df.withColumn("assured", upper_bound)
        .filter(expr(f"sqrt({min_dist_sq})") <= col("assured") + _TOLERANCE_M)
        .select(*COORDINATES, *_AXES, "cube", "sites")
    )
