"""Detect secondary accidents and duplicate reports by proximity in time and road position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from milepost.functions.calendar import to_epoch_seconds
from milepost.functions.roads import ROAD_KEYS, filter_with_road_position, to_metres
from milepost.operators.joins import lookup_join
from milepost.operators.proximity import cluster_by_proximity
from milepost.operators.range_search import preceding_neighbours
from milepost.operators.shaping import compute_once
from milepost.operators.sizing import with_actual_size


def find_secondary_accidents(
    silver: DataFrame, within_m: int = 2000, within_seconds: int = 3600
) -> DataFrame:
    """Find accidents that occurred shortly after others nearby, with their predecessor count and latest predecessor."""
    point_keys = [*ROAD_KEYS, "x", "t"]
    accidents = _with_position_and_time(silver)
    points = accidents.groupBy(*point_keys).agg(
        count("*").alias("weight"), F.min("id").alias("id")
    )
    predecessor_stats = with_actual_size(
        preceding_neighbours(points, ROAD_KEYS, within_m, within_seconds)
    )
    return lookup_join(
        accidents, predecessor_stats, point_keys, spread="id", how="inner"
    ).selectExpr(
        "id",
        "neighbours AS predecessors",
        "latest_id AS primary_id",
        "int(t - latest_t) AS seconds_after",
    )


def find_duplicate_reports(
    silver: DataFrame, within_m: int = 1000, within_seconds: int = 600
) -> DataFrame:
    """Cluster likely duplicate reports: rows of the same accident type, transitively linked by distance and time."""
    reports = _with_position_and_time(
        silver.filter("tipo_acidente IS NOT NULL"), "tipo_acidente"
    )
    return cluster_by_proximity(
        reports, [*ROAD_KEYS, "tipo_acidente"], within_m, within_seconds
    )


def _with_position_and_time(silver: DataFrame, *extra_columns: str) -> DataFrame:
    """Return accidents with road position ``x`` in metres and time ``t`` in epoch seconds, where both are known."""
    epoch_seconds = to_epoch_seconds(col("data_inversa"), col("horario"))
    accidents = compute_once(
        filter_with_road_position(silver), x=to_metres(col("km")), t=epoch_seconds
    )
    return accidents.filter("t IS NOT NULL").select(
        "id", *ROAD_KEYS, *extra_columns, "x", "t"
    )
