"""Detect accident coordinates far from their state and identify the likely data entry error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, expr, struct

from milepost.functions.geo import COORDINATES, grid_cell, has_coordinates
from milepost.operators.joins import lookup_join
from milepost.operators.sizing import with_actual_size

# Maps each error type to SQL expressions for the corrected latitude and longitude.
COORDINATE_CORRECTIONS = {
    "swapped": ("longitude", "latitude"),
    "latitude_sign": ("-latitude", "longitude"),
    "longitude_sign": ("latitude", "-longitude"),
    "both_signs": ("-latitude", "-longitude"),
}


def find_misplaced_accidents(
    silver: DataFrame, max_distance_deg: int = 15
) -> DataFrame:
    """Return accidents beyond ``max_distance_deg`` from their state's centre, with a proposed correction if any.

    A state's centre is the one-degree grid cell with the most accidents, which is robust to outliers. Among
    the corrections that bring an accident within the threshold, the one closest to the centre is proposed.
    """
    state_centres = (
        silver.filter(has_coordinates())
        .groupBy("uf", *grid_cell(1))
        .count()
        .groupBy("uf")
        .agg(F.max(struct("count", "cell_y", "cell_x")).alias("busiest"))
        .selectExpr(
            "uf", "busiest.cell_y + 0.5 AS centre_y", "busiest.cell_x + 0.5 AS centre_x"
        )
    )
    geolocated = (
        silver.select("id", "uf", *COORDINATES)
        .dropna()
        .filter("latitude != 0 OR longitude != 0")
    )
    candidates_sql = ", ".join(
        f"struct({_distance_from_centre_sql(*corrected)} AS offset, '{error_type}' AS slip, {corrected[0]} AS latitude, {corrected[1]} AS longitude)"
        for error_type, corrected in COORDINATE_CORRECTIONS.items()
    )
    return (
        lookup_join(
            geolocated,
            with_actual_size(state_centres),
            ["uf"],
            spread="id",
            how="inner",
        )
        .filter(f"{_distance_from_centre_sql(*COORDINATES)} > {max_distance_deg}")
        .withColumn(
            "best",
            array_min(
                F.filter(
                    expr(f"array({candidates_sql})"),
                    lambda x: x.offset <= max_distance_deg,
                )
            ),
        )
        .selectExpr(
            *geolocated.columns,
            "best.slip",
            "best.latitude AS proposed_latitude",
            "best.longitude AS proposed_longitude",
        )
    )


def _distance_from_centre_sql(latitude: str, longitude: str) -> str:
    """Return a SQL expression for the Chebyshev distance from the state's centre, in degrees."""
    return f"greatest(abs({latitude} - centre_y), abs({longitude} - centre_x))"
