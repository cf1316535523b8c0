"""Geospatial expressions over the ``latitude`` and ``longitude`` columns, in decimal degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, expr, least, lit, radians, sin, sqrt

COORDINATES = ("latitude", "longitude")
EARTH_RADIUS_M = 6_371_000


def has_coordinates() -> Column:
    """Return whether both coordinates are non-null, in range and not the (0, 0) placeholder for unknown."""
    return expr(
        "(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)) IS TRUE"
    )


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` indices of the grid cell containing the coordinates."""
    return [
        expr(f"int(floor(latitude * {cells_per_degree})) AS cell_y"),
        expr(f"int(floor(longitude * {cells_per_degree})) AS cell_x"),
    ]


def cartesian_coordinates() -> dict[str, Column]:
    """Return Earth-centred x, y and z in metres, which need no special handling at the poles or antimeridian."""
    lat_rad, lon_rad = (radians(coordinate) for coordinate in COORDINATES)
    return {
        "x": EARTH_RADIUS_M * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS_M * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS_M * sin(lat_rad),
    }


def haversine_distance_to(latitude: Column, longitude: Column) -> Column:
    """Return the great-circle distance in metres to the given point, using the haversine formula."""
    lat_term = sin(radians(latitude - col("latitude")) / 2)
    lon_term = sin(radians(longitude - col("longitude")) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians("latitude")) * cos(radians(latitude)) * lon_term * lon_term
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))
