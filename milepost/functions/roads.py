"""Positions along a road. Kilometre markers reset in each state, so roads are keyed by state and road number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

ROAD_KEYS = ("uf", "br")
SEGMENT_KEYS = (*ROAD_KEYS, "km_start")
SEGMENT_KM = 10


def filter_with_road_position(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null state, road number and kilometre marker."""
    return df.filter("uf IS NOT NULL AND br IS NOT NULL AND km IS NOT NULL")


def segment_start() -> Column:
    """Round ``km`` down to the start of its segment."""
    return expr(f"int(floor(km / {SEGMENT_KM}) * {SEGMENT_KM}) AS km_start")


def to_metres(km: Column) -> Column:
    """Convert a kilometre marker to integer metres, for exact arithmetic that is much faster than with decimals."""
    return (km * 1000).cast("bigint")


def to_km(metres: Column, decimal_type: str = "decimal(10,3)") -> Column:
    """Convert metres to kilometres. Inverse of :func:`to_metres`."""
    return (metres.cast("decimal(28,0)") / 1000).cast(decimal_type)
