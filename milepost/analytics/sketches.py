"""Approximate distinct counts of accident locations from stored, mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    month,
    xxhash64,
    year,
)

from milepost.operators.shaping import sum_columns
from milepost.schema import LOCATION_KEY, TableSpec

# A sketch has 2^14 registers: at most 16 KB, with a standard error of 0.8 percent.
_PRECISION = 14

LOCATION_SKETCHES = TableSpec(
    "gold",
    "location_sketches",
    {
        "uf": "string",
        "ano": "int",
        "mes": "int",
        "accidents": "bigint",
        "sketch": "binary",
    },
)


def build_monthly_sketches(silver: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of accident locations per state and month.

    Sketches of new accidents can be appended to the stored table, even for a month it already contains.
    """
    # xxhash64 skips nulls, so include null flags to distinguish keys with nulls in different columns.
    location_hash = xxhash64(*LOCATION_KEY, *map(isnull, LOCATION_KEY))
    return (
        silver.filter("uf IS NOT NULL")
        .groupBy(
            "uf", year("data_inversa").alias("ano"), month("data_inversa").alias("mes")
        )
        .agg(
            count("*").alias("accidents"),
            hll_sketch_agg(location_hash, _PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_locations(sketches: DataFrame) -> DataFrame:
    """Roll up accident counts and estimated distinct locations by state, year and month."""
    location_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("locations")
    return sketches.rollup("uf", "ano", "mes").agg(
        *sum_columns("accidents"), location_count
    )
