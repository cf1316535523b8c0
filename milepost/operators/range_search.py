"""Counting each point's recent neighbours along a line, without ever forming pairs of points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, explode, expr, sequence

from milepost.functions.numeric import floor_div, null_to_zero

# A tile is this many times as large as the reach, in both directions.
_TILE_SIZE_FACTOR = 4


def preceding_neighbours(
    points: DataFrame, groups: Sequence[str], x_reach: int, t_reach: int
) -> DataFrame:
    """For each point, the points of its group within ``x_reach`` and from 1 to ``t_reach`` earlier.

    ``points`` has one row per group and integer ``x`` and ``t``, with a positive ``weight`` and an
    ``id``. Points that have such neighbours are returned with their total weight (``neighbours``),
    and ``latest_t`` and ``latest_id`` of the latest one, the lowest id on a tie.

    The plane is cut into tiles, each with a copy of the points that can reach into it. In a tile the
    distinct ``x`` values are ranked, and a point's range of ranks is covered by aligned blocks whose
    sizes are powers of two. A running sum over time in each block then gives its share of the answer.
    That is one shuffle, and work that grows with the logarithm of how crowded a tile is.
    """
    tile = [*groups, "tile_x", "tile_t"]
    entries = _build_block_entries(
        _with_rank_ranges(_assign_tiles(points, x_reach, t_reach), tile, x_reach)
    )
    block = Window.partitionBy(*tile, "level", "block").orderBy("t")
    in_reach = F.sum("weight").over(_range_window_up_to(block, -1)) - null_to_zero(
        F.sum("weight").over(_range_window_up_to(block, -t_reach - 1))
    )
    latest = expr("min(IF(weight > 0, struct(-t AS minus_t, id), NULL))").over(
        _range_window_up_to(block, -1)
    )
    return (
        entries.withColumns({"in_reach": in_reach, "latest": latest})
        .filter("weight = 0 AND in_reach > 0")
        .groupBy(*tile, "x", "t")
        .agg(F.sum("in_reach").alias("neighbours"), F.min("latest").alias("latest"))
        .selectExpr(
            *groups,
            "x",
            "t",
            "neighbours",
            "-latest.minus_t AS latest_t",
            "latest.id AS latest_id",
        )
    )


def _range_window_up_to(ordered: WindowSpec, distance: int) -> WindowSpec:
    # A frame without a lower bound is computed incrementally; a sliding one is summed anew per row.
    return ordered.rangeBetween(Window.unboundedPreceding, distance)


def _assign_tiles(points: DataFrame, x_reach: int, t_reach: int) -> DataFrame:
    x, t = col("x"), col("t")
    width = _TILE_SIZE_FACTOR * max(x_reach, 1)
    length = _TILE_SIZE_FACTOR * t_reach
    return (
        points.withColumn(
            "tile_x",
            explode(
                sequence(floor_div(x - x_reach, width), floor_div(x + x_reach, width))
            ),
        )
        .withColumn(
            "tile_t",
            explode(sequence(floor_div(t, length), floor_div(t + t_reach, length))),
        )
        .withColumn(
            "at_home",
            (col("tile_x") == floor_div(x, width))
            & (col("tile_t") == floor_div(t, length)),
        )
    )


def _with_rank_ranges(tiled: DataFrame, tile: Sequence[str], x_reach: int) -> DataFrame:
    """Add each point's ``rank`` from 0, and the ranks ``low`` up to but not including ``high`` in its reach."""
    whole = Window.partitionBy(*tile)
    along_x = whole.orderBy("x")
    ranks_so_far = F.max(col("rank") + 1)
    return (
        tiled.withColumns(
            {"rank": dense_rank().over(along_x) - 1, "crowd": count("*").over(whole)}
        )
        .filter("crowd > 1")
        .withColumns(
            {
                "low": null_to_zero(
                    ranks_so_far.over(_range_window_up_to(along_x, -x_reach - 1))
                ),
                "high": ranks_so_far.over(_range_window_up_to(along_x, x_reach)),
            }
        )
        .withColumn("levels", F.length(F.bin(expr("max(high - low)").over(whole))))
    )


def _build_block_entries(ranked: DataFrame) -> DataFrame:
    """Per level, a point is stored in one block with its weight, and asks up to two blocks with weight 0."""
    return (
        ranked.selectExpr("*", "explode(sequence(0, levels - 1)) AS level")
        .selectExpr(
            "*",
            "-shiftright(-low, level) AS first_block",
            "shiftright(high, level) AS end_block",
        )
        .selectExpr("*", "at_home AND first_block < end_block AS asks")
        .selectExpr(
            "* EXCEPT (weight)",
            """stack(3, shiftright(rank, level), bigint(weight),
                        IF(asks AND first_block % 2 = 1, first_block, NULL), 0L,
                        IF(asks AND end_block % 2 = 1, end_block - 1, NULL), 0L) AS (block, weight)""",
        )
        .filter("block IS NOT NULL")
    )
