"""Bidirectional as-of join that finds the nearest known position before and after each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor, when

from milepost.operators.joins import lookup_join


def with_nearest_known_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    is_known: Column,
    block_size: int,
) -> DataFrame:
    """Add ``below`` and ``above``: the nearest positions in the group where ``is_known`` is true.

    ``df`` must have one row per group and position, and is scanned more than once. Either result can be
    the row's own position, and is null if the group has no known position on that side. Each window
    spans only one block of positions or one group's block summaries.
    """
    known_position = when(is_known, col(position_col))
    binned_df = df.withColumn("_block", floor(col(position_col) / block_size))
    group_window = Window.partitionBy(*group_cols)
    block_window = Window.partitionBy(*group_cols, "_block")
    preceding_frame = (Window.unboundedPreceding, -1)
    block_fallbacks_df = (
        binned_df.groupBy(*group_cols, "_block")
        .agg(F.min(known_position).alias("first"), F.max(known_position).alias("last"))
        .select(
            *group_cols,
            "_block",
            F.max("last")
            .over(group_window.orderBy("_block").rowsBetween(*preceding_frame))
            .alias("_earlier"),
            F.min("first")
            .over(group_window.orderBy(desc("_block")).rowsBetween(*preceding_frame))
            .alias("_later"),
        )
    )
    return lookup_join(
        binned_df, block_fallbacks_df, [*group_cols, "_block"], spread=position_col
    ).select(
        *df.columns,
        coalesce(
            F.max(known_position).over(block_window.orderBy(position_col)), "_earlier"
        ).alias("below"),
        coalesce(
            F.min(known_position).over(block_window.orderBy(desc(position_col))),
            "_later",
        ).alias("above"),
    )
