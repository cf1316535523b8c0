"""Small helpers for reshaping and aggregating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline_outer, min_by, row_number, struct


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream transformations.

    Catalyst inlines projected expressions during predicate pushdown, which would re-parse a record
    for every reference. Wrapping the expressions in a generator blocks that pushdown.
    """
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline_outer(array(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the first row per key, preserving nulls. Uses map-side partial aggregation."""
    first_row = min_by(struct(*columns), order_col).alias("first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "first.*")


def sum_columns(*columns: str) -> list[Column]:
    """Build sum expressions that keep their column names, for combining partial aggregates."""
    return [F.sum(column).alias(column) for column in columns]


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of a column over all rows as a scalar subquery, for use in row-level expressions."""
    return df.agg(F.sum(column)).scalar()


def group_consecutive_runs(
    df: DataFrame, group_cols: Sequence[str], sequence_col: str
) -> GroupedData:
    """Group rows into maximal runs of consecutive values (gaps and islands).

    ``sequence_col`` must be an integer that is unique within each group.
    """
    island_id = col(sequence_col) - row_number().over(
        Window.partitionBy(*group_cols).orderBy(sequence_col)
    )
    return df.withColumn("run", island_id).groupBy(*group_cols, "run")
