"""Row numbers, running totals and medians that avoid moving a whole table or group into one partition.

Rows are range-partitioned into partitions of similar size, so a skewed group spans more partitions.
The partitions are materialized before anything is derived from them, because their boundaries are
sampled and must not change when a lost task is recomputed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from milepost.functions.numeric import floor_div, numeric_array_literal, null_to_zero
from milepost.functions.tasks import extract_row_offset, extract_partition_id
from milepost.operators.joins import lookup_join
from milepost.operators.shaping import sum_columns, union_all
from milepost.operators.sizing import with_actual_size
from milepost.sources.scratch import materialize, materialize_with_totals, scratch_scope

# Maximum number of bucket counts collected to the driver per search iteration.
_RANGES_PER_STEP = 4096


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    total: int


class SeekPosition(NamedTuple):
    """The value of the target row, and the number of preceding rows with the same value."""

    value: int
    ties_before: int


def number_rows(
    df: DataFrame, order_cols: Sequence[str], output_col: str, first: int = 1
) -> NumberedRows:
    """Assign consecutive row numbers starting at ``first``, in ascending order with nulls first."""
    sorted_df = df.orderBy(*order_cols).withColumn(
        "_place", monotonically_increasing_id()
    )
    partition_id = extract_partition_id("_place")
    sorted_df, totals = materialize_with_totals(
        sorted_df, rows=count("*"), last_slice=null_to_zero(F.max(partition_id))
    )

    partition_sizes = (
        dict(sorted_df.groupBy(partition_id).count().collect())
        if totals["last_slice"]
        else {}
    )
    partition_offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(totals["last_slice"])), initial=first
    )
    row_number = numeric_array_literal(partition_offsets, "bigint")[
        partition_id
    ] + extract_row_offset("_place")
    return NumberedRows(
        sorted_df.withColumn(output_col, row_number).drop("_place"), totals["rows"]
    )


def number_within(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Assign row numbers within each group, starting at 1. Null keys form their own group."""
    numbered_df = number_rows(df, [*group_cols, *order_cols], output_col).rows
    group_offsets_df = with_actual_size(
        numbered_df.groupBy(*group_cols).agg(F.min(output_col).alias("_start"))
    )
    joined_df = lookup_join(
        numbered_df, group_offsets_df, group_cols, spread=output_col, nulls_match=True
    )
    return joined_df.withColumn(output_col, col(output_col) - col("_start") + 1).drop(
        "_start"
    )


def seek(df: DataFrame, sort_key: Column, offset: int) -> SeekPosition | None:
    """Locate the row at zero-based ``offset`` in ascending ``sort_key`` order, or return None if past the end.

    ``sort_key`` must be a non-null integer. To avoid a sort, rows are counted per value once, and each
    iteration then narrows the range containing the target row by a factor of a few thousand.
    """
    with scratch_scope(df.sparkSession):
        counts_df, totals = materialize_with_totals(
            df.groupBy(sort_key.alias("value")).count(),
            low=F.min("value"),
            high=F.max("value"),
            rows=null_to_zero(F.sum("count")),
        )
        if offset >= totals["rows"]:
            return None
        low, high = totals["low"], totals["high"]
        while low < high:
            shift_bits = ((high - low) // _RANGES_PER_STEP).bit_length()
            buckets_df = (
                counts_df.filter(col("value").between(low, high))
                .groupBy(shiftright("value", shift_bits))
                .sum("count")
            )
            for bucket_id, row_count in sorted(buckets_df.collect()):
                if offset < row_count:
                    low, high = (
                        bucket_id << shift_bits,
                        ((bucket_id + 1) << shift_bits) - 1,
                    )
                    break
                offset -= row_count
    return SeekPosition(low, offset)


def split_by_key_range(df: DataFrame, key: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into ranges of a non-null integer key.

    The first ``n`` splits cover ``n / num_splits`` of the distinct keys, rounded up.
    """
    keys_df = df.select(key).distinct()
    key_count = keys_df.count()
    if not key_count:
        return [df] * num_splits
    upper_bounds = [
        seek(keys_df, col(key), -(-key_count * n // num_splits) - 1).value
        for n in range(1, num_splits)
    ]
    predicates = [lit(False), *(col(key) <= bound for bound in upper_bounds), lit(True)]
    return [
        df.filter(~previous & current) for previous, current in pairwise(predicates)
    ]


def lower_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, spread: str
) -> DataFrame:
    """Compute the exact median of a non-null column per group, using the lower middle value for even counts.

    The ``spread`` column breaks ties, so rows with equal values can span several partitions.
    """
    order_cols = [*group_cols, value_col, spread]
    numbered_df = number_rows(
        df.select(*order_cols), order_cols, "_position"
    ).rows.drop(spread)
    midpoints_df = numbered_df.groupBy(*group_cols).agg(
        floor_div(F.min("_position") + F.max("_position"), 2).alias("_position")
    )
    return numbered_df.join(
        midpoints_df.select("_position"), "_position", "left_semi"
    ).drop("_position")


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum of each named expression, including the current row."""
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumns(dict(measures))
    partition_cols = [*group_cols, "_slice"]

    # Prepend a row to each partition of a group to carry over the totals of its preceding partitions.
    carryover_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(*sum_columns(*measures))
        .select(
            *partition_cols,
            *(F.sum(name).over(carryover_window).alias(name) for name in measures),
            lit(1).alias("_opening"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(desc("_opening"), *order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([partitioned_df, carryover_df])
        .withColumns(
            {name: null_to_zero(F.sum(name).over(running_window)) for name in measures}
        )
        .filter("_opening IS NULL")
        .drop("_slice", "_opening")
    )
