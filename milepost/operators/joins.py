"""Joins that handle skewed join keys."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from milepost.functions.numeric import numeric_array_literal
from milepost.operators.sizing import estimate_bytes, fits_broadcast

# Maximum number of hot keys to salt, most frequent first. Any other key holds at most
# 1 / MAX_SALTED_KEYS of the rows, and is left to AQE skew handling.
MAX_SALTED_KEYS = 256

# Salt buckets per shuffle partition, shared by the hot keys. More than one evens out hash collisions.
_SALTS_PER_PARTITION = 8

# Approximate sample size for hot key detection. A missed key affects performance, not correctness.
_SAMPLE_BYTES = 2**20
_MIN_SAMPLE_FRACTION = 0.001


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread: str,
    how: str = "left",
    nulls_match: bool = False,
    row_bound: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per join key.

    The lookup table is broadcast if it fits within the session's broadcast threshold. Otherwise the
    hot keys of ``df`` are salted using the ``spread`` column, which must vary within a key, and
    only the lookup rows for those keys are replicated.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``row_bound`` is a known upper bound
    on the lookup table's row count, for tables whose size the planner can't estimate.
    """
    if fits_broadcast(lookup_df, row_bound):
        return join_on(df, broadcast(lookup_df), join_keys, how, nulls_match)

    # Align the join key types, since equal values of different types can hash differently.
    lookup_df = lookup_df.withColumns(
        {key: col(key).cast(dtype) for key, dtype in df.dtypes if key in join_keys}
    )
    num_salts = _salts_per_key(df, join_keys)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_on(
        salted_df, replicated_df, [*join_keys, "_salt"], how, nulls_match
    ).drop("_salt")


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    """Equi-join two DataFrames, keeping the left key columns. ``nulls_match`` enables null-safe equality."""
    if not nulls_match:
        return left_df.join(right_df, list(join_keys), how)
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()),
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def anti_join(
    df: DataFrame,
    existing_df: DataFrame,
    join_keys: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing_df``. Assumes keys are unique in ``df``.

    Existing keys are deduplicated before the shuffle, so a hot key in ``existing_df`` causes no skew.
    """
    return join_on(
        df,
        existing_df.select(*join_keys).distinct(),
        join_keys,
        "left_anti",
        nulls_match,
    )


def anti_join_if_nonempty(
    df: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`anti_join`, skipping the shuffle in the common case where ``existing_df`` is empty."""
    return df if existing_df.isEmpty() else anti_join(df, existing_df, join_keys)


def _salts_per_key(df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Return the number of salt buckets per key: proportional to frequency for hot keys, otherwise 1."""
    sample_fraction = min(
        max(_SAMPLE_BYTES / (estimate_bytes(df) + 1), _MIN_SAMPLE_FRACTION), 1.0
    )
    key_counts_df = (
        df.select(*join_keys)
        .sample(sample_fraction, seed=0)
        .groupBy(xxhash64(*join_keys).alias("key_hash"))
        .count()
    )
    hot_key_counts = dict(
        key_counts_df.filter("count > 1").orderBy(desc("count")).take(MAX_SALTED_KEYS)
    )
    salt_budget = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_salt = sum(hot_key_counts.values()) / salt_budget
    salt_counts = {
        key_hash: math.ceil(count / rows_per_salt)
        for key_hash, count in hot_key_counts.items()
        if count > rows_per_salt
    }
    if not salt_counts:
        return lit(1)
    salt_count_map = map_from_arrays(
        numeric_array_literal(salt_counts, "bigint"),
        numeric_array_literal(salt_counts.values(), "int"),
    )
    return coalesce(try_element_at(salt_count_map, xxhash64(*join_keys)), lit(1))
