"""Duplicate detection, deduplication and remapping of foreign keys to the surviving rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, xxhash64

from milepost.operators.joins import lookup_join, anti_join_if_nonempty
from milepost.operators.sizing import with_actual_size
from milepost.sources.scratch import materialize


def find_duplicate_rows(
    rows: DataFrame, dedup_cols: Sequence[str], key: str
) -> DataFrame:
    """Find duplicates by null-safe comparison of ``dedup_cols``. The row with the lowest key survives.

    Returns ``removed_key`` and ``kept_key``. The first pass shuffles only row hashes. Rows that share
    a hash are then compared by value, so a hash collision never merges different rows.
    """
    hashed_df = rows.select(key, *dedup_cols, xxhash64(*dedup_cols).alias("_hash"))
    duplicate_hashes_df = with_actual_size(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates_df = materialize(
        lookup_join(
            hashed_df, duplicate_hashes_df, ["_hash"], spread=key, how="left_semi"
        )
    )
    survivors_df = candidates_df.groupBy(*dedup_cols).agg(F.min(key).alias("kept_key"))
    return (
        lookup_join(
            candidates_df,
            survivors_df,
            dedup_cols,
            spread=key,
            how="inner",
            nulls_match=True,
        )
        .filter(col(key) != col("kept_key"))
        .select(col(key).alias("removed_key"), "kept_key")
    )


def without_surplus(rows: DataFrame, key: str, surplus: DataFrame) -> DataFrame:
    """Drop the duplicates identified by :func:`find_duplicate_rows`."""
    return rows.join(surplus.select(col("removed_key").alias(key)), key, "left_anti")


def redirect(
    rows: DataFrame, column: str, surplus: DataFrame, spread: str
) -> DataFrame:
    """Remap the foreign keys in ``column`` from removed duplicates to their surviving rows."""
    key_mapping_df = surplus.withColumnRenamed("removed_key", column)
    return (
        lookup_join(rows, key_mapping_df, [column], spread)
        .withColumn(column, coalesce("kept_key", column))
        .drop("kept_key")
    )


def deduplicate_deliveries(
    rows: DataFrame,
    keys: Sequence[str],
    get_seen_keys: Callable[[int, int], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate by key and add a ``deliveries`` count. Rows that share a key must be exact duplicates.

    Duplicates are detected from the keys alone, and only those rows are aggregated in full.
    ``get_seen_keys`` takes the min and max of the last key column and returns the keys to exclude.
    """
    observation, range_col = Observation(), keys[-1]
    metrics = {
        "low": F.min(range_col),
        "high": F.max(range_col),
        "most_copies": F.max("count"),
    }
    counts_df = (
        rows.groupBy(*keys)
        .count()
        .observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    duplicate_keys_df = materialize(counts_df.filter("count > 1").select(*keys))
    min_key, max_key, max_deliveries = map(observation.get.get, metrics)

    deduped_df = rows.withColumn("deliveries", lit(1).cast("bigint"))
    if max_deliveries and max_deliveries > 1:
        payload_aggs = (
            first(column).alias(column) for column in rows.columns if column not in keys
        )
        duplicates_df = rows.join(duplicate_keys_df, list(keys), "left_semi")
        aggregated_df = duplicates_df.groupBy(*keys).agg(
            count("*").alias("deliveries"), *payload_aggs
        )
        deduped_df = deduped_df.join(
            duplicate_keys_df, list(keys), "left_anti"
        ).unionByName(aggregated_df)
    return (
        anti_join_if_nonempty(deduped_df, get_seen_keys(min_key, max_key), keys)
        if get_seen_keys and max_deliveries
        else deduped_df
    )
