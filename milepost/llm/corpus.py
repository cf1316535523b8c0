"""Helpers for reading corpus tables and sampling training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from milepost.sources.filesystem import escape_glob
from milepost.sources.scratch import materialize_with_totals

# Broadcast up to this many IDs (a few dozen bytes each) to avoid shuffling the document text.
MAX_BROADCAST_IDS = 1_000_000

_SAMPLE_HASH_RANGE = 2**62


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{escape_glob(folder)}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Normalize a text column for all operators, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def materialize_join_ids(ids: DataFrame) -> DataFrame:
    """Materialize IDs for a semi or anti join with documents. Small sets are broadcast to avoid a shuffle."""
    materialized, totals = materialize_with_totals(ids, rows=count("*"))
    return (
        broadcast(materialized) if totals["rows"] <= MAX_BROADCAST_IDS else materialized
    )


def sample_by_hash(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, independent of partitioning.

    A map-side filter drops most rows, so only about twice ``size`` rows reach the final sort.
    """
    row_count = df.count()
    if row_count <= size:
        return df
    key_hash = pmod(xxhash64(*keys), lit(_SAMPLE_HASH_RANGE))
    return (
        df.filter(
            key_hash
            <= min(
                _SAMPLE_HASH_RANGE, _SAMPLE_HASH_RANGE * (2 * size + 100) // row_count
            )
        )
        .orderBy(key_hash, *keys)
        .limit(size)
    )
