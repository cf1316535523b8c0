"""Detect spelling variants that exact matching treats as separate dimension members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from milepost.functions.text import normalize_spelling
from milepost.operators.joins import lookup_join
from milepost.sources.scratch import materialize

NAME_COLUMNS = ("municipio", "causa_acidente", "tipo_acidente")


def detect_spelling_variants(
    silver: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Return spellings that differ only in case, accents or whitespace, each with its most frequent variant.

    Rows are pre-aggregated by spelling, so each distinct spelling is normalized only once.
    """
    spelling_counts = materialize(
        silver.unpivot([], list(columns), "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("accidents"))
        .withColumn("folded", normalize_spelling(col("spelling")))
    )
    group_cols = ["column_name", "folded"]
    variant_groups = spelling_counts.groupBy(*group_cols).agg(
        count("*").alias("variants"),
        expr("min_by(spelling, struct(-accidents, spelling)) AS preferred"),
    )
    variants = lookup_join(
        spelling_counts,
        variant_groups.filter("variants > 1"),
        group_cols,
        spread="spelling",
        how="inner",
    )
    return variants.select("column_name", "spelling", "accidents", "preferred")
