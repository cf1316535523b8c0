"""Checks for key and not-null constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from milepost.operators.shaping import union_all
from milepost.plans.dimensions import DIMENSIONS
from milepost.schema import (
    BASE_TABLES,
    BRONZE,
    DIM_CAUSE,
    DIM_DATE,
    DIM_TYPE,
    DIMENSION_TABLES,
    FACTS,
    SILVER,
    TableSpec,
)
from milepost.sources.tables import TableSource

# Maps each foreign key column in the fact table to the table it references.
FOREIGN_KEYS = {
    **{dimension.key: dimension for dimension in DIMENSION_TABLES},
    "source_id": SILVER,
}

# Non-nullable columns, in addition to each table's primary key.
REQUIRED_COLUMNS = {
    BRONZE: "raw_data",
    DIM_DATE: "data_completa",
    DIM_CAUSE: "causa_acidente",
    DIM_TYPE: "tipo_acidente",
}


def check_uniqueness(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a single-row summary of duplicate keys. Nulls are treated as equal."""
    return (
        df.groupBy(*key)
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS checked_rows",
            "count_if(count > 1) AS repeated_keys",
            "coalesce(sum(count - 1), 0) AS surplus_rows",
            "count_if(count > 1) = 0 AS passed",
        )
    )


def count_orphans(
    df: DataFrame, column: str, row_key: str, parent_keys: DataFrame
) -> DataFrame:
    """Return a single-row summary of rows whose non-null foreign key is not in the single-column ``parent_keys``.

    Rows are pre-aggregated by foreign key, so a hot key contributes only one row to the join.
    """
    key_counts = df.groupBy(col(column).alias("value")).agg(
        count("*").alias("uses"), F.min(row_key).alias("first")
    )
    parent_lookup = parent_keys.toDF("value").selectExpr("value", "true AS found")
    return (
        key_counts.join(parent_lookup, "value", "left")
        .selectExpr("*", "value IS NOT NULL AND found IS NULL AS orphan")
        .selectExpr(
            "coalesce(sum(uses) FILTER (WHERE value IS NULL), 0) AS null_rows",
            "coalesce(sum(uses) FILTER (WHERE orphan), 0) AS orphan_rows",
            "count_if(orphan) AS orphan_keys",
            "min(first) FILTER (WHERE orphan) AS first_orphan",
            "count_if(orphan) = 0 AS passed",
        )
    )


def run_unique_key_checks(tables: TableSource) -> DataFrame:
    """Check uniqueness of all eight tables' primary keys and of the dimension and fact natural keys."""
    checks = [(spec, "primary", tables.read(spec), [spec.key]) for spec in BASE_TABLES]
    checks += [
        (dim.table, "natural", tables.read(dim.table), dim.natural_key)
        for dim in DIMENSIONS
    ]
    checks += [
        (
            FACTS,
            "natural",
            tables.read(FACTS).filter("source_id IS NOT NULL"),
            ["source_id"],
        )
    ]
    return union_all(
        check_uniqueness(df, key).selectExpr(
            f"'{spec.name}' AS table_name", f"'{key_kind}' AS key_kind", "*"
        )
        for spec, key_kind, df, key in checks
    )


def run_foreign_key_checks(tables: TableSource) -> DataFrame:
    """Check referential integrity of the fact table's five dimension keys and its silver id."""
    facts = tables.read(FACTS)
    return union_all(
        count_orphans(
            facts, column, FACTS.key, tables.read(parent).select(parent.key)
        ).selectExpr(f"'{column}' AS column_name", "*")
        for column, parent in FOREIGN_KEYS.items()
    )


def run_null_checks(tables: TableSource) -> DataFrame:
    """Count nulls in every column of the eight tables, scanning each table once. Only required columns can fail."""

    def count_nulls(spec: TableSpec) -> DataFrame:
        stats_exprs = (
            f"""named_struct(
                'column_name', '{column}', 'required', {column in (spec.key, REQUIRED_COLUMNS.get(spec))},
                'checked_rows', count(*), 'null_rows', count_if({column} IS NULL),
                'first_null_key', min(IF({column} IS NULL, {spec.key}, NULL)))"""
            for column in spec.columns
        )
        null_stats = tables.read(spec).selectExpr(
            f"array({', '.join(stats_exprs)}) AS findings"
        )
        return null_stats.selectExpr(f"'{spec.name}' AS table_name", "inline(findings)")

    return union_all(map(count_nulls, BASE_TABLES)).selectExpr(
        "*", "NOT required OR null_rows = 0 AS passed"
    )
