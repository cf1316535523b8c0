"""Yearly reports by state and by cause, served from the materialized aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    desc,
    explode,
    lit,
    row_number,
)

from milepost.schema import CAUSE_YEAR_SUMMARY, STATE_YEAR_SUMMARY
from milepost.sources.tables import TableSource

ALL_YEARS = 0
DEFAULT_CAUSES = 10
MAX_CAUSES = 100


def state_sort_order() -> list[Column]:
    return [asc("ano"), desc("total_acidentes"), asc("uf")]


def cause_sort_order() -> list[Column]:
    return [desc("total_acidentes"), asc("ano"), asc("causa_acidente")]


def state_year_report(tables: TableSource, year: int | None = None) -> DataFrame:
    """Return the state summary for one year or all years, ordered by year and then by descending accident count."""
    return _filter_by_year(tables.read(STATE_YEAR_SUMMARY), year).orderBy(
        *state_sort_order()
    )


def top_causes(
    tables: TableSource, year: int | None = None, limit: int = DEFAULT_CAUSES
) -> DataFrame:
    """Return the top causes by accident count.

    Without a year filter, (year, cause) pairs are ranked, so a cause may appear more than once.
    """
    _validate_limit(limit)
    return (
        _filter_by_year(tables.read(CAUSE_YEAR_SUMMARY), year)
        .orderBy(*cause_sort_order())
        .limit(limit)
    )


def top_causes_by_year(tables: TableSource, limit: int = DEFAULT_CAUSES) -> DataFrame:
    """Return the :func:`top_causes` results for each year and for all years, labeled by ``asked_ano``."""
    _validate_limit(limit)
    report_year = explode(array_distinct(array(lit(ALL_YEARS), "ano"))).alias(
        "asked_ano"
    )
    return add_row_numbers(
        tables.read(CAUSE_YEAR_SUMMARY).select(report_year, "*"), cause_sort_order()
    ).filter(f"row_no <= {limit}")


def add_row_numbers(report_df: DataFrame, sort_order: list[Column]) -> DataFrame:
    """Add a ``row_no`` column, partitioned by ``asked_ano`` and ordered by ``sort_order``."""
    row_no = row_number().over(Window.partitionBy("asked_ano").orderBy(*sort_order))
    return report_df.select(
        "asked_ano", row_no.alias("row_no"), *report_df.drop("asked_ano").columns
    )


def _filter_by_year(summary: DataFrame, year: int | None) -> DataFrame:
    return summary if year in (None, ALL_YEARS) else summary.filter(col("ano") == year)


def _validate_limit(limit: int) -> None:
    if not 1 <= limit <= MAX_CAUSES:
        raise ValueError(f"limit must be between 1 and {MAX_CAUSES}, got {limit}")
