"""Helpers for reading the star schema and joining facts to dimension attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from milepost.operators.joins import lookup_join
from milepost.operators.shaping import sum_columns
from milepost.schema import DIM_DATE, DIM_LOCATION, FACTS, TableSpec
from milepost.sources.tables import UNDATED, TableSource, Warehouse


def read_date_range(
    warehouse: Warehouse,
    spec: TableSpec,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Read the silver or fact rows whose accident date falls in an inclusive range.

    Year partitions outside the range are pruned. Undated facts are included only if both bounds are omitted.
    """
    if not spec.by_year:
        raise ValueError(f"{spec.name} is not stored by accident year")
    if first is None and last is None:
        return warehouse.read(spec)
    first, last = first or date.min, last or date.max
    df = warehouse.read_years(
        spec, lambda year: year != UNDATED and first.year <= int(year) <= last.year
    )
    between_clause = f"BETWEEN DATE '{first}' AND DATE '{last}'"
    if spec is not FACTS:
        return df.filter(f"data_inversa {between_clause}")
    date_keys = (
        warehouse.read(DIM_DATE)
        .filter(f"data_completa {between_clause}")
        .select(DIM_DATE.key)
    )
    return lookup_join(
        df, date_keys, [DIM_DATE.key], spread=FACTS.key, how="left_semi"
    ).select(*FACTS.columns)


def with_attributes(
    facts: DataFrame,
    tables: TableSource,
    dimension: TableSpec,
    *columns: str,
    how: str = "inner",
) -> DataFrame:
    """Join dimension columns onto facts. The default inner join drops facts with no matching member."""
    members = tables.read(dimension).select(dimension.key, *columns)
    return lookup_join(facts, members, [dimension.key], spread=FACTS.key, how=how)


def totals_by_state(
    facts: DataFrame,
    tables: TableSource,
    group_cols: Sequence[str],
    agg_exprs: Mapping[str, Column],
) -> DataFrame:
    """Compute additive aggregates by ``uf`` and ``group_cols``, excluding facts without a location.

    The location dimension grows with the data and location keys can be heavily skewed, so facts are
    pre-aggregated to one row per location and group before the join.
    """
    partial_totals = facts.groupBy(DIM_LOCATION.key, *group_cols).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    states = tables.read(DIM_LOCATION).select(DIM_LOCATION.key, "uf")
    return (
        partial_totals.join(states, DIM_LOCATION.key)
        .groupBy("uf", *group_cols)
        .agg(*sum_columns(*agg_exprs))
    )
