"""The two materialized yearly aggregates that back the reports.

Each is published as a new version, so readers see the previous one until the write completes.
Each version records the highest fact key it covers as a high-water mark. Fact and dimension tables
are append-only with increasing keys, so the next load only aggregates the facts above that mark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from milepost.concurrency import run_concurrently
from milepost.functions.numeric import rounded_mean
from milepost.operators.shaping import sum_columns, union_all
from milepost.plans.star import totals_by_state, with_attributes
from milepost.schema import (
    CAUSE_YEAR_SUMMARY,
    DIM_CAUSE,
    DIM_DATE,
    FACTS,
    STAR_TABLES,
    STATE_YEAR_SUMMARY,
    TableSpec,
)
from milepost.sources.tables import TableSource, Warehouse

SUMMED_MEASURES = ("mortos", "feridos_graves", "feridos_leves", "veiculos")


@dataclass(frozen=True)
class Aggregate:
    """A summary table. ``totals`` aggregates facts into its grouping columns and ``total_`` columns."""

    table: TableSpec
    groups: tuple[str, ...]
    totals: Callable[[DataFrame, TableSource], DataFrame]

    def compute(self, star: TableSource) -> DataFrame:
        """Compute the summary over all facts without writing it."""
        return self._added_up(self.totals(star.read(FACTS), star))

    def refresh(
        self, warehouse: Warehouse, star: TableSource | None = None
    ) -> DataFrame:
        """Fully recompute the summary from ``star`` (default: the warehouse) and return the stored rows."""
        return warehouse.store(self.table, self.compute(star or warehouse))

    def update(self, warehouse: Warehouse, max_fact_key: int) -> None:
        """Incrementally add new facts to the summary, or fully recompute it after a star schema repair."""
        star_version = " ".join(map(warehouse.version, STAR_TABLES))
        facts, previous_totals = warehouse.read(FACTS), []
        if warehouse.exists(self.table):
            existing_df = warehouse.read(self.table, lineage=True).filter(
                col("star_version") == star_version
            )
            if checkpoint := existing_df.first():
                if checkpoint.last_fact == max_fact_key:
                    return
                facts = facts.filter(col(FACTS.key) > checkpoint.last_fact)
                previous_totals = [existing_df]
        summary_df = self._added_up(
            union_all([self.totals(facts, warehouse), *previous_totals])
        )
        lineage_columns = {
            "star_version": lit(star_version),
            "last_fact": lit(max_fact_key),
        }
        warehouse.replace(self.table, summary_df.withColumns(lineage_columns))

    def _added_up(self, partial_totals_df: DataFrame) -> DataFrame:
        return (
            partial_totals_df.groupBy(*self.groups)
            .agg(
                *sum_columns(
                    *(
                        column
                        for column in self.table.columns
                        if column.startswith("total_")
                    )
                )
            )
            .withColumn(
                "media_mortos_por_acidente",
                rounded_mean(col("total_mortos"), col("total_acidentes")),
            )
            .select(*self.table.columns)
        )


def _aggregate_by_year_and_state(facts: DataFrame, star: TableSource) -> DataFrame:
    agg_exprs = {
        "total_acidentes": count("*"),
        **{f"total_{measure}": F.sum(measure) for measure in SUMMED_MEASURES},
    }
    return totals_by_state(
        with_attributes(facts, star, DIM_DATE, "ano"), star, ["ano"], agg_exprs
    )


def _aggregate_by_year_and_cause(facts: DataFrame, star: TableSource) -> DataFrame:
    return (
        with_attributes(facts, star, DIM_DATE, "ano")
        .groupBy("ano", DIM_CAUSE.key)
        .agg(count("*").alias("total_acidentes"), F.sum("mortos").alias("total_mortos"))
        .join(star.read(DIM_CAUSE), DIM_CAUSE.key)
    )


STATE_YEAR = Aggregate(STATE_YEAR_SUMMARY, ("ano", "uf"), _aggregate_by_year_and_state)
CAUSE_YEAR = Aggregate(
    CAUSE_YEAR_SUMMARY,
    ("ano", "causa_acidente", "categoria_causa"),
    _aggregate_by_year_and_cause,
)
AGGREGATES = (STATE_YEAR, CAUSE_YEAR)


def refresh_aggregates(warehouse: Warehouse) -> None:
    """Recompute both yearly aggregates from all facts."""
    run_concurrently(
        warehouse.spark,
        [partial(aggregate.refresh, warehouse) for aggregate in AGGREGATES],
    )


def update_aggregates(warehouse: Warehouse) -> None:
    """Incrementally update both yearly aggregates, reading only facts above their high-water marks."""
    max_fact_key = warehouse.highest_key(FACTS)
    run_concurrently(
        warehouse.spark,
        [
            partial(aggregate.update, warehouse, max_fact_key)
            for aggregate in AGGREGATES
        ],
    )
