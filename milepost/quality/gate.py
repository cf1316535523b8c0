"""The quality gate that runs after every load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from milepost.monitoring.ledger import QUALITY, Run, recorded_stage
from milepost.schema import FACTS, SILVER
from milepost.sources.tables import TableSource, Warehouse


class QualityError(ValueError):
    """Raised when any quality check fails. ``results`` holds all check results, including those that passed."""

    def __init__(self, results: list[Row]) -> None:
        failures = (
            f"{check.check_name} (observed {check.observed})"
            for check in results
            if not check.passed
        )
        super().__init__(f"quality checks failed: {', '.join(failures)}")
        self.results = results


def run_post_load_checks(tables: TableSource) -> DataFrame:
    """Return one row per check: every fact has a date, silver is not empty, and no death count is negative."""
    # Predicate pushdown uses Parquet statistics to skip row groups with no violations.
    invalid_facts = tables.read(FACTS).filter("sk_tempo IS NULL OR mortos < 0")
    violation_counts = invalid_facts.selectExpr(
        "count_if(sk_tempo IS NULL) AS undated", "count_if(mortos < 0) AS negative"
    )
    fact_checks = violation_counts.selectExpr(
        "stack(2, 'fact_without_date', undated, 'negative_deaths', negative) AS (check_name, observed)"
    ).selectExpr("*", "observed = 0 AS passed")
    return fact_checks.union(
        tables.read(SILVER).selectExpr("'silver_not_empty'", "count(*)", "count(*) > 0")
    )


def enforce(checks: DataFrame) -> list[Row]:
    """Run all checks and return the results, or raise a single ``QualityError`` listing every failure."""
    results = checks.collect()
    if not all(check.passed for check in results):
        raise QualityError(results)
    return results


def run_quality_gate(warehouse: Warehouse, run: Run | None = None) -> list[Row]:
    """Run the post-load checks as the quality stage. Only the ledger table is modified."""
    with recorded_stage(warehouse, QUALITY, run):
        return enforce(run_post_load_checks(warehouse))
