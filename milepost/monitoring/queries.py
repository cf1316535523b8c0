"""Entry points that run the monitoring reports against a warehouse or an export of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.monitoring import reports
from milepost.monitoring.metrics import build_metric_samples
from milepost.schema import RUN_LEDGER, SILVER
from milepost.sources.tables import open_tables


def stage_row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows ingested per source year, processed into silver and loaded into gold."""
    return reports.row_totals(open_tables(spark, data_dir).read(RUN_LEDGER))


def stage_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by stage and type."""
    return reports.error_counts(open_tables(spark, data_dir).read(RUN_LEDGER))


def stage_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative histogram of successful run durations for each stage."""
    return reports.duration_histogram(open_tables(spark, data_dir).read(RUN_LEDGER))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 run duration for each stage."""
    return reports.duration_quantiles(open_tables(spark, data_dir).read(RUN_LEDGER))


def stage_last_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's last successful run and the number of failures since."""
    return reports.last_successes(open_tables(spark, data_dir).read(RUN_LEDGER))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's final status and the number of rows lost between ingestion and gold."""
    return reports.run_outcomes(open_tables(spark, data_dir).read(RUN_LEDGER))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of accidents in silver, which indicates when monthly totals stabilise."""
    return reports.arrival_lags(open_tables(spark, data_dir).read(SILVER))


def field_completeness_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the months in which a field's null rate was significantly above its baseline."""
    return reports.completeness_drift(open_tables(spark, data_dir).read(SILVER))


def stage_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counter, gauge and duration histogram samples that a monitoring system scrapes."""
    return build_metric_samples(open_tables(spark, data_dir))
