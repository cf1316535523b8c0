"""Entry points that run data quality checks and audits on a warehouse or a table export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.quality import keys
from milepost.quality.coordinates import find_misplaced_accidents
from milepost.quality.corrections import build_correction_log, resend_inflation
from milepost.quality.gate import run_post_load_checks
from milepost.quality.spelling import detect_spelling_variants
from milepost.schema import BRONZE, CSV_LINES, FACTS, SILVER
from milepost.sources.tables import Warehouse, open_tables


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the three post-load checks. Use ``gate.enforce`` to raise on failures."""
    return run_post_load_checks(open_tables(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every primary and natural key for duplicates."""
    return keys.run_unique_key_checks(open_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for facts that reference a missing dimension member or silver row."""
    return keys.run_foreign_key_checks(open_tables(spark, data_dir))


def check_not_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column and check that required columns have none."""
    return keys.run_null_checks(open_tables(spark, data_dir))


def bronze_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field that changed when the source resent an accident."""
    return build_correction_log(open_tables(spark, data_dir).read(BRONZE))


def resend_inflation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much resent records inflate the yearly accident and death totals."""
    return resend_inflation(open_tables(spark, data_dir).read(BRONZE))


def find_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants of municipalities, causes and types, each with its preferred spelling."""
    return detect_spelling_variants(open_tables(spark, data_dir).read(SILVER))


def find_misplaced_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accidents located far from their state, with proposed corrections for swapped axes or sign errors."""
    return find_misplaced_accidents(open_tables(spark, data_dir).read(SILVER))
