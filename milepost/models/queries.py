"""Entry points that fit each model on a warehouse or an export of its tables.

Predictive models are trained on data before 2023 and scored on the remaining holdout set, so their
results reflect out-of-sample performance.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milepost.models import profiles
from milepost.models.causes import predict_causes
from milepost.models.forecast import forecast_weekly_accidents
from milepost.models.nowcast import nowcast
from milepost.models.outcomes import FATALITY, INJURIES
from milepost.models.scan import detect_road_surges
from milepost.schema import DIM_CAUSE, SILVER
from milepost.sources.scratch import new_scratch_path
from milepost.sources.tables import Warehouse, open_tables

_TRAINING_FILTER = "data_inversa < DATE '2023-01-01'"
_HOLDOUT_FILTER = f"NOT ({_TRAINING_FILTER})"
_FIRST_HOLDOUT_MONDAY = date(2023, 1, 2)


def fatality_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fatality risk model, then score the holdout set with the saved model."""
    silver = open_tables(spark, data_dir).read(SILVER)
    model_path = new_scratch_path(spark, "model")
    FATALITY.train(silver.filter(_TRAINING_FILTER)).write.parquet(model_path)
    return FATALITY.score(
        spark.read.parquet(model_path), silver.filter(_HOLDOUT_FILTER)
    )


def injury_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the number of people injured in each holdout accident."""
    silver = open_tables(spark, data_dir).read(SILVER)
    return INJURIES.score(
        INJURIES.train(silver.filter(_TRAINING_FILTER)), silver.filter(_HOLDOUT_FILTER)
    )


def missing_cause_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict causes for accidents that are missing one, and for the holdout set as validation."""
    silver = open_tables(spark, data_dir).read(SILVER)
    return predict_causes(
        silver.filter(_TRAINING_FILTER),
        silver.filter(f"causa_acidente IS NULL OR {_HOLDOUT_FILTER}"),
    )


def weekly_accident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's weekly accidents a year ahead."""
    return forecast_weekly_accidents(
        open_tables(spark, data_dir).read(SILVER), _FIRST_HOLDOUT_MONDAY
    )


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's final accident count for months that are still receiving late reports."""
    return nowcast(open_tables(spark, data_dir).read(SILVER))


def emerging_hotspot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's strongest accident surge and any other significant ones, by kilometer range and period."""
    return detect_road_surges(open_tables(spark, data_dir).read(SILVER))


def segment_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster road segments by their distribution of accident types, times of day and conditions."""
    return profiles.cluster_segments(open_tables(spark, data_dir).read(SILVER))


def cause_category_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the cause dimension with categories derived by clustering."""
    return Warehouse.temporary(spark).store(
        DIM_CAUSE, profiles.categorize_causes(open_tables(spark, data_dir))
    )
