"""Entry points that run each road-safety analysis on a warehouse or an export of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import (
    factors,
    incidents,
    maps,
    patrols,
    patterns,
    segments,
    sketches,
    timing,
)
from milepost.schema import DIM_LOCATION, SILVER
from milepost.sources.tables import Warehouse, open_tables


def critical_road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's ten deadliest 10-km road segments."""
    return segments.rank_critical_segments(open_tables(spark, data_dir))


def densest_stretch_per_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5-km stretch with the most accidents per road and year."""
    return segments.find_densest_stretches(_read_silver(spark, data_dir))


def hotspot_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corridors of consecutive kilometres with unusually high accident counts."""
    return segments.find_hotspot_corridors(_read_silver(spark, data_dir))


def persistent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments in their state's top decile by accident count for at least three consecutive years."""
    return segments.find_persistent_hotspots(_read_silver(spark, data_dir))


def approx_heavy_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments that account for at least 0.1 percent of all accidents."""
    return segments.find_heavy_hitter_segments(_read_silver(spark, data_dir))


def segment_expected_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's expected number of serious accidents using empirical Bayes smoothing."""
    return segments.estimate_serious_accidents(_read_silver(spark, data_dir))


def segment_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accident types, light conditions, weather and directions overrepresented on each segment."""
    return segments.find_overrepresented_factors(_read_silver(spark, data_dir))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches of accident locations and estimate the distinct count at every rollup level."""
    monthly_sketches = sketches.build_monthly_sketches(_read_silver(spark, data_dir))
    return sketches.estimate_distinct_locations(
        Warehouse.temporary(spark).store(sketches.LOCATION_SKETCHES, monthly_sketches)
    )


def accident_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents and victims per grid cell at three resolutions."""
    return maps.build_heat_grid(_read_silver(spark, data_dir))


def dense_area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dense grid cells into hotspots of any shape, across road and state boundaries."""
    return maps.cluster_dense_areas(_read_silver(spark, data_dir))


def interpolate_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate coordinates for accidents that only have a kilometre mark."""
    return maps.interpolate_coordinates(_read_silver(spark, data_dir))


def snap_to_nearest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest road and kilometre mark for accidents that only have coordinates."""
    return maps.snap_to_locations(
        _read_silver(spark, data_dir), open_tables(spark, data_dir).read(DIM_LOCATION)
    )


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents within one hour and 2 km of an earlier accident on the same road."""
    return incidents.find_secondary_accidents(_read_silver(spark, data_dir))


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group silver rows that are likely duplicate reports of the same accident."""
    return incidents.find_duplicate_reports(_read_silver(spark, data_dir))


def police_unit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of which police post covered each location."""
    return patrols.build_unit_history(_read_silver(spark, data_dir))


def police_unit_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accidents by police post, station and region."""
    return patrols.compute_unit_workload(_read_silver(spark, data_dir))


def patrol_base_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place three patrol bases on each road using k-means on accident positions."""
    return patrols.place_bases(_read_silver(spark, data_dir))


def riskiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the week in each state by fatal accidents."""
    return timing.rank_riskiest_hours(open_tables(spark, data_dir))


def monthly_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's monthly time series with year-on-year change and a rolling fatality total."""
    return timing.compute_monthly_trend(open_tables(spark, data_dir))


def daily_spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each road's daily accident count relative to the preceding four weeks."""
    return timing.detect_daily_spikes(_read_silver(spark, data_dir))


def fatality_free_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's longest and current streak of days without a road fatality."""
    return timing.compute_fatality_free_streaks(_read_silver(spark, data_dir))


def holiday_accident_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each national holiday's accident risk relative to the surrounding ordinary days, per state."""
    return timing.compute_holiday_risk(_read_silver(spark, data_dir))


def predominant_causes_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top causes that account for 80 percent of accidents per state and year."""
    return factors.find_predominant_causes(open_tables(spark, data_dir))


def cause_type_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the count of each cause and accident type pair with the count expected under independence."""
    return factors.compute_cause_type_association(open_tables(spark, data_dir))


def condition_severity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of accident severity over the six conditions."""
    return factors.build_severity_cube(open_tables(spark, data_dir))


def road_layout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative risk of an accident being fatal with versus without each road layout feature."""
    return factors.compute_layout_risk(_read_silver(spark, data_dir))


def weather_adjusted_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crude and adjusted fatality odds ratios for each weather condition."""
    return factors.compute_weather_odds_ratios(_read_silver(spark, data_dir))


def frequent_fatal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of cause, type and conditions that are frequent among fatal accidents."""
    return patterns.mine_frequent_fatal_patterns(_read_silver(spark, data_dir))


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read(SILVER)
