"""Warehouse health reports derived from the run ledger and silver arrival times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from milepost.functions.calendar import month_number, utc_date
from milepost.functions.numeric import is_finite, null_to_zero
from milepost.monitoring.ledger import INGESTION, MAX_ATTEMPTS, LOAD, STAGES
from milepost.operators.joins import lookup_join
from milepost.operators.sizing import with_actual_size
from milepost.schema import ACCIDENT_FIELDS

# Upper bounds of the duration histogram buckets, in seconds.
DURATION_BUCKETS = (1, 5, 10, 30, 60, 120, 300, 600)
LATE_AFTER_DAYS = 30

# A ledger entry with a duration marks the end of an attempt.
_SUCCESS_FILTER = "duration_s IS NOT NULL AND error_type IS NULL"
_FAILURE_FILTER = "duration_s IS NOT NULL AND error_type IS NOT NULL"


def row_totals(ledger_df: DataFrame) -> DataFrame:
    """Sum row counts by stage and source year across all attempts, with a total per stage."""
    return (
        _get_distinct_entries(
            ledger_df,
            "row_count IS NOT NULL",
            "stage",
            "source_year",
            "run_id",
            "row_count",
        )
        .groupBy("stage", "source_year")
        .agg(
            count("*").alias("entries"),
            count_distinct("run_id").alias("runs"),
            F.sum("row_count").alias("total_rows"),
        )
        .withColumn("stage_rows", F.sum("total_rows").over(Window.partitionBy("stage")))
    )


def error_counts(ledger_df: DataFrame) -> DataFrame:
    """Count errors by stage and type, with a total per stage. An error is fatal if it ended its attempt."""
    return (
        _get_distinct_entries(
            ledger_df,
            "error_type IS NOT NULL",
            "stage",
            "error_type",
            "duration_s",
            "finished_at",
        )
        .groupBy("stage", "error_type")
        .agg(
            count("*").alias("errors"),
            count("duration_s").alias("fatal_errors"),
            F.max("finished_at").alias("last_error_at"),
        )
        .withColumn("stage_errors", F.sum("errors").over(Window.partitionBy("stage")))
    )


def duration_histogram(
    ledger_df: DataFrame, buckets: Sequence[int] = DURATION_BUCKETS
) -> DataFrame:
    """Count each stage's successful run durations in cumulative buckets with inclusive upper bounds."""
    return (
        _get_successful_durations(ledger_df)
        .groupBy("stage")
        .agg(
            count("*").alias("duration_count"),
            F.sum("duration_s").alias("duration_sum"),
            *(
                expr(f"count_if(duration_s <= {bound}) AS le_{bound}")
                for bound in buckets
            ),
        )
    )


def duration_quantiles(
    ledger_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each stage's successful run durations, with a rank error of at most 0.01%."""
    estimates = percentile_approx(
        "duration_s", [percentile / 100 for percentile in percentiles], accuracy=10_000
    )
    return (
        _get_successful_durations(ledger_df)
        .groupBy("stage")
        .agg(
            count("*").alias("samples"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(
            "stage", "samples", explode("estimates").alias("percentile", "duration_s")
        )
        .select("stage", "percentile", "samples", "duration_s")
    )


def last_successes(ledger_df: DataFrame) -> DataFrame:
    """Return the timestamp and run id of each stage's last success, and the number of failures since."""
    latest_success = F.max(
        when(expr(_SUCCESS_FILTER), struct("finished_at", "entry_id", "run_id"))
    ).alias("latest")
    stages_df = ledger_df.groupBy("stage").agg(latest_success)
    stages_df = with_actual_size(
        stages_df.selectExpr(
            "stage", "latest.finished_at AS last_success_at", "latest.run_id"
        )
    )
    failures_df = _get_distinct_entries(
        ledger_df, _FAILURE_FILTER, "stage", "finished_at"
    )
    failure_counts_df = (
        lookup_join(failures_df, stages_df, ["stage"], spread="entry_id")
        .filter("last_success_at IS NULL OR finished_at > last_success_at")
        .groupBy("stage")
        .count()
    )
    return stages_df.join(failure_counts_df, "stage", "left").select(
        *stages_df.columns, null_to_zero("count").alias("failures_since")
    )


def run_outcomes(ledger_df: DataFrame) -> DataFrame:
    """Classify each run as succeeded (all stages passed), failed (a stage exhausted its retries) or stopped."""

    def sum_stage_rows(stage: str) -> Column:
        return expr(f"coalesce(sum(row_count) FILTER (WHERE stage = '{stage}'), 0)")

    all_succeeded = " AND ".join(
        f"bool_or(stage = '{stage}' AND {_SUCCESS_FILTER})" for stage in STAGES
    )
    retries_exhausted = f"bool_or(attempt >= {MAX_ATTEMPTS} AND {_FAILURE_FILTER})"
    return (
        ledger_df.drop("source_year")
        .distinct()
        .groupBy("run_id")
        .agg(
            expr(
                f"CASE WHEN {all_succeeded} THEN 'succeeded' WHEN {retries_exhausted} THEN 'failed' ELSE 'stopped' END AS status"
            ),
            expr(f"count_if({_FAILURE_FILTER}) AS failed_attempts"),
            sum_stage_rows(INGESTION).alias("rows_ingested"),
            sum_stage_rows(LOAD).alias("rows_loaded"),
            when(
                expr(all_succeeded), sum_stage_rows(INGESTION) - sum_stage_rows(LOAD)
            ).alias("rows_lost"),
            F.max("finished_at").alias("last_report_at"),
        )
    )


def arrival_lags(silver_df: DataFrame) -> DataFrame:
    """Summarise silver arrival lag in days by state and accident month, with exact percentiles.

    Percentiles are computed from a histogram of whole days to avoid sorting each month's rows.
    """
    month_window = Window.partitionBy("uf", "month_start")
    lag_days = datediff(utc_date(col("processed_at")), "data_inversa")
    return (
        silver_df.groupBy(
            "uf",
            trunc("data_inversa", "month").alias("month_start"),
            lag_days.alias("lag"),
        )
        .count()
        .withColumns(
            {
                "so_far": F.sum("count").over(month_window.orderBy("lag")),
                "in_month": F.sum("count").over(month_window),
            }
        )
        .groupBy("uf", "month_start")
        .agg(
            F.sum("count").alias("accidents"),
            expr(f"sum(IF(lag > {LATE_AFTER_DAYS}, count, 0)) AS late_accidents"),
            expr("min(lag) FILTER (WHERE so_far * 2 >= in_month) AS median_lag"),
            expr("min(lag) FILTER (WHERE so_far * 100 >= in_month * 95) AS p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def completeness_drift(
    silver_df: DataFrame, baseline_months: int = 12, z_threshold: float = 4
) -> DataFrame:
    """Compare each field's null rate per arrival month with a baseline of the preceding months.

    A column renamed or dropped upstream silently becomes null in silver. ``z_score`` is the
    two-proportion z-score of the null rates, and ``drifted`` flags a score above ``z_threshold``.
    """
    fields = [
        field
        for field, dtype in ACCIDENT_FIELDS.items()
        if dtype not in ("date", "int")
    ]
    month_index = month_number(col("month_start"))
    baseline_window = (
        Window.partitionBy("field_name")
        .orderBy(month_index)
        .rangeBetween(-baseline_months, -1)
    )
    record_count = col("records")
    null_count = col("missing")
    baseline_records = F.sum(record_count).over(baseline_window)
    baseline_nulls = F.sum(null_count).over(baseline_window)
    pooled_rate = (null_count + baseline_nulls) / (record_count + baseline_records)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / record_count + 1 / baseline_records)
    )
    return (
        silver_df.groupBy(
            trunc(utc_date(col("processed_at")), "month").alias("month_start")
        )
        .agg(
            count("*").alias("records"),
            *(expr(f"count(*) - count({field}) AS {field}") for field in fields),
        )
        .unpivot(["month_start", "records"], fields, "field_name", "missing")
        .select(
            "month_start",
            "field_name",
            record_count,
            null_count,
            (baseline_nulls / baseline_records).alias("baseline_share"),
            try_divide(
                null_count / record_count - baseline_nulls / baseline_records,
                standard_error,
            ).alias("z_score"),
        )
        .withColumn("drifted", coalesce(col("z_score") > z_threshold, lit(False)))
    )


def _get_distinct_entries(
    ledger_df: DataFrame, condition: Column | str, *columns: str
) -> DataFrame:
    """Filter and deduplicate ledger entries. An entry reported twice appears as an exact duplicate row."""
    return ledger_df.filter(condition).select("entry_id", *columns).distinct()


def _get_successful_durations(ledger_df: DataFrame) -> DataFrame:
    return _get_distinct_entries(
        ledger_df,
        expr(_SUCCESS_FILTER) & is_finite(col("duration_s")),
        "stage",
        "duration_s",
    )
