"""Temporal accident analyses. Window functions run over days, hours or months, never over individual accidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    first,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
)

from milepost.analytics.totals import accident_and_death_aggs
from milepost.functions.calendar import extract_hour, month_number, start_of_month
from milepost.functions.holidays import holiday_name
from milepost.functions.numeric import null_to_zero, to_wide_decimal
from milepost.functions.roads import ROAD_KEYS
from milepost.operators.joins import lookup_join
from milepost.operators.shaping import union_all
from milepost.plans.star import totals_by_state, with_attributes
from milepost.schema import DIM_DATE, FACTS
from milepost.sources.scratch import materialize
from milepost.sources.tables import TableSource


def rank_riskiest_hours(star: TableSource) -> DataFrame:
    """Rank the hours of the week by fatal accident count within each state."""
    facts_df = with_attributes(star.read(FACTS), star, DIM_DATE, "dia_semana_num")
    with_hour_df = facts_df.withColumn("hora", extract_hour(col("horario"))).filter(
        "hora IS NOT NULL"
    )
    aggs = {
        "accidents": count("*"),
        "fatal_accidents": count_if(col("mortos") > 0),
        "total_mortos": F.sum("mortos"),
    }
    rank_window = Window.partitionBy("uf").orderBy(
        desc("fatal_accidents"), desc("accidents"), "dia_semana_num", "hora"
    )
    return totals_by_state(with_hour_df, star, ["dia_semana_num", "hora"], aggs).select(
        "*",
        expr("fatal_accidents / accidents AS fatal_share"),
        row_number().over(rank_window).alias("state_rank"),
    )


def compute_monthly_trend(star: TableSource) -> DataFrame:
    """Return a gap-filled monthly series per state, with year-over-year change and rolling 12-month deaths."""
    facts_df = with_attributes(star.read(FACTS), star, DIM_DATE, "data_completa")
    with_month_df = facts_df.withColumn("observed", month_number(col("data_completa")))
    monthly_df = totals_by_state(
        with_month_df,
        star,
        ["observed"],
        {"facts": count("*"), "deaths": F.sum("mortos")},
    )

    next_observed_month = lead("observed").over(
        Window.partitionBy("uf").orderBy("observed")
    )
    gap_filled_df = (
        monthly_df.withColumn("until", coalesce(next_observed_month - 1, "observed"))
        .withColumn("month", explode(sequence("observed", "until")))
        .withColumn("month_start", start_of_month(col("month")))
        .selectExpr(
            "uf",
            "month",
            "month_start",
            "IF(month = observed, facts, 0) AS accidents",
            "IF(month = observed, deaths, 0) AS total_mortos",
        )
    )
    state_window = Window.partitionBy("uf").orderBy("month")
    prior_year_accidents = lag("accidents", 12).over(state_window)
    return gap_filled_df.withColumns(
        {
            "accidents_year_before": prior_year_accidents,
            "yearly_change": try_divide(
                col("accidents") - prior_year_accidents, prior_year_accidents
            ),
            "mortos_12_months": F.sum("total_mortos").over(
                state_window.rowsBetween(-11, 0)
            ),
        }
    ).drop("month")


def detect_daily_spikes(
    silver_df: DataFrame, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Find days when a road had at least two accidents and a z-score above ``z_threshold``.

    The baseline is the preceding ``baseline_days`` days. The check compares squared integers, so
    rounding errors cannot move a day across the threshold.
    """
    road_window = Window.partitionBy(*ROAD_KEYS).orderBy(unix_date("data_inversa"))
    baseline_window = road_window.rangeBetween(-baseline_days, -1)
    baseline_sum = to_wide_decimal(
        null_to_zero(F.sum("accidents").over(baseline_window))
    )
    sum_squares = null_to_zero(
        F.sum(to_wide_decimal("accidents") * to_wide_decimal("accidents")).over(
            baseline_window
        )
    )
    baseline_stats = {
        "history_days": datediff(
            "data_inversa", first("data_inversa").over(road_window)
        ),
        "total": baseline_sum,
        "excess": baseline_days * to_wide_decimal("accidents") - baseline_sum,
        "spread": baseline_days * sum_squares - baseline_sum * baseline_sum,
    }
    return (
        silver_df.filter("uf IS NOT NULL AND br IS NOT NULL")
        .groupBy(*ROAD_KEYS, "data_inversa")
        .agg(count("*").alias("accidents"))
        .withColumns(baseline_stats)
        .filter(f"history_days >= {baseline_days} AND accidents >= 2")
        .filter(f"excess > 0 AND excess * excess > {z_threshold**2} * spread")
        .selectExpr(
            *ROAD_KEYS,
            "data_inversa",
            "accidents",
            f"double(total) / {baseline_days} AS baseline_mean",
            f"sqrt(spread) / {baseline_days} AS baseline_sd",
        )
    )


def compute_fatality_free_streaks(silver_df: DataFrame) -> DataFrame:
    """Return each municipality's longest and current streak of fatality-free days within silver's date range."""
    municipality_keys = ["uf", "municipio"]
    epoch_day = unix_date("data_inversa")
    day_before_range, day_after_range = silver_df.agg(
        F.min(epoch_day) - 1, F.max(epoch_day) + 1
    ).first()
    # Streak ends are exclusive: either a day with a fatality or the day after the date range.
    streak_ends = array_compact(
        array(when(col("mortos") > 0, epoch_day), lit(day_after_range))
    )
    streak_start = (
        lag("end", 1, day_before_range).over(
            Window.partitionBy(*municipality_keys).orderBy("end")
        )
        + 1
    )
    return (
        silver_df.filter("uf IS NOT NULL AND municipio IS NOT NULL")
        .select(*municipality_keys, explode(streak_ends).alias("end"))
        .distinct()
        .withColumns({"start": streak_start, "days": col("end") - streak_start})
        .groupBy(*municipality_keys)
        .agg(
            expr("int(count(*) - 1) AS fatal_days"),
            F.max("days").alias("longest_days"),
            expr(
                "date_from_unix_date(min_by(start, struct(-days, start)) FILTER (WHERE days > 0)) AS longest_from"
            ),
            max_by("days", "end").alias("current_days"),
        )
    )


def compute_holiday_risk(silver_df: DataFrame) -> DataFrame:
    """Compare accidents and deaths on each national holiday with a non-holiday baseline, per state.

    The baseline uses the same weekday one and two weeks before and after the holiday, excludes other
    holidays and is scaled to the same number of days. Both holiday and baseline dates count only if
    silver has at least one accident on that date, in any location.
    """
    daily_df = materialize(
        silver_df.groupBy("uf", "data_inversa").agg(*accident_and_death_aggs())
    )
    calendar_df = (
        daily_df.select("data_inversa")
        .distinct()
        .withColumn("holiday", holiday_name(col("data_inversa")))
    )
    calendar_df = materialize(calendar_df)
    holidays_df = calendar_df.filter("holiday IS NOT NULL")
    baseline_days_df = (
        holidays_df.withColumn("distance", explode(lit([-14, -7, 7, 14])))
        .selectExpr("holiday", "date_add(data_inversa, distance) AS data_inversa")
        .join(calendar_df.filter("holiday IS NULL"), "data_inversa", "left_semi")
    )
    window = Window.partitionBy("holiday")
    comparison_days_df = union_all(
        [holidays_df.withColumn("festive", lit(True)), baseline_days_df]
    ).withColumns(
        {
            "days": count("festive").over(window),
            "ordinary_days": count_if(isnull("festive")).over(window),
        }
    )

    def sum_on_holidays(col_name: str) -> Column:
        return expr(f"sum(IF(festive, {col_name}, 0))")

    def compute_baseline(col_name: str) -> Column:
        return expr(
            f"try_divide(sum(IF(festive, 0, {col_name})) * days, ordinary_days)"
        )

    return (
        lookup_join(
            daily_df.filter("uf IS NOT NULL"),
            comparison_days_df,
            ["data_inversa"],
            spread="uf",
            how="inner",
        )
        .groupBy("uf", "holiday", "days", "ordinary_days")
        .agg(
            sum_on_holidays("accidents").alias("accidents"),
            sum_on_holidays("total_mortos").alias("total_mortos"),
            compute_baseline("accidents").alias("usual_accidents"),
            compute_baseline("total_mortos").alias("usual_mortos"),
        )
        .withColumn("relative_risk", try_divide("accidents", "usual_accidents"))
        .drop("ordinary_days")
    )
