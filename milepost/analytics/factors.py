"""Accident frequency and severity by cause, type, weather and road layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    sequence,
    split,
    transform,
    try_divide,
    year,
)

from milepost.analytics.totals import total_and_fatal_accident_aggs
from milepost.functions.numeric import null_to_zero, rounded_mean
from milepost.functions.text import strip
from milepost.operators.joins import lookup_join
from milepost.operators.ordering import number_rows
from milepost.operators.shaping import sum_columns
from milepost.plans.star import totals_by_state, with_attributes
from milepost.schema import (
    CONDITIONS,
    DIM_CAUSE,
    DIM_CONDITION,
    DIM_DATE,
    DIM_TYPE,
    FACTS,
    UNKNOWN,
)
from milepost.sources.scratch import materialize_with_totals
from milepost.sources.tables import TableSource

# Stratify by road, carriageway type and light conditions so that only similar accidents are compared.
WEATHER_STRATA = ("uf", "br", "tipo_pista", "fase_dia")


def find_predominant_causes(star: TableSource, percent: int = 80) -> DataFrame:
    """Return the top causes per year and state, until their cumulative share of accidents reaches ``percent``."""
    facts = with_attributes(star.read(FACTS), star, DIM_DATE, "ano")
    state_year_window = Window.partitionBy("ano", "uf")
    rank_window = state_year_window.orderBy(desc("accidents"), "causa_acidente")
    ranking_columns = {
        "cause_rank": row_number().over(rank_window),
        "so_far": F.sum("accidents").over(rank_window),
        "total": F.sum("accidents").over(state_year_window),
    }
    return (
        totals_by_state(facts, star, ["ano", DIM_CAUSE.key], {"accidents": count("*")})
        .join(star.read(DIM_CAUSE), DIM_CAUSE.key)
        .groupBy("ano", "uf", "causa_acidente")
        .agg(*sum_columns("accidents"))
        .withColumns(ranking_columns)
        .filter(f"(so_far - accidents) * 100 < total * {percent}")
        .selectExpr(
            "ano",
            "uf",
            "cause_rank",
            "causa_acidente",
            "accidents",
            "accidents / total AS share",
            "so_far / total AS cumulative_share",
        )
    )


def compute_cause_type_association(star: TableSource) -> DataFrame:
    """Build the cause-by-type contingency table, comparing observed counts with those expected under independence.

    Zero-count cells are included. They are generated by exploding the sequence of type indices for each cause.
    """
    observed, totals = materialize_with_totals(
        star.read(FACTS)
        .groupBy(DIM_CAUSE.key, DIM_TYPE.key)
        .agg(count("*").alias("observed"))
        .join(star.read(DIM_CAUSE), DIM_CAUSE.key)
        .join(star.read(DIM_TYPE), DIM_TYPE.key)
        .groupBy("causa_acidente", "tipo_acidente")
        .agg(*sum_columns("observed")),
        facts=F.sum("observed"),
    )
    type_totals = observed.groupBy("tipo_acidente").agg(
        F.sum("observed").alias("of_type")
    )
    indexed_types, type_count = number_rows(type_totals, ["tipo_acidente"], "type_no")
    cells = (
        observed.groupBy("causa_acidente")
        .agg(F.sum("observed").alias("of_cause"))
        .withColumn(
            "type_no", explode(sequence(lit(1).cast("bigint"), lit(type_count)))
        )
    )
    return (
        lookup_join(cells, indexed_types, ["type_no"], spread="causa_acidente")
        .join(observed, ["causa_acidente", "tipo_acidente"], "left")
        .select(
            "causa_acidente",
            "tipo_acidente",
            null_to_zero("observed").alias("observed"),
            (
                col("of_cause").cast("double") * col("of_type") / lit(totals["facts"])
            ).alias("expected"),
        )
        .selectExpr(
            "*",
            "observed / expected AS lift",
            "(observed - expected) / sqrt(expected) AS residual",
        )
    )


def build_severity_cube(star: TableSource) -> DataFrame:
    """Aggregate severity for every subset of the six conditions. Facts are pre-aggregated to limit cube expansion."""
    return (
        star.read(FACTS)
        .groupBy(DIM_CONDITION.key)
        .agg(
            *total_and_fatal_accident_aggs(),
            F.sum("mortos").alias("total_mortos"),
            F.sum("feridos_graves").alias("total_feridos_graves"),
        )
        .join(star.read(DIM_CONDITION), DIM_CONDITION.key)
        .cube(*CONDITIONS)
        .agg(
            *sum_columns(
                "accidents", "fatal_accidents", "total_mortos", "total_feridos_graves"
            )
        )
        .withColumn(
            "media_mortos_por_acidente",
            rounded_mean(col("total_mortos"), col("accidents")),
        )
    )


def compute_layout_risk(silver: DataFrame) -> DataFrame:
    """Compute the yearly relative risk of an accident being fatal with versus without each road layout feature."""
    features = array_except(
        transform(split("tracado_via", ";"), strip), lit(["", UNKNOWN])
    )
    year_window = Window.partitionBy("ano")
    return (
        silver.groupBy(year("data_inversa").alias("ano"), "tracado_via")
        .agg(*total_and_fatal_accident_aggs())
        .select("*", posexplode(features).alias("place", "feature"))
        .groupBy("ano", "feature")
        .agg(
            *sum_columns("accidents", "fatal_accidents"),
            # Count each accident only under its first feature to avoid double counting in the yearly totals.
            expr("sum(IF(place = 0, accidents, 0)) AS once"),
            expr("sum(IF(place = 0, fatal_accidents, 0)) AS fatal_once"),
        )
        .withColumns(
            {
                "others": F.sum("once").over(year_window) - col("accidents"),
                "fatal_others": F.sum("fatal_once").over(year_window)
                - col("fatal_accidents"),
            }
        )
        .selectExpr(
            "ano",
            "feature",
            "accidents",
            "fatal_accidents",
            "try_divide(fatal_accidents / accidents, try_divide(fatal_others, others)) AS relative_risk",
        )
    )


def compute_weather_odds_ratios(silver: DataFrame) -> DataFrame:
    """Compute crude and Mantel-Haenszel adjusted fatality odds ratios for each weather condition."""
    weather_column = "condicao_metereologica"
    stratum_window = Window.partitionBy(*WEATHER_STRATA)
    fatal = col("fatal_accidents").cast("double")
    nonfatal = col("survived").cast("double")
    stratum_size = F.sum("accidents").over(stratum_window)
    odds_ratio_terms = {
        "worse": fatal
        * (F.sum("survived").over(stratum_window) - nonfatal)
        / stratum_size,
        "better": nonfatal
        * (F.sum("fatal_accidents").over(stratum_window) - fatal)
        / stratum_size,
    }
    by_weather, totals = materialize_with_totals(
        silver.filter(col(weather_column) != UNKNOWN)
        .groupBy(*WEATHER_STRATA, weather_column)
        .agg(
            *total_and_fatal_accident_aggs(), expr("count_if(mortos <= 0) AS survived")
        )
        .withColumns(odds_ratio_terms)
        .groupBy(weather_column)
        .agg(
            *sum_columns("accidents", "fatal_accidents", "survived", *odds_ratio_terms)
        ),
        fatal=F.sum("fatal_accidents"),
        survived=F.sum("survived"),
    )
    crude_ratio = try_divide(
        fatal * (lit(totals["survived"]) - nonfatal),
        nonfatal * (lit(totals["fatal"]) - fatal),
    )
    return by_weather.select(
        weather_column,
        "accidents",
        "fatal_accidents",
        crude_ratio.alias("crude_odds_ratio"),
        try_divide("worse", "better").alias("adjusted_odds_ratio"),
    )
