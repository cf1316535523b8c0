"""Impute missing accident causes from frequency tables.

The prior for a cause is its share among accidents of the same type. Each additional feature multiplies
the prior by a lift: the ratio of observed cause-feature co-occurrences to those expected from accident
type alone. The model is non-iterative and has no cardinality limit on causes, types or features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, explode, expr, first, lit, log

from milepost.functions.numeric import null_to_zero
from milepost.models.traits import build_features_sql
from milepost.operators.joins import lookup_join
from milepost.operators.shaping import sum_columns, union_all
from milepost.sources.scratch import materialize

PREDICTORS = (
    "fase_dia",
    "condicao_metereologica",
    "tipo_pista",
    "uso_solo",
    "veiculos",
)

# Pseudocount added to the observed and expected counts, so that small samples can't produce extreme lifts.
_PRIOR_WEIGHT = 30

# Fallback for accident types not seen in training.
_ANY_TYPE = "any"


def predict_causes(training: DataFrame, accidents: DataFrame) -> DataFrame:
    """Each accident's likeliest cause and its probability; both null if no training row has a cause."""
    feature_exprs = (
        f"{build_features_sql(['tipo_acidente'])}[0] AS type",
        f"{build_features_sql(PREDICTORS)} AS traits",
    )
    labeled = training.filter("causa_acidente IS NOT NULL").selectExpr(
        *feature_exprs, "causa_acidente AS cause"
    )
    counts = materialize(labeled.groupBy(*labeled.columns).count())
    shares = materialize(_compute_shares_by_type(counts))
    lifts = materialize(_compute_log_lifts(counts, shares))

    inputs = accidents.selectExpr("id", "causa_acidente", *feature_exprs)
    seen_types = materialize(shares.selectExpr("type", "type AS seen").distinct())
    cases = lookup_join(
        inputs.select("type", "traits").distinct(),
        seen_types,
        ["type"],
        spread="traits",
    )
    cases = materialize(
        cases.selectExpr(
            "struct(type, traits) AS case", f"coalesce(seen, '{_ANY_TYPE}') AS type"
        )
    )
    candidates = lookup_join(
        cases, shares, ["type"], spread="case", how="inner"
    ).withColumn("trait", explode("case.traits"))
    predictions = (
        lookup_join(candidates, lifts, ["cause", "trait"], spread="case")
        .groupBy("case", "cause")
        .agg((first("share") * exp(null_to_zero(F.sum("log_lift")))).alias("odds"))
        .groupBy("case")
        .agg(
            expr("min_by(cause, struct(-round(odds, 12), cause)) AS predicted_cause"),
            expr("max(odds) / sum(odds) AS confidence"),
        )
        .select("case.*", "predicted_cause", "confidence")
    )
    scored = lookup_join(
        inputs, materialize(predictions), ["type", "traits"], spread="id"
    )
    return scored.select("id", "causa_acidente", "predicted_cause", "confidence")


def _compute_shares_by_type(counts: DataFrame) -> DataFrame:
    with_fallback = counts.withColumn("type", explode(array("type", lit(_ANY_TYPE))))
    pair_counts = with_fallback.groupBy("type", "cause").agg(*sum_columns("count"))
    type_totals = pair_counts.groupBy("type").agg(F.sum("count").alias("size"))
    return pair_counts.join(type_totals, "type").selectExpr(
        "type", "cause", "count / size AS share"
    )


def _compute_log_lifts(counts: DataFrame, shares: DataFrame) -> DataFrame:
    exploded = counts.withColumn("trait", explode("traits"))
    with_shares = lookup_join(
        exploded.groupBy("type", "trait").agg(*sum_columns("count")),
        shares,
        ["type"],
        "trait",
        "inner",
    )
    expected = with_shares.selectExpr("cause", "trait", "count * share AS expected")
    combined = union_all([exploded.select("cause", "trait", "count"), expected])
    lift = (null_to_zero(F.sum("count")) + _PRIOR_WEIGHT) / (
        F.sum("expected") + _PRIOR_WEIGHT
    )
    return combined.groupBy("cause", "trait").agg(log(lift).alias("log_lift"))
