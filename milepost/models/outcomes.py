"""Predict accident severity from the features available in the initial report.

Each predictor is target-encoded: every category gets its mean outcome, shrunk toward the global mean
according to how much of the variation is noise. A generalized linear model is then fitted on the encoded
predictors. The model is a table with one weight per feature value and has no size limit.

Only the first pass scans every accident; later steps use one row per distinct feature combination.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    exp,
    explode,
    expr,
    lit,
    log,
    posexplode,
)

from milepost.functions.numeric import numeric_array_literal, null_to_zero
from milepost.models.traits import build_features_sql
from milepost.operators.joins import lookup_join
from milepost.operators.shaping import sum_columns
from milepost.sources.scratch import materialize, materialize_with_totals
from milepost.sources.tables import create_local_df

# Victim counts and the outcome class are excluded to avoid target leakage.
PREDICTORS = (
    "tipo_acidente",
    "fase_dia",
    "condicao_metereologica",
    "tipo_pista",
    "uso_solo",
    "veiculos",
    "uf",
)

# Constant feature added to every accident. Its weight is the intercept.
_ANY = "any"


@dataclass(frozen=True)
class PredictionTarget:
    """A target variable: its label SQL (``truth``), its GLM family, and the names of its two output columns."""

    name: str
    truth: str
    family: str
    estimate: str

    def train(self, accidents: DataFrame) -> DataFrame:
        """Fit a model and return it as a DataFrame of ``trait`` and ``weight`` that can be stored as a table."""
        observed = accidents.selectExpr(
            f"{build_features_sql(PREDICTORS)} AS traits",
            f"double({self.truth}) AS outcome",
        )
        moments = (
            "count(*) AS n",
            "sum(outcome) AS total",
            "sum(outcome * outcome) AS squares",
        )
        combinations, totals = materialize_with_totals(
            observed.groupBy("traits").agg(*map(expr, moments)),
            mean=expr("coalesce(sum(total) / sum(n), 0)"),
            variance=expr("sum(squares) / sum(n) - pow(sum(total) / sum(n), 2)"),
        )
        mean = totals["mean"]
        intercept_row = create_local_df(
            accidents.sparkSession, [{"trait": _ANY}], "trait string"
        )
        if not totals["variance"]:
            return intercept_row.withColumn("weight", self._link(lit(mean)))

        exploded = combinations.select(
            "*", posexplode("traits").alias("predictor", "trait")
        )
        category_stats = materialize(
            exploded.groupBy("predictor", "trait").agg(
                *sum_columns("n", "total", "squares")
            )
        )
        priors = _estimate_prior_weights(category_stats, mean)
        if not priors:
            return intercept_row.withColumn("weight", self._link(lit(mean)))

        index = array_position(lit(list(priors)), col("predictor")).cast("int") - 1
        prior = numeric_array_literal(priors.values(), "double")[col("place")]
        effect = self._link(
            (col("total") + prior * mean) / (col("n") + prior)
        ) - self._link(lit(mean))
        effects = (
            category_stats.withColumn("place", index)
            .filter("place >= 0")
            .select("trait", "place", effect.alias("effect"))
        )

        features = array(
            *(expr(f"sum(IF(place = {n}, effect, 0))") for n in range(len(priors)))
        )
        examples = lookup_join(
            exploded, effects, ["trait"], spread="traits", how="inner"
        ).groupBy("traits", "n", "total")
        examples = examples.agg(array_to_vector(features).alias("features"))
        examples = materialize(
            examples.selectExpr("features", "n", "total / n AS label")
        )
        glm = GeneralizedLinearRegression(
            family=self.family, weightCol="n", regParam=1e-3, tol=0.01
        ).fit(examples)
        weight = (
            col("effect")
            * numeric_array_literal(glm.coefficients.toArray(), "double")[col("place")]
        )
        intercept = intercept_row.withColumn("weight", lit(glm.intercept))
        return effects.select("trait", weight.alias("weight")).union(intercept)

    def score(self, model: DataFrame, accidents: DataFrame) -> DataFrame:
        """Return each accident's id, label and prediction. Feature values not seen in training get zero weight."""
        inputs = accidents.selectExpr(
            "id",
            f"{self.truth} AS {self.name}",
            f"{build_features_sql(PREDICTORS)} AS traits",
        )
        features = (
            inputs.select("traits")
            .distinct()
            .withColumn("trait", explode(array_append("traits", _ANY)))
        )
        linear_predictor = null_to_zero(F.sum("weight"))
        prediction = (
            1 / (1 + exp(-linear_predictor))
            if self.family == "binomial"
            else exp(linear_predictor)
        )
        weighted = lookup_join(features, model, ["trait"], spread="traits")
        predictions = weighted.groupBy("traits").agg(prediction.alias(self.estimate))
        return lookup_join(
            inputs, materialize(predictions), ["traits"], spread="id"
        ).drop("traits")

    def _link(self, mean: Column) -> Column:
        def safe_log(value: Column) -> Column:
            return coalesce(log(value), lit(float("-inf")))

        return (
            safe_log(mean) - safe_log(1 - mean)
            if self.family == "binomial"
            else safe_log(mean)
        )


def _estimate_prior_weights(category_stats: DataFrame, mean: float) -> dict[int, float]:
    """Return the smoothing pseudocount for each predictor whose categories differ by more than chance.

    The pseudocount is the ratio of within-category to between-category variance, as in a random-effects model.
    """
    variances = category_stats.groupBy("predictor").agg(
        expr(
            "sum(squares - total * total / n) / greatest(sum(n) - count(*), 1) AS within"
        ),
        expr(f"sum(n * pow(total / n - {mean}D, 2)) AS spread"),
        expr("count(*) AS values"),
        expr("sum(n) - sum(double(n) * n) / sum(n) AS size"),
    )
    excess = expr("spread - (values - 1) * within")
    informative = variances.withColumn("excess", excess).filter(
        "values > 1 AND excess > 1e-9"
    )
    return dict(
        sorted(
            informative.selectExpr(
                "predictor", "greatest(within * size / excess, 0.01)"
            ).collect()
        )
    )


FATALITY = PredictionTarget("fatal", "mortos > 0", "binomial", "probability")
INJURIES = PredictionTarget(
    "injured",
    "greatest(bigint(feridos_graves) + feridos_leves, 0)",
    "poisson",
    "predicted",
)
