"""Cluster road segments or causes by the feature distribution of their accidents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    pmod,
    sqrt,
    zip_with,
)

from milepost.functions.numeric import numeric_array_literal, null_to_zero
from milepost.functions.roads import (
    SEGMENT_KEYS,
    filter_with_road_position,
    segment_start,
)
from milepost.models.traits import build_features_sql
from milepost.operators.shaping import sum_columns
from milepost.plans.star import with_attributes
from milepost.schema import DIM_CAUSE, DIM_CONDITION, DIM_TYPE, FACTS
from milepost.sources.scratch import materialize
from milepost.sources.tables import TableSource

_CONDITION_FEATURES = (
    "fase_dia",
    "condicao_metereologica",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
)
SEGMENT_FEATURES = ("tipo_acidente", "periodo", *_CONDITION_FEATURES)
CAUSE_FEATURES = ("tipo_acidente", *_CONDITION_FEATURES)

# Pseudocount that smooths each profile toward the global average, so that small samples can't make it extreme.
_PRIOR_WEIGHT = 10
_NUM_TOP_FEATURES = 3

# Features are hashed into this many buckets. A profile has one share per non-empty bucket.
_NUM_HASH_BUCKETS = 2**14


def cluster_profiles(
    accidents: DataFrame, keys: Sequence[str], features: Sequence[str], clusters: int
) -> DataFrame:
    """Cluster the entities identified by ``keys`` by the feature shares of their accidents.

    Returns each entity with its ``accidents`` count, its ``cluster_no`` and the ``typical_traits`` that
    distinguish the cluster. K-means runs on normalized deviations from the global shares, so entities
    cluster by their distinctive features rather than their size. Shares are square-root transformed
    so that common features do not dominate rare ones.
    """
    exploded = accidents.selectExpr(
        *keys, f"explode({build_features_sql(features)}) AS trait"
    )
    counts = materialize(exploded.groupBy(*keys, "trait").count())
    counts = counts.withColumn("slot", pmod(F.hash("trait"), _NUM_HASH_BUCKETS))
    by_bucket = (
        counts.groupBy("slot", "trait").agg(*sum_columns("count")).groupBy("slot")
    )
    buckets = sorted(
        by_bucket.agg(
            expr("max_by(trait, struct(count, trait))"), F.sum("count")
        ).collect()
    )
    names = [name for _, name, _ in buckets]
    totals = np.array([total for *_, total in buckets])
    global_shares = dict(
        zip(
            (bucket for bucket, *_ in buckets),
            totals * len(features) / max(totals.sum(), 1),
        )
    ) or {0: 0.0}

    profiles = materialize(
        _build_profile_vectors(counts, keys, len(features), global_shares)
    )
    clusters = profiles.select("features").distinct().limit(clusters).count()
    if clusters < 2:
        return profiles.selectExpr(
            *keys,
            "accidents",
            "1 AS cluster_no",
            "array()::array<string> AS typical_traits",
        )
    model = KMeans(k=clusters, seed=1, weightCol="reliability", tol=0.01).fit(profiles)
    top_features = [
        [
            names[index]
            for index in np.argsort(-centroid, kind="stable")[:_NUM_TOP_FEATURES]
        ]
        for centroid in model.clusterCenters()
    ]
    cluster = col("prediction")
    return model.transform(profiles).select(
        *keys,
        "accidents",
        (cluster + 1).alias("cluster_no"),
        lit(top_features)[cluster].alias("typical_traits"),
    )


def cluster_segments(silver: DataFrame, clusters: int = 8) -> DataFrame:
    """Cluster road segments by accident type, time of day and conditions to find those needing the same countermeasure."""
    return cluster_profiles(
        filter_with_road_position(silver).select("*", segment_start()),
        SEGMENT_KEYS,
        SEGMENT_FEATURES,
        clusters,
    )


def categorize_causes(star: TableSource, categories: int = 8) -> DataFrame:
    """Return the cause dimension with null categories filled by clustering causes with similar accidents.

    Each new category is named after its cluster's top features. Existing categories are preserved, and
    causes without accidents are not assigned one.
    """
    causes = star.read(DIM_CAUSE)
    facts = with_attributes(star.read(FACTS), star, DIM_CAUSE)
    facts = with_attributes(facts, star, DIM_TYPE, "tipo_acidente", how="left")
    facts = with_attributes(
        facts, star, DIM_CONDITION, *_CONDITION_FEATURES, how="left"
    )
    clustered = cluster_profiles(facts, [DIM_CAUSE.key], CAUSE_FEATURES, categories)
    cluster_label = concat("cluster_no", lit(": "), array_join("typical_traits", ", "))
    return (
        causes.join(clustered, DIM_CAUSE.key, "left")
        .withColumn("categoria_causa", coalesce("categoria_causa", cluster_label))
        .select(*DIM_CAUSE.columns)
    )


def _build_profile_vectors(
    counts: DataFrame,
    keys: Sequence[str],
    features_per_accident: int,
    global_shares: dict[int, float],
) -> DataFrame:
    smoothed_total = col("accidents") + _PRIOR_WEIGHT
    buckets = numeric_array_literal(global_shares, "int")
    shares = numeric_array_literal(global_shares.values(), "double")

    def compute_deviation(bucket: Column, share: Column) -> Column:
        return sqrt(
            (null_to_zero(col("seen")[bucket]) + _PRIOR_WEIGHT * share) / smoothed_total
        ) - sqrt(share)

    deviations = (
        counts.groupBy(*keys, "slot")
        .agg(*sum_columns("count"))
        .groupBy(*keys)
        .agg(
            expr(f"sum(count) div {features_per_accident} AS accidents"),
            expr("map_from_entries(collect_list(struct(slot, count))) AS seen"),
        )
        .select(
            *keys,
            "accidents",
            array_to_vector(zip_with(buckets, shares, compute_deviation)).alias(
                "departure"
            ),
            (col("accidents") / smoothed_total).alias("reliability"),
        )
    )
    return (
        Normalizer(inputCol="departure", outputCol="features")
        .transform(deviations)
        .drop("departure")
    )
