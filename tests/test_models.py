"""Evaluate models against simple baselines on held-out accidents, or on synthetic data with known patterns."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
import pytest

from milepost.models import queries
from milepost.models.nowcast import nowcast
from milepost.models.profiles import categorize_causes, cluster_segments
from milepost.models.rises import log_likelihood_ratio, find_surges
from milepost.models.scan import detect_road_surges
from milepost.schema import SILVER
from tests.awkward_tables import generate_edge_case_tables
from tests.rows import make_accident, make_fact, collect_sorted

SUPERVISED_MODELS = {
    queries.fatality_risk_model: "probability",
    queries.injury_count_model: "predicted",
    queries.missing_cause_model: "confidence",
}
UNSUPERVISED_MODELS = (
    queries.emerging_hotspot_scan,
    queries.segment_profile_clusters,
    queries.cause_category_discovery,
)


@pytest.fixture(scope="module")
def sample(data_dir) -> pd.DataFrame:
    silver = pd.read_parquet(data_dir / "sf0.01" / "acidentes.parquet").fillna(
        {"tipo_acidente": "none"}
    )
    return silver.assign(
        fatal=silver.mortos > 0,
        injured=(silver.feridos_graves + silver.feridos_leves).clip(lower=0),
    )


@pytest.fixture
def held_out(spark, data_dir, sample):
    """Return a function that runs a model and adds a baseline: the training label aggregated by accident type."""

    def score_with_baseline(query, label_col: str, agg_func) -> pd.DataFrame:
        training = sample[sample.data_inversa < date(2023, 1, 1)].dropna(
            subset=label_col
        )
        scored = (
            query(spark, str(data_dir / "sf0.01"))
            .toArrow()
            .to_pandas()
            .merge(sample[["id", "tipo_acidente"]])
        )
        baseline_by_type = training.groupby("tipo_acidente")[label_col].agg(agg_func)
        return scored.assign(
            baseline=scored.tipo_acidente.map(baseline_by_type).fillna(
                agg_func(training[label_col])
            )
        )

    return score_with_baseline


def roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    positives = y_true.sum()
    return (y_score.rank()[y_true].mean() - (positives + 1) / 2) / (
        len(y_true) - positives
    )


def test_fatality_risk_beats_baseline_auc_and_is_calibrated(held_out):
    scored = held_out(queries.fatality_risk_model, "fatal", pd.Series.mean)
    assert roc_auc(scored.fatal, scored.probability) > roc_auc(
        scored.fatal, scored.baseline
    )
    assert scored.probability.mean() == pytest.approx(scored.baseline.mean(), rel=0.1)


def test_injury_predictions_match_baseline_mse_and_mean(held_out):
    scored = held_out(queries.injury_count_model, "injured", pd.Series.mean)
    assert ((scored.predicted - scored.injured) ** 2).mean() <= 1.02 * (
        (scored.baseline - scored.injured) ** 2
    ).mean()
    assert scored.predicted.mean() == pytest.approx(scored.baseline.mean(), rel=0.05)


def test_cause_predictions_match_baseline_accuracy_and_are_calibrated(held_out):
    scored = held_out(
        queries.missing_cause_model, "causa_acidente", lambda causes: causes.mode()[0]
    ).dropna()
    accuracy = (scored.predicted_cause == scored.causa_acidente).mean()
    assert accuracy >= (scored.baseline == scored.causa_acidente).mean() - 0.02
    assert scored.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_models_match_baselines_with_high_cardinality_categories(spark, export):
    rng = np.random.default_rng(0)
    num_rows = 23_000
    train_size = 20_000
    type_ids = rng.integers(500, size=num_rows)
    accidents = pd.DataFrame(
        {
            "tipo_acidente": [f"type {type_id}" for type_id in type_ids],
            "causa_acidente": [f"cause {type_id % 200}" for type_id in type_ids],
            "fase_dia": rng.choice(["Dia", "Noite"], num_rows),
            "mortos": (rng.random(num_rows) < rng.beta(0.4, 1, 500)[type_ids]).astype(
                int
            ),
            "feridos_leves": type_ids % 9 + rng.integers(2, size=num_rows),
            "data_inversa": np.where(
                np.arange(num_rows) < train_size, "2022-01-01", "2023-01-01"
            ),
        }
    )
    input_dir = export(
        acidentes=[
            make_accident(key, **values)
            for key, values in accidents.to_dict("index").items()
        ]
    ).folder
    fatality_preds, injury_preds, cause_preds = (
        query(spark, input_dir).toArrow().to_pandas().set_index("id").sort_index()
        for query in SUPERVISED_MODELS
    )

    def predict_baseline(label_col: str) -> pd.Series:
        return accidents.tipo_acidente[train_size:].map(
            accidents[:train_size].groupby("tipo_acidente")[label_col].mean()
        )

    assert (
        roc_auc(fatality_preds.fatal, fatality_preds.probability)
        >= roc_auc(fatality_preds.fatal, predict_baseline("mortos")) - 0.005
    )
    assert ((injury_preds.predicted - injury_preds.injured) ** 2).mean() <= 1.02 * (
        (predict_baseline("feridos_leves") - injury_preds.injured) ** 2
    ).mean()
    assert (cause_preds.predicted_cause == cause_preds.causa_acidente).all()


def test_nowcast_ignores_mistyped_future_year(spark, data_dir, export):
    silver = spark.read.parquet(str(data_dir / "sf0.01" / "acidentes.parquet"))
    outlier_df = export(acidentes=[make_accident(-1, data_inversa="2032-03-01")]).read(
        SILVER
    )
    with_outlier, without_outlier = (
        collect_sorted(df, *df.columns)
        for df in (nowcast(silver.union(outlier_df)), nowcast(silver))
    )
    assert with_outlier == without_outlier and len(without_outlier) > 100
    assert max(
        collect_sorted(nowcast(silver, as_of=date(2022, 5, 17)), "month_start")
    ) == (
        date(2022, 5, 1),
    )


def test_forecast_uses_full_history(spark, export):
    sundays = [date(2023, 1, 1) - timedelta(weeks=offset) for offset in range(400)]
    rows = [
        *((day, "SP") for day in sundays[:270] * 30),
        *((day, "MG") for day in sundays[270:] * 30),
        (date(202, 1, 1), "SP"),
    ]
    input_dir = export(
        acidentes=[
            make_accident(key, data_inversa=day, uf=uf)
            for key, (day, uf) in enumerate(rows)
        ]
    ).folder
    forecast_df = queries.weekly_accident_forecast(spark, input_dir)
    assert set(collect_sorted(forecast_df, "uf", "forecast")) == {
        ("SP", 26.0),
        ("MG", 4.0),
    }


def test_nowcast_has_lower_error_than_reported_counts(spark, data_dir):
    nowcast_df = (
        queries.late_report_nowcast(spark, str(data_dir / "sf0.1"))
        .toArrow()
        .to_pandas()
    )
    national_totals = nowcast_df.groupby("month_start")[
        ["reported", "estimated", "known_now"]
    ].sum()
    errors = (
        national_totals[["reported", "estimated"]]
        .sub(national_totals.known_now, axis=0)
        .abs()
        .sum()
    )
    assert errors.estimated < errors.reported / 3


def test_forecast_beats_prior_year_baseline(spark, data_dir):
    forecast_df = (
        queries.weekly_accident_forecast(spark, str(data_dir / "sf0.01"))
        .toArrow()
        .to_pandas()
    )
    assert set(forecast_df.groupby("uf").size()) == {52}
    assert (forecast_df.forecast - forecast_df.actual).abs().sum() <= 0.8 * (
        forecast_df.baseline - forecast_df.actual
    ).abs().sum()


def test_forecast_extrapolates_constant_history_without_lookahead(spark, export):
    sundays = [date(2023, 1, 1) - timedelta(weeks=offset) for offset in range(60)]
    days = [*sundays * 3, *[date(2023, 1, 2)] * 40]
    rows = [make_accident(key, data_inversa=day) for key, day in enumerate(days)]
    unseen_state_row = make_accident(999, uf="MG", data_inversa="2023-05-01")
    forecast_df = queries.weekly_accident_forecast(
        spark, export(acidentes=[*rows, unseen_state_row]).folder
    )
    mondays = [date(2023, 1, 2) + timedelta(weeks=horizon) for horizon in range(52)]
    assert collect_sorted(forecast_df, *forecast_df.columns) == [
        ("SP", day, 40 if day == mondays[0] else 0, 3, 3.0) for day in mondays
    ]


@pytest.mark.parametrize("query", SUPERVISED_MODELS, ids=lambda query: query.__name__)
def test_edge_case_rows_are_scored_without_label_leakage(spark, export, query):
    unseen_type_row = make_accident(
        5000, data_inversa="2024-01-01", tipo_acidente="Inédito", uf=None, veiculos=-9
    )
    rows = [*generate_edge_case_tables()["acidentes"], unseen_type_row]
    label_overrides = {"mortos": 9, "feridos_leves": 9, "causa_acidente": "Outra"}
    relabeled_rows = [
        {**row, **label_overrides} if str(row["data_inversa"]) >= "2023" else row
        for row in rows
    ]
    results = (
        query(spark, export(acidentes=dataset).folder)
        for dataset in (rows, relabeled_rows)
    )
    original_preds, relabeled_preds = (
        dict(collect_sorted(result, "id", SUPERVISED_MODELS[query]))
        for result in results
    )
    assert original_preds == pytest.approx(relabeled_preds, abs=1e-6)
    assert 5000 in original_preds and all(
        0 <= value <= 1 for value in original_preds.values()
    )


@pytest.mark.parametrize(
    "training", [[], [make_accident(1)]], ids=["no training row", "one training row"]
)
def test_models_handle_empty_and_single_row_training_sets(spark, export, training):
    input_dir = export(
        acidentes=[*training, make_accident(2, data_inversa="2023-01-01")]
    ).folder
    assert queries.fatality_risk_model(spark, input_dir).collect() == [(2, False, 0.0)]
    assert queries.injury_count_model(spark, input_dir).collect() == [(2, 0, 0.0)]
    assert queries.missing_cause_model(spark, input_dir).first()[2:] == (
        ("Sono", 1.0) if training else (None, None)
    )


@pytest.mark.parametrize("query", UNSUPERVISED_MODELS, ids=lambda query: query.__name__)
def test_unsupervised_models_handle_edge_case_and_empty_tables(spark, export, query):
    edge_case_result = query(spark, export(**generate_edge_case_tables()).folder)
    empty_result = query(spark, export().folder)
    assert (
        edge_case_result.collect()
        and not empty_result.collect()
        and edge_case_result.dtypes == empty_result.dtypes
    )


def test_scan_detects_only_the_injected_surge(spark, export):
    rng = random.Random(1)

    def generate_events(count, roads, kms, days):
        return [
            (rng.choice(roads), rng.choice(kms), rng.choice(days)) for _ in range(count)
        ]

    persistent_hotspot = generate_events(400, ["1"], [55], range(700))
    seasonal_peak = generate_events(
        600, ["1", "2", "3", "4"], range(300), range(500, 560)
    )
    injected_surge = generate_events(90, ["3"], range(120, 150), range(200, 240))
    events = [
        *generate_events(2000, ["1", "2", "3", "4"], range(300), range(700)),
        *persistent_hotspot,
        *seasonal_peak,
        *injected_surge,
    ]
    rows = [
        make_accident(
            key, br=road, km=km, data_inversa=date(2020, 1, 1) + timedelta(days=day)
        )
        for key, (road, km, day) in enumerate(events)
    ]
    (surge,) = (
        detect_road_surges(export(acidentes=rows).read(SILVER))
        .where("significant")
        .collect()
    )
    assert (surge.br, surge.km_from, surge.km_to) == ("3", 120, 150)
    period = [
        (day - date(2020, 1, 1)).days for day in (surge.first_day, surge.last_day)
    ]
    assert period == pytest.approx([200, 239], abs=5)

    segment_rows = [row for row in rows if row["br"] == "3" and 120 <= row["km"] < 150]
    period_rows = [
        row for row in rows if surge.first_day <= row["data_inversa"] <= surge.last_day
    ]
    assert surge.accidents == sum(row in period_rows for row in segment_rows)
    assert surge.expected == pytest.approx(
        len(segment_rows) * len(period_rows) / len(rows)
    )


def test_scan_detects_current_surge_alongside_stronger_historical_surge(export):
    rng = random.Random(2)
    regions = [
        (3000, "12", range(300), range(700)),
        (150, "1", range(20, 40), range(50, 80)),
        (80, "1", range(250, 270), range(670, 700)),
    ]
    events = [
        [rng.choice(choices) for choices in region]
        for count, *region in regions
        for _ in range(count)
    ]
    rows = [
        make_accident(
            key, br=road, km=km, data_inversa=date(2020, 1, 1) + timedelta(day)
        )
        for key, (road, km, day) in enumerate(events)
    ]
    surges = detect_road_surges(export(acidentes=rows).read(SILVER)).where(
        "significant"
    )
    assert collect_sorted(surges, "br", "km_from", "km_to") == [
        ("1", 20, 40),
        ("1", 250, 270),
    ]


@pytest.mark.parametrize("seed", range(25))
def test_find_surges_matches_brute_force_search(seed):
    rng = np.random.default_rng(seed)
    counts = rng.poisson(rng.gamma(0.7, 10.0 ** (seed % 3), (5, 14))) + np.eye(
        5, 14, dtype=int
    )
    cum_share_start, cum_share_end = np.sort(rng.random(28)).reshape(14, 2).T
    ratios = {
        (first, last, start, end): log_likelihood_ratio(
            counts[first : last + 1, start : end + 1].sum(),
            counts[first : last + 1].sum()
            * (cum_share_end[end] - cum_share_start[start]),
        )
        for (first, last), (start, end) in product(
            *(combinations_with_replacement(range(size), 2) for size in counts.shape)
        )
    }
    expected = []
    for window in sorted(ratios, key=ratios.get, reverse=True):
        is_disjoint = all(
            window[0] > last
            or window[1] < first
            or window[2] > end
            or window[3] < start
            for first, last, start, end in expected
        )
        if is_disjoint and ratios[window] > (3 if expected else 0):
            expected.append(window)
    assert [
        surge[:4]
        for surge in find_surges(counts, cum_share_start, cum_share_end, threshold=3)
    ] == expected


def test_clustering_separates_segments_that_differ_only_in_rare_features(export):
    common = [
        (km, f"common {type_id}") for km in range(0, 40, 10) for type_id in range(300)
    ] * 2
    rare = [
        (km, f"rare {km % 20} {type_id}")
        for km in range(0, 40, 10)
        for type_id in range(50)
    ]
    silver = export(
        acidentes=[
            make_accident(key, km=km, tipo_acidente=accident_type)
            for key, (km, accident_type) in enumerate(common + rare)
        ]
    ).read(SILVER)
    assert [
        cluster_no
        for _, cluster_no in collect_sorted(
            cluster_segments(silver, clusters=2), "km_start", "cluster_no"
        )
    ] in ([1, 2] * 2, [2, 1] * 2)


def test_segments_cluster_by_feature_distribution_not_accident_count(export):
    profiles = [
        {"tipo_acidente": "Animal", "fase_dia": "Noite", "horario": "23:00:00"},
        {"tracado_via": "Curva"},
    ]
    segments = [
        (10 * index, profiles[index % 2])
        for index, size in enumerate([3, 4, 60, 50, 9, 12])
        for _ in range(size)
    ]
    silver = export(
        acidentes=[
            make_accident(key, km=km, **profile)
            for key, (km, profile) in enumerate(segments)
        ]
    ).read(SILVER)
    clustered = cluster_segments(silver, clusters=2).orderBy("km_start").collect()
    assert [row.accidents for row in clustered] == [3, 4, 60, 50, 9, 12]
    assert [row.cluster_no for row in clustered] in ([1, 2] * 3, [2, 1] * 3)
    assert "fase_dia=Noite" in clustered[0].typical_traits


def test_causes_of_similar_accidents_share_a_category(export):
    causes = [
        {"sk_causa": key, "causa_acidente": f"cause {key}"} for key in range(1, 7)
    ]
    causes[4]["categoria_causa"] = "chosen by hand"
    types = [
        {"sk_tipo": 1, "tipo_acidente": "Animal"},
        {"sk_tipo": 0, "tipo_acidente": "Fogo"},
    ]
    facts = [
        make_fact(key, sk_causa=cause, sk_tipo=cause % 2)
        for key, cause in enumerate([1, 2, 3, 4, 5] * 20)
    ]
    star = export(fato_acidente=facts, dim_causa=causes, dim_tipo_acidente=types)
    category_by_cause = dict(
        collect_sorted(
            categorize_causes(star, categories=2), "sk_causa", "categoria_causa"
        )
    )
    assert (
        category_by_cause[1]
        == category_by_cause[3]
        != category_by_cause[2]
        == category_by_cause[4]
    )
    assert "Animal" in category_by_cause[1] and "Fogo" in category_by_cause[2]
    assert (category_by_cause[5], category_by_cause[6]) == ("chosen by hand", None)
