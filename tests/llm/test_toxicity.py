"""Tests for toxicity scoring and filtering. The toxic texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from milepost.llm.corpus import read_table
from milepost.llm.queries import toxicity_report
from milepost.llm.toxicity import (
    Features,
    drop_toxic,
    fit_cumulative_link,
    score_toxicity,
    train_severity_model,
)
from tests.llm.corpus import make_documents, generate_text, table

INSULTS = [[], ["daft", "silly", "dopey"], ["vile", "wretch", "fiend"]]


def generate_graded_text(rng: random.Random, grade: int, words: int = 80) -> str:
    tokens = [
        *generate_text(rng, words).split(),
        *(rng.choices(INSULTS[grade], k=2 + words // 30) if grade else []),
    ]
    return " ".join(rng.sample(tokens, len(tokens)))


def make_grades(spark, rows):
    return table(spark, rows, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(doc_id, generate_graded_text(rng, doc_id % 3)) for doc_id in range(300)]
    labels = [
        *((doc_id, doc_id % 3) for doc_id in range(300)),
        (2, 0),
        (None, 2),
        (300, None),
        (301, 0),
        (999, 2),
    ]
    edge_case_rows = [rows[0], (None, "daft"), (300, "vile"), (301, None)]
    return train_severity_model(
        make_documents(spark, rows + edge_case_rows), make_grades(spark, labels)
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 0.5, 1.0])
    thresholds = np.array([1.0, 2.5, 3.0])
    x = rng.exponential(size=(20_000, 3))
    grades = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    features = Features(
        *np.indices(x.shape).reshape(2, -1), x.ravel(), np.zeros(len(x))
    )
    fitted_weights, _, fitted_thresholds = fit_cumulative_link(
        features, grades, np.ones(3)
    )
    assert fitted_weights == pytest.approx(weights, abs=0.1)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.15)


def test_predicts_grade_and_severity_for_unseen_texts(spark, model):
    rng = random.Random(2)
    scored_df = score_toxicity(
        make_documents(
            spark,
            [(doc_id, generate_graded_text(rng, doc_id % 3)) for doc_id in range(90)],
        ),
        model,
    )
    assert np.all(np.diff(model.thresholds) > 0)
    for row in scored_df.collect():
        assert (row.grade, row.toxic) == (row.doc_id % 3, row.doc_id % 3 > 0)
        assert row.expected_severity == pytest.approx(row.doc_id % 3, abs=0.4)


def test_edge_case_rows_are_scored_independently_on_full_text(spark, model):
    rng = random.Random(3)
    uppercase_toxic_text = generate_graded_text(rng, 2).upper().replace(" ", "!!")
    clean_text = generate_graded_text(rng, 0)
    non_toxic_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, generate_graded_text(rng, 0, 200_000)),
        (5, clean_text),
        (5, clean_text),
        (None, clean_text),
    ]
    input_df = make_documents(
        spark,
        [
            *non_toxic_rows,
            (6, uppercase_toxic_text),
            (None, uppercase_toxic_text),
            (7, generate_graded_text(rng, 2, 200_000)),
        ],
    )
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.dtypes == input_df.dtypes
    assert (
        sorted(((row.doc_id, row.text) for row in filtered_df.collect()), key=str)
        == non_toxic_rows
    )
    assert (
        score_toxicity(input_df, model)
        .where("expected_severity BETWEEN 0 AND 2")
        .count()
        == input_df.count()
    )


def test_drop_toxic_respects_max_allowed_grade(spark, model):
    input_df = make_documents(
        spark,
        [(grade, generate_graded_text(random.Random(4), grade)) for grade in range(3)],
    )
    assert [
        drop_toxic(input_df, model, max_grade).count() for max_grade in range(3)
    ] == [1, 2, 3]


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "no toxic label"])
def test_model_trained_without_toxic_labels_flags_nothing(spark, labels):
    input_df = make_documents(spark, [(1, "vile"), (2, None)])
    trivial_model = train_severity_model(input_df, make_grades(spark, labels))
    assert {row[1:] for row in score_toxicity(input_df, trivial_model).collect()} == {
        (0.0, 0.0, 0, False)
    }
    assert score_toxicity(make_documents(spark, []), trivial_model).collect() == []


def test_holdout_recall_and_false_positive_rate(spark, data_dir):
    corpus_df, labels_df = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    trained_model = train_severity_model(
        corpus_df,
        labels_df.where("doc_id % 4 > 0").selectExpr("doc_id", "toxic AS grade"),
        steps=2,
    )
    holdout_df = labels_df.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    scored_pdf = (
        score_toxicity(corpus_df, trained_model)
        .join(holdout_df, "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert scored_pdf.toxic[scored_pdf.truth].mean() >= 0.9
    assert scored_pdf.toxic[~scored_pdf.truth].mean() <= 0.005
    assert set(scored_pdf.grade) == {0, 1, 2}


def test_report_scores_every_document(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    assert (
        toxicity_report(spark, folder).dropna().count()
        == read_table(spark, folder, "documents").count()
    )
