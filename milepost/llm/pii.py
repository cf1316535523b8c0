"""PII detection using weak supervision instead of labelled examples.

1. High-recall patterns generate candidate spans. Regex, gazetteer and context labelers vote on each or abstain.
2. Spark counts each combination of votes across the corpus. From those counts,
   expectation-maximisation estimates each labeler's accuracy (Dawid and Skene, 1979).
3. The resulting soft labels train a logistic span classifier, which also uses span shape and context
   words as features. It filters the candidates, except for ``certain`` spans, which are always kept.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from milepost.llm.batches import map_batches, iter_chunk_slices
from milepost.llm.corpus import sample_by_hash, select_id_and_text
from milepost.llm.fitting import minimize, sigmoid
from milepost.llm.pii_labelers import (
    LABELERS,
    find_candidate_spans,
    extract_features,
    build_mention,
)
from milepost.operators.sizing import repartition_if_small
from milepost.sources.scratch import materialize

# Maximum number of spans used to train the classifier.
MAX_EXAMPLES = 100_000

_NUM_FEATURES = 2**16

# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.9, 20

_SPAN_FIELDS_DDL = "kind: string, start: int, end: int, certain: boolean"
_VOTED_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "certain": pa.bool_(),
        "votes": pa.list_(pa.int8()),
        "features": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class SpanModel:
    """Estimated accuracies keyed by labeler name, and the span classifier's weights."""

    reliabilities: dict[str, float]
    weights: np.ndarray


def detect_pii(documents: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``certain``, ``probability``).

    Email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone
    numbers are marked ``certain``. Each row is scanned independently and in full, including duplicates
    and rows with a null id. Null or empty text has no spans. Other columns are ignored, and empty
    input returns no rows. The text is read once and never shuffled.
    """
    candidates = materialize(collect_votes(documents))
    return classify_spans(candidates, train_span_model(candidates, max_examples))


def collect_votes(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and candidate ``spans``, with labeler ``votes`` and hashed ``features`` per span."""
    schema = f"doc_id bigint, spans array<struct<{_SPAN_FIELDS_DDL}, votes: array<tinyint>, features: array<int>>>"
    return map_batches(
        repartition_if_small(select_id_and_text(documents), "doc_id"),
        _label_batches,
        schema,
    )


def train_span_model(
    candidates: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SpanModel:
    """Estimate labeler accuracies from all votes, and fit the classifier on at most ``max_examples`` spans."""
    spans = candidates.select("doc_id", inline("spans"))
    # Safe to collect: at most 3 ** len(LABELERS) rows, regardless of corpus size.
    vote_counts = spans.groupBy("votes").count().toArrow()
    accuracies, prior = estimate_reliabilities(
        _to_vote_matrix(vote_counts), vote_counts["count"].to_numpy()
    )

    examples = (
        sample_by_hash(spans, max_examples, "doc_id", "start", "kind")
        .select("votes", "features")
        .toArrow()
    )
    targets = _compute_posterior(_to_vote_matrix(examples), accuracies, prior)
    weights = _fit_classifier(examples["features"].combine_chunks(), targets)
    return SpanModel(dict(zip(LABELERS, accuracies.tolist())), weights)


def classify_spans(candidates: DataFrame, model: SpanModel) -> DataFrame:
    """Score candidate spans and keep those that are ``certain`` or have a PII probability above 0.5."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["spans"].values
            span_fields = {
                name: spans.field(name) for name in ("kind", "start", "end", "certain")
            }
            probability = sigmoid(_scores(spans.field("features"), model.weights))
            scored_spans = pa.record_batch(
                {**span_fields, "probability": probability}
            ).to_struct_array()
            yield batch.set_column(
                1,
                "spans",
                pa.ListArray.from_arrays(batch["spans"].offsets, scored_spans),
            )

    scored = map_batches(
        candidates,
        score_batches,
        f"doc_id bigint, spans array<struct<{_SPAN_FIELDS_DDL}, probability: double>>",
    )
    return scored.withColumn(
        "spans",
        F.filter("spans", lambda span: span["certain"] | (span["probability"] > 0.5)),
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate labeler accuracies and the PII class prior from vote combinations and their counts, using EM."""
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    prior = 0.5
    while True:
        expected_pii = counts * _compute_posterior(votes, accuracies, prior)
        expected_correct = expected_pii @ (votes > 0) + (counts - expected_pii) @ (
            votes < 0
        )
        new_accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        new_prior = (expected_pii.sum() + _PRIOR_VOTES / 2) / (
            counts.sum() + _PRIOR_VOTES
        )
        if (
            max(np.abs(new_accuracies - accuracies).max(), abs(new_prior - prior))
            < 1e-7
        ):
            return new_accuracies, new_prior
        accuracies, prior = new_accuracies, new_prior


def _compute_posterior(
    votes: np.ndarray, accuracies: np.ndarray, prior: float
) -> np.ndarray:
    return sigmoid(
        votes @ np.log(accuracies / (1 - accuracies)) + np.log(prior / (1 - prior))
    )


def _fit_classifier(features: pa.ListArray, targets: np.ndarray) -> np.ndarray:
    rows = pc.list_parent_indices(features).to_numpy()
    columns = features.flatten().to_numpy()

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.bincount(rows, weights[columns], len(targets))
        gradient = np.bincount(
            columns, (sigmoid(scores) - targets)[rows], _NUM_FEATURES
        )
        return (
            np.sum(np.logaddexp(0, scores) - targets * scores) + weights @ weights / 2,
            gradient + weights,
        )

    return minimize(loss, np.zeros(_NUM_FEATURES))


def _scores(features: pa.ListArray, weights: np.ndarray) -> np.ndarray:
    rows = pc.list_parent_indices(features).to_numpy()
    return np.bincount(rows, weights[features.flatten().to_numpy()], len(features))


def _to_vote_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(LABELERS))
    )


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            spans = [
                list(_label_spans(text)) for text in batch["text"][chunk].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "spans": pa.array(spans, pa.list_(_VOTED_SPAN_TYPE)),
                }
            )


def _label_spans(text: str) -> Iterator[tuple]:
    for span in find_candidate_spans(text):
        mention = build_mention(text, span)
        votes = {name: labeler(mention) for name, labeler in LABELERS.items()}
        feature_names = [
            *extract_features(mention),
            *(f"{name} {vote}" for name, vote in votes.items() if vote),
        ]
        yield *span, list(votes.values()), [
            zlib.crc32(name.encode()) % _NUM_FEATURES for name in feature_names
        ]
