"""Score toxicity severity with cumulative-link ordinal regression (McCullagh, 1980).

Each text gets a single score from sparse word features, which is compared with ordered thresholds:
``P(grade > k) = sigmoid(score - threshold[k])``. The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    size,
    struct,
)

from milepost.llm.batches import (
    hash_strings,
    limit_arrow_batch_size,
    map_batches,
    iter_chunk_slices,
    split_words,
)
from milepost.llm.corpus import sample_by_hash, select_id_and_text, text_or_empty
from milepost.llm.fitting import minimize, sigmoid
from milepost.operators.sizing import repartition_if_small
from milepost.sources.scratch import materialize, materialize_with_totals, scratch_scope

# Limits on the number of labelled training documents and on the vocabulary size.
MAX_EXAMPLES = 100_000
MAX_WORDS = 50_000

# G-test critical value above which a word counts as overrepresented in toxic texts (p of about 0.0001).
_SIGNIFICANCE_THRESHOLD = 15.0

_TEXT_LENGTH_FLOOR = 20
_WORDS_PER_REPETITION = 1_000
_QUOTES_AND_DASHES = "¡¿«»‹›„“”‚‘’–—… "
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


class Features(NamedTuple):
    """A sparse document-term matrix, plus each text's ``exposure``: a length factor accounting for chance matches."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    exposure: np.ndarray


@dataclass(frozen=True)
class SeverityModel:
    """Sorted word hashes with their weights, a discount per unit of exposure, and ascending thresholds."""

    words: np.ndarray
    weights: np.ndarray
    discount: float
    thresholds: np.ndarray

    def scores(self, x: Features) -> np.ndarray:
        return (
            np.bincount(x.rows, x.values * self.weights[x.columns], len(x.exposure))
            - self.discount * x.exposure
        )

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and each grade ``k`` except the highest."""
        return sigmoid(
            self.scores(_extract_features(texts, self.words))[:, None] - self.thresholds
        )


def train_severity_model(
    documents: DataFrame,
    grades: DataFrame,
    steps: int = 1,
    max_examples: int = MAX_EXAMPLES,
    max_words: int = MAX_WORDS,
) -> SeverityModel:
    """Fit the model to documents and their ``grades``: ``doc_id`` and an ordinal ``grade``, where 0 is non-toxic.

    Spark computes document frequencies on a sample of at most ``max_examples`` documents and selects
    words that are significantly more frequent above grade 0. Only their features are collected for fitting.

    Binary labels can be refined: ``steps`` splits each grade above 0 into that many equal-sized
    bins, from least to most severe, based on the scores of an initial fit.

    Null ids, null grades and grades with no matching document are ignored. A document with several
    grades uses the highest, and examples are deduplicated by ``doc_id``. Null text is treated as
    empty. If no example is above grade 0, the model predicts every text as non-toxic.
    """
    labels = (
        grades.filter("doc_id IS NOT NULL AND grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    with scratch_scope(documents.sparkSession):
        sample = materialize(sample_by_hash(labels, max_examples, "doc_id"))
        examples = repartition_if_small(select_id_and_text(documents), "doc_id").join(
            broadcast(sample), "doc_id"
        )
        words, log_odds_ratios = _select_predictive_words(examples, max_words)
        training_rows = map_batches(
            examples,
            partial(_build_training_rows, words=words),
            "doc_id bigint, grade bigint, exposure double, columns array<int>, values array<float>",
        )
        deduplicated = training_rows.groupBy("doc_id").agg(
            F.max(struct(*training_rows.columns)).alias("example")
        )
        table = deduplicated.select("example.*").toArrow().sort_by("doc_id")

    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    arrays = (
        pc.list_parent_indices(columns),
        columns.flatten(),
        values.flatten(),
        table["exposure"],
    )
    features = Features(*(array.to_numpy() for array in arrays))
    observed_grades = table["grade"].to_numpy()
    model = SeverityModel(
        words, *fit_cumulative_link(features, observed_grades, log_odds_ratios)
    )
    if steps == 1:
        return model
    refined_grades = _refine_grades(observed_grades, model.scores(features), steps)
    return SeverityModel(
        words, *fit_cumulative_link(features, refined_grades, log_odds_ratios)
    )


def score_toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``toxic_probability``, the median ``grade`` and ``toxic`` per row.

    Each row is scored independently on its full text, including duplicates and rows with a null id.
    Null text is treated as empty. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(documents.sparkSession)
    scored = repartition_if_small(select_id_and_text(documents), "doc_id").select(
        "doc_id", _predict_exceedance(model).alias("above")
    )
    return scored.select(
        "doc_id",
        aggregate("above", lit(0.0), lambda acc, prob: acc + prob).alias(
            "expected_severity"
        ),
        col("above")[0].alias("toxic_probability"),
        size(F.filter("above", lambda prob: prob > 0.5)).alias("grade"),
        (col("above")[0] > 0.5).alias("toxic"),
    )


def drop_toxic(
    documents: DataFrame, model: SeverityModel, max_grade: int = 0
) -> DataFrame:
    """Keep rows whose predicted median grade is at most ``max_grade``, preserving all columns."""
    if max_grade >= len(model.thresholds):
        return documents
    limit_arrow_batch_size(documents.sparkSession)
    return documents.filter(_predict_exceedance(model)[max_grade] <= 0.5)


def fit_cumulative_link(
    x: Features, grades: np.ndarray, log_odds_ratios: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit the word weights, discount and thresholds by penalized maximum likelihood.

    A word's weight is its log odds ratio times the sum of a shared factor and a per-word deviation, so rare
    words shrink toward the shared factor. The discount and threshold gaps are constrained to be positive.
    """
    num_thresholds = int(grades.max(initial=0))
    if not num_thresholds:
        return np.zeros(len(log_odds_ratios)), 0.0, np.array([np.inf])

    def unpack(params: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        positive = np.logaddexp(0, params[1 : num_thresholds + 1])
        thresholds = params[0] + np.cumsum([0, *positive[1:]])
        return (
            log_odds_ratios
            * (params[num_thresholds + 1] + params[num_thresholds + 2 :] / 3),
            positive[0],
            thresholds,
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, discount, thresholds = unpack(params)
        scores = (
            np.bincount(x.rows, x.values * weights[x.columns], len(grades))
            - discount * x.exposure
        )
        edges = np.array([-np.inf, *thresholds, np.inf])
        lower = edges[grades] - scores
        upper = edges[grades + 1] - scores
        gap_factor = np.maximum(-np.expm1(lower - upper), 1e-12)
        loss = np.sum(
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
        )

        grad_lower = sigmoid(lower) + 1 / gap_factor - 1
        grad_upper = -sigmoid(-upper) - 1 / gap_factor + 1
        grad_scores = -grad_lower - grad_upper
        grad_edges = np.bincount(grades, grad_lower, num_thresholds + 2) + np.bincount(
            grades + 1, grad_upper, num_thresholds + 2
        )
        grad_gaps = np.cumsum(grad_edges[-2:0:-1])[::-1]
        grad_positive = np.array([-grad_scores @ x.exposure, *grad_gaps[1:]]) * sigmoid(
            params[1 : num_thresholds + 1]
        )
        grad_words = log_odds_ratios * np.bincount(
            x.columns, x.values * grad_scores[x.rows], len(log_odds_ratios)
        )
        gradient = np.concatenate(
            [grad_gaps[:1], grad_positive, [grad_words.sum()], grad_words / 3]
        )
        return loss + (ridge * params) @ params / 2, gradient + ridge * params

    ridge = np.concatenate(
        [np.full(num_thresholds + 1, 0.01), np.ones(len(log_odds_ratios) + 1)]
    )
    return unpack(minimize(loss_and_gradient, np.zeros(len(ridge))))


def _refine_grades(grades: np.ndarray, scores: np.ndarray, steps: int) -> np.ndarray:
    refined = np.zeros_like(grades)
    for grade in np.unique(grades[grades > 0]):
        ranks = scores[grades == grade].argsort(kind="stable").argsort()
        refined[grades == grade] = (grade - 1) * steps + 1 + ranks * steps // len(ranks)
    return refined


def _select_predictive_words(
    examples: DataFrame, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of words overrepresented in toxic texts, and their log odds ratios."""
    partial_counts = map_batches(
        examples, _count_document_frequencies, "word bigint, toxic bigint, texts bigint"
    )
    counts, totals = materialize_with_totals(
        partial_counts.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
        ),
        toxic=F.sum("toxic"),
        texts=F.sum("texts"),
    )
    base_rate = ((totals["toxic"] or 0) + 0.5) / ((totals["texts"] or 0) + 1)
    toxic, texts = col("toxic"), col("texts")
    non_toxic = texts - toxic
    g_statistic = 2 * (
        toxic * log(toxic / (texts * base_rate))
        + coalesce(non_toxic * log(non_toxic / (texts * (1 - base_rate))), lit(0))
    )
    odds_ratio = (
        (toxic + base_rate) / (non_toxic + 1 - base_rate) * (1 - base_rate) / base_rate
    )
    significant = counts.filter(
        (toxic > texts * base_rate) & (g_statistic > _SIGNIFICANCE_THRESHOLD)
    ).orderBy(g_statistic.desc(), "word")
    table = (
        significant.limit(max_words)
        .select("word", log(odds_ratio).alias("evidence"))
        .toArrow()
        .sort_by("word")
    )
    return table["word"].to_numpy(), table["evidence"].to_numpy()


def _predict_exceedance(model: SeverityModel) -> Column:
    @arrow_udf("array<double>")
    def exceedance(texts: pa.Array) -> pa.Array:
        probs = np.concatenate(
            [model.exceedance(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * probs.shape[1], probs.ravel()
        )

    return exceedance(text_or_empty())


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each lowercased token's row index and vocabulary index, along with the vocabulary hashes."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32
    )
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1]
    cleaned_bytes = _PUNCTUATION_TO_SPACE.take(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    )
    buffers = [None, pa.py_buffer(bounds - bounds[0]), pa.py_buffer(cleaned_bytes)]
    rows, words = split_words(pa.Array.from_buffers(texts.type, len(texts), buffers))
    normalized = pc.utf8_lower(
        pc.utf8_trim(words.dictionary, _QUOTES_AND_DASHES)
    ).dictionary_encode()
    token_ids = normalized.indices.to_numpy()[words.indices.to_numpy()]
    return rows, token_ids, hash_strings(normalized.dictionary).view(np.int64)


def _extract_features(texts: pa.Array, words: np.ndarray) -> Features:
    """Compute sublinear term frequencies, normalized by the square root of the text length like a z-score."""
    rows, token_ids, vocabulary = _tokenize(texts)
    lengths = np.bincount(rows, minlength=len(texts))
    columns = (
        pc.index_in(vocabulary, pa.array(words)).fill_null(-1).to_numpy()[token_ids]
    )
    flat_indices, counts = np.unique(
        (rows * len(words) + columns)[columns >= 0], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, max(len(words), 1))
    exposure = np.sqrt(lengths + _TEXT_LENGTH_FLOOR) / 10
    tf_scale = 1 + lengths[rows] / _WORDS_PER_REPETITION
    return Features(
        rows,
        columns,
        (1 + tf_scale * np.log1p((counts - 1) / tf_scale)) / exposure[rows],
        exposure,
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], 2**22):
            rows, token_ids, vocabulary = _tokenize(batch["text"][chunk])
            flat_indices = np.sort(rows * len(vocabulary) + token_ids)
            rows, token_ids = np.divmod(
                flat_indices[np.diff(flat_indices, prepend=-1) > 0],
                max(len(vocabulary), 1),
            )
            toxic_token_ids = token_ids[batch["grade"][chunk].to_numpy()[rows] > 0]
            counts = [
                np.bincount(ids, minlength=len(vocabulary))
                for ids in (toxic_token_ids, token_ids)
            ]
            yield pa.record_batch(
                [vocabulary, *counts], names=["word", "toxic", "texts"]
            )


def _build_training_rows(
    batches: Iterator[pa.RecordBatch], words: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            x = _extract_features(batch["text"][chunk], words)
            offsets = np.searchsorted(x.rows, np.arange(len(x.exposure) + 1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "grade": batch["grade"][chunk].cast(pa.int64()),
                    "exposure": x.exposure,
                    "columns": pa.ListArray.from_arrays(
                        offsets, x.columns.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(
                        offsets, x.values.astype(np.float32)
                    ),
                }
            )
