"""From raw documents to token ids that a language model can be trained on.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py TABLES OUTPUT

``TABLES`` holds ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage's output is materialized
to shared storage, so losing an executor never causes an earlier stage to be recomputed.

Every stage treats null text as empty but preserves the null, reads text of any length without truncation,
and returns an empty table for empty input. All stages except the last preserve their input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from milepost.llm.corpus import read_table, text_or_empty
from milepost.llm.decontamination import drop_contaminated
from milepost.llm.near_duplicates import drop_near_duplicates
from milepost.llm.pieces import encode_texts, load_model
from milepost.llm.queries import severity_model
from milepost.llm.secrets import (
    generate_labelled_samples,
    redact_secrets,
    train_randomness_model,
)
from milepost.llm.shingles import SimilarityConfig
from milepost.llm.toxicity import drop_toxic
from milepost.session import build_session
from milepost.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the model trained on ``labels`` rates more likely toxic than not. Rows are scored independently."""
    return drop_toxic(docs, severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows without words or an id are never grouped."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item, even a re-parameterised one, regardless of their id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` where the text changes. No rows are dropped."""
    model = train_randomness_model(generate_labelled_samples(docs))
    return redact_secrets(
        docs, model, length="n_chars" if "n_chars" in docs.columns else None
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's text, its token ids and byte offsets, and whether decoding reproduces the text exactly."""
    encoded = encode_texts(docs, load_model(), keep=["doc_id", "text"], decode=True)
    n_tokens = size("ids").cast("bigint")
    lossless = col("decoded") == text_or_empty()
    return encoded.withColumns({"n_tokens": n_tokens, "lossless": lossless}).drop(
        "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
