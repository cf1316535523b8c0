"""Queries that run each corpus operator with production settings on a folder of ``<table>.parquet`` tables.

Each query returns a report with one row per input. Large outputs, such as token ids or payloads, are
summarised by size and digest so that two runs can be compared cheaply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    length,
    lit,
    sha2,
    size,
    transform,
)

from milepost.llm import chat, pii_labelers, secrets
from milepost.llm.archive_reader import read_packages
from milepost.llm.archive_writer import PAGE_ID_HEADER, write_packages
from milepost.llm.corpus import read_table
from milepost.llm.decontamination import find_contamination
from milepost.llm.near_duplicates import cluster_near_duplicates
from milepost.llm.neighbours import find_nearest_neighbours
from milepost.llm.pieces import encode_texts, load_model
from milepost.llm.pii import detect_pii
from milepost.llm.shingles import SimilarityConfig
from milepost.llm.spans import format_spans
from milepost.llm.toxicity import SeverityModel, score_toxicity, train_severity_model
from milepost.llm.url_rules import apply_url_rules
from milepost.operators.joins import lookup_join
from milepost.sources.scratch import materialize, new_scratch_path

URL_RULES = """
VALUES ('allow', 'com', '/'),
       ('block', 'example.com', '/en/'),
       ('allow', 'www.example.com', '/en/'),
       ('block', 'net', '/es/'),
       ('block', 'net', '/fr/') AS rules(action, host, path)
"""


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a similarity threshold of 0.85."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"),
        SimilarityConfig(words=3, threshold=0.85),
    )


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's expected severity with a model trained on the labelled documents."""
    return score_toxicity(
        read_table(spark, folder, "documents"), severity_model(spark, folder)
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the ``certain`` spans."""
    detections = detect_pii(read_table(spark, folder, "documents"))
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return _span_report(
        detections, certain_spans, pii_labelers.CERTAIN_KINDS, pii_labelers.KINDS
    )


def chat_report(conversations: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, and report its turns, trainable text and validation result."""
    formatted = chat.format_conversations(conversations).withColumns(
        {
            "turns": chat.parse_conversation(col("formatted")),
            "learned": chat.extract_trainable_text(col("segments")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return formatted.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("bigint").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "first_violation",
        "complete",
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages, read them back and report each one. Revisits resolve to the original response's payload."""
    packages = write_packages(
        read_table(spark, folder, "pages"), new_scratch_path(spark, "archives")
    )
    records = materialize(
        read_packages(packages).select(
            col("headers")[PAGE_ID_HEADER.lower()].cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            coalesce("refers_to", "record_id").alias("response_id"),
        )
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    originals = responses.join(
        revisits.select("response_id").distinct(), "response_id", "left_semi"
    ).distinct()
    originals = materialize(
        originals.withColumnRenamed("page_id", "refers_to").drop("record_type")
    )
    resolved_revisits = lookup_join(
        revisits, originals, ["response_id"], spread="page_id"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count, digests of its token ids and decoded text, and source bytes covered."""
    encoded = encode_texts(
        read_table(spark, folder, "documents"), load_model(), decode=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        (element_at("bounds", -1) - element_at("bounds", 1))
        .cast("bigint")
        .alias("aligned_bytes"),
    )


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether ``URL_RULES`` allows or blocks each page. Pages that match no rule are allowed."""
    return apply_url_rules(read_table(spark, folder, "pages"), spark.sql(URL_RULES))


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours in the full table for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the pattern-matched spans."""
    documents = read_table(spark, folder, "documents")
    detections = secrets.find_secrets(
        documents,
        secrets.train_randomness_model(secrets.generate_labelled_samples(documents)),
    )
    pattern_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*secrets.PATTERN_KINDS)
    )
    return _span_report(detections, pattern_spans, secrets.PATTERN_KINDS, secrets.KINDS)


def severity_model(spark: SparkSession, folder: str) -> SeverityModel:
    """Train a model on ``labels`` with three grades: non-toxic, and the less and more severe ``toxic`` halves."""
    grades = read_table(spark, folder, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return train_severity_model(read_table(spark, folder, "documents"), grades, steps=2)


def _span_report(
    detections: DataFrame,
    base_spans: Column,
    base_kinds: Sequence[str],
    kinds: Sequence[str],
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return detections.withColumn("base", base_spans).select(
        "doc_id",
        *map(count_spans, base_kinds),
        sha2(format_spans(col("base"), kinds), 256).alias("base_sha256"),
        format_spans(col("spans"), kinds).alias("spans"),
    )
