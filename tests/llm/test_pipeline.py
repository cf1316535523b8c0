"""The toxic text, benchmark question and credential in these tests are synthetic."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from milepost.llm.corpus import sample_by_hash, read_table
from milepost.llm.pieces import load_model
from milepost.sources.scratch import materialize
from tests.llm.corpus import generate_text, table, with_conflicting_columns


def write_corpus(
    spark, folder, rows: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    document_rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in rows
    ]
    tables = {
        "documents": with_conflicting_columns(
            table(
                spark,
                document_rows,
                "doc_id bigint, text string, lang string, source string, n_chars bigint",
            )
        ),
        "labels": table(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": table(spark, benchmark_items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    rng = random.Random(1)
    clean = [(doc_id, generate_text(rng, 120)) for doc_id in range(60)]
    toxic = [
        (doc_id, f"{generate_text(rng, 60)} vile wretch {generate_text(rng, 60)} fiend")
        for doc_id in range(100, 130)
    ]
    question = "If {} shares {} apples among the children in the yard, how many does each of them get?"
    injected = [
        (200, clean[0][1]),
        (201, clean[1][1] + " and more"),
        (300, f"{generate_text(rng, 50)}. {question.format('Ravi', 45)}"),
        (400, "log in with password: hunter22 please"),
    ]
    edge_cases = [
        (500, None),
        (501, ""),
        (502, generate_text(rng, 80_000)),
        (None, generate_text(rng, 30)),
        clean[2],
    ]
    labels = [
        *((doc_id, 0) for doc_id, _ in clean[:40]),
        *((doc_id, 1) for doc_id, _ in toxic[:20]),
        (50, None),
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        clean + toxic + injected + edge_cases,
        labels,
        [(1, question.format("Mary", 12))],
    )

    docs_df, removed_ids = read_table(spark, folder, "documents"), {}
    expected_dtypes, ids_before = docs_df.dtypes, [
        row.doc_id for row in docs_df.collect()
    ]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        ids_after = [row.doc_id for row in docs_df.select("doc_id").collect()]
        removed_ids[name], ids_before = {
            key for key in ids_before if ids_after.count(key) != ids_before.count(key)
        }, ids_after
    assert removed_ids == {
        "toxicity": set(range(100, 130)),
        "near_dedup": {2, 200, 201},
        "decontamination": {300},
        "secret_scan": set(),
        "sentencepiece": set(),
    }
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert rows_by_id[400].ids == SentencePieceProcessor(
        model_proto=load_model()
    ).encode("log in with [SECRET] please")
    assert rows_by_id[500].n_tokens == 0 and all(
        row.lossless for row in rows_by_id.values()
    )


def test_empty_inputs_return_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )


@pytest.mark.parametrize("size", [1, 50, 5000])
def test_training_sample_is_bounded_and_independent_of_partitioning(spark, size):
    samples = [
        sorted(sample_by_hash(spark.range(2000, numPartitions=n), size, "id").collect())
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == min(size, 2000)
