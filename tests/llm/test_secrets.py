"""All credentials in these tests are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from milepost.llm.queries import secret_report
from milepost.llm.secrets import (
    PATTERN_KINDS,
    find_secrets,
    generate_labelled_samples,
    redact_secrets,
    train_randomness_model,
)
from tests.llm.corpus import (
    assert_runs_in_the_jvm,
    make_documents,
    generate_text,
    table,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        generate_labelled_samples(
            make_documents(
                spark, [(1, generate_text(random.Random(0), 5000)), (2, None)]
            )
        )
    )


def test_pattern_spans_match_reference_patterns(spark, model):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "AKIA",
        "Q7Q7Q7Q7",
        "abcdef012345",
        *"=: \"'\n😀é",
        "abcde",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500)]
    texts.append(" 😀 ".join(["token=abcdefg", "0" * 24] * 20_000))
    for doc_id, spans in find_secrets(
        make_documents(spark, enumerate(texts)), model
    ).collect():
        assert sorted(tuple(span) for span in spans if span.kind != "random") == sorted(
            reference_spans(texts[doc_id])
        )


def test_report_matches_reference_patterns_and_does_not_flag_clean_documents(
    spark, data_dir
):
    texts = (
        pd.read_parquet(data_dir / "sf0.01" / "documents.parquet")
        .set_index("doc_id")
        .text
    )
    report_df = secret_report(spark, str(data_dir / "sf0.01"))
    rows = report_df.collect()
    assert_runs_in_the_jvm(report_df)
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id] or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 100
    ]
    identifiers = """
        AbstractSingletonProxyFactoryBean getElementsByClassName MAX_RETRY_BACKOFF_MILLIS internationalization
        usr/local/lib/python3/site-packages Donaudampfschifffahrtsgesellschaft annual-report-2019-final-draft
        XMLHttpRequestEventTarget convert_utf16_to_base64_string ---------------------- 4111111111111111
    """.split()
    spans_by_id = dict(
        find_secrets(
            make_documents(spark, enumerate(keys + identifiers)), model
        ).collect()
    )
    assert sum(
        spans_by_id[n] == [("random", 0, len(key))] for n, key in enumerate(keys)
    ) >= 0.97 * len(keys)
    assert [
        word for n, word in enumerate(identifiers, len(keys)) if spans_by_id[n]
    ] == []


def test_evidence_is_log_likelihood_ratio_of_smoothed_transitions(spark):
    rows = [
        ("abab", True),
        ("aa", False),
        ("aa", False),
        ("a b", True),
        (None, True),
        ("ab", None),
        ("", False),
    ]
    trained = train_randomness_model(
        table(spark, rows, "token string, is_random boolean")
    )
    (evidence,) = spark.range(1).select(trained.evidence(lit("aab"))).first()
    assert evidence == pytest.approx(
        math.log((1 / 68) / (3 / 68)) + math.log((3 / 68) / (1 / 68)), abs=0.002
    )
    assert spark.range(1).select(trained.evidence(lit("ab"))).first()[
        0
    ] == pytest.approx(math.log(3), abs=0.001)


def test_redaction_merges_overlaps_and_preserves_rows_and_schema(spark, model):
    key = "0123456789abcdef" * 2
    filler = "plain wörds " * 50_000
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, "nothing to hide", "nothing to hide"),
        (4, f'😀 token = "{key}" and {key}', '😀 [SECRET]" and [SECRET]'),
        (5, filler + key, filler + "[SECRET]"),
        (6, key, "[SECRET]"),
        (6, key, "[SECRET]"),
        (None, f"{key}!", "[SECRET]!"),
    ]
    input_df = make_documents(spark, [case[:2] for case in cases]).withColumn(
        "n_chars", lit(-1).cast("bigint")
    )
    redacted_df = redact_secrets(input_df, model, length="n_chars")
    assert redacted_df.dtypes == input_df.dtypes
    assert sorted(
        ((row.doc_id, row.text, row.n_chars) for row in redacted_df.collect()), key=str
    ) == [
        (doc_id, after, -1 if after == before else len(after))
        for doc_id, before, after in cases
    ]
    assert_runs_in_the_jvm(redacted_df)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert (
        find_secrets(
            empty_df, train_randomness_model(generate_labelled_samples(empty_df))
        ).collect()
        == []
    )
