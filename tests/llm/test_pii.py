"""All names, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.pii import estimate_reliabilities, detect_pii
from milepost.llm.pii_labelers import CERTAIN_KINDS, find_candidate_spans
from milepost.llm.queries import personal_data_report
from tests.llm.corpus import make_documents


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    doubled = "".join(
        str(digit * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        14 <= len(extract_digits(value)) <= 19
        and sum(extract_digits(doubled)) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (é😀0",
                "b.c",
                "255",
                "256",
                "1.2.",
                "0001",
                "+1 555",
                "4111111111111111",
            ]
        )
    )
)
def test_spans_marked_certain_match_reference_patterns(parts):
    text = "".join(parts)
    assert sorted(
        span[:3] for span in find_candidate_spans(text) if span.certain
    ) == sorted(reference_spans(text))


def test_report_matches_reference_patterns_and_does_not_flag_clean_documents(
    spark, data_dir
):
    texts = (
        pd.read_parquet(data_dir / "sf0.01" / "documents.parquet")
        .set_index("doc_id")
        .text
    )
    report = personal_data_report(spark, str(data_dir / "sf0.01")).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = reference_spans(texts[row.doc_id] or "")
        labels = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in CERTAIN_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert set(labels) <= set(row.spans.split(","))
        assert spans or not row.spans or re.search("[0-9]{4}", texts[row.doc_id])


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6, 0.5])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
        * (rng.random((50_000, 5)) < 0.7)
    )
    estimates, prior = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimates == pytest.approx(accuracies, abs=0.02) and prior == pytest.approx(
        0.3, abs=0.02
    )


def test_classifier_detects_weakly_labelled_pii_without_false_positives(spark):
    cases = [
        ("please call ", "(555) 010-4477", "phone"),
        ("the ssn is ", "123-45-6789", "national_id"),
        ("😀 transfer it to ", "GB82 WEST 1234 5698 7654 32", "iban"),
        ("write to ", "kim [at] example [dot] org", "email"),
        ("Yesterday ", "Maria Silva", "name"),
        ("it was signed by ", "Quorra Vantablack", "name"),
        ("born on ", "04/11/1987", "birth_date"),
        ("they live at ", "12 Mulberry Street", "address"),
        ("client ", "2001:db8::7", "ip"),
        ("released on ", "2021-03-04", None),
        ("under the ", "General Public License", None),
        ("order ", "1234567890123456", None),
        ("it starts at ", "12:30:45", None),
    ]
    texts = [f"{prefix}{value} today" for prefix, value, _ in cases]
    spans_by_id = dict(detect_pii(make_documents(spark, enumerate(texts))).collect())
    for i, (_, value, kind) in enumerate(cases):
        assert [
            (span.kind, texts[i][span.start : span.end]) for span in spans_by_id[i]
        ] == [(kind, value)] * bool(kind)


def test_detects_spans_in_edge_case_rows(spark):
    long_text = (
        "a" * 300_000
        + " "
        + "7" * 300_000
        + ".1.1.1 "
        + "@" * 100_000
        + " x@example.org"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "10.0.0.1"),
        (4, "10.0.0.1"),
        (None, "10.0.0.1"),
    ]
    actual = [
        (row.doc_id, [span[:3] for span in row.spans])
        for row in detect_pii(make_documents(spark, rows)).collect()
    ]
    ip = [("ip", 0, 8)]
    assert sorted(actual, key=str) == [
        (1, []),
        (2, []),
        (3, [("email", len(long_text) - 13, len(long_text))]),
        (4, ip),
        (4, ip),
        (None, ip),
    ]


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(make_documents(spark, [])).collect() == []
