"""All questions in these tests are synthetic and do not come from any real benchmark."""

from __future__ import annotations

import random
import re

import pandas as pd
import pytest

from milepost.llm import decontamination
from milepost.llm.decontamination import (
    canonicalize_texts,
    drop_contaminated,
    find_contamination,
)
from milepost.llm.queries import contamination_report
from tests.llm.corpus import (
    assert_runs_in_the_jvm,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = "{0} walks {2} {4} to the market and {1} walks {3} {5} to the river. How much farther does {6} walk than {7}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Ann", 12, 7, "miles", "miles", "Tom", "Ann"
)
SHORT_TEXT = "name the largest moon around saturn"
LONG_TEXT = generate_text(random.Random(0), 80)


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_TEXT),
        (3, LONG_TEXT),
        (4, None),
        (5, ""),
        (6, "yes or no"),
        (7, "1 2 3 4 5 6 7 8 9"),
    ]
    return with_conflicting_columns(table(spark, items, "item_id bigint, text string"))


def test_numbers_names_and_units_become_typed_placeholders(spark):
    (row,) = canonicalize_texts(
        table(spark, [("Émile ran 3.5km, I think, in twelve Minutes",)], "text string")
    ).collect()
    assert " ".join(row.literal) == "émile ran 3.5 km i think in twelve minutes"
    assert (
        " ".join(row.template)
        == "<name> ran <number> <unit> i think in <number> <unit>"
    )


@pytest.mark.parametrize("broadcast_windows", [10**6, 0], ids=["broadcast", "shuffled"])
def test_detects_only_verbatim_copies_and_consistent_variants(
    spark, as_if_large, benchmark, broadcast_windows
):
    variant = QUESTION_TEMPLATE.format(
        "Priya", "José", "1,500", "nine", "meters", "meters", "Priya", "José"
    )
    other_variant = QUESTION_TEMPLATE.format("Bo", "Cy", 1, 2, "km", "km", "Bo", "Cy")
    cases = [
        (f"Intro. {ORIGINAL_QUESTION} Outro.", (1, "verbatim")),
        (ORIGINAL_QUESTION.upper().replace(" ", "!!\n"), (1, "verbatim")),
        (variant, (1, "reparameterised")),
        (f"{variant} {other_variant}", (1, "reparameterised")),
        (
            f"{generate_text(random.Random(1), 100_000)} {variant}",
            (1, "reparameterised"),
        ),
        (f"Please {SHORT_TEXT.title()}.", (2, "verbatim")),
        (" ".join(LONG_TEXT.split()[30:43]), (3, "verbatim")),
        ("count 1, 2, 3, 4, 5, 6, 7, 8, 9", (7, "verbatim")),
        (QUESTION_TEMPLATE.format("Bo", "Cy", 1, 2, "km", "km", "Di", "Cy"), None),
        (QUESTION_TEMPLATE.format("Bo", "Bo", 1, 2, "km", "km", "Bo", "Bo"), None),
        (QUESTION_TEMPLATE.format("Bo", "Cy", 1, 2, "km", "hours", "Bo", "Cy"), None),
        (" ".join(LONG_TEXT.split()[30:42]), None),
        ("9 8 7 6 5 4 3 2 1 yes or no", None),
        ("", None),
        (None, None),
    ]
    input_df = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)] * 2
    )
    matches_df = find_contamination(
        input_df, benchmark, broadcast_windows=broadcast_windows
    )
    rows = sorted(matches_df.collect())
    assert [row[:3] for row in rows] == [
        (doc_id, *expected) for doc_id, (_, expected) in enumerate(cases) if expected
    ]
    assert rows[2][3:] == (23, 1.0, 8)
    assert_runs_in_the_jvm(matches_df)


@pytest.mark.parametrize("broadcast_windows", [10**6, 0], ids=["broadcast", "shuffled"])
def test_shared_boilerplate_counts_toward_matches_without_join_fanout(
    spark, monkeypatch, broadcast_windows
):
    rng = random.Random(5)
    hit_counts = []
    original_hits = decontamination._hits

    def spy_on_hits(*args, **kwargs):
        hits_df = original_hits(*args, **kwargs)
        hit_counts.append(hits_df.count())
        return hits_df

    def collect_matches() -> list[tuple]:
        matches_df = find_contamination(
            make_documents(spark, docs * 2),
            items_df,
            broadcast_windows=broadcast_windows,
        )
        return sorted((row[:4] for row in matches_df.collect()), key=str)

    short_prefix = "answer the following question within 5 minutes and explain why"
    long_prefix = generate_text(rng, 13)
    bodies = [generate_text(rng, 30) for _ in range(110)]
    questions = [
        f"{short_prefix if i < 100 else long_prefix} q{'x' * i} {body}"
        for i, body in enumerate(bodies)
    ]
    items_df = table(spark, enumerate(questions), "item_id bigint, text string")
    docs = [
        (1, " ".join(questions[1].split()[:13])),
        (2, " ".join(questions[2].split()[:12])),
        (3, questions[3].replace("5 minutes", "two hours")),
        (4, f"{short_prefix} later {questions[4].removeprefix(short_prefix)}"),
        (5, long_prefix),
        (None, f"first {questions[6]}"),
        *(
            (doc_id, f"{short_prefix} {generate_text(rng, 20)}")
            for doc_id in range(10, 110)
        ),
    ]
    expected = [
        (1, 1, "verbatim", 13),
        (3, 3, "reparameterised", 41),
        (4, 4, "verbatim", 31),
        *((5, item_id, "verbatim", 13) for item_id in range(100, 110)),
        (None, 6, "verbatim", 41),
    ]
    monkeypatch.setattr(decontamination, "_hits", spy_on_hits)
    assert collect_matches() == expected
    monkeypatch.setattr(decontamination, "_BOILERPLATE_COPIES", len(questions))
    assert collect_matches() == expected
    assert hit_counts[0] < 1_000 and hit_counts[1] > 100_000


def test_drops_contaminated_rows_by_text_not_by_id(spark, benchmark):
    clean = [(1, "harmless"), (2, None), (3, "twice"), (3, "twice"), (None, "harmless")]
    input_df = make_documents(
        spark,
        [
            *clean,
            (1, ORIGINAL_QUESTION),
            (None, LONG_TEXT),
            (4, SHORT_TEXT),
            (4, SHORT_TEXT),
        ],
    )
    result_df = drop_contaminated(input_df, benchmark)
    assert result_df.dtypes == input_df.dtypes
    assert (
        sorted(((row.doc_id, row.text) for row in result_df.collect()), key=str)
        == clean
    )


def test_empty_inputs_produce_no_matches(spark, benchmark):
    assert find_contamination(make_documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(
            make_documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_report_matches_substring_search(spark, data_dir):
    def read_normalized(name: str) -> list[tuple[int, str]]:
        rows = pd.read_parquet(data_dir / "sf0.01" / f"{name}.parquet").itertuples(
            index=False
        )
        return [
            (row[0], " ".join(["", *re.findall(r"\w+", row.text.lower()), ""]))
            for row in rows
        ]

    items = read_normalized("benchmark")
    expected = {
        (doc_id, item_id)
        for doc_id, text in read_normalized("documents")
        for item_id, item in items
        if item in text
    }
    assert (
        expected
        and {
            row[:2]
            for row in contamination_report(spark, str(data_dir / "sf0.01")).collect()
        }
        == expected
    )
