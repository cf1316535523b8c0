"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql.functions import col

from milepost.llm.chat import (
    INSTRUCTION_TEMPLATE,
    START_STATE,
    ChatTemplate,
    Role,
    format_conversations,
    parse_conversation,
    run_state_machine,
)
from milepost.llm.corpus import read_table
from milepost.llm.definitions import CHAT_REPORT
from milepost.llm.queries import chat_report
from tests.compare import assert_same_rows, connect_duckdb
from tests.llm.corpus import assert_runs_in_the_jvm, table, with_conflicting_columns


def turns(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "conv_id bigint, turn bigint, role string, text string")
    )


def test_loss_mask_includes_only_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "a\\b</s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", None),
    ]
    (conversation,) = format_conversations(turns(spark, rows)).collect()
    assert (
        conversation.formatted
        == r"<s>[SYS]Be brief.[/SYS][INST][/INST][REPLY]a\\b<\/s></s>"
    )
    assert [segment.text for segment in conversation.segments if segment.loss] == [
        r"a\\b<\/s>"
    ]
    assert (conversation.first_violation, conversation.complete) == (None, True)


@pytest.mark.parametrize("turns_per_block", [1, 3, 1024])
def test_state_machine_flags_out_of_order_turns_for_any_block_size(
    spark, turns_per_block
):
    roles = [
        "assistant",
        "user",
        "user",
        "assistant",
        "tool",
        "system",
        "user",
        None,
        "user",
        "assistant",
    ]
    rows = [(1, 2 * i - 5, role, "x") for i, role in enumerate(roles)]
    steps = (
        run_state_machine(turns(spark, rows), turns_per_block=turns_per_block)
        .orderBy("position")
        .collect()
    )
    assert [step.position for step in steps if not step.in_order] == [0, 2, 5, 7, 8]
    assert [step.state for step in steps] == [
        START_STATE,
        *(role or "" for role in roles[:-1]),
    ]


def test_report_matches_reference_sql(spark, data_dir):
    report_df = chat_report(
        read_table(spark, str(data_dir / "sf0.01"), "conversations")
    )
    assert_same_rows(
        report_df.toArrow(), connect_duckdb(data_dir / "sf0.01"), CHAT_REPORT
    )
    assert_runs_in_the_jvm(report_df)


def test_adversarial_and_edge_case_turns_round_trip(spark, as_if_large):
    rng = random.Random(1)
    parts = [*INSTRUCTION_TEMPLATE.controls, *"\\[<>]/s\n😀$ ", "INST]", "[/"]
    roles = ["user", "assistant", "system", "tool", None, "", "[/ROLE]\\"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(-2, 6), 5000]),
            rng.choice(roles),
            text,
        )
        for text in (
            "".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(600)
        )
    ]
    input_df = turns(
        spark,
        [
            *rows,
            *rows[:50],
            (70, 0, "user", None),
            (70, 1, "assistant", "long </s> " * 100_000),
        ],
    )
    connection = duckdb.connect()
    connection.register("conversations", input_df.toArrow())
    assert_same_rows(chat_report(input_df).toArrow(), connection, CHAT_REPORT)


def test_formats_and_parses_with_custom_template(spark):
    roles = {
        "user": Role("<|q|>", "<|end|>", (START_STATE, "bot")),
        "bot": Role("<|a|>", "<|end|>", ("user",), loss=True),
    }
    template = ChatTemplate(
        roles, beginning="", final_states=("bot",), learn_closing=True
    )
    formatted_df = format_conversations(
        turns(spark, [(1, 0, "user", "<|end|>"), (1, 1, "bot", "no")]), template
    )
    (row,) = formatted_df.withColumn(
        "turns", parse_conversation(col("formatted"), template)
    ).collect()
    assert row.formatted == r"<|q|><\|end|><|end|><|a|>no<|end|>"
    assert [segment.text for segment in row.segments if segment.loss] == [
        "no",
        "<|end|>",
    ]
    assert row.turns == [("user", "<|end|>"), ("bot", "no")]


@pytest.mark.parametrize(
    "other", [("[INST]x", "<a>", "<b>"), ("<a>", "<b>", "##"), ("<a>", "<b>", "\\n")]
)
def test_rejects_ambiguous_template(other):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, other=other)


def test_empty_input_returns_no_rows(spark):
    assert chat_report(turns(spark, [])).collect() == []
