"""Conversations as training text, by a finite-state machine that a template declares.

The machine's state is the role that spoke last. A turn is in order if the template has a transition
for it, and either way it emits its segments and moves the machine on, so that one slip doesn't
spoil the verdict on later turns. Only built-in expressions are used.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    lag,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

START_STATE = "(start)"
ESCAPE = "\\"

# The machine runs over blocks of this many turn numbers, so that a huge conversation spans many tasks.
TURNS_PER_BLOCK = 1024


@dataclass(frozen=True)
class Role:
    """The control strings around a role's text, the states it may speak in, and whether its text is learned."""

    opening: str
    closing: str
    follows: tuple[str, ...]
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The roles, the text that begins a conversation, and the states that one may end in.

    A role that the template lacks is never in order. Its name and then its text stand between the
    three control strings of ``other``. With ``learn_closing``, a learned text's closing is learned too.
    """

    roles: Mapping[str, Role]
    beginning: str
    final_states: tuple[str, ...]
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    learn_closing: bool = False

    def __post_init__(self) -> None:
        openings = [self.other[0], *(role.opening for role in self.roles.values())]
        if any(len(control) < 2 or ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if any(
            one.startswith(two)
            for n, one in enumerate(openings)
            for m, two in enumerate(openings)
            if n != m
        ):
            raise ValueError(
                "no opening may begin with another, or turns can't be told apart"
            )
        for closing in (
            *self.other[1:],
            *(role.closing for role in self.roles.values()),
        ):
            if any(closing.endswith(closing[:size]) for size in range(1, len(closing))):
                raise ValueError(
                    f"{closing!r} ends as it begins, so the end of a text could pass for it"
                )

    @property
    def controls(self) -> list[str]:
        """Every string that has a meaning in formatted text."""
        marks = [
            mark
            for role in self.roles.values()
            for mark in (role.opening, role.closing)
        ]
        return sorted({*marks, *self.other, *filter(None, [self.beginning])})

    def escape(self, text: Column) -> Column:
        """Double every backslash, and break every control string with one after its first character."""
        controls = "|".join(map(re.escape, self.controls))
        firsts = "".join(sorted({re.escape(control[0]) for control in self.controls}))
        return regexp_replace(
            text, rf"(?=[\\{firsts}])(?=\\|{controls})((?s:.))", r"$1\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("[SYS]", "[/SYS]", follows=(START_STATE,)),
        "user": Role("[INST]", "[/INST]", follows=(START_STATE, "system", "assistant")),
        "assistant": Role("[REPLY]", "</s>", follows=("user", "tool"), loss=True),
        "tool": Role("[TOOL]", "[/TOOL]", follows=("assistant", "tool")),
    },
    beginning="<s>",
    final_states=("assistant",),
)


def run_state_machine(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Per row of ``conv_id``, ``turn``, ``role`` and ``text``: its transition and what that emits.

    The columns are ``conv_id``, ``position`` from 0, the ``state`` before, ``role``, ``in_order``, and
    ``segments`` of ``text`` and ``loss``. Rows go by turn, null last, and ties by role and text. A
    repeated row is a turn of its own. A null role or text is empty, and rows without a ``conv_id``
    form one conversation. Texts are never cut. Other columns are ignored; no rows give no rows.
    """
    return (
        _compute_transitions(turns, template, turns_per_block)
        .select("block.conv_id", "*")
        .drop("block", "is_split")
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Per conversation: its ``segments``, their concatenation ``formatted``, and the machine's verdict.

    ``first_violation`` is the position of the first turn out of order, or null. ``complete`` says
    that the conversation ends in a final state. Odd rows are treated as in :func:`run_machine`, which
    is also the way to handle a conversation that is too large to be one value.
    """
    steps = _compute_transitions(turns, template, turns_per_block)
    position = col("position")
    gathered = (
        flatten(
            sort_array(collect_list(struct(position, "segments")))["segments"]
        ).alias("segments"),
        F.min(when(~col("in_order"), position)).alias("first_violation"),
        max_by(col("role").isin(*template.final_states), position).alias("complete"),
    )
    # A conversation of one block is together already, and only the others move a second time.
    whole = (
        steps.filter("NOT is_split")
        .groupBy("block")
        .agg(*gathered)
        .select("block.conv_id", "*")
        .drop("block")
    )
    joined_up = steps.filter("is_split").groupBy("block.conv_id").agg(*gathered)
    return whole.union(joined_up).withColumn(
        "formatted", array_join("segments.text", "")
    )


def parse_conversation(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """The turns, ``role`` and ``text``, that a formatted conversation was made from."""
    start, middle, end = map(re.escape, template.other)
    other = f"(?s){start}(.*?){middle}(.*?){end}"
    known = [
        f"{re.escape(role.opening)}.*?{re.escape(role.closing)}"
        for role in template.roles.values()
    ]

    def parsed(turn: Column) -> Column:
        def as_turn(name: Column, text: Column) -> Column:
            return struct(name.alias("role"), template.unescape(text).alias("text"))

        result = as_turn(
            template.unescape(regexp_extract(turn, other, 1)),
            regexp_extract(turn, other, 2),
        )
        for name, role in template.roles.items():
            text = substring(
                turn,
                len(role.opening) + 1,
                length(turn) - len(role.opening + role.closing),
            )
            result = when(
                turn.startswith(role.opening), as_turn(lit(name), text)
            ).otherwise(result)
        return result

    body = substr(formatted, lit(len(template.beginning) + 1))
    return transform(
        regexp_extract_all(body, lit("|".join([other, *known])), 0), parsed
    )


def extract_trainable_text(
    segments: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """All text under the loss mask, in order and unescaped."""
    return template.unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _compute_transitions(
    turns: DataFrame, template: ChatTemplate, turns_per_block: int
) -> DataFrame:
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    block = struct(
        "conv_id", floor(col("turn") / turns_per_block).alias("number")
    ).alias("block")
    rows = turns.select(block, "turn", role, text)

    # What each block takes over from those before it is found without the texts.
    blocks = Window.partitionBy("block.conv_id").orderBy(asc_nulls_last("block.number"))
    summaries = rows.groupBy("block").agg(
        count("*").alias("turns"), F.max(struct("turn", "role")).alias("last")
    )
    entries = summaries.select(
        "block",
        lag("last.role", default=START_STATE).over(blocks).alias("entry_state"),
        (F.sum("turns").over(blocks) - col("turns")).alias("turns_before"),
        (count("*").over(Window.partitionBy("block.conv_id")) > 1).alias("is_split"),
    )

    in_block = Window.partitionBy("block").orderBy("turn", "role", "text")
    steps = rows.join(entries, "block").select(
        "block",
        "is_split",
        (col("turns_before") + row_number().over(in_block) - 1).alias("position"),
        coalesce(lag("role").over(in_block), "entry_state").alias("state"),
        "role",
        "text",
    )
    return steps.withColumns(
        {
            "in_order": _is_valid_transition(template),
            "segments": _emit_segments(template),
        }
    ).drop("text")


def _is_valid_transition(template: ChatTemplate) -> Column:
    allowed = lit(False)
    for name, role in template.roles.items():
        allowed |= (col("role") == name) & col("state").isin(*role.follows)
    return allowed


def _emit_segments(template: ChatTemplate) -> Column:
    def segment(text: Column | str, loss: bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(loss).alias("loss"))

    start, middle, end = template.other
    text = template.escape(col("text"))
    header = concat(lit(start), template.escape(col("role")), lit(middle))
    segments = array(segment(header), segment(text), segment(end))
    for name, role in template.roles.items():
        closing = segment(role.closing, role.loss and template.learn_closing)
        own = array(segment(role.opening), segment(text, role.loss), closing)
        segments = when(col("role") == name, own).otherwise(segments)
    opens = (col("position") == 0) & lit(bool(template.beginning))
    return concat(
        when(opens, array(segment(template.beginning))).otherwise(array()), segments
    )
