"""Text span helpers that use only built-in expressions.

A span has a ``kind``, a ``start`` and an ``end``. Offsets are zero-based and count code points.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    concat,
    concat_ws,
    element_at,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from milepost.functions.binding import let

_SCAN_BLOCK_SIZE = 256


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return zero followed by the running aggregate of an integer array under ``combine``.

    Appending to an array copies it, so values are processed in blocks to limit the cost for long arrays.
    """

    def scan(initial: Column, items: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, item: array_append(acc, combine(element_at(acc, -1), item)),
        )

    def scan_blocks(blocks: Column) -> Column:
        prefixes = scan(
            lit(0), transform(blocks, lambda block: aggregate(block, lit(0), combine))
        )
        scans = zip_with(
            prefixes,
            blocks,
            lambda prefix, block: F.slice(scan(prefix, block), 2, _SCAN_BLOCK_SIZE),
        )
        return array_prepend(flatten(array_compact(scans)), 0)

    def split_into_blocks(items: Column) -> Column:
        block_starts = sequence(lit(1), size(items) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(
            block_starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    return let(let(values, split_into_blocks), scan_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for the leftmost non-overlapping regex matches.

    The pattern must never produce an empty match.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.slice(
            prefix_scan(segment_lengths, lambda acc, length: acc + length),
            2,
            size(matches),
        )
        spans = zip_with(
            matches,
            ends,
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by start and then by position in ``kinds``."""

    def to_sortable_struct(span: Column) -> Column:
        rank = array_position(lit(list(kinds)), span["kind"])
        return struct(
            span["start"],
            rank,
            span["end"],
            concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    sorted_spans = sort_array(
        transform(spans, to_sortable_struct).cast(
            "array<struct<a:int,b:bigint,c:int,label:string>>"
        )
    )
    return array_join(sorted_spans["label"], ",")


def redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each group of overlapping spans with one marker. Text without spans is returned unchanged."""

    def replace_spans(chars: Column, sorted_spans: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(max_end: Column, span: Column) -> Column:
            return when(span.isNull(), substring(max_end, size(chars))).when(
                span["start"] >= max_end,
                concat(substring(max_end, span["start"]), lit(marker)),
            )

        running_max_ends = prefix_scan(
            sorted_spans["end"], lambda max_end, end: greatest(max_end, end)
        )
        return array_join(zip_with(running_max_ends, sorted_spans, build_segment), "")

    def redact_if_needed(sorted_spans: Column) -> Column:
        chars = split(make_valid_utf8(text), "")
        return when(
            size(sorted_spans) > 0,
            let(chars, lambda chars: replace_spans(chars, sorted_spans)),
        ).otherwise(text)

    bounds = transform(
        spans,
        lambda span: struct(span["start"].alias("start"), span["end"].alias("end")),
    )
    return let(sort_array(bounds), redact_if_needed)
