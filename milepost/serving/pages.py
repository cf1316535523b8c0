"""Cursor pagination, offset pagination and bulk page export for the accident list, ordered by key."""

from __future__ import annotations

from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from milepost.functions.cursors import encode_cursor_expr, decode_cursor, encode_cursor
from milepost.functions.numeric import ceil_div
from milepost.operators.ordering import number_rows, seek
from milepost.schema import DIM_LOCATION, FACTS
from milepost.serving.accident_list import (
    ACCIDENT_LIST,
    build_accident_list,
    enrich_listed_facts,
    get_listed_facts,
)
from milepost.sources.scratch import scratch_scope
from milepost.sources.tables import TableSource, create_local_df

DEFAULT_LIMIT = 50
MAX_LIMIT = 500
STATE_CODE_LENGTH = 2

# Progressively wider key ranges to scan until a page is full. The last one covers all keys.
_KEY_SPANS = (2**10, 2**14, 2**23, 2**64)
# For ranges up to this size, look up locations by key instead of joining the whole dimension.
_NARROW_SPAN = 2**14
_MAX_KEY = 2**63 - 1
# To find an offset, facts are counted in blocks of 2^9 consecutive keys.
_BLOCK_BITS = 9

PAGE_SCHEMA = f"page_no bigint, count int, next_cursor string, items array<struct<{ACCIDENT_LIST.ddl()}>>"


@dataclass(frozen=True)
class CursorPage:
    """A page fetched by cursor. Every full page has a ``next_cursor``, so the final page may be empty."""

    count: int
    next_cursor: str | None
    items: DataFrame

    def to_dict(self) -> dict:
        return {
            "count": self.count,
            "next_cursor": self.next_cursor,
            "items": as_dicts(self.items),
        }


@dataclass(frozen=True)
class OffsetPage:
    """A page of ``count`` items starting at ``offset``. Empty if the offset is past the end of the list."""

    count: int
    offset: int
    items: DataFrame

    def to_dict(self) -> dict:
        return {
            "count": self.count,
            "offset": self.offset,
            "items": as_dicts(self.items),
        }


def page_by_cursor(
    star: TableSource,
    limit: int = DEFAULT_LIMIT,
    cursor: str | None = None,
    uf: str | None = None,
) -> CursorPage:
    """Return the page after ``cursor``, or the first page if there is none. Cost is independent of page depth."""
    _validate_page_params(limit, uf)
    cursor_key = decode_cursor(cursor) if cursor else 0
    items, count, last_key = _fetch_page(
        star, cursor_key + 1, 0, limit, uf and uf.upper()
    )
    return CursorPage(count, encode_cursor(last_key) if count == limit else None, items)


def page_by_offset(
    star: TableSource,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
    uf: str | None = None,
) -> OffsetPage:
    """Return the page that follows the first ``offset`` accidents.

    Spark's built-in ``OFFSET`` pulls all skipped rows into a single task. To avoid that, skipped rows
    are only counted, and the page is fetched starting from the key block that contains the offset.
    """
    _validate_page_params(limit, uf)
    if offset < 0:
        raise ValueError(f"offset must not be negative, got {offset}")
    state = uf and uf.upper()
    start = _seek_offset(star, offset, state)
    if start is None:
        return OffsetPage(
            0, offset, create_local_df(star.spark, [], ACCIDENT_LIST.ddl())
        )
    items, count, _ = _fetch_page(star, *start, limit, state)
    return OffsetPage(count, offset, items)


def export_pages(star: TableSource, folder: str, limit: int = MAX_LIMIT) -> None:
    """Write every page that cursor pagination would return to ``folder`` as JSON Lines."""
    _validate_page_params(limit, None)
    with scratch_scope(star.spark):
        numbered_df, total = number_rows(
            build_accident_list(star).filter(col(FACTS.key) > 0),
            [FACTS.key],
            "position",
        )
        items = sort_array(collect_list(struct(*ACCIDENT_LIST.columns)))
        pages = numbered_df.groupBy(
            ceil_div(col("position"), limit).alias("page_no")
        ).agg(items.alias("items"))
        if total % limit == 0:
            pages = pages.union(
                star.spark.sql(f"SELECT {total // limit + 1}L, array()")
            )
        next_cursor = when(
            size("items") == limit, encode_cursor_expr(array_max(f"items.{FACTS.key}"))
        )
        responses = pages.select(
            "page_no",
            size("items").alias("count"),
            next_cursor.alias("next_cursor"),
            "items",
        )
        responses.write.json(folder, ignoreNullFields=False)


def as_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows of a page or report as dictionaries for a client response."""
    return [row.asDict() for row in df.collect()]


def _validate_page_params(limit: int, uf: str | None) -> None:
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}, got {limit}")
    if uf is not None and len(uf) != STATE_CODE_LENGTH:
        raise ValueError(f"a state code has {STATE_CODE_LENGTH} characters, got {uf!r}")


def _seek_offset(
    star: TableSource, offset: int, uf: str | None
) -> tuple[int, int] | None:
    """Resolve an offset to a nearby start key and the number of rows left to skip, or None if no key is found."""
    if offset < 2**_BLOCK_BITS:
        (min_key,) = star.read(FACTS).agg(F.min(FACTS.key)).first()
        return None if min_key is None else (min_key, offset)
    block = seek(
        get_listed_facts(star, uf=uf), shiftright(FACTS.key, _BLOCK_BITS), offset
    )
    return block and (block.value << _BLOCK_BITS, block.ties_before)


def _fetch_page(
    star: TableSource, first_key: int, skip: int, limit: int, uf: str | None
) -> tuple[DataFrame, int, int | None]:
    """Fetch a page by scanning from ``first_key``, and return its items, item count and last key.

    Facts are stored in key order, so a narrow key range reads only a few row groups. The page is
    held in memory and leaves no temporary files behind.
    """
    facts, key = star.read(FACTS), col(FACTS.key)
    for span in _KEY_SPANS:
        last_key = min(first_key + span - 1, _MAX_KEY)
        facts_in_range, location_keys = (
            facts.filter(key.between(first_key, last_key)),
            None,
        )
        if span <= _NARROW_SPAN:
            location_keys = {
                row[0] for row in facts_in_range.select(DIM_LOCATION.key).collect()
            } - {None}
        page = (
            get_listed_facts(star, facts_in_range, uf, location_keys)
            .orderBy(key)
            .offset(skip)
            .limit(limit)
        )
        items = sorted(
            as_dicts(enrich_listed_facts(page, star)), key=itemgetter(FACTS.key)
        )
        if len(items) == limit or facts.filter(key > last_key).isEmpty():
            break
    return (
        create_local_df(star.spark, items, ACCIDENT_LIST.ddl()),
        len(items),
        items[-1][FACTS.key] if items else None,
    )
