"""Compute responses for a table of pagination requests in one batch.

Pages are never materialized. Each listed fact is assigned a position and a running total of deaths,
both in the full list and within its state. A page summary is then derived from just the page's first
and last facts, so the cost scales with facts + requests rather than facts * requests.
"""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    upper,
    when,
)

from milepost.functions.cursors import encode_cursor_expr, decode_cursor_expr
from milepost.operators.joins import lookup_join
from milepost.operators.ordering import running_totals
from milepost.operators.shaping import union_all
from milepost.operators.sizing import with_actual_size
from milepost.serving.accident_list import get_listed_facts
from milepost.serving.pages import DEFAULT_LIMIT, MAX_LIMIT, STATE_CODE_LENGTH
from milepost.sources.scratch import materialize
from milepost.sources.tables import TableSource

CURSOR_ENDPOINT = "/acidentes"
OFFSET_ENDPOINT = "/acidentes_offset"

_OK, _BAD_CURSOR, _OUT_OF_RANGE = map(
    int, (HTTPStatus.OK, HTTPStatus.BAD_REQUEST, HTTPStatus.UNPROCESSABLE_ENTITY)
)

# Sentinel name for the unfiltered list. It is too short to collide with a state code.
_ALL_STATES = "*"
_SUMMARY_COLUMNS = (
    "request_id",
    "status",
    "item_count",
    "page_mortos",
    "first_key",
    "last_key",
)


def answer_cursor_requests(requests: DataFrame, star: TableSource) -> DataFrame:
    """Return the status, page summary and next cursor for each cursor pagination request."""
    cursor = col("page_cursor")
    cursor_key = when(cursor.isNull() | (cursor == ""), 0).otherwise(
        decode_cursor_expr(cursor)
    )
    status = (
        when(_has_invalid_params(), _OUT_OF_RANGE)
        .when(cursor_key.isNull(), _BAD_CURSOR)
        .otherwise(_OK)
    )
    status_df = _validate_requests(
        requests, CURSOR_ENDPOINT, status, cursor_key.alias("key")
    )

    # Each request sorts among the facts just after its cursor key, so its position is the number of facts it skips.
    combined_df = _add_running_totals(
        union_all([_build_list_entries(star), status_df.filter(col("status") == _OK)]),
        "request_id",
    )
    valid_requests = combined_df.filter("request_id IS NOT NULL").selectExpr(
        *status_df.drop("key").columns, "position AS skipped"
    )
    summaries = _summarize_pages(
        valid_requests, combined_df.filter("request_id IS NULL")
    )
    next_cursor = when(
        col("item_count") == col("page_limit"), encode_cursor_expr(col("last_key"))
    )
    return union_all(
        [
            summaries.select(*_SUMMARY_COLUMNS, next_cursor.alias("next_cursor")),
            _get_rejected_requests(status_df),
        ]
    )


def answer_offset_requests(requests: DataFrame, star: TableSource) -> DataFrame:
    """Return the status and page summary for each offset pagination request."""
    offset = coalesce("page_offset", lit(0))
    status = when(_has_invalid_params() | (offset < 0), _OUT_OF_RANGE).otherwise(_OK)
    status_df = _validate_requests(
        requests, OFFSET_ENDPOINT, status, offset.alias("skipped")
    )
    summaries = _summarize_pages(
        status_df.filter(col("status") == _OK),
        _add_running_totals(_build_list_entries(star)),
    )
    return union_all(
        [summaries.select(*_SUMMARY_COLUMNS), _get_rejected_requests(status_df)]
    )


def _has_invalid_params() -> Column:
    return expr(
        f"page_limit NOT BETWEEN 1 AND {MAX_LIMIT} OR length(uf) != {STATE_CODE_LENGTH}"
    )


def _validate_requests(
    requests: DataFrame, endpoint: str, status: Column, page_start: Column
) -> DataFrame:
    return requests.filter(col("endpoint") == endpoint).select(
        "request_id",
        status.alias("status"),
        coalesce("page_limit", lit(DEFAULT_LIMIT)).alias("page_limit"),
        coalesce(upper("uf"), lit(_ALL_STATES)).alias("list_name"),
        page_start,
    )


def _get_rejected_requests(status_df: DataFrame) -> DataFrame:
    return status_df.filter(col("status") != _OK).select("request_id", "status")


def _build_list_entries(star: TableSource) -> DataFrame:
    list_names = array_distinct(array(lit(_ALL_STATES), "uf"))
    return get_listed_facts(star).select(
        explode(list_names).alias("list_name"),
        col("sk_acidente").alias("key"),
        "mortos",
    )


def _add_running_totals(entries: DataFrame, *tie_breakers: str) -> DataFrame:
    totals = {
        "position": col("mortos").isNotNull().cast("int"),
        "mortos_so_far": col("mortos"),
    }
    return materialize(
        running_totals(entries, ["list_name"], ["key", *tie_breakers], totals)
    )


def _summarize_pages(valid_requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each page's item count, total deaths and key range from its request's offset (``skipped``)."""
    list_lengths = with_actual_size(
        entries.groupBy("list_name").agg(F.max("position").alias("list_length"))
    )
    requests_with_counts = lookup_join(
        valid_requests, list_lengths, ["list_name"], spread="request_id"
    ).selectExpr(
        "*", "int(least(page_limit, greatest(list_length - skipped, 0))) AS item_count"
    )
    boundary_positions = expr(
        "IF(item_count > 0, array(skipped + 1, skipped + item_count), NULL)"
    )
    page_boundaries = requests_with_counts.withColumn(
        "position", explode_outer(boundary_positions)
    )
    entries = entries.select("list_name", "position", "key", "mortos", "mortos_so_far")
    deaths_sql = (
        "max_by(mortos_so_far, position) - min_by(mortos_so_far - mortos, position)"
    )
    return (
        lookup_join(
            page_boundaries, entries, ["list_name", "position"], spread="request_id"
        )
        .groupBy("request_id", "status", "page_limit", "item_count")
        .agg(
            expr(f"coalesce({deaths_sql}, 0) AS page_mortos"),
            F.min("key").alias("first_key"),
            F.max("key").alias("last_key"),
        )
    )
