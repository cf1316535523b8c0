from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from milepost.functions.cursors import (
    encode_cursor_expr,
    decode_cursor,
    encode_cursor,
    decode_cursor_expr,
)
from milepost.plans.aggregates import AGGREGATES, STATE_YEAR
from milepost.serving import reports
from milepost.serving.accident_list import ACCIDENT_LIST, build_accident_list
from milepost.serving.pages import export_pages, page_by_cursor, page_by_offset
from milepost.sources.tables import create_local_df
from tests.rows import make_calendar_day, make_fact, location, collect_sorted

DIMENSIONS = {
    "dim_tempo": [
        make_calendar_day(1, "2021-01-01"),
        make_calendar_day(2, "2022-01-01"),
    ],
    "dim_localizacao": [location(1), location(2, uf="MG")],
    "dim_causa": [
        {"sk_causa": 1, "causa_acidente": "Sono"},
        {"sk_causa": 2, "causa_acidente": "Animal"},
    ],
}


@pytest.fixture
def hundred_facts(export):
    facts = [make_fact(key, sk_localizacao=1 + key % 2) for key in range(100, 0, -1)]
    return export(fato_acidente=[*facts, make_fact(101, sk_tempo=None)], **DIMENSIONS)


def get_page_keys(page) -> list[int]:
    return [item["sk_acidente"] for item in page.to_dict()["items"]]


def test_cursor_pagination_returns_each_accident_once_and_ends_with_empty_page(
    hundred_facts,
):
    pages = [page_by_cursor(hundred_facts)]
    while pages[-1].next_cursor:
        pages.append(page_by_cursor(hundred_facts, cursor=pages[-1].next_cursor))
    assert [(page.count, page.next_cursor) for page in pages] == [
        (50, "NTA="),
        (50, "MTAw"),
        (0, None),
    ]
    assert [key for page in pages for key in get_page_keys(page)] == list(range(1, 101))


def test_pagination_handles_sparse_keys(export):
    sparse_keys = [-7, 1, 2**20, 2**40, 2**63 - 1]
    tables = export(fato_acidente=[make_fact(key) for key in sparse_keys], **DIMENSIONS)
    assert get_page_keys(page_by_cursor(tables, limit=3)) == sparse_keys[1:4]
    assert [
        get_page_keys(page_by_offset(tables, limit=2, offset=offset))
        for offset in (0, 3)
    ] == [sparse_keys[:2], sparse_keys[3:]]


def test_offset_pagination_resolves_large_offsets_across_key_blocks(export):
    facts = [
        make_fact(key, sk_localizacao=1 + key % 2) for key in range(-3000, 6000, 3)
    ]
    expected_keys = list(range(-2997, 6000, 6))
    tables = export(fato_acidente=facts, **DIMENSIONS)
    for offset in (512, 1234, 1499, 1500):
        assert (
            get_page_keys(page_by_offset(tables, limit=3, offset=offset, uf="mg"))
            == expected_keys[offset : offset + 3]
        )


def test_exported_pages_match_cursor_pagination(hundred_facts, tmp_path):
    export_pages(hundred_facts, str(tmp_path / "pages"), limit=50)
    part_files = (tmp_path / "pages").glob("*.json")
    exported_pages = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    first, second, last = sorted(exported_pages, key=lambda page: page["page_no"])
    assert (first["next_cursor"], second["next_cursor"]) == ("NTA=", "MTAw")
    assert last == {"page_no": 3, "count": 0, "next_cursor": None, "items": []}
    assert (
        list(first["items"][0]) == list(ACCIDENT_LIST.columns)
        and first["items"][0]["tipo_acidente"] is None
    )


@pytest.mark.parametrize(
    "offset, expected",
    [(0, [1, 3, 5]), (10, [21, 23, 25]), (49, [99]), (50, []), (2**70, [])],
)
def test_offset_is_applied_after_state_filter(
    hundred_facts, as_if_large, offset, expected
):
    page = page_by_offset(hundred_facts, limit=3, offset=offset, uf="mg")
    assert (page.count, page.offset, get_page_keys(page)) == (
        len(expected),
        offset,
        expected,
    )


@pytest.mark.parametrize(
    "serve, arguments",
    [
        (page_by_cursor, {"cursor": "!!"}),
        (page_by_cursor, {"limit": 0}),
        (page_by_cursor, {"uf": "S"}),
        (page_by_offset, {"limit": 501}),
        (page_by_offset, {"offset": -1}),
        (page_by_offset, {"uf": ""}),
        (reports.top_causes, {"limit": 0}),
        (reports.top_causes, {"limit": 101}),
    ],
)
def test_invalid_arguments_raise_value_error(warehouse, serve, arguments):
    with pytest.raises(ValueError):
        serve(warehouse, **arguments)


def test_python_and_spark_cursor_decoding_match(spark):
    valid_cursors = {
        encode_cursor(10**digits - 1): 10**digits - 1 for digits in range(19)
    }
    invalid_cursors = [
        "NTA",
        "NTA==",
        "YWJj",
        "LTQ=",
        "NTA=\n",
        "/w==",
        "====",
        encode_cursor(10**18),
    ]
    cursors_df = create_local_df(
        spark,
        [{"cursor": cursor} for cursor in [*valid_cursors, *invalid_cursors]],
        "cursor string",
    )
    decoded_df = cursors_df.withColumn("key", decode_cursor_expr(col("cursor"))).filter(
        encode_cursor_expr(col("key")).isNotNull()
    )
    assert (
        dict(decoded_df.collect())
        == valid_cursors
        == {cursor: decode_cursor(cursor) for cursor in valid_cursors}
    )
    for cursor in invalid_cursors:
        with pytest.raises(ValueError):
            decode_cursor(cursor)


def test_reports_are_sorted_and_top_cause_can_repeat_across_years(warehouse, export):
    dimension_keys = (
        [(1, 1, 1)] * 3 + [(2, 1, 1)] * 2 + [(2, 2, 2)] * 1 + [(2, 2, None)] * 2
    )
    facts = [
        make_fact(
            key, sk_tempo=date_key, sk_localizacao=location_key, sk_causa=cause_key
        )
        for key, (date_key, location_key, cause_key) in enumerate(dimension_keys)
    ]
    for aggregate in AGGREGATES:
        aggregate.refresh(warehouse, export(fato_acidente=facts, **DIMENSIONS))

    def collect_group_keys(report_df):
        return [row[:2] for row in report_df.collect()]

    assert collect_group_keys(reports.state_year_report(warehouse, 0)) == [
        (2021, "SP"),
        (2022, "MG"),
        (2022, "SP"),
    ]
    assert collect_group_keys(reports.state_year_report(warehouse, 2021)) == [
        (2021, "SP")
    ]
    assert collect_group_keys(reports.top_causes(warehouse, limit=2)) == [
        (2021, "Sono"),
        (2022, "Sono"),
    ]
    assert collect_group_keys(reports.top_causes(warehouse, 2022)) == [
        (2022, "Sono"),
        (2022, "Animal"),
    ]


def test_deaths_per_accident_rounds_half_away_from_zero(export):
    facts = [
        make_fact(key, sk_localizacao=1 + key % 2, mortos={0: 1, 1: -1}.get(key, 0))
        for key in range(64)
    ]
    summary_df = STATE_YEAR.compute(export(fato_acidente=facts, **DIMENSIONS))
    assert collect_sorted(summary_df, "media_mortos_por_acidente") == [
        (Decimal("-0.0313"),),
        (Decimal("0.0313"),),
    ]


def test_fact_scan_uses_predicate_pushdown_and_column_pruning(hundred_facts, capsys):
    build_accident_list(hundred_facts).filter("sk_acidente > 50").explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(sk_acidente,50)" in plan and "loaded_at" not in plan
