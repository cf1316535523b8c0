"""Value-level tests for the cleaning rules. All dirty inputs are synthetic."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, map_entries

from milepost.functions.json_records import (
    make_unique_json_keys,
    parse_record,
    record_to_json,
)
from milepost.plans.cleaning import (
    parse_bronze_records,
    clean_columns,
    clean_records,
    replay_bronze,
)
from milepost.schema import ACCIDENT_FIELDS, BRONZE, SILVER
from milepost.sources.tables import create_local_df
from tests.rows import make_bronze_row, make_raw_record, collect_sorted

CASES = {
    "data_inversa": {
        "2022-01-05": date(2022, 1, 5),
        "05/01/2022": date(2022, 1, 5),
        " 5/1/2022\xa0": date(2022, 1, 5),
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(
            [
                "2022-02-30",
                "2022-1-5",
                "2022-01-05 10:00",
                "0000-01-01",
                "2022",
                "1/13/2022",
                None,
            ]
        ),
    },
    "horario": {
        "7:5:3": "07:05:03",
        "23:59:59": "23:59:59",
        **dict.fromkeys(
            ["10:30", "24:00:00", "10:60:00", "10:00:60", "007:00:00", None]
        ),
    },
    "mortos": {
        "2.7": 2,
        "-2.7": -2,
        "1e2": 100,
        "+3": 3,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "0.99999999999999999999": 0,
        **dict.fromkeys(
            [
                "1,5",
                "1d",
                "NaN",
                "2147483648",
                "1e999999999",
                "1e-999999999",
                "٣",
                None,
            ],
            0,
        ),
    },
    "km": {
        "12,5": Decimal("12.500"),
        "12,3455": Decimal("12.346"),
        "-12,3455": Decimal("-12.346"),
        ",5": Decimal("0.500"),
        "0e999": Decimal(0),
        "1,25e2": Decimal(125),
        **dict.fromkeys(
            ["1.234,5", "99999999", "9999999.9995", "Infinity", "km 3", None]
        ),
    },
    "uf": {" sp ": "SP", "Minas": "MI", "r j": "R", "  ": None, None: None},
    "municipio": {
        "\ta b\N{IDEOGRAPHIC SPACE}": "a b",
        "NONE": "NONE",
        "São": "São",
        "nan": None,
        " None": None,
    },
}


def clean_and_collect(spark, records: list[dict | str]) -> list:
    bronze_df = create_local_df(
        spark,
        [make_bronze_row(key, record) for key, record in enumerate(records)],
        BRONZE.ddl(),
    )
    return clean_records(parse_bronze_records(bronze_df, "id")).orderBy("id").collect()


@pytest.mark.parametrize("field", CASES)
def test_cleans_field_values(spark, field):
    rows = clean_and_collect(spark, [{field: text} for text in CASES[field]])
    assert (
        dict(zip(CASES[field], (row[field] for row in rows), strict=True))
        == CASES[field]
    )


def test_normalizes_field_names_and_keeps_last_duplicate(spark):
    (row,) = clean_and_collect(
        spark,
        [
            '{" Data Inversa ": "2022-01-05", "uf": "SP", "UF": "MG", "br": "1", "br": null, "x": 1}'
        ],
    )
    assert (row.data_inversa, row.uf, row.br, row.uop) == (
        date(2022, 1, 5),
        "MG",
        None,
        None,
    )
    assert list(row.asDict()) == ["id", *ACCIDENT_FIELDS]


def test_json_numbers_keep_their_literal_text(spark):
    numbers = [
        "101",
        "101.0",
        "101.50",
        "1e2",
        "200000257.0",
        "-0",
        "0.0001",
        "12345678901234567890123",
    ]
    assert [
        row.br
        for row in clean_and_collect(
            spark, [f'{{"km": "1.50, 2", "br": {number}}}' for number in numbers]
        )
    ] == numbers


def test_record_must_be_single_valid_json_object(spark):
    invalid_records = [
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01.5}',
    ]
    invalid_records += ["[{}]", "null", ""]
    assert [row.id for row in clean_and_collect(spark, [*invalid_records, " {} "])] == [
        len(invalid_records)
    ]


def test_clean_columns_applies_same_rules_to_wide_dataframe(spark):
    rows = [{"a": "5/1/2022", "b": 2, "c": "x"}, {"a": "never", "b": 1, "c": "y"}]
    df = create_local_df(spark, rows, "a string, b int, c string").toDF(
        " Data Inversa ", "MORTOS", "extra.column"
    )
    assert collect_sorted(clean_columns(df), "data_inversa", "mortos", "uf") == [
        (date(2022, 1, 5), 2, None)
    ]


_JSON_LIKE_TEXT = st.lists(
    st.sampled_from(['"', "\\", "},{", '"k":', ',"v":', ": 1.50}", "]", "ã", "\n"])
).map("".join)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(_JSON_LIKE_TEXT, st.none() | _JSON_LIKE_TEXT), min_size=1))
def test_arbitrary_fields_round_trip_through_json(spark, fields):
    names, values = map(list, zip(*fields))
    input_df = create_local_df(
        spark,
        [{"names": names, "texts": values}],
        "names array<string>, texts array<string>",
    )
    json_df = input_df.select(
        record_to_json(make_unique_json_keys(col("names")), col("texts")).alias("text")
    )
    text, entries = json_df.select(
        "text", map_entries(parse_record(col("text")))
    ).first()
    assert json.loads(text, object_pairs_hook=list) == fields
    assert [tuple(entry) for entry in entries] == fields


def test_replay_counts_undated_records_and_is_idempotent(warehouse, export):
    rows = [
        make_bronze_row(4, make_raw_record()),
        make_bronze_row(5, make_raw_record()),
        make_bronze_row(6, make_raw_record(data_inversa="sem data")),
    ]
    bronze_df = export(acidentes_raw=rows).read(BRONZE)
    first_result = replay_bronze(warehouse, bronze_df)
    second_result = replay_bronze(warehouse, bronze_df)
    assert (first_result.appended, first_result.undated, second_result.appended) == (
        2,
        1,
        0,
    )
    assert collect_sorted(
        warehouse.read(SILVER).filter("processed_at IS NOT NULL"), "id"
    ) == [(4,), (5,)]
