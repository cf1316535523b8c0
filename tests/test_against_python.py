"""Compare parsing and cleaning with pure-Python references on thousands of synthetic and malformed inputs."""

from __future__ import annotations

import csv
import json
import random
import re
from datetime import date, time
from decimal import ROUND_HALF_UP, Context, Decimal

from milepost.functions.fields import MISSING_TOKENS
from milepost.plans.cleaning import parse_bronze_records, clean_records
from milepost.plans.ingest import ingest_years, unpack_fields
from milepost.schema import BRONZE, QUEUE
from milepost.streaming.messages import validate_messages
from tests.rows import make_bronze_row, land, make_message, collect_sorted

PADDING = ["", "", "", " ", "\t", "\xa0", "\u2003", "\r\n"]
NUMBER_PARTS = [
    ["", "", "-", "+"],
    [
        "",
        "0",
        "7",
        "007",
        "9999",
        "9999999",
        "2147483647",
        "2147483648",
        "1" * 45,
        "9" * 44,
        "\u0661",
        "1.234",
    ],
    [
        "",
        "",
        ".",
        ".0",
        ",5",
        ".50",
        ".9995",
        ",000000005",
        "." + "9" * 40,
        ".0004" + "9" * 40,
    ],
    ["", "", "", "", "e0", "E+2", "e-3", "e-44", "e400", "e-400", "e", "d"],
]
VALUE_PARTS = {
    "data_inversa": [
        ["2020", "0001", "1582", "1", "29", "31"],
        "-/",
        ["02", "2", "10", "13"],
        "-/",
        ["29", "10", "1", "2020"],
    ],
    "horario": [
        ["0", "07", "23", "24", "007"],
        ":",
        ["5", "59", "60"],
        [":", ":", ""],
        ["0", "09", "60", "1.5"],
    ],
    "uf": [
        ["s", "ß", "\N{DESERET SMALL LETTER LONG I}", "nan", ""],
        ["p", " x", "", "ão"],
    ],
    "municipio": [
        ["nan", "None", "NaN", "", "São", '":1.50,"', "\\"],
        ["", "", "\\", " A"],
    ],
    **dict.fromkeys(["br", "km", "latitude", "mortos"], NUMBER_PARTS),
}


def parse_number(text: str) -> Decimal | None:
    return (
        Decimal(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        else None
    )


def parse_decimal(text: str, precision: int, scale: int) -> Decimal | None:
    value = parse_number(text.replace(",", "."))
    if value is not None:
        value = value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=999))
    return (
        value if value is not None and abs(value) < 10 ** (precision - scale) else None
    )


def parse_with_patterns(constructor, text: str, *patterns: str):
    try:
        first_match = next(
            match
            for pattern in patterns
            if (match := re.fullmatch(pattern, text, re.ASCII))
        )
        return constructor(
            **{part: int(digits) for part, digits in first_match.groupdict().items()}
        )
    except (StopIteration, ValueError):
        return None


def reference_clean_record(raw_data: str) -> dict:
    pairs = json.loads(raw_data, parse_int=str, parse_float=str, object_pairs_hook=list)
    raw_values = dict.fromkeys(VALUE_PARTS, "")
    raw_values.update(
        (name.lower().strip().replace(" ", "_"), (text or "").strip())
        for name, text in pairs
    )
    raw_values["uf"] = raw_values["uf"].upper()[:2].strip()
    date_patterns = (
        r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
        r"(?P<day>\d\d?)/(?P<month>\d\d?)/(?P<year>\d{4})",
    )
    parsed_time = parse_with_patterns(
        time,
        raw_values["horario"],
        r"(?P<hour>\d\d?):(?P<minute>\d\d?):(?P<second>\d\d?)",
    )
    count = int(parse_number(raw_values["mortos"]) or 0)
    return {
        "data_inversa": parse_with_patterns(
            date, raw_values["data_inversa"], *date_patterns
        ),
        "horario": parsed_time and parsed_time.isoformat(),
        **{
            name: None if raw_values[name] in ("", "nan", "None") else raw_values[name]
            for name in ("uf", "municipio", "br")
        },
        "km": parse_decimal(raw_values["km"], 10, 3),
        "latitude": parse_decimal(raw_values["latitude"], 12, 8),
        "mortos": count if -(2**31) <= count < 2**31 else 0,
    }


def generate_record(rng: random.Random) -> str:
    def to_padded_json(text: str) -> str:
        return json.dumps(
            rng.choice(PADDING) + text + rng.choice(PADDING),
            ensure_ascii=rng.random() < 0.5,
        )

    members, use_plain_names = [], rng.random() < 0.5
    for field in rng.choices(list(VALUE_PARTS), k=12):
        name = rng.choice(
            [field, field.upper()]
            if use_plain_names
            else [field.title().replace("_", " "), f"x,{field}"]
        )
        value = "".join(map(rng.choice, VALUE_PARTS[field]))
        as_number = (
            re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value, re.ASCII)
            and rng.random() < 0.5
        )
        members.append(
            f"{json.dumps(name) if use_plain_names else to_padded_json(name)}: {value if as_number else to_padded_json(value)}"
        )
    return "{" + ", ".join(members) + "}"


def test_cleaning_matches_python_reference(export):
    rng = random.Random(1)
    records = [generate_record(rng) for _ in range(4000)]
    bronze_df = export(
        acidentes_raw=[make_bronze_row(*entry) for entry in enumerate(records)]
    ).read(BRONZE)
    cleaned_rows = (
        clean_records(parse_bronze_records(bronze_df, "id"), VALUE_PARTS)
        .orderBy("id")
        .drop("id")
        .toArrow()
        .to_pylist()
    )
    for raw_data, row in zip(records, cleaned_rows, strict=True):
        assert row == reference_clean_record(raw_data), raw_data


def test_message_validation_matches_python_json_parser(export):
    def get_expected_error_type(body: str) -> str | None:
        try:
            value = json.loads(body, parse_constant=int)
        except ValueError:
            return "invalid_json" if body else "empty_body"
        return (
            None
            if isinstance(value, list) and all(isinstance(item, dict) for item in value)
            else "not_records"
        )

    def mutate_body(body: str) -> str:
        start = rng.randrange(len(body) + 1)
        inserted_token = rng.choice(
            [*'[]{}",:\\ \n\f\x000-.e\ufeff', "", "null", "NaN", "true", "/**/"]
        )
        return (
            body[:start] + inserted_token + body[start + rng.choice([0, 0, 1, 3, 99]) :]
        )

    rng = random.Random(2)
    valid_json_bodies = [
        '[{"a": 1.50, "b": "x\\"y"}, {"c": null, "d": -0}]',
        '[{"a": [1e5, {}]}, {}]',
        "[]",
        '{"a": 1}',
        "10.0",
    ]
    bodies = sorted({mutate_body(rng.choice(valid_json_bodies)) for _ in range(6000)})
    validated_df = validate_messages(
        export(
            queue_messages=[make_message(*entry) for entry in enumerate(bodies)]
        ).read(QUEUE)
    )
    assert dict(collect_sorted(validated_df, "body", "error_type")) == {
        body: get_expected_error_type(body) for body in bodies
    }


def test_line_splitting_matches_python_csv_reader(warehouse, tmp_path):
    def generate_field() -> str:
        parts = ["", "NA", "ã", ";", '"', " ", "\\", "\t", "\x85", "\xff"]
        text = "".join(rng.choices(parts, k=rng.randrange(3)))
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(';"') or rng.random() < 0.2
            else text
        )

    rng = random.Random(3)
    lines = [
        ";".join(generate_field() for _ in range(rng.randrange(1, 6)))
        for _ in range(3000)
    ]
    ingest_years(
        warehouse,
        land(tmp_path / "in", "acidentes_2021.csv", 'a;"a";;_source_year', *lines),
    )
    valid_rows = [
        fields for fields in csv.reader(lines, delimiter=";") if 0 < len(fields) <= 4
    ]
    expected = [
        [None if text in MISSING_TOKENS else text for text in (*fields, "", "", "")[:4]]
        for fields in valid_rows
    ]
    actual = collect_sorted(
        unpack_fields(warehouse.read(BRONZE, lineage=True)),
        "row_ordinal",
        "field_names",
        "field_values",
    )
    assert actual == [
        (ordinal, ["a", "a", "", "_source_year"], values)
        for ordinal, values in enumerate(expected, start=1)
    ]
