"""Synthetic row builders for tests. Each builder provides plausible defaults for unspecified fields."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from milepost import schema

EXPORTED_TABLES = (
    *schema.BASE_TABLES,
    schema.CSV_LINES,
    schema.QUEUE,
    schema.RUN_LEDGER,
    schema.API_REQUESTS,
)
NOON = datetime(2023, 6, 1, 12, tzinfo=timezone.utc)
CONDITIONS = dict(
    zip(schema.CONDITIONS, ("Dia", "Chuva", "Dupla", "Reta", "Sim", "Crescente"))
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,3)": pa.decimal128(10, 3),
    "decimal(12,8)": pa.decimal128(12, 8),
}


def write_export(folder: Path, **tables: list[dict]) -> str:
    for spec in EXPORTED_TABLES:
        rows = tables.pop(spec.name, [])
        columns = {
            name: pa.array(
                [_coerce_value(row.get(name), data_type) for row in rows],
                _ARROW_TYPES[data_type],
            )
            for name, data_type in spec.columns.items()
        }
        pq.write_table(pa.table(columns), folder / f"{spec.name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def _coerce_value(value, data_type: str):
    if value is not None and data_type.startswith("decimal"):
        return Decimal(str(value))
    return (
        date.fromisoformat(value)
        if data_type == "date" and isinstance(value, str)
        else value
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted ascending with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def make_accident(key: int, **values) -> dict:
    defaults = {
        **dict.fromkeys(schema.COUNT_COLUMNS, 0),
        **CONDITIONS,
        "data_inversa": "2021-03-01",
        "horario": "12:00:00",
        "uf": "SP",
        "br": "101",
        "km": 10,
        "municipio": "VILA A",
        "causa_acidente": "Sono",
        "tipo_acidente": "Batida",
        "processed_at": NOON,
    }
    return {**defaults, "id": key, **values}


def make_fact(key: int, **values) -> dict:
    defaults = {
        **{dimension.key: 1 for dimension in schema.DIMENSION_TABLES},
        **dict.fromkeys(schema.MEASURES, 0),
    }
    return {
        **defaults,
        "sk_acidente": key,
        "source_id": key,
        "horario": "12:00:00",
        "loaded_at": NOON,
        **values,
    }


def location(key: int, **values) -> dict:
    return {
        "sk_localizacao": key,
        "uf": "SP",
        "municipio": "VILA A",
        "br": "101",
        "km": 10,
        **values,
    }


def make_calendar_day(key: int, day: date | str) -> dict:
    day = _coerce_value(day, "date")
    values = (
        key,
        day,
        day.year,
        (day.month + 2) // 3,
        day.month,
        day.strftime("%B"),
        day.isocalendar().week,
        day.day,
        day.weekday(),
        day.strftime("%A"),
        day.weekday() > 4,
    )
    return dict(zip(schema.DIM_DATE.columns, values))


def make_bronze_row(
    key: int, raw_data: dict | str, source_file: str | None = "acidentes_2021.csv"
) -> dict:
    text = (
        raw_data
        if isinstance(raw_data, str)
        else json.dumps(raw_data, ensure_ascii=False)
    )
    return {
        "id": key,
        "raw_data": text,
        "source_file": source_file,
        "ingested_at": NOON,
    }


def make_message(key: int, body: list | str | None) -> dict:
    text = json.dumps(body, ensure_ascii=False) if isinstance(body, list) else body
    return {"message_id": key, "published_at": NOON, "body": text}


def make_raw_record(**values) -> dict:
    """Build a raw record for a bronze row or a message body."""
    return {"data_inversa": "2021-03-01", "uf": "SP", **values}


def land(folder: Path, name: str, *lines: str) -> str:
    """Write a Latin-1 file under a landing folder and return the folder path."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode("latin-1"))
    return str(folder)
