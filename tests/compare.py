"""Compare Spark results with DuckDB reference results computed from the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def connect_duckdb(folder: str | Path):
    """Open an in-process DuckDB connection with a view for each table in an export folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_same_rows(actual: pa.Table, connection, sql: str) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    expected = pa.table(connection.sql(sql))
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_list(arrow_type):
            return f"list of {normalize_type(arrow_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    exact_mask = [not pa.types.is_floating(column.type) for column in columns]

    def sort_key(row: tuple) -> tuple[str, str]:
        return repr(
            [value for value, is_exact in zip(row, exact_mask) if is_exact]
        ), repr(row)

    return sorted(rows, key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
