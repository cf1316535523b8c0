"""Cleaning rules that convert a raw record into the 29 typed silver fields.

The rules are shared by bronze replays, the queue consumer and all streams. Unparseable values
become null, or 0 for counts; only records without a valid date are dropped.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit

from milepost.functions.json_records import parse_record
from milepost.functions.numeric import null_to_zero
from milepost.functions.parsing import (
    parse_count,
    parse_date,
    parse_decimal,
    parse_time,
)
from milepost.functions.record_fields import build_field_index, get_raw_field
from milepost.functions.text import blank_to_null, normalize_state_code, strip
from milepost.monitoring.ledger import TRANSFORM, Run, recorded_stage
from milepost.operators.joins import anti_join
from milepost.operators.shaping import compute_once
from milepost.operators.sizing import repartition_if_small
from milepost.plans.withdrawal import withdraw_superseded
from milepost.schema import (
    ACCIDENT_FIELDS,
    BRONZE,
    COUNT_COLUMNS,
    SILVER,
    WITHDRAWN_RECORDS,
)
from milepost.sources.tables import Warehouse

HAS_DATE = "data_inversa IS NOT NULL"

# The source's accident number field is named "id", which collides with the tables' key column.
ACCIDENT_NO = "accident_no"
_SOURCE_FIELD_NAMES = {ACCIDENT_NO: "id"}


def with_stripped_texts(df: DataFrame, fields: Collection[str]) -> DataFrame:
    """Add a trimmed string column for each given field of the ``record`` map, plus a ``name_index`` column.

    A precomputed index in ``known_index`` is reused when available.
    """
    field_index = build_field_index(col("record"))
    field_index = (
        coalesce("known_index", field_index)
        if "known_index" in df.columns
        else field_index
    )
    return compute_once(df, name_index=field_index).select(
        "*", *map(_strip_field, fields)
    )


def parse_field_value(field: str, text: Column) -> Column:
    """Parse a field's trimmed text into its typed value, or null if it is invalid."""
    data_type = ACCIDENT_FIELDS.get(field, "string")
    if field == "horario":
        return parse_time(text)
    if field == "uf":
        return normalize_state_code(text)
    if data_type == "date":
        return parse_date(text)
    if data_type == "int":
        return parse_count(text)
    if data_type.startswith("decimal"):
        return parse_decimal(text, data_type)
    return blank_to_null(text)


def clean_records(
    df: DataFrame, fields: Collection[str] = ACCIDENT_FIELDS
) -> DataFrame:
    """Replace the ``record`` map with cleaned columns. Records without a valid date are retained."""
    passthrough_columns = df.drop("record", "known_index").columns
    return with_stripped_texts(df, fields).select(
        *passthrough_columns, *map(_clean_field, fields)
    )


def clean_columns(df: DataFrame) -> DataFrame:
    """Clean a DataFrame with one column per source field, dropping rows without a valid date."""
    names = df.columns
    positional_df = df.toDF(*(f"field_{i}" for i in range(len(names))))
    # Map keys must be unique, so keep the last of any duplicate columns, as in a JSON record.
    columns_by_name = dict(zip(names, positional_df.columns))
    entries = (
        expr
        for name, column in columns_by_name.items()
        for expr in (lit(name), col(column).cast("string"))
    )
    return clean_records(
        positional_df.select(create_map(*entries).alias("record"))
    ).filter(HAS_DATE)


def parse_bronze_records(bronze: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns and the parsed ``record`` for each bronze row containing a JSON object."""
    parsed_df = compute_once(
        repartition_if_small(bronze, "id"), record=parse_record(col("raw_data"))
    )
    return parsed_df.filter("record IS NOT NULL").select(*columns, "record")


@dataclass(frozen=True)
class ReplayResult:
    """Replay counts: rows appended to silver and records dropped for a missing or invalid date."""

    appended: int
    undated: int


def replay_bronze(
    warehouse: Warehouse, bronze: DataFrame | None = None, run: Run | None = None
) -> ReplayResult:
    """Clean and append the bronze rows missing from silver, bypassing the queue.

    Rows keep their bronze id, so replays are idempotent and only reparse records without a valid date.
    Records that were superseded or removed as duplicates are excluded.
    """
    bronze = warehouse.read(BRONZE) if bronze is None else bronze
    with recorded_stage(warehouse, TRANSFORM, run) as report:
        withdraw_superseded(warehouse)
        observation = Observation()
        processed_ids = (
            warehouse.read(SILVER)
            .select("id")
            .union(warehouse.read(WITHDRAWN_RECORDS).select("id"))
        )
        cleaned_df = clean_records(
            parse_bronze_records(anti_join(bronze, processed_ids, ["id"]), "id")
        )
        observed_df = cleaned_df.observe(
            observation, F.expr(f"count_if(NOT ({HAS_DATE})) AS undated")
        )
        appended_count = warehouse.append(SILVER, observed_df.filter(HAS_DATE))
        report.rows(appended_count)
    return ReplayResult(appended_count, observation.get.get("undated", 0))


# Cache these expressions: building one takes many JVM calls, and streams need them for every micro-batch.
@cache
def _strip_field(field: str) -> Column:
    return strip(
        get_raw_field(
            col("record"), col("name_index"), _SOURCE_FIELD_NAMES.get(field, field)
        )
    ).alias(field)


@cache
def _clean_field(field: str) -> Column:
    value = parse_field_value(field, col(field))
    return (null_to_zero(value) if field in COUNT_COLUMNS else value).alias(field)
