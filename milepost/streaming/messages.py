"""Validate queue messages and extract their records."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    lit,
    map_keys,
    posexplode_outer,
    regexp_extract,
    when,
)

from milepost.functions.json_records import is_json, parse_records
from milepost.functions.record_fields import build_field_index
from milepost.operators.shaping import compute_once
from milepost.plans.cleaning import HAS_DATE, clean_records
from milepost.schema import ACCIDENT_FIELDS
from milepost.streaming.runner import OWN

# Message ids are only unique within a producer.
MESSAGE_KEY = ("producer", "message_id")

EMPTY_BODY, INVALID_JSON, NOT_RECORDS = ERROR_TYPES = (
    "empty_body",
    "invalid_json",
    "not_records",
)

_FLAT_OBJECT_PATTERN = r'\{(?>"(?>[^"\\]+|\\.)*+"|[^"{}]+)*+\}'
_COMPLETE_RECORDS_PREFIX_PATTERN = (
    rf"\A\s*+\[\s*+{_FLAT_OBJECT_PATTERN}(?:\s*+,\s*+{_FLAT_OBJECT_PATTERN})*+"
)


def with_producer(deliveries: DataFrame, origin: str = OWN) -> DataFrame:
    """Add the ``producer`` column. Only the warehouse's own ingestion may supply record ids."""
    if origin == OWN:
        return deliveries.withColumn(
            "producer", expr(f"IF(batch_no IS NULL, '{OWN}', 'ingestion')")
        )
    return deliveries.withColumns(
        {"producer": lit(origin), "record_ids": lit(None).cast("array<bigint>")}
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed ``records`` for valid messages and an ``error_type`` for invalid ones.

    A message is valid if its entire body is a single, possibly empty, JSON array of objects.
    """
    records, error_type = _validation_exprs()
    return compute_once(messages, records=records).withColumn("error_type", error_type)


def explode_records(validated: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per record, with a 1-based ``record_no``. A message with no records yields a row of nulls.

    The field names of each message's first record are normalized once, and the result is reused as the
    ``known_index`` of every record with the same names.
    """
    first = get("records", 0)
    shared = {"usual_names": map_keys(first), "usual_index": build_field_index(first)}
    df = validated.withColumns(shared).select(
        *columns, *shared, posexplode_outer("records").alias("place", "record")
    )
    known_index = "IF(map_keys(record) = usual_names, usual_index, NULL) AS known_index"
    return df.selectExpr(*columns, "place + 1 AS record_no", "record", known_index)


def extract_dated_records(
    messages: DataFrame, fields: Iterable[str], *columns: str
) -> DataFrame:
    """Return the cleaned ``fields`` of each dated record in valid messages, plus the given message ``columns``."""
    records = explode_records(
        validate_messages(messages), "message_id", "published_at", *columns
    )
    return clean_records(records, dict.fromkeys(("data_inversa", *fields))).filter(
        HAS_DATE
    )


def salvage_records(rejects: DataFrame) -> DataFrame:
    """Recover and clean the complete, dated records at the start of rejected messages with truncated JSON.

    These are for review and are not loaded into silver automatically, since the producer may still resend them.
    """
    repaired = concat(
        regexp_extract("body", _COMPLETE_RECORDS_PREFIX_PATTERN, 0), lit("]")
    )
    invalid = rejects.filter(col("error_type") == INVALID_JSON)
    return extract_dated_records(
        invalid.select("message_id", "published_at", repaired.alias("body")),
        ACCIDENT_FIELDS,
    )


@cache
def _validation_exprs() -> tuple[Column, Column]:
    """Build the validation expressions. Cached because this takes many JVM calls and every batch needs them."""
    error_type = (
        when(col("records").isNotNull(), None)
        .when(expr("body IS NULL OR body = ''"), EMPTY_BODY)
        .when(is_json(col("body")), NOT_RECORDS)
        .otherwise(INVALID_JSON)
    )
    return parse_records(col("body")), error_type
