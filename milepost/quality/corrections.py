"""Use bronze as an audit trail to track changes to accidents resent by the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_union,
    col,
    explode,
    expr,
    get,
    isnull,
    map_keys,
    map_values,
    max_by,
    reverse,
    struct,
    transform,
    when,
    year,
)

from milepost.functions.record_fields import build_field_index, get_raw_field
from milepost.functions.text import normalize_name
from milepost.operators.joins import lookup_join
from milepost.operators.ordering import number_rows
from milepost.operators.shaping import compute_once, union_all
from milepost.operators.sizing import with_actual_size
from milepost.plans.cleaning import (
    ACCIDENT_NO,
    HAS_DATE,
    parse_bronze_records,
    clean_records,
)
from milepost.sources.scratch import materialize


def build_correction_log(bronze: DataFrame) -> DataFrame:
    """Return one row per resent record and field whose raw value differs from the accident's previous record.

    Each record is joined to its predecessor by row number, so the records of a heavily skewed
    accident number are not all shuffled to a single task.
    """
    resent_records = parse_bronze_records(
        bronze.join(_order_resent_records(bronze), "id"), "id", ACCIDENT_NO, "position"
    )
    # Reverse both arrays so that a lookup returns the last field when normalized names collide.
    versions = compute_once(
        resent_records,
        names=transform(reverse(map_keys("record")), normalize_name),
        texts=reverse(map_values("record")),
    )
    previous_versions = versions.selectExpr(
        ACCIDENT_NO,
        "position + 1 AS position",
        "id AS previous_id",
        "names AS old_names",
        "texts AS old_texts",
    )
    return (
        versions.join(previous_versions, ["position", ACCIDENT_NO])
        .filter("names != old_names OR texts != old_texts")
        .withColumn("field_name", explode(array_union("names", "old_names")))
        .select(
            col("id").alias("bronze_id"),
            "field_name",
            ACCIDENT_NO,
            "previous_id",
            _get_field_text("old_names", "old_texts").alias("old_value"),
            _get_field_text("names", "texts").alias("new_value"),
        )
        .filter(
            "NOT startswith(field_name, '_') AND old_value IS DISTINCT FROM new_value"
        )
    )


def resend_inflation(bronze: DataFrame) -> DataFrame:
    """Count accidents and deaths by year and state, across all records and across latest versions only.

    The star schema counts every record, so the difference is the overcount caused by resends. A record
    without an accident number counts as a distinct accident.
    """
    records = clean_records(
        parse_bronze_records(bronze, "id"),
        (ACCIDENT_NO, "data_inversa", "uf", "mortos"),
    )
    records = materialize(
        records.filter(HAS_DATE).withColumn("ano", year("data_inversa"))
    )
    latest_records = (
        records.groupBy(ACCIDENT_NO, when(isnull(ACCIDENT_NO), col("id")))
        .agg(max_by(struct("ano", "uf", "mortos"), "id").alias("latest"))
        .selectExpr("latest.*", "true AS is_latest")
    )
    return (
        union_all(
            [
                records.selectExpr("ano", "uf", "mortos", "false AS is_latest"),
                latest_records,
            ]
        )
        .groupBy("ano", "uf")
        .agg(
            expr("count_if(NOT is_latest) AS records"),
            expr("count_if(is_latest) AS accidents"),
            expr("sum(IF(is_latest, 0, mortos)) AS mortos_as_sent"),
            expr("sum(IF(is_latest, mortos, 0)) AS mortos_latest"),
        )
    )


def _order_resent_records(bronze: DataFrame) -> DataFrame:
    """Return the ``id``, accident number and ``position`` of each record whose accident was sent more than once."""
    record = col("record")
    accident_no = get_raw_field(record, build_field_index(record), "id").alias(
        ACCIDENT_NO
    )
    accident_numbers = materialize(
        parse_bronze_records(bronze, "id").select("id", accident_no)
    ).dropna()
    duplicate_numbers = with_actual_size(
        accident_numbers.groupBy(ACCIDENT_NO)
        .count()
        .filter("count > 1")
        .select(ACCIDENT_NO)
    )
    resent_records = lookup_join(
        accident_numbers, duplicate_numbers, [ACCIDENT_NO], spread="id", how="left_semi"
    )
    return number_rows(resent_records, [ACCIDENT_NO, "id"], "position").rows


def _get_field_text(names_col: str, values_col: str) -> Column:
    return get(values_col, array_position(names_col, col("field_name")).cast("int") - 1)
