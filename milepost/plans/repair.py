"""Repair jobs for warehouse data corrupted by earlier loads.

Each job publishes new versions of the tables it changes, writing facts before the table they reference.
An interrupted job therefore leaves no orphaned facts and can be rerun to completion. In the silver and
fact tables, unaffected accident-year partitions are not rewritten.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, regexp_replace, struct, when

from milepost.functions.numeric import null_to_zero
from milepost.operators.duplicates import redirect, find_duplicate_rows, without_surplus
from milepost.operators.joins import lookup_join
from milepost.operators.shaping import union_all
from milepost.plans.aggregates import update_aggregates
from milepost.plans.dimensions import DIMENSIONS, with_natural_keys
from milepost.plans.load import build_facts, extend_dimensions
from milepost.plans.star import read_date_range
from milepost.plans.withdrawal import DUPLICATE, mark_withdrawn
from milepost.schema import (
    ACCIDENT_FIELDS,
    DIM_DATE,
    DIM_LOCATION,
    FACTS,
    LOCATION_KEY,
    SILVER,
)
from milepost.sources.scratch import materialize, materialize_with_totals, scratch_scope
from milepost.sources.tables import TableSource, Warehouse


def remove_rerun_duplicates(
    warehouse: Warehouse, source: TableSource | None = None
) -> DataFrame:
    """Deduplicate to one silver row per accident and one fact per silver row, and return the removed keys.

    Among silver rows that match on all 29 fields, the lowest id is kept and the facts of the others
    are remapped to it. Among facts that then share a ``source_id``, the lowest key is kept.
    ``source`` provides the tables to repair and defaults to the warehouse.
    """
    source = source or warehouse
    silver = source.read(SILVER)
    silver_duplicates = materialize(
        find_duplicate_rows(silver, list(ACCIDENT_FIELDS), SILVER.key)
    )
    facts = redirect(
        source.read(FACTS), "source_id", silver_duplicates, spread=FACTS.key
    )
    fact_duplicates = materialize(
        find_duplicate_rows(
            facts.filter("source_id IS NOT NULL"), ["source_id"], FACTS.key
        )
    )

    def deduplicate_facts(df: DataFrame) -> DataFrame:
        return without_surplus(
            redirect(df, "source_id", silver_duplicates, spread=FACTS.key),
            FACTS.key,
            fact_duplicates,
        )

    mark_withdrawn(
        warehouse, silver_duplicates.selectExpr("removed_key AS id"), DUPLICATE
    )
    referencing_keys = _find_referencing_fact_keys(
        source.read(FACTS), "source_id", silver_duplicates
    )
    _rewrite_table(
        warehouse,
        source,
        FACTS,
        referencing_keys.union(fact_duplicates.select("removed_key")),
        deduplicate_facts,
    )
    deduplicate_silver = partial(
        without_surplus, key=SILVER.key, surplus=silver_duplicates
    )
    _rewrite_table(
        warehouse,
        source,
        SILVER,
        silver_duplicates.select("removed_key"),
        deduplicate_silver,
    )
    return union_all(
        duplicates.select(lit(spec.name).alias("table_name"), "removed_key", "kept_key")
        for spec, duplicates in ((SILVER, silver_duplicates), (FACTS, fact_duplicates))
    )


def merge_duplicate_locations(
    warehouse: Warehouse, source: TableSource | None = None
) -> DataFrame:
    """Deduplicate locations, keeping the lowest key and remapping facts to it, and return the merges.

    These duplicates come from databases whose unique constraints treat nulls as distinct.
    """
    source = source or warehouse
    return _merge_locations(warehouse, source, source.read(DIM_LOCATION))


def merge_road_number_variants(
    warehouse: Warehouse, source: TableSource | None = None
) -> DataFrame:
    """Normalize road numbers like ``716.0`` to ``716``, merge resulting duplicate locations, and return the merges.

    These values come from tools that read a nullable column as floating point, and they split a road in
    two in every analysis. Silver is also corrected so that the next load does not reintroduce them.
    """
    source = source or warehouse
    normalized_road = regexp_replace("br", r"\A(\d+)\.0+\z", "$1")
    affected_keys = (
        source.read(SILVER).filter(col("br") != normalized_road).select(SILVER.key)
    )
    _rewrite_table(
        warehouse,
        source,
        SILVER,
        affected_keys,
        lambda df: df.withColumn("br", normalized_road),
    )
    return _merge_locations(
        warehouse, source, source.read(DIM_LOCATION).withColumn("br", normalized_road)
    )


def reload_year(
    warehouse: Warehouse, year: int, silver: DataFrame | None = None
) -> int:
    """Replace a year's facts with a fresh load from silver and return the number of new facts.

    A fact is replaced if either its date key or its silver row falls in the year. All other facts keep their
    keys and values, and silver rows from other years are not loaded. Other years without deletes are not rewritten.
    """
    date_range = date(year, 1, 1), date(year, 12, 31)
    silver = (
        read_date_range(warehouse, SILVER, *date_range) if silver is None else silver
    )
    silver_in_year = silver.filter(col("data_inversa").between(*date_range))
    date_keys = warehouse.read(DIM_DATE).filter(col("ano") == year).select(DIM_DATE.key)
    matched_by_date, matched_by_source = (
        lookup_join(
            warehouse.read(FACTS), keys, keys.columns, spread=FACTS.key, how="left_semi"
        ).select(FACTS.key)
        for keys in (date_keys, silver_in_year.selectExpr("id AS source_id"))
    )
    extend_dimensions(warehouse, silver_in_year)
    with scratch_scope(warehouse.spark):
        new_facts, fact_count = build_facts(
            warehouse, silver_in_year, warehouse.highest_key(FACTS) + 1
        )
        warehouse.exchange(
            FACTS,
            leaving=materialize(matched_by_date.union(matched_by_source)),
            arriving=new_facts,
        )
    update_aggregates(warehouse)
    return fact_count


def repair_fact_keys(warehouse: Warehouse) -> DataFrame:
    """Repair each fact's dimension keys to match its silver row and return the changed keys.

    The action is ``relinked`` for an existing member, ``member_added`` for a new one, or ``cleared`` if the
    silver row has no value. For a fact without a silver row, only orphaned keys are cleared.
    """
    invalid_facts, totals = materialize_with_totals(
        _find_facts_with_invalid_keys(warehouse), facts=count("*")
    )
    max_keys = {
        dimension: warehouse.highest_key(dimension.table) for dimension in DIMENSIONS
    }
    source_ids = invalid_facts.selectExpr("source_id AS id").distinct()
    accidents = materialize(warehouse.read(SILVER).join(source_ids, "id", "left_semi"))
    extend_dimensions(warehouse, accidents)

    resolved = with_natural_keys(accidents)
    for dimension in DIMENSIONS:
        resolved = dimension.resolve(warehouse, resolved)
    expected_keys = resolved.selectExpr(
        "id AS source_id", *(f"{dim.key} AS right_{dim.key}" for dim in DIMENSIONS)
    )
    invalid_facts = materialize(
        lookup_join(
            invalid_facts, materialize(expected_keys), ["source_id"], spread=FACTS.key
        )
    )
    if totals["facts"]:
        repaired_keys = {
            dim.key: expr(f"IF(wrong_{dim.key}, right_{dim.key}, {dim.key})")
            for dim in DIMENSIONS
        }
        warehouse.exchange(
            FACTS,
            leaving=invalid_facts,
            arriving=invalid_facts.withColumns(repaired_keys),
        )
    update_aggregates(warehouse)

    def get_key_changes(key: str, max_existing_key: int) -> DataFrame:
        return invalid_facts.filter(f"wrong_{key}").selectExpr(
            FACTS.key,
            f"'{key}' AS column_name",
            f"{key} AS old_key",
            f"""CASE WHEN right_{key} IS NULL THEN 'cleared' WHEN right_{key} > {max_existing_key} THEN 'member_added'
                ELSE 'relinked' END AS action""",
            f"IF(right_{key} <= {max_existing_key}, right_{key}, NULL) AS stored_key",
        )

    return union_all(
        get_key_changes(dimension.key, max_existing_key)
        for dimension, max_existing_key in max_keys.items()
    )


def _find_facts_with_invalid_keys(warehouse: Warehouse) -> DataFrame:
    """Return facts with an invalid dimension key, with a ``wrong_<key>`` flag for each of the five dimensions."""

    def build_natural_key(dimension) -> Column:
        return when(
            col(dimension.natural_key[0]).isNotNull(), struct(*dimension.natural_key)
        )

    natural_keys = with_natural_keys(warehouse.read(SILVER)).select(
        col("id").alias("source_id"),
        struct(*(build_natural_key(dim).alias(dim.key) for dim in DIMENSIONS)).alias(
            "named"
        ),
    )
    facts = materialize(
        lookup_join(
            warehouse.read(FACTS), natural_keys, ["source_id"], spread=FACTS.key
        )
    )
    flag_cols = []
    for dimension in DIMENSIONS:
        key = col(dimension.key)
        actual = col("found")
        expected = col("named")[dimension.key]
        members = warehouse.read(dimension.table).select(
            key, struct(*dimension.natural_key).alias("found")
        )
        is_invalid = (key.isNotNull() & actual.isNull()) | (
            col("named").isNotNull() & ~actual.eqNullSafe(expected)
        )
        flag_cols.append(f"wrong_{dimension.key}")
        facts = (
            lookup_join(facts, members, [dimension.key], spread=FACTS.key)
            .withColumn(flag_cols[-1], is_invalid)
            .drop("found")
        )
    return facts.filter(" OR ".join(flag_cols)).drop("named")


def _rewrite_table(
    warehouse: Warehouse,
    source: TableSource,
    spec: TableSpec,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Write the source table after applying ``transform``, which must update or delete only rows in ``keys``.

    For an in-place rewrite, only the affected year partitions are written. If no rows match, it is a no-op.
    """
    df = source.read(spec, lineage=True)
    if source.root != warehouse.root:
        warehouse.replace(
            spec,
            (
                transform(df).repartitionByRange(spec.key)
                if spec is FACTS
                else transform(df)
            ),
        )
        return
    with scratch_scope(warehouse.spark):
        affected_rows = df.join(keys.toDF(spec.key), spec.key, "left_semi")
        affected_rows, totals = materialize_with_totals(affected_rows, rows=count("*"))
        if totals["rows"]:
            warehouse.exchange(
                spec, leaving=affected_rows, arriving=transform(affected_rows)
            )


def _find_referencing_fact_keys(
    facts: DataFrame, column: str, surplus: DataFrame
) -> DataFrame:
    """Return the keys of facts whose ``column`` references a removed row."""
    removed_keys = surplus.select(col("removed_key").alias(column))
    return lookup_join(
        facts, removed_keys, [column], spread=FACTS.key, how="left_semi"
    ).select(FACTS.key)


def _merge_locations(
    warehouse: Warehouse, source: TableSource, locations: DataFrame
) -> DataFrame:
    facts = source.read(FACTS)
    duplicates = materialize(
        find_duplicate_rows(locations, LOCATION_KEY, DIM_LOCATION.key)
    )

    remap_keys = partial(
        redirect, column=DIM_LOCATION.key, surplus=duplicates, spread=FACTS.key
    )
    _rewrite_table(
        warehouse,
        source,
        FACTS,
        _find_referencing_fact_keys(facts, DIM_LOCATION.key, duplicates),
        remap_keys,
    )
    warehouse.replace(
        DIM_LOCATION, without_surplus(locations, DIM_LOCATION.key, duplicates)
    )
    location_totals = facts.groupBy(col(DIM_LOCATION.key).alias("removed_key")).agg(
        count("*").alias("facts"), F.sum("mortos").alias("mortos")
    )
    return duplicates.join(location_totals, "removed_key", "left").select(
        "removed_key",
        "kept_key",
        null_to_zero("facts").alias("facts_moved"),
        null_to_zero("mortos").alias("mortos_moved"),
    )
