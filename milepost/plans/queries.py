"""Entry points that run each warehouse job on a table export and return the persisted results.

Every function takes a Spark session and the export directory, runs in its own temporary warehouse,
and does not modify the export.
"""

from __future__ import annotations

import uuid
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from milepost import schema
from milepost.concurrency import run_concurrently
from milepost.functions.calendar import utc_date
from milepost.operators.joins import anti_join
from milepost.operators.ordering import split_by_key_range
from milepost.operators.shaping import union_all
from milepost.plans import dimensions, repair
from milepost.plans.aggregates import (
    AGGREGATES,
    CAUSE_YEAR,
    STATE_YEAR,
    refresh_aggregates,
    update_aggregates,
)
from milepost.plans.catalog import CatalogWarehouse
from milepost.plans.cleaning import replay_bronze
from milepost.plans.daily import run_daily
from milepost.plans.ingest import ingest_years, unpack_fields
from milepost.plans.load import load_star
from milepost.plans.publish import publish_records
from milepost.plans.star import read_date_range, with_attributes
from milepost.quality.gate import QualityError
from milepost.sources.jdbc import URL_SETTING, Database
from milepost.sources.landing import StagedFiles
from milepost.sources.scratch import new_scratch_path
from milepost.sources.tables import Export, TableSource, Warehouse


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the archived files and return the stored summary by year and state.

    A failed quality check is recorded in the ledger and does not roll back the summary.
    """
    return _run_daily_job(spark, data_dir).read(schema.STATE_YEAR_SUMMARY)


def ingest_yearly_files(
    spark: SparkSession, data_dir: str, max_records: int = 0
) -> DataFrame:
    """Ingest the archived files for 2021 to 2023 and return the fields of each bronze record."""
    warehouse = Warehouse.temporary(spark)
    ingest_years(
        warehouse, _restore_landing_files(spark, data_dir), max_records=max_records
    )
    return unpack_fields(warehouse.read(schema.BRONZE, lineage=True))


def ingest_capped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first 50 records of each file as a smoke test."""
    return ingest_yearly_files(spark, data_dir, max_records=50)


def publish_record_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all bronze records to a queue and return the stored messages."""
    warehouse = Warehouse.temporary(spark)
    publish_records(warehouse, Export(spark, data_dir).read(schema.BRONZE))
    return warehouse.read(schema.QUEUE, lineage=True).selectExpr(
        "source_file",
        "batch_no",
        "size(record_ids) AS record_count",
        "array_min(record_ids) AS first_id",
        "array_max(record_ids) AS last_id",
        "body",
    )


def clean_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze through the cleaning rules and return the stored silver rows."""
    warehouse = Warehouse.temporary(spark)
    replay_bronze(warehouse, Export(spark, data_dir).read(schema.BRONZE))
    return warehouse.read(schema.SILVER).drop("processed_at")


def upsert_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the date dimension from silver and return it, flagging the dates present in silver."""
    export = Export(spark, data_dir)
    silver_dates = (
        export.read(schema.SILVER)
        .selectExpr("data_inversa AS data_completa", "true AS in_load")
        .distinct()
    )
    _, date_col, *attributes = schema.DIM_DATE.columns
    dim_date = (
        _extend_dimension_copy(export, dimensions.DATE)
        .join(silver_dates, date_col, "left")
        .fillna(False, ["in_load"])
    )
    return dim_date.select(date_col, "sk_tempo", "stored_key", *attributes, "in_load")


def upsert_text_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cause and type dimensions from silver and return the members of both."""

    def upsert_members(dimension: dimensions.Dimension) -> DataFrame:
        key_col, text_col, category_col = dimension.table.columns
        return _extend_dimension_copy(Export(spark, data_dir), dimension).selectExpr(
            f"'{dimension.table.name}' AS dimension",
            f"{text_col} AS member",
            f"{key_col} AS sk",
            "stored_key",
            f"{category_col} AS category",
        )

    return union_all(
        run_concurrently(
            spark,
            [
                partial(upsert_members, dimensions.CAUSE),
                partial(upsert_members, dimensions.TYPE),
            ],
        )
    )


def upsert_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the location dimension from silver and return all its rows."""
    locations = _extend_dimension_copy(Export(spark, data_dir), dimensions.LOCATION)
    return locations.select(
        *schema.LOCATION_KEY,
        "stored_key",
        "sk_localizacao",
        *schema.LOCATION_ATTRIBUTES,
    )


def upsert_condition_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the condition dimension from silver and return all its rows."""
    conditions = _extend_dimension_copy(Export(spark, data_dir), dimensions.CONDITION)
    return conditions.select(*schema.CONDITIONS, "sk_condicao", "stored_key")


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver into a copy of the star schema and return the new facts joined to their dimensions."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.copy_of(export, schema.STAR_TABLES)
    max_fact_key = warehouse.highest_key(schema.FACTS)
    max_location_key = warehouse.highest_key(schema.DIM_LOCATION)
    load_star(warehouse, export.read(schema.SILVER))

    facts = warehouse.read(schema.FACTS).filter(col("sk_acidente") > max_fact_key)
    for dimension in dimensions.DIMENSIONS:
        facts = with_attributes(
            facts, warehouse, dimension.table, *dimension.natural_key, how="left"
        )
    return facts.select(
        "source_id",
        "sk_acidente",
        "data_completa",
        *schema.LOCATION_KEY,
        _key_if_stored("sk_localizacao", max_location_key).alias(
            "stored_sk_localizacao"
        ),
        "causa_acidente",
        "tipo_acidente",
        *schema.CONDITIONS,
        *schema.MEASURES,
        "horario",
    )


def refresh_state_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store the summary by year and state, and return the stored rows."""
    return STATE_YEAR.refresh(Warehouse.temporary(spark), Export(spark, data_dir))


def refresh_cause_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store the summary by year and cause, and return the stored rows."""
    return CAUSE_YEAR.refresh(Warehouse.temporary(spark), Export(spark, data_dir))


def read_by_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the silver and fact tables by year and return daily totals for four date ranges from each."""
    warehouse = Warehouse.copy_of(
        Export(spark, data_dir), [schema.SILVER, schema.FACTS, schema.DIM_DATE]
    )
    date_ranges = {
        "until": (None, date(2020, 2, 29)),
        "new_year": (date(2020, 12, 15), date(2021, 1, 15)),
        "since": (date(2021, 1, 1), None),
        "all": (None, None),
    }

    def read_range(range_name: str, spec: schema.TableSpec) -> DataFrame:
        df = read_date_range(warehouse, spec, *date_ranges[range_name])
        date_col = "data_inversa"
        if spec is schema.FACTS:
            df = with_attributes(
                df, warehouse, schema.DIM_DATE, "data_completa", how="left"
            )
            date_col = "data_completa"
        return df.selectExpr(
            f"'{range_name}' AS range_name",
            f"'{spec.name}' AS table_name",
            f"{date_col} AS accident_date",
            f"{spec.key} AS key",
            "mortos",
        )

    agg_exprs = (
        "count(*) AS row_count",
        "sum(mortos) AS total_mortos",
        "min(key) AS first_key",
        "max(key) AS last_key",
    )
    df = union_all(
        read_range(range_name, spec)
        for range_name in date_ranges
        for spec in (schema.SILVER, schema.FACTS)
    )
    return df.groupBy("range_name", "table_name", "accident_date").agg(
        *map(expr, agg_exprs)
    )


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalog tables, load the export, rerun table creation, and describe the stored tables."""
    export = Export(spark, data_dir)
    warehouse = CatalogWarehouse(
        spark, new_scratch_path(spark, "warehouse"), prefix=f"w{uuid.uuid4().hex[:12]}_"
    )
    warehouse.create_tables()
    warehouse.append_all({spec: export.read(spec) for spec in schema.BASE_TABLES})
    refresh_aggregates(warehouse)
    warehouse.create_tables()

    def describe_table(spec: schema.TableSpec) -> DataFrame:
        table = spark.table(warehouse.name_of(spec))
        column_names = ", ".join(f"'{column}'" for column in table.columns)
        return table.selectExpr(
            f"'{spec.name}' AS table_name",
            f"'{spec.layer}' AS layer",
            f"array({column_names}) AS column_names",
            "count(*) AS row_count",
        )

    return union_all(map(describe_table, schema.PUBLIC_TABLES))


def relational_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts to an empty database table, read them back, and return control totals.

    The database is taken from the session config. A local session without one uses an embedded database.
    """
    database = (
        Database.from_settings(spark)
        if spark.conf.get(URL_SETTING, None)
        else Database.in_process(spark)
    )
    facts = Export(spark, data_dir).read(schema.FACTS)
    key = schema.FACTS.key
    table_name = f"{schema.FACTS.name}_{uuid.uuid4().hex[:12]}"
    database.append(table_name, facts, key)
    stored_facts = database.read(spark, table_name, key)
    return stored_facts.groupBy(utc_date(col("loaded_at")).alias("load_date")).agg(
        count("*").alias("facts"),
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
        F.sum("mortos").alias("total_mortos"),
        count_if(col("sk_causa").isNull()).alias("without_cause"),
        count_distinct("horario").alias("distinct_times"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def repair_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dimension keys from silver in a copy of the star schema and return the changed keys."""
    return repair.repair_fact_keys(
        Warehouse.copy_of(Export(spark, data_dir), [schema.SILVER, *schema.STAR_TABLES])
    )


def remove_rerun_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver and fact tables without rerun duplicates and return the removed keys."""
    return repair.remove_rerun_duplicates(
        Warehouse.temporary(spark), Export(spark, data_dir)
    )


def merge_duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location and fact tables with duplicate locations merged and return the merges."""
    return repair.merge_duplicate_locations(
        Warehouse.temporary(spark), Export(spark, data_dir)
    )


def merge_road_number_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge road numbers like ``716.0`` into ``716`` across silver, locations and facts, and return the merges."""
    return repair.merge_road_number_variants(
        Warehouse.temporary(spark), Export(spark, data_dir)
    )


def reload_one_year(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Reload a year in a copy of the star schema and compare daily fact and death counts before and after."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.copy_of(export, schema.STAR_TABLES)
    repair.reload_year(warehouse, year, export.read(schema.SILVER))

    def read_facts_with_date(tables: TableSource, suffix: str) -> DataFrame:
        facts = with_attributes(
            tables.read(schema.FACTS),
            tables,
            schema.DIM_DATE,
            "data_completa",
            how="left",
        )
        return facts.selectExpr(
            "data_completa", f"1 AS facts_{suffix}", f"mortos AS mortos_{suffix}"
        )

    metrics = ("facts_before", "facts_after", "mortos_before", "mortos_after")
    snapshots = union_all(
        [
            read_facts_with_date(export, "before"),
            read_facts_with_date(warehouse, "after"),
        ]
    )
    return snapshots.groupBy("data_completa").agg(
        *(expr(f"coalesce(sum({metric}), 0) AS {metric}") for metric in metrics)
    )


def _restore_landing_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived files to a new landing directory and return its path."""
    landing_dir = new_scratch_path(spark, "landing")
    StagedFiles(Export(spark, data_dir).read(schema.CSV_LINES), landing_dir).land()
    return landing_dir


def _run_daily_job(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    with suppress(QualityError):
        run_daily(warehouse, _restore_landing_files(spark, data_dir))
    return warehouse


def _extend_dimension_copy(
    export: Export, dimension: dimensions.Dimension
) -> DataFrame:
    """Upsert a stored copy of the dimension from silver. ``stored_key`` holds the key of pre-existing rows."""
    warehouse = Warehouse.copy_of(export, [dimension.table])
    max_existing_key = warehouse.highest_key(dimension.table)
    dimension.extend(
        warehouse, dimensions.with_natural_keys(export.read(schema.SILVER))
    )
    return warehouse.read(dimension.table).withColumn(
        "stored_key", _key_if_stored(dimension.key, max_existing_key)
    )


def _key_if_stored(key: str, max_existing_key: int) -> Column:
    return when(col(key) <= max_existing_key, col(key))
