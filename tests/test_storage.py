from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from milepost.plans.catalog import CatalogWarehouse
from milepost.plans.star import read_date_range
from milepost.schema import FACTS, PUBLIC_TABLES, SILVER, TableSpec
from milepost.sources.jdbc import Database
from milepost.sources.scratch import materialize, scratch_scope, get_scratch_root
from milepost.streaming.runner import Subscription
from tests.rows import NOON, make_accident, make_fact, collect_sorted

NUMBERS = TableSpec("gold", "numbers", {"id": "bigint"}, rising=("id",))


def test_replace_is_atomic_and_existing_readers_keep_their_snapshot(spark, warehouse):
    snapshot_df = warehouse.store(NUMBERS, spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(
            NUMBERS,
            spark.range(9).select(
                expr("IF(id < 8, id, raise_error('disk full')) AS id")
            ),
        )
    assert warehouse.read(NUMBERS).count() == 2
    warehouse.replace(NUMBERS, spark.range(5))
    warehouse.append(NUMBERS, spark.range(1))
    assert (snapshot_df.count(), warehouse.read(NUMBERS).count()) == (2, 6)


def test_catalog_tables_apply_defaults_track_latest_version_and_are_created_idempotently(
    spark, export, tmp_path
):
    warehouse = CatalogWarehouse(spark, str(tmp_path / "it's here"), prefix="trial_")
    warehouse.create_tables()
    for spec in PUBLIC_TABLES:
        assert spark.table(warehouse.name_of(spec)).dtypes == list(spec.columns.items())
    spark.sql("INSERT INTO trial_gold.fato_acidente (sk_acidente) VALUES (1)")
    warehouse.create_tables()
    assert collect_sorted(
        warehouse.read(FACTS), "sk_acidente", "mortos", "veiculos", "sk_tempo"
    ) == [(1, 0, 0, None)]

    facts_df = export(fato_acidente=[make_fact(5), make_fact(6)]).read(FACTS)
    for write, expected_count in (
        (warehouse.append, 3),
        (warehouse.append, 5),
        (warehouse.replace, 2),
    ):
        write(FACTS, facts_df)
        assert spark.table("trial_gold.fato_acidente").count() == expected_count


def test_jdbc_round_trip_preserves_rows(spark, export):
    rows = [
        make_fact(2**62, horario=" São\t", loaded_at=NOON + timedelta(microseconds=1)),
        make_fact(-5, horario=None, sk_causa=None),
        make_fact(7, horario=""),
    ]
    facts_df = export(fato_acidente=rows).read(FACTS)
    database = Database.in_process(spark)
    database.append("facts", facts_df, FACTS.key)
    assert sorted(database.read(spark, "facts", FACTS.key).collect()) == sorted(
        facts_df.collect()
    )


def test_jdbc_read_uses_replica_url_when_configured(spark):
    primary = Database.in_process(spark)
    replica = Database.in_process(spark)
    primary.append("numbers", spark.range(3), "id")
    replica.append("numbers", spark.range(2), "id")
    assert (
        Database(primary.write_url, replica.write_url)
        .read(spark, "numbers", "id")
        .count()
        == 2
    )


def test_scratch_scope_deletes_only_files_materialized_in_scope(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:"))

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_highest_key_includes_untracked_rows_from_interrupted_write(spark, warehouse):
    warehouse.append(NUMBERS, spark.range(3))
    spark.range(7).write.mode("append").parquet(warehouse.location(NUMBERS))
    assert warehouse.highest_key(NUMBERS) == 6
    warehouse.replace(NUMBERS, spark.range(1))
    assert warehouse.highest_key(NUMBERS) == 6


def test_streams_read_each_row_once_across_compactions_regardless_of_start_time(
    spark, warehouse
):
    def consume_new_ids(job_name: str) -> list[int]:
        consumed_ids = []
        Subscription(warehouse, job_name, NUMBERS).catch_up(
            lambda batch_df, _: consumed_ids.extend(
                row.id for row in batch_df.collect()
            )
        )
        return sorted(consumed_ids)

    warehouse.append(NUMBERS, spark.range(0, 2, numPartitions=2))
    assert consume_new_ids("early") == [0, 1]
    warehouse.append(NUMBERS, spark.range(2, 4, numPartitions=2))
    assert warehouse.compact(NUMBERS) == (4, 1)
    warehouse.append(NUMBERS, spark.range(4, 5))
    warehouse.compact(NUMBERS)
    warehouse.append(NUMBERS, spark.range(5, 6))
    assert (
        consume_new_ids("early"),
        consume_new_ids("late"),
        warehouse.read(NUMBERS).count(),
    ) == ([2, 3, 4, 5], [*range(6)], 6)


def test_read_date_range_prunes_year_partitions(warehouse, export):
    for first_id in (0, 10):
        indexed_dates = enumerate(
            ["2019-12-31", "2020-01-01", "2020-01-02", "2021-01-01"], start=first_id
        )
        warehouse.append(
            SILVER,
            export(
                acidentes=[
                    make_accident(key, data_inversa=day) for key, day in indexed_dates
                ]
            ).read(SILVER),
        )
    result_df = read_date_range(warehouse, SILVER, date(2020, 1, 1), date(2020, 1, 1))
    assert collect_sorted(result_df, "id") == [
        (1,),
        (11,),
    ] and result_df.columns == list(SILVER.columns)
    assert all("=2020/" in path for path in result_df.inputFiles())


def test_jdbc_append_is_idempotent_and_duplicate_rows_are_not_silently_dropped(spark):
    database = Database.in_process(spark)
    for row_count in (3, 3, 5):
        database.append("numbers", spark.range(row_count), "id")
    assert database.extent(spark, "numbers", "id") == (5, 0, 4)
    with pytest.raises(Exception, match="duplicate key"):
        database.append("numbers", spark.range(2).selectExpr("9L AS id"), "id")

    spark.range(2).selectExpr("9L AS id").write.jdbc(database.write_url, "without_key")
    assert database.read(spark, "without_key", "id").count() == 2
