"""Check that the physical plans of the main jobs scale to large tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from milepost.plans.cleaning import replay_bronze
from milepost.plans.daily import run_daily
from milepost.plans.ingest import ingest_years
from milepost.plans.load import load_rows, load_star
from milepost.quality.gate import run_post_load_checks
from milepost.schema import (
    BRONZE,
    FACTS,
    QUEUE,
    CONSUMED_MESSAGES,
    SILVER,
    STATE_YEAR_SUMMARY,
)
from milepost.serving.pages import page_by_cursor
from milepost.streaming.consumer import consume_queue
from tests.conftest import settings
from tests.rows import (
    make_accident,
    make_bronze_row,
    make_calendar_day,
    make_fact,
    land,
    location,
    make_message,
    make_raw_record,
)

SINGLE_PARTITION_SORT_PATTERN = re.compile(r"Sort .*\n.*Exchange SinglePartition")


def get_physical_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run in the block."""

    def iter_executions() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        execution_list = (
            spark._jsparkSession.sharedState().statusStore().executionsList()
        )
        return (
            execution_list.apply(index)
            for index in reversed(range(execution_list.size()))
        )

    plans = []
    previous_execution_id = next(
        (execution.executionId() for execution in iter_executions()), -1
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
    for execution in iter_executions():
        if execution.executionId() <= previous_execution_id:
            break
        plans.append(execution.physicalPlanDescription())


@pytest.fixture
def writes(monkeypatch) -> list[tuple]:
    """Capture the output path and DataFrame of every Parquet write, including intermediate writes."""
    captured = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path):
        captured.append((path, writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured


def get_last_write(writes, spec):
    return [df for path, df in writes if f"/{spec.layer}/{spec.name}/" in path][-1]


def test_daily_job_avoids_broadcasts_and_single_partition_sorts_on_large_tables(
    warehouse, tmp_path, writes, as_if_large
):
    for year in (2021, 2022):
        run_daily(
            warehouse,
            land(
                tmp_path / "in",
                f"acidentes_{year}.csv",
                "data_inversa;uf",
                f"{year}-05-01;SP",
            ),
        )
    for plan in (get_physical_plan(df) for _, df in writes):
        assert not re.search(
            "Broadcast|Cartesian|Python", plan
        ) and not SINGLE_PARTITION_SORT_PATTERN.search(plan), plan


def test_bronze_ingestion_does_not_shuffle_input_lines(warehouse, tmp_path, writes):
    ingest_years(warehouse, land(tmp_path / "in", "acidentes_2021.csv", "n", "1"))
    plan_above_scan, scan, _ = get_physical_plan(
        get_last_write(writes, BRONZE)
    ).partition("FileScan text")
    assert scan and "Exchange" not in plan_above_scan


def test_enqueueing_new_records_avoids_file_name_map_lookup(
    warehouse, tmp_path, writes
):
    ingest_years(warehouse, land(tmp_path / "in", "acidentes_2021.csv", "n", "1"))
    assert "keys: [acidentes_2021.csv]" not in get_physical_plan(
        get_last_write(writes, QUEUE)
    )
    assert warehouse.read(QUEUE, lineage=True).select("record_ids").collect() == [
        ([1],)
    ]


def test_cleaning_parses_each_record_once(warehouse, export, writes):
    replay_bronze(
        warehouse,
        export(acidentes_raw=[make_bronze_row(1, make_raw_record())]).read(BRONZE),
    )
    assert get_physical_plan(get_last_write(writes, SILVER)).count("from_json") == 1


def test_incremental_load_aggregates_only_new_facts_into_summary(
    warehouse, export, writes
):
    for key in (1, 2):
        load_star(warehouse, export(acidentes=[make_accident(key)]).read(SILVER))
    assert f"GreaterThan({FACTS.key},1)" in get_physical_plan(
        get_last_write(writes, STATE_YEAR_SUMMARY)
    )


def test_full_page_pushes_down_fact_key_range_and_location_filters(
    spark, export, writes
):
    facts = [make_fact(51, sk_localizacao=4), make_fact(52, sk_localizacao=6)]
    days = [make_calendar_day(1, "2021-01-01")]
    star = export(
        fato_acidente=facts,
        dim_tempo=days,
        dim_localizacao=[location(key) for key in range(9)],
    )
    with executed_plans(spark) as plans:
        assert page_by_cursor(star, limit=1, cursor="NTA=").count == 1
    key_range_pattern = (
        rf"GreaterThanOrEqual\({FACTS.key},51\), LessThanOrEqual\({FACTS.key},\d{{4}}\)"
    )
    assert (
        len(plans) == 2
        and all(re.search(key_range_pattern, plan) for plan in plans)
        and not writes
    )
    assert "In(sk_localizacao, [4,6])" in plans[0]


def test_load_scans_silver_three_times_even_when_locations_exceed_broadcast_threshold(
    spark, warehouse, export
):
    silver = export(
        acidentes=[make_accident(key, km=key) for key in range(10_000)]
    ).read(SILVER)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    ), executed_plans(spark) as plans:
        load_star(warehouse, silver)
    assert sum(f"/{SILVER.name}.parquet" in plan for plan in plans) == 3


def test_incremental_load_assigns_keys_without_reading_existing_files(
    warehouse, tmp_path
):
    """Overwrite the existing files with invalid bytes so that reading any of them would fail."""
    run_daily(
        warehouse,
        land(tmp_path / "in", "acidentes_2021.csv", "data_inversa;uf", "2021-05-01;SP"),
    )
    existing_files = {
        spec: warehouse.read(spec).inputFiles()
        for spec in (BRONZE, QUEUE, CONSUMED_MESSAGES, SILVER, FACTS)
    }

    def corrupt_files(*specs) -> None:
        for uri in (uri for spec in specs for uri in existing_files[spec]):
            Path(uri.removeprefix("file:")).write_bytes(b"junk")

    corrupt_files(QUEUE, CONSUMED_MESSAGES, SILVER, FACTS)
    ingest_years(
        warehouse,
        land(tmp_path / "in", "acidentes_2022.csv", "data_inversa;uf", "2022-05-01;SP"),
    )
    corrupt_files(BRONZE)
    consume_queue(warehouse)
    assert load_rows(warehouse, warehouse.read_years(SILVER, "2022".__eq__)) == 1
    assert warehouse.read_years(FACTS, "2022".__eq__).select(
        FACTS.key, "source_id"
    ).collect() == [(2, 2)]


def test_messages_delivered_once_skip_deduplication_aggregate(spark, warehouse, export):
    with executed_plans(spark) as plans:
        consume_queue(
            warehouse,
            export(
                queue_messages=[
                    make_message(1, [make_raw_record()]),
                    make_message(2, [make_raw_record()]),
                ]
            ),
        )
    assert plans and not any("first(body" in plan for plan in plans)


@pytest.mark.parametrize(
    "spec, folders", [(SILVER, 2), (BRONZE, 1)], ids=["by year", "in one folder"]
)
def test_compaction_sorts_small_partitions_and_writes_large_files_in_key_order(
    warehouse, export, writes, monkeypatch, spec, folders
):
    def list_files() -> list[Path]:
        return [
            Path(uri.removeprefix("file:")) for uri in warehouse.read(spec).inputFiles()
        ]

    keys = [i * 7 % 3000 for i in range(3000)]
    input_df = export(
        acidentes=[
            make_accident(key, data_inversa=f"{2020 + key % 2}-05-01") for key in keys
        ],
        acidentes_raw=[make_bronze_row(key, make_raw_record()) for key in keys],
    ).read(spec)
    warehouse.append(spec, input_df.repartition(3))
    monkeypatch.setattr(
        "milepost.sources.tables.SLICE_BYTES",
        sum(file.stat().st_size for file in list_files()) // 8,
    )
    writes.clear()
    assert warehouse.compact(spec) == (3 * folders, folders)

    sort_partition_dfs = [
        df.selectExpr("spark_partition_id() AS task")
        for _, df in writes
        if "Sort" in get_physical_plan(df)
    ]
    assert (
        max(
            count
            for df in sort_partition_dfs
            for _, count in df.groupBy("task").count().collect()
        )
        < len(keys) / 4
    )
    assert all(
        ids == sorted(ids)
        for ids in (pq.read_table(file)["id"].to_pylist() for file in list_files())
    )

    max_file_bytes = max(file.stat().st_size for file in list_files()) * 3 // 4
    assert warehouse.compact(spec, max_file_bytes).files_after > folders
    assert all(file.stat().st_size <= max_file_bytes for file in list_files())
    assert sorted(
        Path(warehouse.location(spec).removeprefix("file:")).rglob("*.parquet")
    ) == sorted(list_files())
    assert sorted(warehouse.read(spec).collect()) == sorted(input_df.collect())


def test_post_load_checks_push_down_filters_to_parquet(export):
    assert "Or(IsNull(sk_tempo),LessThan(mortos,0))" in get_physical_plan(
        run_post_load_checks(export())
    )
