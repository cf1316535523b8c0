from __future__ import annotations

import json

import pytest

from milepost.cli import main
from milepost.monitoring.reports import run_outcomes
from milepost.schema import RUN_LEDGER
from milepost.streaming.live_views import ROAD_ACTIVITY
from tests.rows import land, collect_sorted


@pytest.fixture
def milepost(spark, warehouse):
    return lambda *args: main(["--warehouse", warehouse.root, *args], spark)


def test_separately_invoked_stages_share_one_run_and_populate_reports(
    milepost, warehouse, tmp_path, capsys
):
    lines = [
        "data_inversa;uf;causa_acidente;km",
        "1/2/2019;sp;Distração;1,5",
        "2/2/2019;mg;Sono;",
        "3/2/2019;mg;Sono;",
    ]
    landing = land(tmp_path / "in", "acidentes_2019.csv", *lines)
    for stage in (
        ["ingest", landing, "--years", "2019", "--max-records", "2"],
        ["transform"],
        ["load"],
        ["check"],
    ):
        assert milepost(*stage, "--run-id", "5") == 0
    assert collect_sorted(
        run_outcomes(warehouse.read(RUN_LEDGER)), "run_id", "status", "rows_loaded"
    ) == [(5, "succeeded", 2)]

    milepost("accidents", "--uf", "sp", "--limit", "1")
    milepost("top-causes", "--year", "2019")
    page, causes = map(json.loads, capsys.readouterr().out.splitlines())
    assert (page["count"], page["next_cursor"], page["items"][0]["km"]) == (
        1,
        "MQ==",
        1.5,
    )
    assert [item["causa_acidente"] for item in causes["items"]] == ["Distração", "Sono"]


def test_failure_prints_error_and_sets_exit_code(milepost, capsys):
    assert milepost("check") == 1
    assert "silver_not_empty" in capsys.readouterr().err


def test_jobs_run_on_loaded_warehouse(spark, milepost, warehouse, tmp_path, capsys):
    lines = [
        "data_inversa;horario;uf;br;km;mortos",
        *["2021-02-01;10:00:00;SP;101;15;1"] * 3,
    ]
    assert milepost("daily", land(tmp_path / "in", "acidentes_2021.csv", *lines)) == 0
    for job in (
        ["follow", "road_activity"],
        ["compact", "acidentes"],
        ["load-arrivals"],
        ["follow", "road_activity"],
    ):
        assert milepost(*job) == 0
    assert collect_sorted(ROAD_ACTIVITY.read(warehouse), "accidents") == [(3,)]

    assert milepost("analyze", "critical_road_segments", str(tmp_path / "out")) == 0
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out")), "km_start", "total_mortos"
    ) == [(10, 3)]
    milepost("metrics")
    metrics = capsys.readouterr().out.splitlines()
    assert (
        'milepost_rows_total{stage="load"} 3.0' in metrics
        and "milepost_queue_depth 0.0" in metrics
    )


def test_export_database_requires_jdbc_url(milepost, capsys):
    assert milepost("export-database") == 1
    assert "spark.milepost.jdbc.url" in capsys.readouterr().err
