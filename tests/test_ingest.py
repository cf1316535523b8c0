from __future__ import annotations

import json
import os

import pytest
from milepost.plans.ingest import ingest_years, unpack_fields
from milepost.schema import BRONZE, CSV_LINES, INGESTED_FILES, QUEUE, RUN_LEDGER
from milepost.sources.delimited import open_files
from milepost.sources.landing import StagedFiles, LandedFile, list_files
from milepost.streaming.layers import ingest_arrivals
from tests.conftest import settings
from tests.rows import land, collect_sorted


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def values(warehouse) -> list[list]:
    fields_df = unpack_fields(warehouse.read(BRONZE, lineage=True))
    return [
        row[-1]
        for row in collect_sorted(
            fields_df, "source_file", "row_ordinal", "field_values"
        )
    ]


def read_messages(warehouse) -> list[list[dict]]:
    return [
        json.loads(body)
        for _, body in collect_sorted(warehouse.read(QUEUE), "message_id", "body")
    ]


def test_short_lines_are_padded_and_long_lines_are_dropped(warehouse, landing):
    lines = [
        "",
        "a;b",
        "1",
        "1;2;3",
        "1;2;",
        '"x;y";"diz ""ã"""',
        "",
        "NA;(null)",
        " NA;",
        "a;b",
    ]
    ingest_years(warehouse, land(landing, "acidentes_2021.csv", *lines))
    assert values(warehouse) == [
        ["1", None],
        ["x;y", 'diz "ã"'],
        [None, "(null)"],
        [" NA", None],
        ["a", "b"],
    ]


def test_bronze_json_keeps_nulls_and_accents_and_adds_lineage(warehouse, landing):
    ingest_years(
        warehouse, land(landing, "lote/acidentes_2022.csv", "Município;br", "SÃO A;")
    )
    (row,) = warehouse.read(BRONZE).collect()
    assert (
        row.raw_data
        == '{"Município":"SÃO A","br":null,"_source_year":"2022","_source_file":"acidentes_2022.csv"}'
    )
    assert (row.id, row.source_file) == (
        1,
        "lote/acidentes_2022.csv",
    ) and row.ingested_at


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_row_ordinals_are_preserved_across_splits_of_multiple_files(
    spark, warehouse, landing, broadcast_limit
):
    row_counts = {
        f"lote{number}/acidentes_2021.csv": 37 * number for number in range(1, 8)
    }
    for name, row_count in row_counts.items():
        land(
            landing,
            name,
            "n",
            *(
                line
                for index in range(row_count)
                for line in (str(index + 1), "too;long")
            ),
        )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(
        spark,
        {**small_split_conf, "spark.sql.autoBroadcastJoinThreshold": broadcast_limit},
    ):
        assert [
            ingest_years(warehouse, str(landing), max_records=limit)
            for limit in (120, 0)
        ] == [702, 334]
    actual = collect_sorted(
        unpack_fields(warehouse.read(BRONZE, lineage=True)),
        "source_file",
        "row_ordinal",
        "field_values",
    )
    assert actual == [
        (name, ordinal, [str(ordinal)])
        for name, row_count in row_counts.items()
        for ordinal in range(1, row_count + 1)
    ]


@pytest.mark.parametrize(
    "lines",
    [["", ""], ["a;b"], ["a", "too;long"]],
    ids=["blank", "header", "all dropped"],
)
def test_file_without_records_is_marked_ingested_with_zero_rows(
    warehouse, landing, lines
):
    assert ingest_years(warehouse, land(landing, "acidentes_2021.csv", *lines)) == 0
    assert collect_sorted(warehouse.read(INGESTED_FILES), "last_ordinal") == [
        (0,)
    ] and not read_messages(warehouse)


def test_read_fails_when_file_has_more_lines_than_counted(spark, landing):
    land(landing, "a.csv", "n", "1234")
    ordinal_ranges_df = spark.sql(
        "SELECT 'a.csv' AS source_file, 1 AS first_ordinal, 9 AS last_ordinal"
    )
    with open_files(
        spark, [LandedFile(*list_files(spark, str(landing)).first())]
    ) as files:
        land(landing, "a.csv", "n", "1", "2")
        with pytest.raises(Exception, match="changed while it was being read"):
            files.records(ordinal_ranges_df).collect()


def test_order_is_preserved_across_input_splits_and_messages(spark, warehouse, landing):
    lines = [
        line
        for number in range(1001)
        for line in (str(number), "too;long")[: 1 + (number % 7 == 0)]
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        ingest_years(
            warehouse, land(landing, "acidentes_2021.csv", *[""] * 400, "n", *lines)
        )
    assert collect_sorted(
        warehouse.read(BRONZE, lineage=True), "id", "row_ordinal"
    ) == [(n, n) for n in range(1, 1002)]
    assert [len(records) for records in read_messages(warehouse)] == [500, 500, 1]
    assert [
        int(record["n"]) for records in read_messages(warehouse) for record in records
    ] == list(range(1001))


def test_missing_and_zero_byte_files_are_recorded_as_non_fatal_errors(
    warehouse, landing
):
    land(landing, "acidentes_2022.csv")
    assert (
        ingest_years(warehouse, land(landing, "acidentes_2021.csv", "n", "1", "2")) == 2
    )
    ledger_df = warehouse.read(RUN_LEDGER).filter("duration_s IS NULL")
    assert collect_sorted(ledger_df, "source_year", "row_count", "error_type") == [
        ("2021", 2, None),
        ("2022", None, "empty_file"),
        ("2023", None, "missing_file"),
    ]


def test_ingest_without_matching_files_raises_and_records_error(warehouse, landing):
    with pytest.raises(FileNotFoundError):
        ingest_years(
            warehouse, land(landing, "acidentes_2020.csv", "n", "1"), years=[2021]
        )
    assert collect_sorted(
        warehouse.read(RUN_LEDGER).filter("duration_s >= 0"), "error_type"
    ) == [("FileNotFoundError",)]


def test_list_files_is_empty_for_missing_landing_folder(spark, landing):
    assert list_files(spark, str(landing)).isEmpty()


def test_ingest_resumes_after_max_records_and_picks_up_appended_rows(
    warehouse, landing
):
    folder = land(landing, "acidentes_2021.csv", "n", "1", "x;y", "1", "3")
    assert [
        ingest_years(warehouse, folder, max_records=limit) for limit in (2, 2, 0, 0)
    ] == [2, 0, 1, 0]
    land(landing, "acidentes_2021.csv", "n", "1", "x;y", "1", "3", "4")
    assert ingest_years(warehouse, folder) == 1
    assert values(warehouse) == [["1"], ["1"], ["3"], ["4"]]
    assert [
        record["n"] for records in read_messages(warehouse) for record in records
    ] == ["1", "1", "3", "4"]


def test_stream_ingests_each_new_file_once(warehouse, landing):
    ingest_arrivals(warehouse, land(landing, "b.csv", "n", "1"))
    ingest_arrivals(warehouse, land(landing, "a.csv", "m;n", "2;3"))
    ingest_arrivals(warehouse, str(landing))
    assert collect_sorted(warehouse.read(BRONZE), "id", "source_file") == [
        (1, "b.csv"),
        (2, "a.csv"),
    ]


def test_ingest_preserves_arbitrary_archived_file_names(warehouse, export, landing):
    names = [
        "",
        "_a.csv",
        "a",
        "a.csv",
        "a.csv.gz",
        "a.csv/b.csv",
        "a/part-1.csv",
        "x=1/{ã}*: 100%.csv",
    ]
    lines = [
        {"line_id": line_id, "source_file": name, "line": b"n"}
        for line_id, name in enumerate(names * 2)
    ]
    StagedFiles(export(csv_lines=lines).read(CSV_LINES), str(landing)).land()
    ingest_arrivals(warehouse, str(landing))
    assert collect_sorted(warehouse.read(BRONZE), "source_file") == [
        (name,) for name in names
    ]


def test_landing_archived_lines_preserves_bytes_and_prevents_path_traversal(
    spark, export, landing
):
    archive = [("lote/a.csv", b"\xe3;b"), ("lote/a.csv", b""), ("lote/a.csv", b"c")]
    archive += [("empty.csv", None), ("../x", b"d")]
    lines = [
        {"line_id": line_id, "source_file": name, "line": line}
        for line_id, (name, line) in enumerate(archive)
    ]
    StagedFiles(export(csv_lines=lines[::-1]).read(CSV_LINES), str(landing)).land()
    assert (landing / "lote/a.csv").read_bytes() == b"\xe3;b\n\nc\n"
    assert collect_sorted(list_files(spark, str(landing)), "name", "size") == [
        ("../x", 2),
        ("empty.csv", 0),
        ("lote/a.csv", 7),
    ]
    assert list(landing.parent.iterdir()) == [landing]


def test_verify_detects_content_change_with_same_size_and_mtime(warehouse, landing):
    def write_with_fixed_mtime(line: str) -> str:
        folder = land(landing, "acidentes_2021.csv", "n", line)
        os.utime(landing / "acidentes_2021.csv", (0, 10**9))
        return folder

    ingest_years(warehouse, write_with_fixed_mtime("1"))
    assert [
        ingest_years(warehouse, write_with_fixed_mtime("2"), verify=verify)
        for verify in (False, True, True)
    ] == [0, 1, 0]
