"""Tests for the queue consumer. The malformed message bodies are synthetic."""

from __future__ import annotations

import json
import os
import time
from pathlib import Path

from milepost.monitoring.ledger import Run
from milepost.monitoring.reports import error_counts, row_totals
from milepost.plans.backups import backup_folder
from milepost.plans.ingest import ingest_years
from milepost.schema import (
    BRONZE,
    QUEUE,
    CONSUMED_MESSAGES,
    REJECTED_MESSAGES,
    RUN_LEDGER,
    SILVER,
)
from milepost.streaming.consumer import consume_queue, quarantine_bad_messages
from milepost.streaming.messages import validate_messages, salvage_records
from tests.rows import land, make_message, make_raw_record, collect_sorted

TRUNCATED_JSON = '[{"uf": "SP"}, {"uf'


def test_validation_assigns_expected_error_types(export):
    expected_errors = {
        **dict.fromkeys(["[]", " [ {} ]\n", '[{"a": [1.50, {"b": 2}]}]']),
        **dict.fromkeys([None, ""], "empty_body"),
        **dict.fromkeys(
            [
                " ",
                TRUNCATED_JSON,
                "[] x",
                "[],[]",
                "[]]",
                "[{},]",
                "[{'a': 1}]",
                '[{"a": NaN}]',
            ],
            "invalid_json",
        ),
        **dict.fromkeys(
            ["{}", "[1]", "[{}, null]", '[""]', "[[]]", "null", '"text"', "1.50"],
            "not_records",
        ),
    }
    queue = export(
        queue_messages=[
            make_message(message_id, body)
            for message_id, body in enumerate(expected_errors)
        ]
    )
    assert (
        dict(collect_sorted(validate_messages(queue.read(QUEUE)), "body", "error_type"))
        == expected_errors
    )


def test_bad_message_is_quarantined_and_others_are_loaded_backed_up_and_recorded(
    spark, warehouse, export
):
    first_message = make_message(
        1, [make_raw_record(), make_raw_record(data_inversa=None), make_raw_record()]
    )
    queue = export(
        queue_messages=[
            make_message(3, [make_raw_record()]),
            first_message,
            make_message(2, TRUNCATED_JSON),
            first_message,
        ]
    )
    run = Run()
    result = consume_queue(warehouse, queue, run=run)

    assert (result.silver_rows, result.good_messages, result.rejected) == (
        3,
        2,
        {"invalid_json": 1},
    )
    silver_df = warehouse.read(SILVER, lineage=True)
    assert collect_sorted(silver_df, "id", "message_id", "record_no") == [
        (1, 1, 1),
        (2, 1, 3),
        (3, 3, 1),
    ]
    assert collect_sorted(warehouse.read(REJECTED_MESSAGES), "message_id", "body") == [
        (2, TRUNCATED_JSON)
    ]
    assert spark.read.parquet(backup_folder(warehouse, run)).count() == 3
    assert collect_sorted(
        row_totals(warehouse.read(RUN_LEDGER)), "stage", "total_rows"
    ) == [("transform", 3)]
    assert collect_sorted(
        error_counts(warehouse.read(RUN_LEDGER)), "error_type", "errors"
    ) == [("invalid_json", 1)]


def test_records_in_one_message_can_have_different_field_names(warehouse, export):
    date_field = {" Data Inversa ": "2021-05-01"}
    records = [
        {**date_field, "UF": "SP"},
        {"UF": "MG", **date_field},
        {},
        {**date_field, "br": "RJ"},
        {**date_field, "UF": "BA"},
    ]
    consume_queue(warehouse, export(queue_messages=[make_message(1, records)]))
    assert collect_sorted(warehouse.read(SILVER), "id", "uf") == [
        (1, "SP"),
        (2, "MG"),
        (3, None),
        (4, "BA"),
    ]


def test_no_backup_is_written_without_valid_messages(warehouse, export, tmp_path):
    consume_queue(warehouse, export(queue_messages=[make_message(1, TRUNCATED_JSON)]))
    assert not Path(tmp_path, "warehouse", "backups").exists()


def test_run_stops_as_soon_as_max_messages_is_reached(warehouse, export):
    bodies = [
        [make_raw_record()],
        TRUNCATED_JSON,
        [],
        TRUNCATED_JSON,
        [make_raw_record()],
    ]
    queue = export(
        queue_messages=[
            make_message(message_id, body)
            for message_id, body in enumerate(bodies, start=1)
        ]
    )
    consume_queue(warehouse, queue, max_messages=2)
    assert collect_sorted(
        warehouse.read(CONSUMED_MESSAGES), "message_id", "status"
    ) == [(1, "loaded"), (2, "rejected"), (3, "loaded")]
    assert consume_queue(warehouse, queue).good_messages == 1
    assert (
        warehouse.read(SILVER).count(),
        warehouse.read(CONSUMED_MESSAGES).count(),
    ) == (2, 5)


def test_quarantine_counts_each_rejected_message_once(warehouse, export):
    deliveries_df = export(
        queue_messages=[
            make_message(1, ""),
            make_message(1, ""),
            make_message(2, "{}"),
            make_message(3, []),
        ]
    ).read(QUEUE)
    assert quarantine_bad_messages(warehouse, deliveries_df) == {
        "empty_body": 1,
        "not_records": 1,
    }
    assert quarantine_bad_messages(warehouse, deliveries_df) == {}
    assert collect_sorted(
        warehouse.read(REJECTED_MESSAGES), "message_id", "deliveries"
    ) == [(1, 2), (2, 1)]


def test_consecutive_bad_messages_do_not_count_toward_max_messages(warehouse, export):
    bodies = [TRUNCATED_JSON] * 30 + [[make_raw_record()]] * 3
    result = consume_queue(
        warehouse,
        export(queue_messages=[make_message(*entry) for entry in enumerate(bodies)]),
        2,
    )
    assert (result.good_messages, result.rejected.total()) == (2, 30)


def test_complete_records_are_salvaged_from_truncated_message(warehouse, export):
    full_body = json.dumps(
        [
            make_raw_record(municipio='"}, {'),
            make_raw_record(data_inversa=None),
            make_raw_record(municipio="B"),
            make_raw_record(),
        ]
    )
    bodies = [full_body[:-3], full_body, full_body[:9], "plain text"]
    quarantine_bad_messages(
        warehouse,
        export(
            queue_messages=[make_message(*entry) for entry in enumerate(bodies)]
        ).read(QUEUE),
    )
    salvaged_df = salvage_records(warehouse.read(REJECTED_MESSAGES))
    assert collect_sorted(salvaged_df, "message_id", "record_no", "municipio") == [
        (0, 1, '"}, {'),
        (0, 3, "B"),
    ]


def test_new_file_with_month_old_mtime_is_consumed(warehouse, export):
    def enqueue_message(message_id: int) -> set[str]:
        existing_files = set(warehouse.read(QUEUE).inputFiles())
        warehouse.append(
            QUEUE, export(queue_messages=[make_message(message_id, [])]).read(QUEUE)
        )
        return set(warehouse.read(QUEUE).inputFiles()) - existing_files

    enqueue_message(1)
    consume_queue(warehouse)
    for uri in enqueue_message(2):
        os.utime(uri.removeprefix("file:"), (0, time.time() - 30 * 86400))
    enqueue_message(3)
    consume_queue(warehouse)
    assert collect_sorted(warehouse.read(CONSUMED_MESSAGES), "message_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_messages_with_same_id_from_different_producers_are_all_loaded(
    warehouse, export, tmp_path
):
    ingest_years(
        warehouse,
        land(tmp_path / "in", "acidentes_2021.csv", "data_inversa;uf", "2021-01-01;AC"),
    )
    warehouse.append(
        QUEUE,
        export(queue_messages=[make_message(1, [make_raw_record(uf="BA")])]).read(
            QUEUE
        ),
    )
    external_queue = export(
        queue_messages=[make_message(1, [make_raw_record(uf="CE")])]
    )
    for queue in (warehouse, external_queue, external_queue):
        consume_queue(warehouse, queue)
    assert collect_sorted(warehouse.read(SILVER), "id", "uf") == [
        (1, "AC"),
        (2, "BA"),
        (3, "CE"),
    ]
