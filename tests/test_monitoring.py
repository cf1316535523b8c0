from __future__ import annotations

from datetime import timedelta

import pytest

from milepost.monitoring.ledger import LOAD, Run, recorded_stage
from milepost.monitoring.metrics import metrics_text
from milepost.monitoring.reports import completeness_drift
from milepost.schema import RUN_LEDGER, SILVER
from tests.rows import NOON, make_accident, make_message, collect_sorted


def make_ledger_entry(key: int, **overrides) -> dict:
    return {
        "entry_id": key,
        "run_id": 1,
        "stage": "load",
        "attempt": 1,
        "finished_at": NOON,
        **overrides,
    }


def test_failed_stage_is_recorded_with_partial_progress(warehouse):
    with pytest.raises(KeyError), recorded_stage(
        warehouse, LOAD, Run(7, attempt=2)
    ) as report:
        report.rows(5)
        report.errors("odd_row", 2)
        raise KeyError("lost")
    ledger = (
        warehouse.read(RUN_LEDGER)
        .filter("run_id = 7 AND attempt = 2")
        .orderBy("entry_id")
        .collect()
    )
    assert [
        (row.row_count, row.error_type, row.duration_s is not None) for row in ledger
    ] == [
        (5, None, False),
        (None, "odd_row", False),
        (None, "odd_row", False),
        (None, "KeyError", True),
    ]


def test_metrics_text_escapes_labels_and_lists_buckets_in_order(export):
    ledger = [
        make_ledger_entry(1, duration_s=7.5),
        make_ledger_entry(1, duration_s=7.5),
        make_ledger_entry(2, error_type='a "b"\\\n'),
    ]
    lines = metrics_text(
        export(run_ledger=ledger, queue_messages=[make_message(1, [])] * 2)
    ).splitlines()
    assert r'milepost_errors_total{stage="load",error_type="a \"b\"\\\n"} 1.0' in lines
    assert (
        f'milepost_last_success_timestamp_seconds{{stage="load"}} {NOON.timestamp()}'
        in lines
    )
    assert "milepost_queue_depth 1.0" in lines
    buckets = [line.partition("le=")[2] for line in lines if "_bucket" in line]
    assert (
        buckets[:3] == ['"1.0"} 0.0', '"5.0"} 0.0', '"10.0"} 1.0']
        and buckets[-1] == '"+Inf"} 1.0'
    )


def test_completeness_drift_flags_only_the_field_that_becomes_null(export):
    baseline_rows = [
        make_accident(
            key, uop="A" if key else None, processed_at=NOON - timedelta(days=40)
        )
        for key in range(40)
    ]
    current_rows = [make_accident(key, uop=None) for key in range(40, 60)]
    drift = completeness_drift(
        export(acidentes=baseline_rows + current_rows).read(SILVER)
    )
    assert collect_sorted(
        drift.filter("drifted"), "month_start", "field_name", "missing"
    ) == [(NOON.date(), "uop", 20)]
