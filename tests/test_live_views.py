from __future__ import annotations

import pytest
from milepost.schema import BRONZE, QUEUE, SILVER
from milepost.streaming.alerts import HOTSPOT_ALERTS, raise_alerts
from milepost.streaming.consumer import consume_queue
from milepost.streaming.live_views import (
    DAILY_STATE_TOTALS,
    LATEST_VERSIONS,
    ROAD_ACTIVITY,
    accident_bursts,
)
from milepost.streaming.trimming import trim_queue
from tests.rows import (
    make_accident,
    make_bronze_row,
    make_fact,
    location,
    make_message,
    make_raw_record,
    collect_sorted,
)


def append_rows(warehouse, export, spec, *rows):
    warehouse.append(spec, export(**{spec.name: rows}).read(spec))
    return warehouse


def test_late_arriving_accident_merges_two_bursts(warehouse, export):
    def append_and_get_bursts(*times):
        accidents = [
            make_accident(int(time.replace(":", "")), horario=time) for time in times
        ]
        ROAD_ACTIVITY.follow(
            warehouse, append_rows(warehouse, export, SILVER, *accidents)
        )
        return collect_sorted(
            accident_bursts(ROAD_ACTIVITY.read(warehouse)), "accidents"
        )

    assert append_and_get_bursts(
        "01:00:00", "01:30:00", "02:29:59", "03:29:59", "03:40:00", "04:00:00"
    ) == [(3,), (3,)]
    assert append_and_get_bursts("03:00:00") == [(7,)]


def test_view_is_rebuilt_when_source_is_replaced(warehouse, export):
    ROAD_ACTIVITY.follow(
        append_rows(
            warehouse,
            export,
            SILVER,
            make_accident(1),
            make_accident(2),
            make_accident(3, br="116"),
        )
    )
    warehouse.replace(SILVER, warehouse.read(SILVER).filter("id = 1"))
    ROAD_ACTIVITY.follow(append_rows(warehouse, export, SILVER, make_accident(4)))
    assert collect_sorted(ROAD_ACTIVITY.read(warehouse), "br", "accidents") == [
        ("101", 2)
    ]


def test_redelivered_message_does_not_duplicate_alerts(warehouse, export):
    star = export(
        fato_acidente=[make_fact(1, mortos=1), make_fact(2, mortos=5)],
        dim_localizacao=[location(1, km=10)],
    )
    records = [
        make_raw_record(br=101, km=km, mortos=deaths)
        for km, deaths in (("19,9", 1), ("20", 1), ("15", 0))
    ]
    for _ in range(2):
        raise_alerts(
            warehouse,
            append_rows(warehouse, export, QUEUE, make_message(1, records)),
            star,
        )
    alerts = warehouse.read(HOTSPOT_ALERTS)
    assert collect_sorted(
        alerts, "message_id", "record_no", "km_start", "known_fatal"
    ) == [(1, 1, 10, 2)]


def test_totals_and_alerts_count_messages_exactly_once_across_queue_trim(
    warehouse, export
):
    star = export(
        fato_acidente=[make_fact(1, mortos=1), make_fact(2, mortos=5)],
        dim_localizacao=[location(1, km=10)],
    )
    first_message, second_message = (
        make_message(key, [make_raw_record(br=101, km=15, mortos=key)])
        for key in (1, 2)
    )

    def refresh_totals_and_alerts() -> tuple[list, list]:
        DAILY_STATE_TOTALS.follow(warehouse)
        raise_alerts(warehouse, star=star)
        return collect_sorted(
            DAILY_STATE_TOTALS.read(warehouse), "total_mortos"
        ), collect_sorted(warehouse.read(HOTSPOT_ALERTS), "mortos")

    append_rows(warehouse, export, QUEUE, first_message)
    refresh_totals_and_alerts()
    consume_queue(append_rows(warehouse, export, QUEUE, second_message))
    assert trim_queue(warehouse) == 1
    append_rows(warehouse, export, QUEUE, first_message)
    assert refresh_totals_and_alerts() == ([(3,)], [(1,), (2,)])
    assert trim_queue(warehouse) == 0
