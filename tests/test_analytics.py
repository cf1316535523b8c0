"""Boundary cases for the analytics rules, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from milepost.analytics import incidents, maps, segments, timing
from milepost.schema import SILVER
from tests.rows import make_accident, collect_sorted


def make_silver(export, *rows: dict):
    return export(
        acidentes=[make_accident(key, **row) for key, row in enumerate(rows, start=1)]
    ).read(SILVER)


def test_secondary_accidents_match_across_midnight_but_not_at_same_timestamp(export):
    silver_df = make_silver(
        export,
        {"horario": "23:30:00"},
        {"horario": "23:30:00"},
        {"data_inversa": "2021-03-02", "horario": "00:30:00", "km": 12},
        {"data_inversa": "2021-03-02", "horario": "00:30:01", "km": "9.999"},
    )
    assert incidents.find_secondary_accidents(silver_df).collect() == [(3, 2, 1, 3600)]


def test_stretch_includes_start_and_excludes_end(export):
    silver_df = make_silver(
        export, *({"km": km} for km in ("-1", "3", "7.999", "8", "8"))
    )
    assert collect_sorted(
        segments.find_densest_stretches(silver_df), "km_start", "accidents"
    ) == [(Decimal("7.999"), 3)]


def test_coordinates_are_interpolated_between_medians_without_extrapolation(export):
    known_points = [(0, -10), (0, -10), (0, 80), (40, -14)]
    geolocated_rows = (
        {"km": km, "latitude": latitude, "longitude": -50}
        for km, latitude in known_points
    )
    result_df = maps.interpolate_coordinates(
        make_silver(export, *geolocated_rows, {"km": 10}, {"km": 40}, {"km": 41})
    )
    expected = [(5, 0, 40, -11), (6, 40, 40, -14), (7, 40, None, None)]
    assert (
        collect_sorted(result_df, "id", "km_below", "km_above", "latitude") == expected
    )


def test_spike_detection_requires_four_weeks_of_history(export):
    day_offsets = [0, 27, 27, 27, 70, 70, 120]
    silver_df = make_silver(
        export,
        *(
            {"data_inversa": date(2021, 1, 1) + timedelta(days=offset)}
            for offset in day_offsets
        ),
    )
    assert collect_sorted(
        timing.detect_daily_spikes(silver_df), "data_inversa", "accidents"
    ) == [(date(2021, 3, 12), 2)]


def test_night_is_flagged_only_on_segment_where_overrepresented(export):
    baseline_rows = [
        {"km": 10 * segment, "fase_dia": phase}
        for segment in range(9)
        for phase in ["Dia"] * 9 + ["Noite"]
    ]
    mostly_night_rows = [
        {"km": 95, "fase_dia": phase}
        for phase in ["Noite"] * 9 + ["Dia", "Ignorado", None]
    ]
    result_df = segments.find_overrepresented_factors(
        make_silver(export, *baseline_rows, *mostly_night_rows)
    )
    assert collect_sorted(
        result_df, "km_start", "trait", "accidents", "segment_accidents"
    ) == [(90, "Noite", 9, 10)]
