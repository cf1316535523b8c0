from __future__ import annotations

import pytest

from milepost.quality.coordinates import find_misplaced_accidents
from milepost.quality.corrections import resend_inflation
from milepost.quality.gate import QualityError, enforce, run_post_load_checks
from milepost.quality.spelling import detect_spelling_variants
from milepost.schema import BRONZE, SILVER
from tests.rows import (
    make_accident,
    make_bronze_row,
    make_fact,
    make_raw_record,
    collect_sorted,
)


def test_quality_gate_passes_valid_tables(export):
    tables = export(
        acidentes=[make_accident(1)],
        fato_acidente=[make_fact(1, ilesos=-1, sk_tempo=99)],
    )
    assert len(enforce(run_post_load_checks(tables))) == 3


def test_quality_gate_reports_all_failures_and_retains_all_results(export):
    with pytest.raises(QualityError) as exc_info:
        enforce(
            run_post_load_checks(
                export(fato_acidente=[make_fact(1, mortos=-1), make_fact(2, mortos=-3)])
            )
        )
    assert "negative_deaths (observed 2)" in str(exc_info.value)
    assert "silver_not_empty (observed 0)" in str(exc_info.value)
    assert (
        "fact_without_date" not in str(exc_info.value)
        and len(exc_info.value.results) == 3
    )


def test_spelling_variants_are_normalized_with_full_unicode_decomposition(export):
    composed = "\N{HANGUL SYLLABLE GA}"
    decomposed = "\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}"
    municipalities = [composed, composed, decomposed, "São\xa0 A", "sao a", "Søo a"]
    silver_df = export(
        acidentes=[
            make_accident(key, municipio=name)
            for key, name in enumerate(municipalities)
        ]
    ).read(SILVER)
    preferred = dict(
        collect_sorted(detect_spelling_variants(silver_df), "spelling", "preferred")
    )
    assert preferred == {
        composed: composed,
        decomposed: composed,
        "São\xa0 A": "São\xa0 A",
        "sao a": "São\xa0 A",
    }


def test_misplaced_coordinates_get_proposed_corrections_for_swap_and_sign_errors(
    export,
):
    coordinates = [
        (-23, -46),
        (-23, -46),
        (-20, -44),
        (-46, -23),
        (23, -46),
        (23, 46),
        (70, 10),
        (0, 0),
        (None, 5),
    ]
    rows = [
        make_accident(key, latitude=lat, longitude=lon)
        for key, (lat, lon) in enumerate(coordinates)
    ]
    misplaced_df = find_misplaced_accidents(export(acidentes=rows).read(SILVER))
    assert collect_sorted(
        misplaced_df, "id", "slip", "proposed_latitude", "proposed_longitude"
    ) == [
        (3, "swapped", -23, -46),
        (4, "latitude_sign", -23, -46),
        (5, "both_signs", -23, -46),
        (6, None, None, None),
    ]


def test_resent_accident_is_counted_once_in_state_of_latest_version(export):
    records = [
        make_raw_record(id=7, mortos=1),
        make_raw_record(id="7", mortos=2, uf="MG"),
        make_raw_record(mortos=4),
        make_raw_record(mortos=4),
    ]
    inflation_df = resend_inflation(
        export(
            acidentes_raw=[
                make_bronze_row(*indexed_record)
                for indexed_record in enumerate(records)
            ]
        ).read(BRONZE)
    )
    assert collect_sorted(inflation_df, *inflation_df.columns) == [
        (2021, "MG", 1, 1, 2, 2),
        (2021, "SP", 3, 2, 9, 8),
    ]
