from __future__ import annotations

from datetime import date

import pytest

from milepost import schema
from milepost.monitoring.reports import row_totals, run_outcomes
from milepost.plans import repair
from milepost.plans.aggregates import AGGREGATES
from milepost.plans.cleaning import replay_bronze
from milepost.plans.daily import run_daily
from milepost.plans.dimensions import (
    CAUSE,
    CONDITION,
    DATE,
    LOCATION,
    with_natural_keys,
)
from milepost.plans.load import load_star
from milepost.plans.star import read_date_range
from milepost.quality.gate import QualityError
from milepost.quality.keys import run_foreign_key_checks, run_unique_key_checks
from milepost.schema import FACTS, RUN_LEDGER, SILVER, STAR_TABLES, STATE_YEAR_SUMMARY
from milepost.sources.tables import Warehouse
from milepost.streaming.layers import load_arrivals
from tests.rows import (
    make_accident,
    make_bronze_row,
    make_calendar_day,
    make_fact,
    land,
    location,
    make_raw_record,
    collect_sorted,
)


@pytest.fixture
def extend(warehouse, export):
    return lambda dimension, *rows: dimension.extend(
        warehouse, with_natural_keys(export(acidentes=rows).read(SILVER))
    )


def test_existing_dimension_members_keep_surrogate_keys(warehouse, extend):
    def make_accidents(*causes):
        return (
            make_accident(key, causa_acidente=cause) for key, cause in enumerate(causes)
        )

    assert extend(CAUSE, *make_accidents("c", "b", "nan", "", None)) == 2
    assert extend(CAUSE, *make_accidents("a", "b")) == 1
    assert extend(CAUSE, *make_accidents("a", "b")) == 0
    assert sorted(warehouse.read(CAUSE.table).collect()) == [
        (1, "b", None),
        (2, "c", None),
        (3, "a", None),
    ]


def test_date_dimension_pairs_iso_week_with_calendar_year(warehouse, extend):
    extend(DATE, make_accident(1, data_inversa="2022-01-01"))
    (date_row,) = warehouse.read(DATE.table).collect()
    assert date_row == (
        1,
        date(2022, 1, 1),
        2022,
        1,
        1,
        "January",
        52,
        1,
        5,
        "Saturday",
        True,
    )


def test_location_dimension_uses_first_accident_attributes_and_null_safe_keys(
    warehouse, extend
):
    accidents = (
        make_accident(2, br=None, latitude=-20, uop="later"),
        make_accident(1, br=None, uop="first"),
        make_accident(3, uf=None),
    )
    assert [extend(LOCATION, *accidents) for _ in range(2)] == [1, 0]
    assert collect_sorted(warehouse.read(LOCATION.table), "br", "uop", "latitude") == [
        (None, "first", None)
    ]


def test_null_condition_maps_to_unknown_member(extend):
    assert (
        extend(
            CONDITION,
            make_accident(1, fase_dia=None),
            make_accident(2, fase_dia="Ignorado"),
        )
        == 1
    )


def test_loading_empty_silver_is_a_noop(warehouse, tmp_path):
    assert load_star(warehouse) == 0
    assert not (tmp_path / "warehouse" / "gold").exists()


def test_replayed_stream_batch_leaves_star_schema_unchanged(warehouse, export):
    source = export(acidentes=[make_accident(1), make_accident(2, km=3)])
    load_star(warehouse, source.read(SILVER))
    before = [sorted(warehouse.read(spec).collect()) for spec in STAR_TABLES]
    load_arrivals(warehouse, source)
    assert [sorted(warehouse.read(spec).collect()) for spec in STAR_TABLES] == before


def test_incremental_aggregates_match_full_recompute_across_loads_and_repair(
    warehouse, export
):
    def load_and_verify(*accidents):
        warehouse.append(SILVER, export(acidentes=accidents).read(SILVER))
        load_arrivals(warehouse)
        for aggregate in AGGREGATES:
            assert sorted(warehouse.read(aggregate.table).collect()) == sorted(
                aggregate.compute(warehouse).collect()
            )
        return collect_sorted(
            warehouse.read(STATE_YEAR_SUMMARY), "uf", "total_acidentes"
        )

    assert load_and_verify(make_accident(5, mortos=1), make_accident(6, mortos=1)) == [
        ("SP", 2)
    ]
    assert load_and_verify(
        make_accident(2), make_accident(9, uf="MG", causa_acidente="Animal")
    ) == [("MG", 1), ("SP", 3)]
    repair.remove_rerun_duplicates(warehouse)
    assert load_and_verify(make_accident(10, uf="MG")) == [("MG", 2), ("SP", 2)]


def test_failed_quality_check_does_not_roll_back_load(warehouse, tmp_path):
    with pytest.raises(QualityError, match="negative_deaths"):
        run_daily(
            warehouse,
            land(
                tmp_path / "in",
                "acidentes_2021.csv",
                "data_inversa;uf;mortos",
                "2021-01-01;MG;-1",
            ),
        )
    assert collect_sorted(warehouse.read(STATE_YEAR_SUMMARY), "uf", "total_mortos") == [
        ("MG", -1)
    ]
    assert collect_sorted(
        warehouse.read(RUN_LEDGER).filter("stage = 'quality'"), "error_type"
    ) == [("QualityError",)]


def test_deduplication_writes_repaired_tables_and_is_idempotent(warehouse, export):
    facts = [
        make_fact(1, source_id=2),
        make_fact(2, source_id=1),
        make_fact(3, source_id=None),
        make_fact(4, source_id=None),
    ]
    source = export(
        acidentes=[
            make_accident(1, br=None),
            make_accident(2, br=None),
            make_accident(3),
        ],
        fato_acidente=facts,
    )
    assert repair.remove_rerun_duplicates(warehouse, source).count() == 2
    assert collect_sorted(warehouse.read(SILVER), "id") == [(1,), (3,)]
    assert collect_sorted(warehouse.read(FACTS), "sk_acidente", "source_id") == [
        (1, 1),
        (3, None),
        (4, None),
    ]
    assert repair.remove_rerun_duplicates(warehouse).isEmpty()


def test_merging_duplicate_locations_remaps_fact_foreign_keys(warehouse, export):
    facts = [
        make_fact(key, sk_localizacao=location_key)
        for key, location_key in enumerate([1, 2, 9, None])
    ]
    source = export(
        dim_localizacao=[location(1, km=None, uop="kept"), location(2, km=None)],
        fato_acidente=facts,
    )
    repair.merge_duplicate_locations(warehouse, source)
    assert collect_sorted(warehouse.read(LOCATION.table), "sk_localizacao", "uop") == [
        (1, "kept")
    ]
    assert collect_sorted(warehouse.read(FACTS), "sk_acidente", "sk_localizacao") == [
        (0, 1),
        (1, 1),
        (2, 9),
        (3, None),
    ]


def test_road_number_variants_stay_merged_after_next_load(warehouse, export):
    rows = [
        make_accident(key, br=road)
        for key, road in enumerate(["716", "716.0", "716.05", "20.00"])
    ]
    warehouse.append(SILVER, export(acidentes=rows).read(SILVER))
    load_star(warehouse)
    assert collect_sorted(
        repair.merge_road_number_variants(warehouse), "facts_moved"
    ) == [(1,)]
    assert load_star(warehouse) == 0
    assert collect_sorted(warehouse.read(LOCATION.table), "br") == [
        ("20",),
        ("716",),
        ("716.05",),
    ]


@pytest.mark.parametrize(
    "mend, road, remaining",
    [
        (repair.remove_rerun_duplicates, "716", [1, 2]),
        (repair.merge_road_number_variants, "716.0", [1, 2, 3]),
    ],
)
def test_repair_rewrites_only_affected_partition_and_is_idempotent(
    warehouse, export, mend, road, remaining
):
    def list_files(end_date: date | None = None) -> list[list[str]]:
        return [
            sorted(read_date_range(warehouse, spec, last=end_date).inputFiles())
            for spec in (SILVER, FACTS)
        ]

    rows = [
        make_accident(1, br="716", data_inversa="2020-01-01"),
        make_accident(2, br="716"),
        make_accident(3, br=road),
    ]
    warehouse.append(SILVER, export(acidentes=rows).read(SILVER))
    load_star(warehouse)
    unaffected_files = list_files(date(2020, 12, 31))
    mend(warehouse)
    assert list_files(date(2020, 12, 31)) == unaffected_files
    assert collect_sorted(warehouse.read(SILVER), "id", "br") == [
        (key, "716") for key in remaining
    ]
    assert collect_sorted(warehouse.read(FACTS), "source_id", "sk_localizacao") == [
        (key, 1) for key in remaining
    ]
    files_after_repair = list_files()
    assert mend(warehouse).isEmpty() and list_files() == files_after_repair


def test_reload_year_leaves_other_years_unchanged(export):
    source = export(
        acidentes=[
            make_accident(1, data_inversa="2020-01-01"),
            make_accident(2, mortos=4),
            make_accident(3, data_inversa="2022-01-01"),
        ],
        dim_tempo=[
            make_calendar_day(1, "2020-01-01"),
            make_calendar_day(2, "2021-03-01"),
        ],
        dim_localizacao=[location(1)],
        fato_acidente=[
            make_fact(1),
            make_fact(7, source_id=2, sk_tempo=2),
            make_fact(8, source_id=2, sk_tempo=None),
        ],
    )
    warehouse = Warehouse.copy_of(source, STAR_TABLES)
    files_2020 = read_date_range(warehouse, FACTS, last=date(2020, 12, 31)).inputFiles()
    assert repair.reload_year(warehouse, 2021, source.read(SILVER)) == 1
    assert sorted(
        read_date_range(warehouse, FACTS, last=date(2020, 12, 31)).inputFiles()
    ) == sorted(files_2020)
    unchanged_fact, reloaded_fact = sorted(warehouse.read(FACTS).collect())
    assert unchanged_fact == min(source.read(FACTS).collect()) and (
        reloaded_fact.sk_acidente,
        reloaded_fact.mortos,
    ) == (9, 4)
    assert collect_sorted(
        warehouse.read(STATE_YEAR_SUMMARY), "ano", "total_mortos"
    ) == [(2020, 0), (2021, 4)]


def test_republished_files_replace_only_their_previous_versions(warehouse, tmp_path):
    def publish_files(**deaths_by_file: list[int]) -> str:
        for name, counts in deaths_by_file.items():
            lines = (
                f"{2020 if name == 'same' else 2021}-01-01;SP;{name};{count}"
                for count in counts
            )
            land(
                tmp_path / "in",
                f"{name}/acidentes_2021.csv",
                "data_inversa;uf;municipio;mortos",
                *lines,
            )
        return str(tmp_path / "in")

    def snapshot_2020() -> list:
        dfs_2020 = [
            read_date_range(warehouse, spec, last=date(2020, 12, 31))
            for spec in (SILVER, FACTS)
        ]
        return [
            sorted(dfs_2020[0].inputFiles()),
            *(sorted(df.collect()) for df in dfs_2020),
        ]

    republished = {
        "edited": [1, 3],
        "emptied": [],
        "grown": [1, 2, 2],
        "inserted": [0, 1, 2],
        "same": [1, 2],
        "shortened": [1],
    }
    run_daily(warehouse, publish_files(**dict.fromkeys(republished, [1, 2])))
    before = snapshot_2020()
    for _ in range(2):
        run_daily(warehouse, publish_files(**republished))
        assert collect_sorted(warehouse.read(SILVER), "municipio", "mortos") == [
            (name, deaths) for name in republished for deaths in republished[name]
        ]
        assert collect_sorted(
            warehouse.read(FACTS), "source_id", "mortos"
        ) == collect_sorted(warehouse.read(SILVER), "id", "mortos")
        assert collect_sorted(
            warehouse.read(STATE_YEAR_SUMMARY), "total_acidentes", "total_mortos"
        ) == [(2, 3), (9, 13)]
        assert (
            warehouse.read(schema.BRONZE).count() == 12 + 7
            and snapshot_2020() == before
        )
    assert replay_bronze(warehouse).appended == 0


def test_bronze_replay_does_not_reinsert_removed_duplicates(warehouse, export):
    bronze = export(
        acidentes_raw=[
            make_bronze_row(1, make_raw_record()),
            make_bronze_row(2, make_raw_record()),
        ]
    ).read(schema.BRONZE)
    replay_bronze(warehouse, bronze)
    repair.remove_rerun_duplicates(warehouse)
    assert replay_bronze(warehouse, bronze).appended == 0
    assert collect_sorted(warehouse.read(SILVER), "id") == [(1,)]


def test_fact_key_repair_resolves_members_from_silver_and_is_idempotent(export):
    source = export(
        acidentes=[make_accident(1, br=None, causa_acidente="nan")],
        dim_tempo=[
            make_calendar_day(1, "2020-01-01"),
            make_calendar_day(2, "2021-03-01"),
        ],
        dim_localizacao=[location(1, br=None), location(2, br=None)],
        dim_causa=[{"sk_causa": 1, "causa_acidente": "Sono"}],
        dim_tipo_acidente=[{"sk_tipo": 1, "tipo_acidente": "Batida"}],
        fato_acidente=[make_fact(1, sk_localizacao=2), make_fact(2, source_id=None)],
    )
    warehouse = Warehouse.copy_of(source, [SILVER, *STAR_TABLES])
    changes = repair.repair_fact_keys(warehouse)
    assert collect_sorted(changes, *changes.columns) == [
        (1, "sk_causa", 1, "cleared", None),
        (1, "sk_condicao", 1, "member_added", None),
        (1, "sk_tempo", 1, "relinked", 2),
        (2, "sk_condicao", 1, "cleared", None),
    ]
    assert collect_sorted(
        read_date_range(warehouse, FACTS, first=date(2021, 1, 1)),
        FACTS.key,
        "sk_condicao",
    ) == [(1, 2)]
    assert (
        repair.repair_fact_keys(warehouse).isEmpty()
        and warehouse.read(FACTS).count() == 2
    )
