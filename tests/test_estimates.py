"""Check that approximate reports match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from milepost.analytics import sketches
from milepost.analytics.queries import approx_distinct_locations
from milepost.monitoring.queries import approx_duration_quantiles
from milepost.schema import SILVER
from tests.awkward_tables import generate_edge_case_tables
from tests.compare import connect_duckdb
from tests.rows import make_accident, collect_sorted


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, export) -> str:
    return (
        str(data_dir / "sf0.1")
        if request.param == "sample"
        else export(**generate_edge_case_tables()).folder
    )


def test_distinct_locations(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT uf, year(data_inversa) AS ano, month(data_inversa) AS mes,
               count(*), count(DISTINCT (uf, municipio, br, km))
        FROM acidentes WHERE uf IS NOT NULL GROUP BY ROLLUP (uf, ano, mes)
    """)
    expected = {row[:3]: row[3:] for row in exact.fetchall()}
    estimates = approx_distinct_locations(spark, folder).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        accidents, locations = expected[row[:3]]
        assert row.accidents == accidents and abs(row.locations - locations) <= max(
            2, 0.05 * locations
        )


def test_new_sketches_merge_with_existing_sketches(export):
    existing_rows = [
        make_accident(1, municipio="7", br=None),
        make_accident(2, municipio=None, br="7"),
    ]
    new_rows = [make_accident(3, municipio=None, br="7"), make_accident(4)]
    existing_df, new_df = (
        sketches.build_monthly_sketches(export(acidentes=rows).read(SILVER))
        for rows in (existing_rows, new_rows)
    )
    assert (
        collect_sorted(
            sketches.estimate_distinct_locations(existing_df.union(new_df)),
            "accidents",
            "locations",
        )
        == [(4, 3)] * 4
    )


def test_duration_quantiles(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT stage, list(duration_s ORDER BY duration_s) FROM (SELECT DISTINCT * FROM run_ledger)
        WHERE error_type IS NULL AND isfinite(duration_s) GROUP BY stage
    """)
    durations = dict(exact.fetchall())
    estimates = approx_duration_quantiles(spark, folder).collect()
    assert {row[:2] for row in estimates} == {
        (stage, percentile) for stage in durations for percentile in (50, 90, 99)
    }
    for stage, percentile, sample_count, duration in estimates:
        min_rank = bisect_left(durations[stage], duration) + 1
        max_rank = bisect_right(durations[stage], duration)
        rank_tolerance = sample_count / 200 + 1
        assert sample_count == len(durations[stage])
        assert (
            min_rank <= max_rank
            and min_rank - rank_tolerance
            <= percentile * sample_count / 100
            <= max_rank + rank_tolerance
        )
