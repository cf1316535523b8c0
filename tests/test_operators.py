"""Test the generic operators against brute-force results, with multi-partition shuffles as on a cluster."""

from __future__ import annotations

import math
import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations
from statistics import median_low

import pytest
from pyspark.sql.functions import col, spark_partition_id

from milepost.operators.components import connected_components
from milepost.operators.duplicates import find_duplicate_rows
from milepost.operators.joins import lookup_join
from milepost.operators.nearest import find_nearest_sites
from milepost.operators.neighbours import with_nearest_known_positions
from milepost.operators.ordering import (
    lower_medians,
    number_rows,
    number_within,
    running_totals,
    seek,
)
from milepost.operators.proximity import cluster_by_proximity
from milepost.operators.range_search import preceding_neighbours
from milepost.sources.tables import create_local_df
from tests.conftest import settings
from tests.rows import collect_sorted

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_df(spark, rows, ddl: str):
    column_names = [column.split()[0] for column in ddl.split(", ")]
    return create_local_df(spark, [dict(zip(column_names, row)) for row in rows], ddl)


def reference_connected_components(edges) -> dict[int, int]:
    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


@pytest.fixture
def skewed():
    """Return (key, name, value) rows with sparse keys, skewed towards one group."""
    rng = random.Random(1)
    keys = sorted(rng.sample(range(-(2**61), 2**61), 300))
    return [
        (key, rng.choice(["hot"] * 5 + ["a", "z", None]), rng.randrange(-3, 9))
        for key in keys
    ]


def test_rows_are_numbered_consecutively_in_order(spark, skewed):
    numbered, total = number_rows(
        make_df(spark, skewed[::-1], "key bigint"), ["key"], "n", first=11
    )
    assert total == 300 and collect_sorted(numbered, "n", "key") == [
        (n, row[0]) for n, row in enumerate(skewed, start=11)
    ]


def test_seek_resolves_offset_with_sparse_and_duplicate_values(spark, skewed):
    values = sorted([-(2**63), 2**63 - 1, *(key for key, _, _ in skewed), *[5] * 100])
    df = make_df(spark, [(value,) for value in values], "value bigint")
    for offset in (0, values.index(5) + 42, len(values) - 1):
        assert seek(df, col("value"), offset) == (
            values[offset],
            offset - values.index(values[offset]),
        )
    assert seek(df, col("value"), len(values)) is None


def test_row_numbers_running_totals_and_medians_handle_groups_spanning_partitions(
    spark, skewed
):
    df = make_df(spark, skewed[::-1], "key bigint, name string, value int")
    numbered = collect_sorted(
        number_within(df, ["name"], ["key"], "n"), "key", "name", "n"
    )
    totals = collect_sorted(
        running_totals(df, ["name"], ["key"], {"so_far": col("value")}),
        "key",
        "name",
        "so_far",
    )
    medians = dict(
        collect_sorted(
            lower_medians(df, ["name"], "value", spread="key"), "name", "value"
        )
    )
    for group in ("hot", "a", "z", None):
        values = [value for _, name, value in skewed if name == group]
        assert [n for _, name, n in numbered if name == group] == list(
            range(1, len(values) + 1)
        )
        assert [total for _, name, total in totals if name == group] == list(
            accumulate(values)
        )
        assert medians[group] == median_low(values)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    df = make_df(spark, skewed, "key bigint, name string")
    lookup_df = make_df(
        spark, [("hot", 1), ("a", 2), ("unused", 3), (None, 4)], "name string, code int"
    )
    expected = df.join(lookup_df, "name", how)
    assert collect_sorted(
        lookup_join(df, lookup_df, ["name"], "key", how), *expected.columns
    ) == collect_sorted(expected, *expected.columns)


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "int(IF(id % 3 = 0, 7, id)) AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = lookup_join(
            df,
            spark.range(30_000).selectExpr("id AS key"),
            ["key"],
            spread="id",
            how="inner",
        )
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000


def test_nearest_known_positions_skip_buckets_with_no_known_position(spark):
    rng = random.Random(6)
    points = [
        (road, position, rng.random() < 0.1)
        for road in "ab"
        for position in rng.sample(range(-200, 200), 80)
    ]
    expected = []
    for road, position, _ in points:
        known = [
            other
            for other_road, other, is_known in points
            if is_known and other_road == road
        ]
        below = [other for other in known if other <= position]
        above = [other for other in known if other >= position]
        expected.append(
            (road, position, max(below, default=None), min(above, default=None))
        )
    result = with_nearest_known_positions(
        make_df(spark, points, "road string, place int, known boolean"),
        ["road"],
        "place",
        col("known"),
        10,
    )
    assert collect_sorted(result, "road", "place", "below", "above") == sorted(expected)


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    # Spark's hash functions skip nulls, so the first two rows collide.
    df = make_df(
        spark,
        [(1, "x", None), (2, None, "x"), (3, None, "x")],
        "id bigint, a string, b string",
    )
    assert collect_sorted(
        find_duplicate_rows(df, ["a", "b"], "id"), "removed_key", "kept_key"
    ) == [(3, 2)]


def test_connected_components_handles_long_chains_and_hubs_across_partitions(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-300, 300), 600)
    edges = [*zip(chain, chain[1:]), *((1200, spoke) for spoke in range(1000, 1200))]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    result = connected_components(
        make_df(spark, edges, "source bigint, target bigint"), edges_per_task=200
    )
    assert collect_sorted(result, "node", "component") == sorted(
        reference_connected_components(edges).items()
    )


def test_preceding_neighbours_matches_brute_force_on_dense_points(spark):
    rng = random.Random(3)
    positions = {
        (rng.choice("ab"), rng.randrange(-60, 60), rng.randrange(-40, 40))
        for _ in range(900)
    }
    points = [
        (*position, rng.randrange(1, 4), key)
        for key, position in enumerate(sorted(positions, key=str))
    ]
    expected = []
    for road, x, t, _, _ in points:
        neighbours = [
            other
            for other in points
            if other[0] == road and abs(other[1] - x) <= 20 and 1 <= t - other[2] <= 5
        ]
        if neighbours:
            latest = min(neighbours, key=lambda other: (-other[2], other[4]))
            expected.append(
                (
                    road,
                    x,
                    t,
                    sum(other[3] for other in neighbours),
                    latest[2],
                    latest[4],
                )
            )
    points_df = make_df(
        spark, points, "road string, x bigint, t bigint, weight int, id bigint"
    )
    result = preceding_neighbours(points_df, ["road"], 20, 5)
    assert collect_sorted(result, *result.columns) == sorted(expected)


def test_proximity_clustering_links_points_transitively_in_all_directions(spark):
    rng = random.Random(4)
    points = [
        (key, rng.choice("ab"), rng.randrange(-70, 70), rng.randrange(-40, 40))
        for key in range(600)
    ]
    edges = [
        (left[0], right[0])
        for left, right in combinations(points, 2)
        if left[1] == right[1]
        and abs(left[2] - right[2]) <= 6
        and abs(left[3] - right[3]) <= 4
    ]
    components = reference_connected_components(edges)
    sizes = Counter(components.values())
    result = cluster_by_proximity(
        make_df(spark, points, "id bigint, road string, x bigint, t bigint"),
        ["road"],
        6,
        4,
    )
    assert collect_sorted(result, *result.columns) == [
        (key, component, sizes[component])
        for key, component in sorted(components.items())
    ]


def test_nearest_site_search_handles_dense_clusters_pole_and_antimeridian(spark):
    rng = random.Random(5)

    def sample_around(
        latitude: float,
        longitude: float,
        lat_delta: float,
        lon_delta: float,
        count: int,
    ):
        for _ in range(count):
            y = latitude + rng.uniform(-lat_delta, lat_delta)
            x = longitude + rng.uniform(-lon_delta, lon_delta)
            position = y, (x + 180) % 360 - 180
            yield tuple(Decimal(f"{degrees:.8f}") for degrees in position)

    def generate_points(count: int) -> list[tuple]:
        areas = [
            (-23, -46, 0.00002, 0.00002),
            (-23, -46, 0.02, 0.02),
            (89.997, 0, 0.003, 180),
            (0, 180, 0.003, 0.003),
        ]
        return [position for area in areas for position in sample_around(*area, count)]

    def haversine_metres(origin, destination) -> float:
        sin_half_dlat, sin_half_dlon = (
            math.sin(math.radians(b - a) / 2) for a, b in zip(origin, destination)
        )
        scale = math.cos(math.radians(origin[0])) * math.cos(
            math.radians(destination[0])
        )
        return (
            2
            * 6_371_000
            * math.asin(math.sqrt(sin_half_dlat**2 + scale * sin_half_dlon**2))
        )

    points = [*generate_points(25), (Decimal(5), Decimal(5))]
    sites = generate_points(120) * 2
    nearest = {
        point: min(
            (haversine_metres(point, site), key) for key, site in enumerate(sites)
        )
        for point in points
    }
    position_ddl = "latitude decimal(12,8), longitude decimal(12,8)"
    sites_df = make_df(
        spark,
        [(*site, key) for key, site in enumerate(sites)],
        f"{position_ddl}, key bigint",
    )
    result = find_nearest_sites(
        make_df(spark, points, position_ddl), sites_df, "key", 500
    )
    expected = [
        (*point, key) for point, (distance, key) in nearest.items() if distance <= 500
    ]
    assert collect_sorted(result, "latitude", "longitude", "key") == sorted(expected)
