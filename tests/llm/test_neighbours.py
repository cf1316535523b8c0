from __future__ import annotations

import math
import operator
from functools import reduce

import numpy as np
import pandas as pd
import pytest

from milepost.llm.hnsw import NO_NODE, HnswGraph
from milepost.llm.neighbours import (
    HnswConfig,
    build_index,
    find_nearest_neighbours,
    compute_recall,
    search_exhaustively,
    search_index,
)
from milepost.llm.queries import neighbour_report
from tests.llm.corpus import table, with_conflicting_columns


def vectors(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_neighbours(
    rows: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-reduce(operator.add, map(operator.mul, query, vec)), vec_id)
            for vec_id, vec in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return results


@pytest.mark.parametrize(
    "spread", ["on a sphere", "of any length", "in tight clusters"]
)
def test_single_graph_reaches_90_percent_recall(spread):
    rng = np.random.default_rng(0)
    config = HnswConfig()
    points = rng.normal(size=(4000, 48))
    if spread == "in tight clusters":
        points = points[rng.integers(30, size=4000)] + 0.05 * points
    norms = rng.lognormal(0, 0.5, (4000, 1)) if spread == "of any length" else 1
    points *= norms / np.linalg.norm(points, axis=1, keepdims=True)
    graph = HnswGraph.build(points, config.degree, config.build_beam)
    assert [len(layer) for layer in graph.layers] == [4000, 166, 6]
    assert all(
        ((layer >= NO_NODE) & (layer < len(layer))).all() for layer in graph.layers
    )

    queries = points[-200:]
    approximate = HnswGraph.from_flat(points, graph.flat(), config.degree).search(
        queries, config.search_beam
    )[:, :20]
    exact = np.argsort(-queries @ points.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                len(set(actual) & set(expected))
                for actual, expected in zip(approximate, exact)
            ]
        )
        >= 18
    )


def test_report_has_exact_scores_and_90_percent_recall(spark, data_dir):
    sample = pd.read_parquet(data_dir / "sf0.1" / "embeddings.parquet")
    rows = [
        (vec_id, vector.astype(float).tolist())
        for vec_id, vector in zip(sample.vec_id, sample.embedding)
    ]
    exact = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(
            rows, [r for r in rows if r[0] % 20 == 0], 20
        )
    }
    report = neighbour_report(spark, str(data_dir / "sf0.1")).collect()
    assert len(report) == len(exact)
    assert sum(
        exact.get((row.query_id, row.vec_id)) == row.score for row in report
    ) >= 0.9 * len(exact)


def test_searches_persisted_sharded_index_in_blocks(spark, as_if_large, tmp_path):
    points = np.random.default_rng(1).normal(size=(900, 8)).tolist()
    rows = list(enumerate(points + [points[0]] * 450))
    build_index(vectors(spark, rows), HnswConfig(shard_size=300)).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    queries_df = vectors(spark, rows[::20])
    assert index_df.selectExpr("count(*)", "sum(size(ids))").first() == (5, len(rows))

    exact_df = search_exhaustively(index_df, queries_df, 5, block_size=25)
    assert sorted(map(tuple, exact_df.collect())) == brute_force_neighbours(
        rows, rows[::20], 5
    )
    assert (
        compute_recall(search_index(index_df, queries_df, 5, block_size=25), exact_df)
        >= 0.99
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = [
        (0, [1.0, 0.0]),
        (7, [2.0, 5.0]),
        (3, [2.0, -1.0]),
        (5, [2.0, 5.0]),
        (-4, [-1e150, 1e-150]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    input_df = vectors(
        spark, [*valid, *valid[:2], *enumerate(invalid, start=10), (None, [9.0, 9.0])]
    )
    assert sorted(
        map(tuple, find_nearest_neighbours(input_df, input_df, 20).collect())
    ) == sorted(brute_force_neighbours(valid, valid, 20))


def test_empty_inputs_return_no_rows(spark):
    single_df = vectors(spark, [(1, [1.0])])
    empty_df = vectors(spark, [])
    assert (
        find_nearest_neighbours(empty_df, single_df, 3).collect()
        == find_nearest_neighbours(single_df, empty_df, 3).collect()
        == []
    )
