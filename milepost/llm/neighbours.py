"""Approximate nearest neighbour search by inner product, merging the results of one HNSW graph per shard.

Vectors are hash-partitioned into shards by id, so clusters of similar vectors don't cause task skew.
The index is a table with one row per shard, and can be written and read like any other table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from milepost.functions.numeric import is_finite
from milepost.llm.batches import to_list_array
from milepost.llm.hnsw import NO_NODE, HnswGraph
from milepost.operators.joins import lookup_join
from milepost.sources.scratch import materialize

QUERIES_PER_BLOCK = 4096
_SCORING_BATCH_SIZE = 128

_INDEX_SCHEMA = """dimensions int, shard bigint, degree int, vectors array<double>, neighbours array<int>,
    ids array<bigint>, first_id array<int>"""


@dataclass(frozen=True)
class HnswConfig:
    """HNSW parameters: target vectors per shard, edges per node, and the build and search beam widths."""

    shard_size: int = 12_288
    degree: int = 24
    build_beam: int = 72
    search_beam: int = 120

    def __post_init__(self) -> None:
        if (
            self.degree < 2
            or min(self.shard_size, self.build_beam, self.search_beam) < 1
        ):
            raise ValueError("the degree must be at least 2, and the sizes at least 1")


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, config: HnswConfig = HnswConfig()
) -> DataFrame:
    """Index the vectors and search them; see :func:`build_index` and :func:`search_index`."""
    return search_index(
        materialize(build_index(vectors, config)), queries, k, config.search_beam
    )


def build_index(vectors: DataFrame, config: HnswConfig = HnswConfig()) -> DataFrame:
    """Build a sharded HNSW index from the ``vec_id`` and ``embedding`` columns.

    A row is skipped if its id is null, or its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions go to different shards. Within a shard, identical
    vectors share one node, whose ids are ``ids[first_id[node]:first_id[node + 1]]``. Duplicate rows are
    indexed once, other columns are ignored, and empty input returns an empty index.
    """

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        ids, points = _to_numpy_arrays(table)
        points, nodes = np.unique(points, axis=0, return_inverse=True)
        permutation = np.random.default_rng(0).permutation(len(points))
        points = points[np.argsort(permutation)]
        nodes = permutation[nodes.ravel()]
        nodes, ids = np.unique(np.stack([nodes, ids]), axis=1)
        array_columns = {
            "vectors": points.ravel(),
            "neighbours": HnswGraph.build(
                points, config.degree, config.build_beam
            ).flat(),
            "ids": ids,
            "first_id": np.searchsorted(nodes, np.arange(len(points) + 1)).astype(
                np.int32
            ),
        }
        metadata = {
            "dimensions": [key[0]],
            "shard": [key[1]],
            "degree": pa.array([config.degree], pa.int32()),
        }
        return pa.table(
            {
                **metadata,
                **{
                    name: to_list_array([values])
                    for name, values in array_columns.items()
                },
            }
        )

    return (
        _partition_vectors(vectors, config.shard_size, "shard")[0]
        .groupBy("dimensions", "shard")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = HnswConfig.search_beam,
    block_size: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries follow the same schema and validity rules as the indexed rows. A query's candidates are all
    vectors of the same dimension, except those with its own id. The score is the double-precision inner
    product of the original vectors, with ties broken by the smaller id. Queries that share an id and a
    dimension are deduplicated, keeping the one whose vector sorts first.
    """
    return _search(
        index, queries, k, block_size, partial(_find_graph_candidates, beam=beam)
    )


def search_exhaustively(
    index: DataFrame, queries: DataFrame, k: int, block_size: int = QUERIES_PER_BLOCK
) -> DataFrame:
    """Run the exact, brute-force equivalent of :func:`search_index`."""
    return _search(index, queries, k, block_size, _find_exact_candidates)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in the approximate results, or 1 if ``exact`` is empty."""
    hits = exact.join(
        approximate.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(
        coalesce(try_divide(F.count("hit"), F.count("*")), lit(1.0))
    ).first()[0]


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_size: int,
    find_candidates: Callable,
) -> DataFrame:
    """Search each (shard, query block) pair separately, emitting only its top ``k`` per query, and merge the results."""
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        results = (
            _search_shard_top_k(shard, query_block, k, find_candidates)
            if len(shard) and len(query_block)
            else []
        )
        return pa.Table.from_batches(
            (pa.record_batch(columns, schema) for columns in results), schema
        )

    query_blocks, block_counts = _partition_vectors(queries, block_size, "block")
    shard_counts = index.groupBy("dimensions").agg((F.max("shard") + 1).alias("parts"))
    partition_ids = explode(sequence(lit(0), col("parts") - 1))
    shards = lookup_join(
        index, block_counts, ["dimensions"], "shard", "inner"
    ).withColumn("block", partition_ids)
    query_blocks = lookup_join(
        query_blocks, materialize(shard_counts), ["dimensions"], "vec_id", "inner"
    ).withColumn("shard", partition_ids)
    cogroup_keys = ["dimensions", "shard", "block"]
    cogrouped = shards.groupBy(*cogroup_keys).cogroup(
        query_blocks.groupBy(*cogroup_keys)
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _partition_vectors(
    vectors: DataFrame, target_size: int, partition_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return valid vectors hashed into partitions of about ``target_size``, and the partition count (``parts``) per dimension."""
    vector = col("embedding")
    all_finite = forall(vector, lambda value: coalesce(is_finite(value), lit(False)))
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull()
        & all_finite
        & exists(vector, lambda value: value != 0)
    )
    valid_vectors = valid_vectors.select(
        size(vector).alias("dimensions"), col("vec_id").cast("bigint"), vector
    )
    partition_counts = materialize(
        valid_vectors.groupBy("dimensions").agg(
            ceil(F.count("*") / target_size).alias("parts")
        )
    )
    with_counts = lookup_join(
        valid_vectors, partition_counts, ["dimensions"], "vec_id", "inner"
    )
    return (
        with_counts.withColumn(
            partition_col, pmod(xxhash64("vec_id"), col("parts"))
        ).drop("parts"),
        partition_counts,
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


def _find_graph_candidates(
    graph: HnswGraph, points: np.ndarray, queries: np.ndarray, count: int, beam: int
) -> np.ndarray:
    return graph.search(queries, max(beam, count))[:, :count]


def _find_exact_candidates(
    graph: HnswGraph, points: np.ndarray, queries: np.ndarray, count: int
) -> np.ndarray:
    return np.argsort(-(queries @ points.T), axis=1)[:, :count]


def _search_shard_top_k(
    shard: pa.Table, query_block: pa.Table, k: int, find_candidates: Callable
) -> Iterator[list[np.ndarray]]:
    """Yield column batches of query ids, vector ids and exact scores, with at most ``k`` rows per query."""
    points, neighbours, ids, id_offsets = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "neighbours", "ids", "first_id")
    )
    points = points.reshape(len(id_offsets) - 1, -1)
    graph = HnswGraph.from_flat(points, neighbours, shard["degree"][0].as_py())
    block_ids, block_vectors = _to_numpy_arrays(query_block)
    id_order = np.lexsort([*block_vectors.T[::-1], block_ids])
    unique_idx = id_order[np.unique(block_ids[id_order], return_index=True)[1]]
    for batch_idx in np.split(
        unique_idx, range(_SCORING_BATCH_SIZE, len(unique_idx), _SCORING_BATCH_SIZE)
    ):
        query_ids = block_ids[batch_idx]
        queries = block_vectors[batch_idx]
        # Over-fetch candidates to allow for the query's own node and for float32 ranking errors.
        candidates = find_candidates(graph, points, queries, 2 * k + 2)
        rows, cols = np.nonzero(candidates != NO_NODE)
        nodes = candidates[rows, cols]
        scores = np.cumsum(queries[rows] * points[nodes], axis=1)[:, -1]

        # A node's first k + 1 ids contain its k smallest even after excluding the query's own id.
        hits, id_positions = np.nonzero(
            np.arange(k + 1) < np.diff(id_offsets)[nodes, None]
        )
        rows = rows[hits]
        vec_ids = ids[id_offsets[nodes[hits]] + id_positions]
        scores = scores[hits]
        order = np.lexsort((vec_ids, -scores, rows))
        order = order[vec_ids[order] != query_ids[rows[order]]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        yield [query_ids[rows[top_k]], vec_ids[top_k], scores[top_k]]
