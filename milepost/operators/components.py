"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, count, first, row_number

from milepost.operators.joins import lookup_join
from milepost.operators.sizing import with_actual_size
from milepost.sources.scratch import materialize, materialize_with_totals

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in ``source`` and ``target`` with its ``component``, identified by the lowest node id.

    Each task contracts a bounded partition of the edges into local components. Nodes that occur in
    several partitions link those components, forming a smaller graph that is solved recursively. Edges
    are range-partitioned by node id, so a graph whose ids preserve locality shrinks by orders of
    magnitude per level, and the recursion depth doesn't depend on path length.
    """
    edges_df, totals = materialize_with_totals(
        edges_df.select("source", "target"), edges=count("*")
    )
    bidirectional_df = edges_df.union(edges_df.select("target", "source"))
    num_partitions = max(1, math.ceil(2 * totals["edges"] / edges_per_task))
    partitioned_df = (
        bidirectional_df.repartitionByRange(num_partitions, "source", "target")
        if num_partitions > 1
        else edges_df.repartition(1)
    )
    local_components_df = materialize(
        partitioned_df.mapInArrow(_make_edge_contractor(), "node bigint, piece bigint")
    )
    if num_partitions == 1:
        return local_components_df.withColumnRenamed("piece", "component")

    # A node occurs at most once per partition, which bounds the size of this window.
    node_window = Window.partitionBy("node").orderBy("piece")
    ranked_df = local_components_df.withColumns(
        {
            "lowest": first("piece").over(node_window),
            "occurrence": row_number().over(node_window),
        }
    )
    contracted_edges_df = (
        ranked_df.filter("piece != lowest")
        .selectExpr("piece AS source", "lowest AS target")
        .distinct()
    )
    merged_df = with_actual_size(
        connected_components(contracted_edges_df, edges_per_task)
    ).withColumnRenamed("node", "piece")
    labelled_df = lookup_join(
        ranked_df.filter("occurrence = 1"), merged_df, ["piece"], spread="node"
    )
    return labelled_df.select("node", coalesce("component", "piece").alias("component"))


def _make_edge_contractor() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return the ``mapInArrow`` function, nested so it is pickled by value and executors don't need this package."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not endpoints:
            return
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        sources, targets = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[sources] != root[targets]).any():
            source_roots = root[sources]
            target_roots = root[targets]
            np.minimum.at(
                root,
                np.maximum(source_roots, target_roots),
                np.minimum(source_roots, target_roots),
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch([nodes, nodes[root]], names=["node", "piece"])

    return contract_edges
