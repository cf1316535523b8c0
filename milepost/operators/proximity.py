"""Single-linkage clustering of nearby points without a pairwise self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from milepost.functions.numeric import floor_div
from milepost.operators.components import connected_components
from milepost.operators.joins import lookup_join
from milepost.operators.sizing import with_actual_size
from milepost.sources.scratch import materialize

# Offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
FORWARD_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def cluster_by_proximity(
    points_df: DataFrame, group_cols: Sequence[str], max_dx: int, max_dt: int
) -> DataFrame:
    """Cluster each group's points by transitively linking those within both ``max_dx`` and ``max_dt``.

    ``points_df`` needs a unique ``id`` and integer ``x`` and ``t``. Returns ``id``, ``group_id`` (the
    cluster's lowest id) and ``group_size`` for every point with at least one neighbour.

    In a grid of ``max_dx`` by ``max_dt`` cells, all points in a cell are linked, and links only extend
    to adjacent cells. The graph therefore needs one node per cell, regardless of point density.
    """
    cell_keys = [*group_cols, "cell_x", "cell_t"]
    binned_df = points_df.withColumns(
        {"cell_x": floor_div(col("x"), max_dx), "cell_t": floor_div(col("t"), max_dt)}
    )
    t_offset = pmod("t", lit(max_dt))
    cell_window = Window.partitionBy(*cell_keys)
    x_stats_df = materialize(
        binned_df.groupBy(*cell_keys, pmod("x", lit(max_dx)).alias("x"))
        .agg(
            F.min(t_offset).alias("first_t"),
            F.max(t_offset).alias("last_t"),
            count("*").alias("size"),
            F.min("id").alias("id"),
        )
        .withColumns(
            {
                "node": F.min("id").over(cell_window),
                "size": F.sum("size").over(cell_window),
            }
        )
    )
    cells_df = materialize(
        x_stats_df.filter("id = node")
        .join(
            connected_components(
                _find_cell_edges(
                    _drop_isolated_cells(x_stats_df, group_cols), group_cols
                )
            ),
            "node",
            "left",
        )
        .filter("size > 1 OR component IS NOT NULL")
        .select(
            *cell_keys, "node", "size", coalesce("component", "node").alias("group_id")
        )
    )
    cluster_sizes_df = cells_df.groupBy("group_id").agg(
        F.sum("size").alias("group_size")
    )
    cell_clusters_df = with_actual_size(
        lookup_join(cells_df, cluster_sizes_df, ["group_id"], spread="node").drop(
            "node", "size"
        )
    )
    return lookup_join(
        binned_df, cell_clusters_df, cell_keys, spread="id", how="inner"
    ).select("id", "group_id", "group_size")


def _drop_isolated_cells(x_stats_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Drop the many cells that share no corner with another. A hash collision at worst retains an extra cell."""
    corner_hashes = (
        xxhash64(*group_cols, col("cell_x") + dx, col("cell_t") + dt)
        for dx in (0, 1)
        for dt in (0, 1)
    )
    shared_corners_df = (
        x_stats_df.filter("id = node")
        .select("node", explode(array(*corner_hashes)).alias("corner"))
        .withColumn("cells", count("*").over(Window.partitionBy("corner")))
        .filter("cells > 1")
    )
    return x_stats_df.join(shared_corners_df.select("node"), "node", "left_semi")


def _find_cell_edges(x_stats_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return an edge for each pair of adjacent cells connected by a linked pair of points.

    In cell-relative coordinates oriented along the offset, a point in the adjacent cell is in range if
    and only if neither coordinate exceeds the source point's. A single sweep along ``x`` checks this.
    """
    stack_args = ", ".join(
        f"{dx}, {dt}, {is_target}" for dx, dt in FORWARD_OFFSETS for is_target in (0, 1)
    )
    sweep_entries_df = x_stats_df.selectExpr(
        "*", f"stack({2 * len(FORWARD_OFFSETS)}, {stack_args}) AS (dx, dt, ahead)"
    ).selectExpr(
        *group_cols,
        "cell_x - ahead * dx AS cell_x",
        "cell_t - ahead * dt AS cell_t",
        "dx * 3 + dt AS step",
        "dx * x AS x",
        "IF(ahead = 1, least(dt * first_t, dt * last_t), greatest(dt * first_t, dt * last_t)) AS t",
        "ahead",
        "node",
    )
    sweep_window = Window.partitionBy("cell_t", "cell_x", "step", *group_cols).orderBy(
        "x"
    )
    target_aggs = {
        "t_ahead": "min(IF(ahead = 1, t, NULL))",
        "target": "min(IF(ahead = 1, node, NULL))",
    }
    return (
        sweep_entries_df.withColumns(
            {
                name: F.expr(expr).over(sweep_window)
                for name, expr in target_aggs.items()
            }
        )
        .filter("ahead = 0 AND t_ahead <= t")
        .selectExpr("node AS source", "target")
        .distinct()
    )
