"""Size estimation for broadcast and repartitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.scratch import materialize

# Minimum amount of compressed input whose parsing cost justifies a separate task.
_MIN_BYTES_PER_TASK = 64 * 1024


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and tends to overestimate."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_splits(df: DataFrame) -> int:
    """Estimate the number of full-size input splits in the DataFrame (at least one)."""
    return (
        estimate_bytes(df) // _get_sql_conf(df.sparkSession).filesMaxPartitionBytes()
        + 1
    )


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return _get_sql_conf(spark).autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    size_bytes = (
        estimate_bytes(df)
        if max_rows is None
        else max_rows * df._jdf.schema().defaultSize()
    )
    return size_bytes <= broadcast_limit(df.sparkSession)


def with_actual_size(df: DataFrame) -> DataFrame:
    """Materialize an aggregate to get accurate size statistics if its estimate exceeds the broadcast threshold."""
    return df if fits_broadcast(df) else materialize(df)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame by a unique key to parallelize expensive per-row work.

    Input with at least one full split per core is returned unchanged, so large jobs avoid the shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_bytes(df)
    if (
        not 2 * _MIN_BYTES_PER_TASK
        <= size_bytes
        < cores * _get_sql_conf(df.sparkSession).filesMaxPartitionBytes()
    ):
        return df
    return df.repartition(min(cores, size_bytes // _MIN_BYTES_PER_TASK), key)


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
