"""Store intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from milepost.session import is_local
from milepost.sources.filesystem import FileSystem

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="milepost-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch folder."""
    parent = _scoped_folder.get() or f"{get_scratch_root(spark)}/milepost"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block, including materialized results.

    Intended for jobs that end in a write. DataFrames built inside the block must not be used afterwards.
    """
    folder = new_scratch_path(spark, "scratch")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        FileSystem(spark, folder).remove_folder(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows as Parquet and read them back.

    This truncates lineage, avoids recomputation when the result is reused, and gives the planner
    accurate size statistics.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_totals(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows and compute aggregates over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get
