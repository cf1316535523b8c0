"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from milepost.sources.tables import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "spans",
    "ids",
    "bounds",
    "grade",
    "window",
    "block",
    "key",
    "kept",
    "component_id",
    "text_hash",
    "words",
    "clean",
    "size",
    "digest",
    "shard",
    "state",
    "host",
    "count",
    "_source",
    "_salt",
    "a.b",
)

_SYLLABLES = "an be co di en fa gu ha in jo ka le mi no or pa re st ti un ve wa".split()


def generate_text(rng: random.Random, words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


def table(spark, rows: Iterable[tuple], ddl: str) -> DataFrame:
    names = StructType.fromDDL(ddl).names
    return create_local_df(spark, [dict(zip(names, row)) for row in rows], ddl)


def make_documents(spark, rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Build documents from (id, text) rows, with extra columns that collide with the operators' internal names."""
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    for node in (
        "Python",
        "InArrow",
        "InPandas",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    ):
        assert node not in get_physical_plan(df)
