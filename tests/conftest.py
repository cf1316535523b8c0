from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from milepost.session import LOCAL_JVM_OPTIONS, local_session
from milepost.sources.tables import Export, Warehouse
from tests.rows import write_export

# Make small tables behave like large ones by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
    options = (
        f"{LOCAL_JVM_OPTIONS} -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    return local_session(
        4,
        {"spark.sql.shuffle.partitions": "3", "spark.driver.extraJavaOptions": options},
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample exports ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def export(spark, tmp_path_factory):
    """Return a factory that builds an export from row lists keyed by table name. Omitted tables are empty."""

    def build(**tables) -> Export:
        return Export(spark, write_export(tmp_path_factory.mktemp("export"), **tables))

    return build
