"""SparkSession builders with settings tuned for the warehouse jobs."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# These settings only improve performance and file portability; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets streaming queries share generated code with each other and with batch jobs.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Without its native library, Hadoop spawns a process for each local file it creates; vfork makes that cheap.
_LINUX_JVM_OPTIONS = (
    " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
)
LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -Xms2g" + (
    _LINUX_JVM_OPTIONS if sys.platform == "linux" else ""
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session on the cluster configured by ``spark-submit``."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("milepost").config(map=options).getOrCreate()


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session for development and tests."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        # Without Hadoop's native library, the default manager spawns a process for most file operations.
        "spark.sql.streaming.checkpointFileManagerClass": (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.log.level": "ERROR",
    }
    return build_session({**local_settings, **(settings or {})})
