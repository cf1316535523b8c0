"""Read and write relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from milepost.operators.joins import anti_join
from milepost.session import is_local
from milepost.sources.filesystem import FileSystem
from milepost.sources.scratch import materialize, new_scratch_path, scratch_scope

URL_SETTING = "spark.milepost.jdbc.url"


class TableStats(NamedTuple):
    """A table's row count and its minimum and maximum keys, which are None if the table is empty."""

    rows: int
    lowest: int | None
    highest: int | None


@dataclass(frozen=True)
class Database:
    """A JDBC client that writes to ``write_url`` and reads from ``read_url``, such as a read replica.

    If ``read_url`` is not set, reads use ``write_url``. ``connections`` limits how many tasks
    access the database concurrently.
    """

    write_url: str = field(repr=False)
    read_url: str | None = field(default=None, repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 5000
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """The database in ``spark.milepost.jdbc.url``, with the optional ``readUrl``, ``user`` and ``password``."""
        url, read_url, user, password = (
            spark.conf.get(f"spark.milepost.jdbc.{name}", None)
            for name in ("url", "readUrl", "user", "password")
        )
        if url is None:
            raise ValueError(f"set {URL_SETTING} to the JDBC address of a database")
        return cls(
            url, read_url, {"user": user, "password": password or ""} if user else {}
        )

    @classmethod
    def in_process(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database. It opens no port, so only a local session can use it.

        Data is stored in the shared scratch directory if that is on local disk, and in memory otherwise.
        """
        if not is_local(spark):
            raise RuntimeError(
                "an in-process database is invisible to executors; name a database by its URL"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        database_dir = new_scratch_path(spark, "database")
        scheme, _, path = (
            FileSystem(spark, database_dir).qualified(database_dir).partition(":")
        )
        storage = "directory" if scheme == "file" else "memory"
        return cls(f"jdbc:derby:{storage}:{path};create=true")

    def append(self, table: str, df: DataFrame, key: str) -> None:
        """Batch insert rows with new keys, creating the table with ``key`` as its primary key if needed.

        Each task commits once. If a task dies after committing but before reporting success, its retry
        fails with a primary key violation, and the write resumes with the rows that are still missing.
        """
        # Read existing keys from the primary, as replication lag would cause rows to be inserted again.
        spark = df.sparkSession
        primary = replace(self, read_url=None)
        options = {**self.properties, "batchsize": str(self.batch_size)}
        self._create(table, df, key)
        while True:
            count_before = primary.extent(spark, table, key).rows
            with scratch_scope(spark):
                existing_keys = (
                    materialize(primary.read(spark, table, key).select(key))
                    if count_before
                    else df.limit(0)
                )
                new_rows = anti_join(df, existing_keys, [key]).repartitionByRange(
                    self.connections, key
                )
                try:
                    return new_rows.sortWithinPartitions(key).write.jdbc(
                        self.write_url, table, "append", options
                    )
                except Py4JJavaError:
                    if primary.extent(spark, table, key).rows == count_before:
                        raise

    def extent(self, spark: SparkSession, table: str, key: str) -> TableStats:
        """Return the table's row count and key range, pushing the aggregation down to the database."""
        stats_query = f'(SELECT count(*) AS total, min("{key}") AS lowest, max("{key}") AS highest FROM {table}) extent'
        url = self.read_url or self.write_url
        return TableStats(
            *spark.read.jdbc(url, stats_query, properties=dict(self.properties)).first()
        )

    def read(
        self,
        spark: SparkSession,
        table: str,
        key: str,
        key_range: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Read the table as stored, in parallel partitions by its integer key, optionally limited to ``key_range``."""
        url = self.read_url or self.write_url
        options = {**self.properties, "fetchsize": str(self.batch_size)}
        min_key, max_key = key_range or self.extent(spark, table, key)[1:]
        df = spark.read.jdbc(
            url,
            table,
            key,
            min_key or 0,
            max_key or 0,
            self.connections,
            properties=options,
        )
        return df.filter(df[key].between(*key_range)) if key_range else df

    def _create(self, table: str, df: DataFrame, key: str) -> None:
        try:
            df.limit(0).write.jdbc(
                self.write_url, table, "errorifexists", dict(self.properties)
            )
        except AnalysisException as error:
            if "already exists" in str(error):
                return
            raise
        jvm = df.sparkSession._jvm
        properties = jvm.java.util.Properties()
        properties.update(self.properties)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.write_url, properties)
        ) as connection:
            for alter_clause in (
                f'ALTER COLUMN "{key}" SET NOT NULL',
                f'ADD PRIMARY KEY ("{key}")',
            ):
                connection.createStatement().execute(
                    f"ALTER TABLE {table} {alter_clause}"
                )
