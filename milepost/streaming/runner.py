"""Run streams over all available data, and replay stored tables as streaming sources."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from milepost.operators.sizing import repartition_if_small
from milepost.schema import BRONZE, QUEUE, TableSpec
from milepost.sources.filesystem import FileSystem, uri_to_path
from milepost.sources.tables import FILES_PER_BATCH, TableSource, Warehouse

# The origin of rows from the warehouse's own tables. External sources use their root path as the origin.
OWN = "own"


class Subscription:
    """A job's checkpointed position in a table, stored in the warehouse separately for each source.

    The checkpoint survives compaction and trimming. If a repair modifies the table's rows, the job
    restarts from the table's current state.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        spec: TableSpec,
        source: TableSource | None = None,
    ) -> None:
        self._spec = spec
        self._source = source or warehouse
        self.origin = OWN if self._source.root == warehouse.root else self._source.root
        suffix = (
            ""
            if self.origin == OWN
            else f"-{hashlib.sha1(self.origin.encode()).hexdigest()}"
        )
        self._folder = f"{warehouse.root}/progress/{job}{suffix}"
        history = self._source.history(spec)
        checkpoints = FileSystem(warehouse.spark, self._folder).names_in(self._folder)
        self._since = next(
            (version for version in history if version in checkpoints), history[-1]
        )
        self.has_ever_run, self.starts_anew = (
            bool(checkpoints),
            self._since not in checkpoints,
        )

    def catch_up(
        self,
        handler: Callable[[DataFrame, int], object],
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        """Call ``handler`` with each pending batch and its id, as :func:`process_available_batches` does."""
        reader = self._source.spark.read.schema(self._spec.ddl(lineage=True)).option(
            "recursiveFileLookup", True
        )

        def process_files(files_df: DataFrame, batch_id: int) -> None:
            if paths := [uri_to_path(uri) for (uri,) in files_df.distinct().collect()]:
                handler(reader.parquet(*paths), batch_id)

        # The stream only provides each batch's file paths. Jobs read a few columns at a time, and
        # column pruning doesn't apply to the stream's own micro-batch.
        file_stream = self._source.stream(
            self._spec, self._since, files_per_batch
        ).select("_metadata.file_path")
        process_available_batches(
            file_stream, f"{self._folder}/{self._since}", process_files
        )


def process_available_batches(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], object]
) -> None:
    """Call ``handler`` with each available micro-batch and its id, then stop.

    Progress is stored in the ``checkpoint`` directory. A failed batch is retried on the next run,
    so ``handler`` must be idempotent. Its exceptions are re-raised unwrapped.
    """
    failures = []

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            handler(batch, batch_id)
        except Exception as error:
            failures.append(error)
            raise

    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )
    query = writer.foreachBatch(handle_batch).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if failures:
            raise failures[0] from None
        raise
    finally:
        query.stop()


def replay_in_batches(
    source: TableSource, spec: TableSpec, num_batches: int = 2
) -> Iterator[TableSource]:
    """Copy a table into a temporary staging warehouse in batches, yielding the warehouse after each one.

    Every row is written exactly once. Rows are assigned to batches by a hash of their key and file row
    index, so they arrive out of order and duplicates can land in different batches.
    """
    staging = Warehouse.temporary(source.spark)
    df = source.read(spec).withColumn("lot", xxhash64(spec.key, "_metadata.row_index"))
    for batch_index in range(num_batches):
        batch = df.filter(pmod("lot", lit(num_batches)) == batch_index)
        # Raw records are expensive to parse, so split even a small batch across several files.
        staging.append(
            spec,
            repartition_if_small(batch, "lot") if spec in (BRONZE, QUEUE) else batch,
        )
        yield staging
