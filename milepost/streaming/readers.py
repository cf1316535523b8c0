"""Deduplication for jobs, other than the consumer, that read a table with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from milepost.operators.duplicates import deduplicate_deliveries
from milepost.operators.sizing import repartition_if_small
from milepost.schema import QUEUE, TableSpec
from milepost.sources.scratch import scratch_scope
from milepost.sources.tables import Warehouse
from milepost.streaming.messages import with_producer


def receipts_table_spec(reader: str, source: TableSpec) -> TableSpec:
    """Return the spec of a reader's receipts table, which records each processed row id once."""
    columns = {source.key: "bigint", "producer": "string", "origin": "string"}
    return TableSpec("live", f"{reader}_receipts", columns, rising=(source.key,))


@contextmanager
def unseen_rows(
    warehouse: Warehouse, reader: str, source: TableSpec, batch: DataFrame, origin: str
) -> Iterator[DataFrame]:
    """Yield the deduplicated rows that the reader has not processed, and record receipts if the block succeeds."""
    receipts = receipts_table_spec(reader, source)
    keys = ["producer", source.key]
    batch = (
        with_producer(batch, origin)
        if source is QUEUE
        else batch.withColumn("producer", lit(origin))
    )
    with scratch_scope(warehouse.spark):
        unseen = deduplicate_deliveries(
            batch, keys, partial(warehouse.read_between, receipts, source.key)
        )
        yield repartition_if_small(unseen, source.key)
        warehouse.append(receipts, unseen.withColumn("origin", lit(origin)))
