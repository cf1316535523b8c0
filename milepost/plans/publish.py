"""Batch bronze records into messages for the queue consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from milepost.functions.numeric import ceil_div
from milepost.operators.ordering import number_within
from milepost.schema import QUEUE
from milepost.sources.scratch import scratch_scope
from milepost.sources.tables import Warehouse

MAX_RECORDS_PER_MESSAGE = 500


def pack_messages(
    records_df: DataFrame, batch_size: int = MAX_RECORDS_PER_MESSAGE
) -> DataFrame:
    """Batch each file's records by ``row_ordinal`` into JSON arrays of at most ``batch_size`` records.

    The message id is the id of its last record, so republishing is just a redelivery unless the file
    has since grown. Each message includes the ids of all its records, which become their ids in silver.
    """
    if batch_size < 1:
        raise ValueError(f"a message must hold at least one record, not {batch_size}")
    return (
        records_df.groupBy(
            "source_file", ceil_div(col("row_ordinal"), batch_size).alias("batch_no")
        )
        .agg(
            sort_array(collect_list(struct("row_ordinal", "id", "raw_data"))).alias(
                "records"
            )
        )
        .selectExpr(
            "element_at(records, -1).id AS message_id",
            "source_file",
            "batch_no",
            "records.id AS record_ids",
            "concat('[', array_join(records.raw_data, ', '), ']') AS body",
        )
    )


def publish_records(
    warehouse: Warehouse, bronze: DataFrame, batch_size: int = MAX_RECORDS_PER_MESSAGE
) -> int:
    """Publish bronze rows to the queue, grouped by file in id order, and return the message count."""
    with scratch_scope(warehouse.spark):
        records_df = number_within(
            bronze.select("id", "raw_data", "source_file"),
            ["source_file"],
            ["id"],
            "row_ordinal",
        )
        return warehouse.append(QUEUE, pack_messages(records_df, batch_size))
