"""Remove fully consumed messages from the queue."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from milepost.operators.joins import lookup_join
from milepost.schema import QUEUE, CONSUMED_MESSAGES
from milepost.sources.scratch import materialize, scratch_scope
from milepost.sources.tables import Warehouse
from milepost.streaming.alerts import HOTSPOT_ALERTS
from milepost.streaming.live_views import LIVE_TABLES
from milepost.streaming.messages import MESSAGE_KEY, with_producer
from milepost.streaming.readers import receipts_table_spec
from milepost.streaming.runner import Subscription

QUEUE_READERS = (
    HOTSPOT_ALERTS.name,
    *(table.spec.name for table in LIVE_TABLES if table.source is QUEUE),
)


def trim_queue(warehouse: Warehouse, wait_for: Iterable[str] = ()) -> int:
    """Rewrite the queue without messages that every reader has processed, and return the remaining delivery count.

    The readers are the consumer, every job that has read the queue before, and those named in ``wait_for``.
    Each keeps its checkpoint and receipts, so all of them ignore a trimmed message if it is redelivered.
    """
    if not warehouse.exists(QUEUE):
        return 0
    readers = {
        *wait_for,
        *(
            name
            for name in QUEUE_READERS
            if Subscription(warehouse, name, QUEUE).has_ever_run
        ),
    }
    deliveries = with_producer(
        warehouse.read(QUEUE, lineage=True).withColumn(
            "_place", col("_metadata.row_index")
        )
    )
    min_id, max_id = deliveries.agg(F.min("message_id"), F.max("message_id")).first()
    if min_id is None:
        return 0
    consumed = warehouse.read_between(
        CONSUMED_MESSAGES, "message_id", min_id, max_id
    ).select(*MESSAGE_KEY)
    for reader in sorted(readers):
        receipts = warehouse.read_between(
            receipts_table_spec(reader, QUEUE), "message_id", min_id, max_id
        )
        consumed = consumed.join(receipts, list(MESSAGE_KEY), "left_semi")
    with scratch_scope(warehouse.spark):
        return warehouse.repack(
            QUEUE,
            lookup_join(
                deliveries, materialize(consumed), MESSAGE_KEY, "_place", "left_anti"
            ),
        )
