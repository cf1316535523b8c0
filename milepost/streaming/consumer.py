"""The transform stage: consume the queue into silver and quarantine malformed messages.

A message counts as consumed once it is acknowledged, and acknowledgements are written last. A batch
interrupted before then is reprocessed idempotently: only the missing rows and rejects are added.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from milepost.concurrency import run_concurrently
from milepost.monitoring.ledger import TRANSFORM, Run, StageReport, recorded_stage
from milepost.operators.duplicates import deduplicate_deliveries
from milepost.operators.joins import anti_join, anti_join_if_nonempty
from milepost.operators.ordering import number_rows, seek
from milepost.operators.shaping import union_all
from milepost.operators.sizing import repartition_if_small
from milepost.plans.backups import back_up
from milepost.plans.cleaning import HAS_DATE, clean_records
from milepost.plans.withdrawal import withdraw_superseded
from milepost.schema import (
    ACCIDENT_FIELDS,
    BRONZE,
    QUEUE,
    CONSUMED_MESSAGES,
    REJECTED_MESSAGES,
    SILVER,
    WITHDRAWN_RECORDS,
)
from milepost.sources.scratch import materialize_with_totals, scratch_scope
from milepost.sources.tables import FILES_PER_BATCH, TableSource, Warehouse
from milepost.streaming.messages import (
    ERROR_TYPES,
    MESSAGE_KEY,
    validate_messages,
    explode_records,
    with_producer,
)
from milepost.streaming.runner import Subscription

LOADED, REJECTED = "loaded", "rejected"

# Matches exactly one row per message after its records are exploded.
_IS_FIRST_MESSAGE_ROW = "coalesce(record_no, 1) = 1"

# Rejects are deduplicated by content, because a backlog can be inspected without specifying its producer.
_REJECT_DEDUP_KEY = ("message_id", "published_at", "body")


@dataclass
class ConsumerResult:
    """Row and message counts for one consumer run."""

    silver_rows: int = 0
    good_messages: int = 0
    rejected: Counter = field(default_factory=Counter)


def consume_queue(
    warehouse: Warehouse,
    queue: TableSource | None = None,
    max_messages: int = 0,
    files_per_batch: int = FILES_PER_BATCH,
    run: Run | None = None,
) -> ConsumerResult:
    """Clean pending messages and load them into silver. ``queue`` defaults to the warehouse.

    Without a limit, the queue is streamed until it is drained. With ``max_messages``, the run consumes
    messages in id order and stops after that many valid ones; the rest stay pending. An external
    queue is identified by its location, so its message ids never collide with those of another queue.
    """
    if max_messages < 0:
        raise ValueError(f"max_messages must not be negative, got {max_messages}")
    queue, run = queue or warehouse, run or Run()
    with recorded_stage(warehouse, TRANSFORM, run) as report:
        withdraw_superseded(warehouse)
        consumer = _Consumer(warehouse, run, report)
        subscription = Subscription(warehouse, TRANSFORM, QUEUE, queue)
        add_producer = partial(with_producer, origin=subscription.origin)
        if max_messages:
            consumer.consume(
                consumer.up_to_good(
                    add_producer(queue.read(QUEUE, lineage=True)), max_messages
                )
            )
        else:
            subscription.catch_up(
                lambda batch_df, _: consumer.consume(add_producer(batch_df)),
                files_per_batch,
            )
    return consumer.result


def quarantine_bad_messages(
    warehouse: Warehouse, deliveries_df: DataFrame, run: Run | None = None
) -> Counter:
    """Append new invalid messages to the rejects table and return their counts by error type.

    No messages are acknowledged, so this can inspect a backlog before it is loaded.
    """
    with recorded_stage(warehouse, TRANSFORM, run) as report, scratch_scope(
        warehouse.spark
    ):
        messages_df = repartition_if_small(
            deduplicate_deliveries(deliveries_df, ["message_id"]), "message_id"
        )
        invalid_df = (
            validate_messages(messages_df).filter("records IS NULL").drop("records")
        )
        new_rejects_df = anti_join(
            invalid_df,
            warehouse.read(REJECTED_MESSAGES),
            _REJECT_DEDUP_KEY,
            nulls_match=True,
        )
        rejects_df, counts = materialize_with_totals(new_rejects_df, **_error_counts())
        warehouse.append(REJECTED_MESSAGES, rejects_df)
        for error_type, count in counts.items():
            report.errors(error_type, count)
    return +Counter(counts)


def _error_counts() -> dict[str, Column]:
    return {
        error_type: expr(f"count_if(error_type = '{error_type}')")
        for error_type in ERROR_TYPES
    }


@dataclass(frozen=True)
class _ParsedBatch:
    """A batch of messages, parsed and cleaned once for all downstream writes.

    ``opened`` has one row per record, plus one for each message with no records. The id ranges let
    lookups for existing rows skip a table's older files.
    """

    opened: DataFrame
    good_messages: int
    rejected: Counter
    message_ids: tuple[int, int]
    record_ids: tuple[int, int] | None
    has_rows_without_id: bool

    @classmethod
    def of(cls, messages_df: DataFrame) -> _ParsedBatch:
        validated_df = validate_messages(messages_df).withColumn(
            "body", expr("IF(records IS NULL, body, NULL)")
        )
        records_df = explode_records(
            validated_df, *REJECTED_MESSAGES.columns, "producer", "record_ids"
        )
        with_ids_df = records_df.withColumn(
            "id", expr("get(record_ids, record_no - 1)")
        ).drop("record_ids")
        cleaned_df, totals = materialize_with_totals(
            clean_records(with_ids_df),
            good_messages=expr(
                f"count_if({_IS_FIRST_MESSAGE_ROW} AND error_type IS NULL)"
            ),
            first_message=F.min("message_id"),
            last_message=F.max("message_id"),
            first_id=F.min("id"),
            last_id=F.max("id"),
            without_id=expr(f"count_if(id IS NULL AND {HAS_DATE})"),
            **_error_counts(),
        )
        return cls(
            cleaned_df,
            totals["good_messages"],
            rejected=+Counter(
                {error_type: totals[error_type] for error_type in ERROR_TYPES}
            ),
            message_ids=(totals["first_message"], totals["last_message"]),
            record_ids=(
                None
                if totals["first_id"] is None
                else (totals["first_id"], totals["last_id"])
            ),
            has_rows_without_id=totals["without_id"] > 0,
        )

    @property
    def silver_rows(self) -> DataFrame:
        """The dated records for silver. ``processed_at`` is a literal so that the backup gets the same value."""
        processed_at = lit(datetime.now(timezone.utc)).alias("processed_at")
        return self.opened.filter(HAS_DATE).select(
            "id", *ACCIDENT_FIELDS, processed_at, *SILVER.lineage
        )


class _Consumer:
    """A single consumer run, which may span several batches."""

    def __init__(self, warehouse: Warehouse, run: Run, report: StageReport) -> None:
        self.result = ConsumerResult()
        self._warehouse = warehouse
        self._run = run
        self._report = report

    def up_to_good(self, deliveries_df: DataFrame, max_messages: int) -> DataFrame:
        """Return the deliveries up to and including the ``max_messages``-th valid pending message.

        Only the head of the queue is parsed, and it is extended if it has too few valid messages.
        """
        message_id = col("message_id")
        head_size = max_messages + max_messages // 4
        pending_df = anti_join(
            deliveries_df.select(*MESSAGE_KEY).distinct(),
            self._warehouse.read(CONSUMED_MESSAGES),
            MESSAGE_KEY,
        )
        with scratch_scope(self._warehouse.spark):
            while True:
                head_end = seek(pending_df, message_id, head_size)
                head_df = (
                    deliveries_df.filter(message_id <= head_end.value)
                    if head_end
                    else deliveries_df
                )
                if cutoff := seek(
                    validate_messages(self._waiting(head_df)).filter(
                        "records IS NOT NULL"
                    ),
                    message_id,
                    max_messages - 1,
                ):
                    return deliveries_df.filter(message_id <= cutoff.value)
                if head_end is None:
                    return deliveries_df
                head_size *= 8

    def consume(self, deliveries_df: DataFrame) -> None:
        """Write the silver rows and rejects for pending messages, then acknowledge the messages."""
        with scratch_scope(self._warehouse.spark):
            batch = _ParsedBatch.of(self._waiting(deliveries_df))
            if not batch.good_messages and not batch.rejected:
                return
            writers = (self._store_rows, self._store_rejects)
            row_count, _ = run_concurrently(
                self._warehouse.spark, [partial(writer, batch) for writer in writers]
            )
            self._report.rows(row_count)
            self._acknowledge(batch)

        for error_type, count in batch.rejected.items():
            self._report.errors(error_type, count)
        self.result.silver_rows += row_count
        self.result.good_messages += batch.good_messages
        self.result.rejected += batch.rejected

    def _waiting(self, deliveries_df: DataFrame) -> DataFrame:
        read_consumed = partial(
            self._warehouse.read_between, CONSUMED_MESSAGES, "message_id"
        )
        return repartition_if_small(
            deduplicate_deliveries(deliveries_df, MESSAGE_KEY, read_consumed),
            "message_id",
        )

    def _store_rows(self, batch: _ParsedBatch) -> int:
        """Append the rows missing from silver, then back up all of the batch's rows as stored in silver.

        Records from this warehouse's bronze already have an id. Records from other producers are matched
        by message and position, and get new ids from the sequence that bronze and silver share.
        """
        warehouse = self._warehouse
        new_dfs = []
        replayed_dfs = []
        if batch.record_ids:
            existing_df, withdrawn_df = (
                warehouse.read_between(spec, "id", *batch.record_ids)
                for spec in (SILVER, WITHDRAWN_RECORDS)
            )
            incoming_df = anti_join_if_nonempty(
                batch.silver_rows.filter("id IS NOT NULL"), withdrawn_df, ["id"]
            )
            new_dfs.append(anti_join_if_nonempty(incoming_df, existing_df, ["id"]))
            replayed_dfs.append(existing_df.join(incoming_df, "id", "left_semi"))
        if batch.has_rows_without_id:
            existing_df = warehouse.read_between(
                SILVER, "message_id", *batch.message_ids
            )
            join_keys = list(SILVER.lineage)
            incoming_df = batch.silver_rows.filter("id IS NULL")
            first_id = warehouse.highest_key(BRONZE, SILVER) + 1
            new_dfs.append(
                number_rows(
                    anti_join_if_nonempty(incoming_df, existing_df, join_keys),
                    join_keys,
                    "id",
                    first_id,
                ).rows
            )
            replayed_dfs.append(existing_df.join(incoming_df, join_keys, "left_semi"))
        row_count = warehouse.append(SILVER, union_all(new_dfs)) if new_dfs else 0
        if batch.good_messages:
            back_up(
                warehouse,
                self._run,
                union_all(new_dfs + replayed_dfs or [batch.silver_rows]),
            )
        return row_count

    def _store_rejects(self, batch: _ParsedBatch) -> None:
        if batch.rejected:
            rejects_df = batch.opened.filter("error_type IS NOT NULL")
            existing_df = self._warehouse.read_between(
                REJECTED_MESSAGES, "message_id", *batch.message_ids
            )
            self._warehouse.append(
                REJECTED_MESSAGES,
                anti_join(rejects_df, existing_df, _REJECT_DEDUP_KEY, nulls_match=True),
            )

    def _acknowledge(self, batch: _ParsedBatch) -> None:
        acks_df = batch.opened.filter(_IS_FIRST_MESSAGE_ROW).select(
            *MESSAGE_KEY,
            when(col("error_type").isNull(), LOADED)
            .otherwise(REJECTED)
            .alias("status"),
            lit(self._run.run_id).alias("run_id"),
        )
        self._warehouse.append(CONSUMED_MESSAGES, acks_df)
