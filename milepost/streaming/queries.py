"""Queries that run each streaming job on a table export and return its persisted output.

Tables are replayed in batches and jobs are restarted for each batch, so every result also verifies
that checkpoints and state carry over between runs.
"""

from __future__ import annotations

import logging
import math
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from milepost.functions.calendar import utc_date
from milepost.monitoring.ledger import Run
from milepost.operators.joins import lookup_join
from milepost.operators.ordering import split_by_key_range, number_rows
from milepost.operators.shaping import union_all
from milepost.operators.sizing import estimate_splits
from milepost.plans.backups import backup_folder, restore_silver
from milepost.plans.dimensions import CAUSE, CONDITION, DATE, LOCATION, TYPE
from milepost.plans.ingest import unpack_fields
from milepost.plans.star import with_attributes
from milepost.schema import (
    ACCIDENT_FIELDS,
    BRONZE,
    CSV_LINES,
    FACTS,
    QUEUE,
    CONSUMED_MESSAGES,
    REJECTED_MESSAGES,
    SILVER,
    TableSpec,
)
from milepost.sources.landing import StagedFiles
from milepost.sources.scratch import materialize, new_scratch_path
from milepost.sources.tables import Export, Warehouse
from milepost.streaming import live_views
from milepost.streaming.alerts import HOTSPOT_ALERTS, raise_alerts
from milepost.streaming.consumer import consume_queue, quarantine_bad_messages
from milepost.streaming.layers import ingest_arrivals, load_arrivals
from milepost.streaming.live_table import LiveTable
from milepost.streaming.messages import salvage_records
from milepost.streaming.runner import Subscription, replay_in_batches
from milepost.streaming.trimming import trim_queue

_STREAMED_IDS = TableSpec("live", "streamed_ids", {"id": "bigint"})

log = logging.getLogger(__name__)


def transform_queue_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the queue into an empty silver table, and return its rows with message id and record number."""
    warehouse = Warehouse.temporary(spark)
    consume_queue(warehouse, Export(spark, data_dir))
    return warehouse.read(SILVER, lineage=True).select(
        "message_id", "record_no", *ACCIDENT_FIELDS
    )


def reject_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that are not valid record batches, and return them with their rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    quarantine_bad_messages(warehouse, Export(spark, data_dir).read(QUEUE))
    return warehouse.read(REJECTED_MESSAGES)


def salvage_cut_off_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete records from messages that were rejected because they were truncated."""
    return salvage_records(reject_bad_messages(spark, data_dir))


def consume_bounded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer twice, capped at a quarter of the queue, and return each message's status."""
    queue = Export(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    messages = queue.read(QUEUE).select("message_id").distinct()
    max_messages = math.ceil(messages.count() / 4)
    for run_no in (1, 2):
        consume_queue(warehouse, queue, max_messages=max_messages, run=Run(run_no))
    statuses = messages.join(
        warehouse.read(CONSUMED_MESSAGES), "message_id", "left"
    ).selectExpr(
        "message_id", "coalesce(status, 'waiting') AS status", "int(run_id) AS run_no"
    )
    return _with_silver_totals(statuses, warehouse).drop("total_mortos")


def trim_consumed_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise queue trimming with two alternately lagging readers, and return table metrics after each trim."""
    warehouse = Warehouse.temporary(spark)
    totals = live_views.DAILY_STATE_TOTALS
    batches = split_by_key_range(Export(spark, data_dir).read(QUEUE), "message_id", 3)
    send_1, send_2, send_3 = (
        partial(warehouse.append, QUEUE, batch) for batch in batches
    )
    consume = partial(consume_queue, warehouse)
    follow = partial(totals.follow, warehouse)
    snapshots = []
    for phase, steps in enumerate(
        [
            (send_1, consume, follow, send_2, consume),
            (send_3, follow),
            (consume, follow),
        ],
        1,
    ):
        for step in steps:
            step()
        trim_queue(warehouse)
        metrics = (
            warehouse.read(QUEUE).selectExpr(
                "count(DISTINCT message_id) queued_messages",
                "min(message_id) first_queued_id",
            ),
            warehouse.read(SILVER).selectExpr("count(*) silver_rows"),
            warehouse.read(REJECTED_MESSAGES).selectExpr("count(*) rejected_messages"),
            totals.read(warehouse).selectExpr(
                "coalesce(sum(total_acidentes), 0) live_accidents",
                "coalesce(sum(total_mortos), 0) live_mortos",
            ),
        )
        # Spark treats two scans of the same path as identical, so materialize each phase's metrics immediately.
        snapshots.append(
            materialize(union_all(metrics).withColumn("phase", lit(phase)))
        )
    df = union_all(snapshots)
    return df.groupBy("phase").agg(
        *(F.max(name).alias(name) for name in df.drop("phase").columns)
    )


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise compaction with a lagging stream, and return silver with the number of times each row was streamed.

    Silver is first written with separate files per arrival day to simulate daily appends.
    """
    warehouse = Warehouse.temporary(spark)
    silver = (
        Export(spark, data_dir)
        .read(SILVER)
        .withColumn("day", utc_date(col("processed_at")))
    )
    days, num_days = number_rows(
        silver.select("day").distinct(), ["day"], "day_no", first=0
    )
    silver, day_no = lookup_join(silver, days, ["day"], spread="id"), col(
        "day_no"
    ).cast("int")

    def append_days(start: int, end: int) -> None:
        in_range = silver.filter(day_no.between(start, end - 1))
        warehouse.append(
            SILVER, in_range.repartitionById(max(end - start, 1), day_no - start)
        )

    def run_stream() -> None:
        subscription = Subscription(warehouse, _STREAMED_IDS.name, SILVER)
        subscription.catch_up(lambda batch, _: warehouse.append(_STREAMED_IDS, batch))

    append_days(0, num_days // 2)
    run_stream()
    append_days(num_days // 2, num_days)
    log.info("%s: %s", SILVER.name, warehouse.compact(SILVER))
    run_stream()
    streamed = (
        warehouse.read(_STREAMED_IDS)
        .groupBy("id")
        .agg(count("*").alias("times_streamed"))
    )
    return (
        warehouse.read(SILVER)
        .join(streamed, "id", "left")
        .fillna(0, ["times_streamed"])
    )


def stream_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived files in two batches, ingest each as it arrives, and return totals per file."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = new_scratch_path(spark, "landing")
    staged_files = StagedFiles(Export(spark, data_dir).read(CSV_LINES), landing_dir)
    for file_names in (staged_files.names[::2], staged_files.names[1::2]):
        staged_files.land(file_names)
        ingest_arrivals(warehouse, landing_dir)
    return (
        unpack_fields(warehouse.read(BRONZE, lineage=True))
        .groupBy("source_file")
        .agg(
            count("*").alias("records"),
            F.max("row_ordinal").alias("last_ordinal"),
            expr(
                "sum(size(field_values) - size(array_compact(field_values))) AS null_values"
            ),
            expr("sum(length(array_join(field_values, ''))) AS value_chars"),
        )
    )


def stream_silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into an empty star schema, and return totals and dimension member counts by year and state."""
    warehouse = Warehouse.temporary(spark)
    for source in replay_in_batches(Export(spark, data_dir), SILVER):
        load_arrivals(warehouse, source)
    facts = with_attributes(warehouse.read(FACTS), warehouse, LOCATION.table, "uf")
    dimensions = {
        "dates": DATE,
        "locations": LOCATION,
        "causes": CAUSE,
        "types": TYPE,
        "conditions": CONDITION,
    }
    return (
        with_attributes(facts, warehouse, DATE.table, "ano")
        .groupBy("ano", "uf")
        .agg(
            count("*").alias("total_acidentes"),
            F.sum("mortos").alias("total_mortos"),
            *(
                count_distinct(dimension.key).alias(name)
                for name, dimension in dimensions.items()
            ),
        )
    )


def stream_daily_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue, and return the stored totals per accident day and state."""
    return _build_live_table(live_views.DAILY_STATE_TOTALS, Export(spark, data_dir))


def stream_latest_record_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze, and return the stored latest version of each accident."""
    return _build_live_table(live_views.LATEST_VERSIONS, Export(spark, data_dir))


def stream_hotspot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue, and return the stored alerts for serious accidents on hotspot segments."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    raise_alerts(warehouse, queue=export, star=export)
    return warehouse.read(HOTSPOT_ALERTS)


def stream_accident_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver, and return the bursts of three or more accidents on one road."""
    return live_views.accident_bursts(
        _build_live_table(live_views.ROAD_ACTIVITY, Export(spark, data_dir))
    )


def stream_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run ledger, and return row counts, error counts and duration per stage and six-hour window."""
    return _build_live_table(live_views.STAGE_WINDOWS, Export(spark, data_dir))


def _build_live_table(table: LiveTable, export: Export) -> DataFrame:
    warehouse = Warehouse.temporary(export.spark)
    for source in replay_in_batches(export, table.source):
        table.follow(warehouse, source)
    return table.read(warehouse)


def _with_silver_totals(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    silver = warehouse.read(SILVER, lineage=True)
    totals = silver.groupBy("message_id").agg(
        count("*").alias("silver_rows"), F.sum("mortos").alias("total_mortos")
    )
    return messages.join(totals, "message_id", "left").fillna(
        0, ["silver_rows", "total_mortos"]
    )
