"""Permanently delete records from silver and the star schema.

Bronze retains every record. Withdrawn ids are stored as tombstones so that a pending message,
replay or restore cannot reintroduce them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from milepost.operators.joins import anti_join, lookup_join
from milepost.schema import BRONZE, FACTS, INGESTED_FILES, SILVER, WITHDRAWN_RECORDS
from milepost.sources.scratch import materialize, materialize_with_totals, scratch_scope
from milepost.sources.tables import Warehouse
from milepost.streaming.runner import Subscription

SUPERSEDED, DUPLICATE = "superseded", "duplicate"


def mark_withdrawn(warehouse: Warehouse, ids: DataFrame, reason: str) -> None:
    """Record the ids as withdrawn. Ids already recorded are skipped, so the call is idempotent."""
    warehouse.append(
        WITHDRAWN_RECORDS,
        anti_join(ids, warehouse.read(WITHDRAWN_RECORDS), ["id"]).withColumn(
            "reason", lit(reason)
        ),
    )


def withdraw_superseded(warehouse: Warehouse) -> None:
    """Withdraw records from earlier editions of files republished since the last call.

    Facts are deleted before their silver rows, and only the affected accident-year partitions are rewritten.
    """

    def process_batch(ingested_files: DataFrame, _: int) -> None:
        with scratch_scope(warehouse.spark):
            latest_editions = (
                ingested_files.filter("edition > 1")
                .groupBy("source_file")
                .agg(F.max("edition").alias("latest"))
            )
            latest_editions, totals = materialize_with_totals(
                latest_editions, files=count("*")
            )
            if not totals["files"]:
                return
            records = lookup_join(
                warehouse.read(BRONZE, lineage=True),
                latest_editions,
                ["source_file"],
                spread="id",
                how="inner",
            )
            superseded_ids = materialize(
                records.filter(
                    "row_ordinal IS NOT NULL AND coalesce(edition, 1) < latest"
                ).select("id")
            )
            mark_withdrawn(warehouse, superseded_ids, SUPERSEDED)
            facts = lookup_join(
                warehouse.read(FACTS),
                superseded_ids.toDF("source_id"),
                ["source_id"],
                FACTS.key,
                "left_semi",
            )
            warehouse.exchange(FACTS, leaving=materialize(facts.select(FACTS.key)))
            warehouse.exchange(SILVER, leaving=superseded_ids)

    if warehouse.highest(INGESTED_FILES).get("edition", 1) > 1:
        Subscription(warehouse, "withdrawal", INGESTED_FILES).catch_up(process_batch)
