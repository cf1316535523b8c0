"""Incrementally update the bronze and gold layers from newly arrived data."""

from __future__ import annotations

from milepost.monitoring.ledger import INGESTION, LOAD, Run, recorded_stage
from milepost.plans.aggregates import update_aggregates
from milepost.plans.ingest import ingest_files
from milepost.plans.load import load_rows
from milepost.schema import FACTS, SILVER
from milepost.sources.landing import group_part_files, watch_files
from milepost.sources.tables import TableSource, Warehouse
from milepost.streaming.runner import Subscription, process_available_batches


def ingest_arrivals(warehouse: Warehouse, landing: str, run: Run | None = None) -> None:
    """Ingest every file added to the landing folder since the last call, regardless of its name.

    Files must appear atomically, for example by being renamed into the folder. Each file name is
    processed only once; use ``ingest_years`` to ingest a file republished under the same name.
    """
    with recorded_stage(warehouse, INGESTION, run) as report:
        process_available_batches(
            watch_files(warehouse.spark, landing),
            f"{warehouse.root}/progress/{INGESTION}",
            lambda listing_df, _: ingest_files(
                warehouse, group_part_files(listing_df, landing), report
            ),
        )


def load_arrivals(
    warehouse: Warehouse, source: TableSource | None = None, run: Run | None = None
) -> None:
    """Load the silver rows added since the last call into the star schema, and update the aggregates.

    ``source`` provides the silver table and defaults to the warehouse. After a repair overwrites the
    warehouse's silver table, it is reprocessed from the beginning and only missing rows are added.
    """
    with recorded_stage(warehouse, LOAD, run) as report:
        subscription = Subscription(warehouse, LOAD, SILVER, source)
        subscription.catch_up(
            lambda silver_df, _: report.rows(load_rows(warehouse, silver_df) or 0)
        )
        if warehouse.exists(FACTS):
            update_aggregates(warehouse)
