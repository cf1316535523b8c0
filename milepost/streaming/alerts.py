"""Alerts for new serious accidents on road segments with a history of fatal accidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from milepost.functions.roads import ROAD_KEYS, SEGMENT_KEYS, segment_start
from milepost.operators.joins import lookup_join, anti_join_if_nonempty
from milepost.schema import DIM_LOCATION, FACTS, QUEUE, TableSpec, accident_fields
from milepost.sources.scratch import materialize, materialize_with_totals, scratch_scope
from milepost.sources.tables import TableSource, Warehouse
from milepost.streaming.messages import MESSAGE_KEY, extract_dated_records
from milepost.streaming.readers import unseen_rows
from milepost.streaming.runner import Subscription

HOTSPOT_ALERTS = TableSpec(
    "live",
    "hotspot_alerts",
    {
        "message_id": "bigint",
        "record_no": "int",
        **accident_fields("data_inversa", *ROAD_KEYS),
        "km_start": "int",
        **accident_fields("mortos", "feridos_graves"),
        "known_fatal": "bigint",
    },
    lineage={"producer": "string"},
    rising=("message_id",),
)


def find_fatal_segments(star: TableSource, min_fatal: int) -> DataFrame:
    """Return the road segments with at least ``min_fatal`` fatal accidents in the star schema."""
    fatal_counts_df = (
        star.read(FACTS).filter("mortos > 0").groupBy(DIM_LOCATION.key).count()
    )
    return (
        fatal_counts_df.join(
            star.read(DIM_LOCATION).dropna(subset=[*ROAD_KEYS, "km"]), DIM_LOCATION.key
        )
        .groupBy(*ROAD_KEYS, segment_start())
        .agg(F.sum("count").alias("known_fatal"))
        .filter(col("known_fatal") >= min_fatal)
    )


def raise_alerts(
    warehouse: Warehouse,
    queue: TableSource | None = None,
    star: TableSource | None = None,
    min_fatal: int = 2,
) -> None:
    """Append an alert for each newly queued serious accident on a segment with a history of fatal accidents.

    ``queue`` and ``star`` are the sources of the queue and star schema, and default to the warehouse.
    Hotspots are computed from a snapshot of the star schema taken at the start of the run.
    """
    subscription = Subscription(warehouse, HOTSPOT_ALERTS.name, QUEUE, queue)
    with scratch_scope(warehouse.spark):
        hotspots_df = materialize(find_fatal_segments(star or warehouse, min_fatal))

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with unseen_rows(
                warehouse, HOTSPOT_ALERTS.name, QUEUE, batch_df, subscription.origin
            ) as messages_df:
                records_df = extract_dated_records(
                    messages_df,
                    (*ROAD_KEYS, "km", "mortos", "feridos_graves"),
                    "producer",
                )
                serious_df = materialize(
                    records_df.filter("mortos > 0 OR feridos_graves > 0").select(
                        "*", segment_start()
                    )
                )
                alerts_df, id_range = materialize_with_totals(
                    lookup_join(
                        serious_df,
                        hotspots_df,
                        SEGMENT_KEYS,
                        spread="message_id",
                        how="inner",
                    ),
                    low=F.min("message_id"),
                    high=F.max("message_id"),
                )
                if id_range["low"] is not None:
                    existing_df = warehouse.read_between(
                        HOTSPOT_ALERTS, "message_id", **id_range
                    )
                    warehouse.append(
                        HOTSPOT_ALERTS,
                        anti_join_if_nonempty(
                            alerts_df, existing_df, [*MESSAGE_KEY, "record_no"]
                        ),
                    )

        subscription.catch_up(process_batch)
