"""Live views: materialized results that are updated incrementally from a stream.

No view sets a watermark, because accidents are reported and corrected more than a year late and must
still be counted. No state is held in memory either: each view persists its rows and its processed ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lag,
    lit,
    struct,
    timestamp_seconds,
    when,
    window,
)

from milepost.functions.calendar import SECONDS_PER_HOUR, to_epoch_seconds
from milepost.functions.numeric import floor_div, is_finite, null_to_zero
from milepost.functions.roads import ROAD_KEYS
from milepost.operators.shaping import sum_columns
from milepost.plans.aggregates import SUMMED_MEASURES
from milepost.plans.cleaning import (
    ACCIDENT_NO,
    HAS_DATE,
    parse_bronze_records,
    clean_records,
)
from milepost.schema import BRONZE, QUEUE, RUN_LEDGER, SILVER, accident_fields
from milepost.streaming.live_table import LiveTable
from milepost.streaming.messages import extract_dated_records

BURST_GAP_SECONDS = SECONDS_PER_HOUR
_VERSION_FIELDS = ("data_inversa", "uf", "causa_acidente", "mortos", "feridos_graves")
_SUM_MEASURE = ("sum", "bigint")


def _parse_queued_accidents(messages: DataFrame) -> DataFrame:
    """Parse accidents directly from queue messages. Late records update the totals for their event date."""
    totals = (f"{measure} AS total_{measure}" for measure in SUMMED_MEASURES)
    accidents = extract_dated_records(messages, ("uf", *SUMMED_MEASURES)).filter(
        "uf IS NOT NULL"
    )
    return accidents.selectExpr(
        "data_inversa",
        "uf",
        "1 AS total_acidentes",
        *totals,
        "published_at AS last_published_at",
    )


DAILY_STATE_TOTALS = LiveTable(
    "daily_state_totals",
    source=QUEUE,
    contributions=_parse_queued_accidents,
    key=accident_fields("data_inversa", "uf"),
    measures={
        **{
            f"total_{measure}": _SUM_MEASURE
            for measure in ("acidentes", *SUMMED_MEASURES)
        },
        "last_published_at": ("max", "timestamp"),
    },
    redelivered=True,
)


def _versions(bronze: DataFrame) -> DataFrame:
    """Map each record to a version of its accident. The highest id is the latest, regardless of arrival order."""
    records = clean_records(
        parse_bronze_records(bronze, "id"), (ACCIDENT_NO, *_VERSION_FIELDS)
    )
    return records.filter(f"{HAS_DATE} AND {ACCIDENT_NO} IS NOT NULL").select(
        ACCIDENT_NO,
        struct("id", *_VERSION_FIELDS).alias("latest"),
        struct("id", "mortos").alias("earliest"),
        lit(1).alias("versions"),
    )


def _version_type(*fields: str) -> str:
    return f"struct<bronze_id bigint, {', '.join(map(' '.join, accident_fields(*fields).items()))}>"


LATEST_VERSIONS = LiveTable(
    "latest_versions",
    source=BRONZE,
    contributions=_versions,
    key={ACCIDENT_NO: "string"},
    measures={
        "latest": ("max", _version_type(*_VERSION_FIELDS)),
        "earliest": ("min", _version_type("mortos")),
        "versions": _SUM_MEASURE,
    },
    shown=(
        ACCIDENT_NO,
        "latest.*",
        "versions",
        "bigint(latest.mortos) - earliest.mortos AS mortos_change",
    ),
)


def _accidents_by_slot(silver: DataFrame) -> DataFrame:
    """Bucket accidents by road and time slot, as input for :func:`accident_bursts`.

    The slot length equals the gap that ends a burst, so accidents in one slot always belong to the same
    burst. Unlike a session window per road, this avoids skew by distributing a busy road across all tasks.
    """
    timestamped = silver.withColumn(
        "moment", to_epoch_seconds(col("data_inversa"), col("horario"))
    )
    return timestamped.dropna(subset=[*ROAD_KEYS, "moment"]).select(
        *ROAD_KEYS,
        floor_div(col("moment"), BURST_GAP_SECONDS).alias("slot"),
        *map(
            expr,
            (
                "moment AS first_moment",
                "moment AS last_moment",
                "1 AS accidents",
                "mortos AS total_mortos",
            ),
        ),
    )


ROAD_ACTIVITY = LiveTable(
    "road_activity",
    source=SILVER,
    contributions=_accidents_by_slot,
    key={**accident_fields(*ROAD_KEYS), "slot": "bigint"},
    measures={
        "first_moment": ("min", "bigint"),
        "last_moment": ("max", "bigint"),
        "accidents": _SUM_MEASURE,
        "total_mortos": _SUM_MEASURE,
    },
)


def accident_bursts(activity: DataFrame, min_accidents: int = 3) -> DataFrame:
    """Sessionize each road's accidents into bursts, where consecutive accidents are less than an hour apart.

    Each road's window partition has at most one row per calendar hour, regardless of its accident count.
    """
    road_window = Window.partitionBy(*ROAD_KEYS).orderBy("slot")
    gap = col("first_moment") - lag("last_moment").over(road_window)
    return (
        activity.withColumn("after_gap", gap >= BURST_GAP_SECONDS)
        .withColumn("burst", count_if("after_gap").over(road_window))
        .groupBy(*ROAD_KEYS, "burst")
        .agg(
            timestamp_seconds(F.min("first_moment")).alias("started_at"),
            timestamp_seconds(F.max("last_moment")).alias("ended_at"),
            *sum_columns("accidents", "total_mortos"),
        )
        .filter(col("accidents") >= min_accidents)
        .drop("burst")
    )


def _entries_by_window(ledger: DataFrame) -> DataFrame:
    """Assign ledger entries to six-hour sliding windows with a one-hour slide."""
    successful_duration = when(
        col("error_type").isNull() & is_finite(col("duration_s")), col("duration_s")
    )
    return ledger.withColumn(
        "window", window("finished_at", "6 hours", "1 hour")
    ).select(
        col("window.start").alias("window_start"),
        "stage",
        lit(1).alias("entries"),
        col("error_type").isNotNull().cast("int").alias("errors"),
        null_to_zero("row_count").alias("total_rows"),
        null_to_zero(successful_duration).alias("duration_sum"),
    )


STAGE_WINDOWS = LiveTable(
    "stage_windows",
    source=RUN_LEDGER,
    contributions=_entries_by_window,
    key={"window_start": "timestamp", "stage": "string"},
    measures={
        **dict.fromkeys(("entries", "errors", "total_rows"), _SUM_MEASURE),
        "duration_sum": ("sum", "double"),
    },
    redelivered=True,
)

LIVE_TABLES = (DAILY_STATE_TOTALS, LATEST_VERSIONS, ROAD_ACTIVITY, STAGE_WINDOWS)
