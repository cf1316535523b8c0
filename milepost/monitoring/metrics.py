"""Warehouse health metrics in Prometheus format.

Samples are computed from the run ledger and the queue, so they remain available after short-lived
jobs exit. The output can be pushed to a Pushgateway or written for a textfile collector.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, count, inline, lit, struct

from milepost.monitoring import reports
from milepost.operators.joins import anti_join
from milepost.operators.shaping import union_all
from milepost.schema import QUEUE, CONSUMED_MESSAGES, RUN_LEDGER
from milepost.sources.tables import TableSource
from milepost.streaming.messages import MESSAGE_KEY, with_producer


class Metric(NamedTuple):
    name: str
    kind: str
    meaning: str


ROWS = Metric("milepost_rows_total", "counter", "Rows handled by each stage")
ERRORS = Metric("milepost_errors_total", "counter", "Errors by stage and type")
LAST_SUCCESS = Metric(
    "milepost_last_success_timestamp_seconds", "gauge", "When each stage last succeeded"
)
QUEUE_DEPTH = Metric(
    "milepost_queue_depth", "gauge", "Messages that are not consumed yet"
)
DURATION = Metric(
    "milepost_stage_duration_seconds", "histogram", "Run time of each successful stage"
)
METRICS = (ROWS, ERRORS, LAST_SUCCESS, QUEUE_DEPTH, DURATION)

LABELS = ("stage", "source_year", "error_type", "le")


def build_metric_samples(tables: TableSource) -> DataFrame:
    """Return one row per sample, with ``metric``, one column per label (null if not applicable) and ``value``."""
    ledger_df = tables.read(RUN_LEDGER)
    last_success_df = reports.last_successes(ledger_df).filter(
        "last_success_at IS NOT NULL"
    )
    samples_df = union_all(
        [
            _to_samples(
                ROWS,
                reports.row_totals(ledger_df),
                col("total_rows"),
                "stage",
                "source_year",
            ),
            _to_samples(
                ERRORS,
                reports.error_counts(ledger_df),
                col("errors"),
                "stage",
                "error_type",
            ),
            _to_samples(LAST_SUCCESS, last_success_df, col("last_success_at"), "stage"),
            _to_samples(QUEUE_DEPTH, get_pending_messages(tables), count("*")),
            _duration_samples(reports.duration_histogram(ledger_df)),
        ]
    )
    return samples_df.select("metric", *LABELS, "value")


def get_pending_messages(tables: TableSource) -> DataFrame:
    """Return the keys of queued messages that have not been consumed."""
    messages_df = (
        with_producer(tables.read(QUEUE, lineage=True)).select(*MESSAGE_KEY).distinct()
    )
    return (
        anti_join(messages_df, tables.read(CONSUMED_MESSAGES), MESSAGE_KEY)
        if tables.exists(CONSUMED_MESSAGES)
        else messages_df
    )


def metrics_text(tables: TableSource) -> str:
    """Render the stage and queue metrics in the Prometheus text exposition format."""
    samples = build_metric_samples(tables).orderBy("stage", "metric", *LABELS).collect()
    lines = []
    for metric in METRICS:
        lines += [
            f"# HELP {metric.name} {metric.meaning}",
            f"# TYPE {metric.name} {metric.kind}",
        ]
        lines += [
            _format_sample(sample)
            for sample in samples
            if sample.metric.startswith(metric.name)
        ]
    return "".join(f"{line}\n" for line in lines)


def _to_samples(
    metric: Metric, report_df: DataFrame, value: Column, *labels: str
) -> DataFrame:
    return report_df.select(
        lit(metric.name).alias("metric"), *labels, value.cast("double").alias("value")
    )


def _duration_samples(histogram_df: DataFrame) -> DataFrame:
    def build_sample(
        suffix: str, column: str, upper_bound: float | None = None
    ) -> Column:
        return struct(
            lit(f"{DURATION.name}_{suffix}").alias("metric"),
            lit(upper_bound).cast("double").alias("le"),
            col(column).cast("double").alias("value"),
        )

    samples = array(
        *(
            build_sample("bucket", f"le_{bound}", bound)
            for bound in reports.DURATION_BUCKETS
        ),
        build_sample("bucket", "duration_count", math.inf),
        build_sample("sum", "duration_sum"),
        build_sample("count", "duration_count"),
    )
    return histogram_df.select("stage", inline(samples))


def _format_sample(sample: Row) -> str:
    labels = ",".join(
        f'{label}="{_format_value(sample[label])}"'
        for label in LABELS
        if sample[label] is not None
    )
    series = f"{sample.metric}{{{labels}}}" if labels else sample.metric
    return f"{series} {_format_value(sample.value)}"


def _format_value(value: str | float) -> str:
    if isinstance(value, str):
        return value.replace("\\", r"\\").replace('"', r"\"").replace("\n", r"\n")
    return "+Inf" if value == math.inf else repr(value)
