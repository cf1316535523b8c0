"""Record each pipeline stage's row counts, errors, duration and finish time in the run ledger."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from milepost.schema import RUN_LEDGER
from milepost.sources.tables import Warehouse, create_local_df

INGESTION, TRANSFORM, LOAD, QUALITY = STAGES = (
    "ingestion",
    "transform",
    "load",
    "quality",
)

# One initial attempt per stage, plus up to three retries.
MAX_ATTEMPTS = 4

# Spark explodes repeated errors into individual entries, at most this many per input row.
_REPEATS_PER_ROW = 100_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Identifies a run in the ledger. On retry, the scheduler passes the same id and a higher attempt number."""

    run_id: int = field(default_factory=time.time_ns)
    attempt: int = 1


@dataclass
class StageReport:
    """Collects a stage's ledger entries while it runs."""

    entries: list[dict] = field(default_factory=list)

    def rows(self, count: int, source_year: str | None = None) -> None:
        """Record the number of rows written by the stage."""
        self.add(row_count=count, source_year=source_year)

    def errors(
        self, error_type: str, count: int = 1, source_year: str | None = None
    ) -> None:
        """Record non-fatal errors."""
        for start in range(0, count, _REPEATS_PER_ROW):
            self.add(
                error_type=error_type,
                source_year=source_year,
                repeats=min(_REPEATS_PER_ROW, count - start),
            )

    def add(self, repeats: int = 1, **values) -> None:
        self.entries.append(
            {**values, "repeats": repeats, "finished_at": datetime.now(timezone.utc)}
        )


@contextmanager
def recorded_stage(
    warehouse: Warehouse, stage: str, run: Run | None = None
) -> Iterator[StageReport]:
    """Time the block and append its report to the ledger, whether it succeeds or raises."""
    report = StageReport()
    start_time = time.monotonic()
    error_type = None
    try:
        yield report
    except BaseException as error:
        error_type = type(error).__name__
        log.error("stage %s failed: %s", stage, error)
        raise
    finally:
        duration = time.monotonic() - start_time
        report.add(error_type=error_type, duration_s=duration)
        log.info("stage %s ended after %.1f s: %s", stage, duration, error_type or "ok")
        _append_report(warehouse, stage, run or Run(), report)


def _append_report(
    warehouse: Warehouse, stage: str, run: Run, report: StageReport
) -> None:
    # Use a nanosecond timestamp to generate increasing entry ids without reading the ledger.
    entries, first_id = [], time.time_ns()
    for entry in report.entries:
        entries.append(
            {
                **entry,
                "first_id": first_id,
                "run_id": run.run_id,
                "stage": stage,
                "attempt": run.attempt,
            }
        )
        first_id += entry["repeats"]
    entries_df = create_local_df(
        warehouse.spark, entries, f"{RUN_LEDGER.ddl()}, first_id bigint, repeats int"
    ).drop("entry_id")
    num_files = math.ceil(sum(entry["repeats"] for entry in entries) / _REPEATS_PER_ROW)
    entry_id_expr = "explode(sequence(first_id, first_id + repeats - 1)) AS entry_id"
    warehouse.append(
        RUN_LEDGER, entries_df.coalesce(num_files).selectExpr("*", entry_id_expr)
    )
