"""Daily job that runs ingestion, transform, load and quality checks in sequence."""

from __future__ import annotations

from collections.abc import Iterable

from milepost.monitoring.ledger import Run
from milepost.plans.ingest import DEFAULT_YEARS, ingest_years
from milepost.quality.gate import run_quality_gate
from milepost.sources.tables import Warehouse
from milepost.streaming.consumer import consume_queue
from milepost.streaming.layers import load_arrivals


def run_daily(
    warehouse: Warehouse,
    landing: str,
    years: Iterable[int | str] = DEFAULT_YEARS,
    max_records: int = 0,
    run: Run | None = None,
    verify: bool = False,
) -> None:
    """Update the warehouse from the landed files for the given years.

    All three write stages are incremental. A failing stage aborts the job with its exception and is
    recorded in the ledger along with the preceding stages. Rerunning the job never loses or
    duplicates rows. A failed quality check raises ``QualityError`` without rolling back the
    loaded tables. A file republished under the same name replaces its previous edition.
    """
    run = run or Run()
    ingest_years(warehouse, landing, years, max_records, run, verify)
    consume_queue(warehouse, run=run)
    load_arrivals(warehouse, run=run)
    run_quality_gate(warehouse, run)
