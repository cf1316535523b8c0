"""Command-line interface for manual and scheduled runs, with one subcommand per stage, repair and report."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import queries as analytics
from milepost.models import queries as models
from milepost.monitoring import queries as monitoring
from milepost.monitoring.ledger import Run
from milepost.monitoring.metrics import metrics_text
from milepost.plans import exchange, repair
from milepost.plans.aggregates import refresh_aggregates
from milepost.plans.backups import restore_silver
from milepost.plans.catalog import CatalogWarehouse
from milepost.plans.cleaning import replay_bronze
from milepost.plans.daily import run_daily
from milepost.plans.ingest import DEFAULT_YEARS, ingest_years
from milepost.plans.load import load_star
from milepost.plans.star import read_date_range
from milepost.quality import queries as quality
from milepost.quality.gate import run_quality_gate
from milepost.schema import BASE_TABLES, CONSUMED_MESSAGES, RUN_LEDGER
from milepost.serving import pages, reports
from milepost.session import build_session
from milepost.sources.jdbc import Database
from milepost.sources.scratch import scratch_scope
from milepost.sources.tables import COMPACTED_FILE_BYTES, Compaction, Warehouse
from milepost.streaming.alerts import raise_alerts
from milepost.streaming.consumer import consume_queue
from milepost.streaming.layers import ingest_arrivals, load_arrivals
from milepost.streaming.live_views import LIVE_TABLES
from milepost.streaming.trimming import QUEUE_READERS, trim_queue

ANALYSES = {
    name: function
    for module in (analytics, models, monitoring, quality)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
_LIVE_VIEWS = {table.spec.name: table for table in LIVE_TABLES}
_COMPACTABLE_TABLES = {
    spec.name: spec for spec in (*BASE_TABLES, CONSUMED_MESSAGES, RUN_LEDGER)
}

_OPTIONS = {
    "landing": {"help": "folder that holds the delivered files"},
    "folder": {"help": "folder to write to; it must not exist yet"},
    "backups": {"help": "folder that holds the consumer's backups"},
    "year": {"type": int},
    "view": {"choices": sorted(_LIVE_VIEWS)},
    "table": {"choices": sorted(_COMPACTABLE_TABLES | _LIVE_VIEWS)},
    "analysis": {
        "choices": sorted(ANALYSES),
        "metavar": "analysis",
        "help": "one of: %(choices)s",
    },
    "--years": {"nargs": "+", "default": DEFAULT_YEARS},
    "--max-records": {
        "type": int,
        "help": "records to take from each file; 0 means all",
    },
    "--max-messages": {"type": int, "help": "good messages to consume; 0 means all"},
    "--batch-rows": {
        "type": int,
        "help": "facts to store per write; 0 means all at once",
    },
    "--verify": {
        "action": "store_true",
        "help": "also reread files whose size and modification time are unchanged",
    },
    "--wait-for": {
        "nargs": "+",
        "choices": QUEUE_READERS,
        "help": "readers that need the queue but never ran",
    },
    "--file-bytes": {"type": int, "help": "size of the files to aim for"},
    "--first": {"type": date.fromisoformat, "help": "earliest accident date"},
    "--last": {"type": date.fromisoformat, "help": "latest accident date"},
    "--limit": {"type": int},
    "--cursor": {"help": "next_cursor of the previous page"},
    "--offset": {"type": int},
    "--uf": {"help": "two-letter state code"},
    "--year": {"type": int},
}


def _follow(warehouse: Warehouse, view: str) -> None:
    """Refresh a live view."""
    _LIVE_VIEWS[view].follow(warehouse)


def _compact(
    warehouse: Warehouse, table: str, file_bytes: int = COMPACTED_FILE_BYTES
) -> Compaction | None:
    """Compact the small files created by appends to a table."""
    if table in _LIVE_VIEWS:
        return _LIVE_VIEWS[table].compact(warehouse)
    return warehouse.compact(_COMPACTABLE_TABLES[table], file_bytes)


def _export_dates(
    warehouse: Warehouse,
    table: str,
    folder: str,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Export silver or fact rows within an accident date range as Parquet."""
    read_date_range(
        warehouse,
        _COMPACTABLE_TABLES.get(table) or _LIVE_VIEWS[table].spec,
        first,
        last,
    ).write.parquet(folder)


def _repair_fact_keys(warehouse: Warehouse) -> int:
    """Repair each fact's dimension keys to match its silver row."""
    return repair.repair_fact_keys(warehouse).count()


def _remove_rerun_duplicates(warehouse: Warehouse) -> int:
    """Deduplicate to one silver row per accident and one fact per silver row, then refresh the aggregates."""
    removed_count = repair.remove_rerun_duplicates(warehouse).count()
    refresh_aggregates(warehouse)
    return removed_count


def _merge_duplicate_locations(warehouse: Warehouse) -> int:
    """Merge duplicate locations and update the facts that reference them."""
    return repair.merge_duplicate_locations(warehouse).count()


def _merge_road_number_variants(warehouse: Warehouse) -> int:
    """Merge road number variants, such as 716.0 into 716, in silver and the star schema."""
    return repair.merge_road_number_variants(warehouse).count()


def _import_database(warehouse: Warehouse) -> dict[str, int]:
    """Import tables from the database configured in the Spark session."""
    return exchange.import_database(warehouse, Database.from_settings(warehouse.spark))


def _export_database(warehouse: Warehouse) -> None:
    """Insert missing rows into the database configured in the Spark session."""
    exchange.export_database(warehouse, Database.from_settings(warehouse.spark))


def _analyze(warehouse: Warehouse, analysis: str, folder: str) -> None:
    """Run an audit, a road-safety analysis or a model, and write its result as Parquet."""
    ANALYSES[analysis](warehouse.spark, warehouse.root).write.parquet(folder)


# Each command maps to (handler, *options). Handlers take the warehouse first and the options as keyword arguments.
_STAGES = {
    "daily": (run_daily, "landing", "--years", "--max-records", "--verify"),
    "ingest": (ingest_years, "landing", "--years", "--max-records", "--verify"),
    "ingest-arrivals": (ingest_arrivals, "landing"),
    "transform": (consume_queue, "--max-messages"),
    "replay-bronze": (replay_bronze,),
    "load": (load_star, "--batch-rows"),
    "load-arrivals": (load_arrivals,),
    "check": (run_quality_gate,),
}
_JOBS = {
    "follow": (_follow, "view"),
    "alert": (raise_alerts,),
    "refresh": (refresh_aggregates,),
    "compact": (_compact, "table", "--file-bytes"),
    "trim-queue": (trim_queue, "--wait-for"),
    "restore-silver": (restore_silver, "backups"),
    "repair-keys": (_repair_fact_keys,),
    "reload-year": (repair.reload_year, "year"),
    "remove-duplicates": (_remove_rerun_duplicates,),
    "merge-locations": (_merge_duplicate_locations,),
    "merge-roads": (_merge_road_number_variants,),
    "import-database": (_import_database,),
    "export-database": (_export_database,),
    "export-dates": (_export_dates, "table", "folder", "--first", "--last"),
    "export-pages": (pages.export_pages, "folder", "--limit"),
    "analyze": (_analyze, "analysis", "folder"),
}
_READ_COMMANDS = {
    "accidents": (pages.page_by_cursor, "--limit", "--cursor", "--uf"),
    "accidents-at": (pages.page_by_offset, "--limit", "--offset", "--uf"),
    "summary": (reports.state_year_report, "--year"),
    "top-causes": (reports.top_causes, "--year", "--limit"),
    "metrics": (metrics_text,),
}

log = logging.getLogger("milepost")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status. Read commands print their result to stdout."""
    options = {
        name: value
        for name, value in vars(_build_parser().parse_args(argv)).items()
        if value is not None
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    command = options.pop("command")
    handler = options.pop("function")
    if command in _STAGES:
        options["run"] = Run(
            **{
                name: options.pop(name)
                for name in ("run_id", "attempt")
                if name in options
            }
        )
    try:
        warehouse = _open_warehouse(
            spark or build_session(),
            options.pop("warehouse"),
            options.pop("catalog", None),
        )
        with scratch_scope(warehouse.spark):
            result = handler(warehouse, **options)
            if command in _READ_COMMANDS:
                sys.stdout.write(_format_result(result))
            elif result is not None:
                log.info("%s: %s", command, result)
    except (ValueError, FileNotFoundError) as error:
        print(f"milepost {command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milepost", description="Build, check and read the accident warehouse."
    )
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    parser.add_argument(
        "--catalog",
        metavar="PREFIX",
        help="also keep the tables in the catalog, as PREFIXbronze and so on",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, *options) in (_STAGES | _JOBS | _READ_COMMANDS).items():
        subparser = subparsers.add_parser(name, help=_get_docstring_summary(handler))
        subparser.set_defaults(function=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        if name in _STAGES:
            subparser.add_argument(
                "--run-id",
                type=int,
                help="shared by the stages of one run; default: a new one",
            )
            subparser.add_argument(
                "--attempt", type=int, help="1 for the first try, 2 for the first retry"
            )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    """Return the first sentence of a function's docstring."""
    return (
        (function.__doc__ or "")
        .split(".\n")[0]
        .split(". ")[0]
        .rstrip(".")
        .replace("``", "")
    )


def _open_warehouse(
    spark: SparkSession, root: str, catalog_prefix: str | None
) -> Warehouse:
    if catalog_prefix is None:
        return Warehouse(spark, root)
    warehouse = CatalogWarehouse(spark, root, catalog_prefix)
    warehouse.create_tables()
    return warehouse


def _format_result(
    result: str | DataFrame | pages.CursorPage | pages.OffsetPage,
) -> str:
    """Serialize a page or report as one line of JSON. Strings are returned unchanged."""
    if isinstance(result, str):
        return result
    payload = (
        {"items": pages.as_dicts(result)}
        if isinstance(result, DataFrame)
        else result.to_dict()
    )
    return json.dumps(payload, ensure_ascii=False, default=_as_json_value) + "\n"


def _as_json_value(value: Decimal | date) -> float | str:
    return float(value) if isinstance(value, Decimal) else value.isoformat()
