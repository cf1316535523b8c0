"""Ingestion stage: load landed files into bronze and publish their records to the queue.

Writes happen in order: bronze, the queue, then the manifest of ingested files. If a run is
interrupted before a file reaches the manifest, the file is reread and only missing records are added.

A rewritten file is compared with its existing bronze records. If those are still a prefix of the file,
only the appended records are ingested. Otherwise the file is ingested in full as a new edition, and
the transform stage withdraws the previous one.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    substring_index,
    when,
)

from milepost.functions.json_records import make_unique_json_keys, record_to_json
from milepost.monitoring.ledger import INGESTION, Run, StageReport, recorded_stage
from milepost.operators.joins import anti_join, anti_join_if_nonempty
from milepost.plans.publish import pack_messages
from milepost.schema import (
    BRONZE,
    INGESTED_FILES,
    LINEAGE_FIELDS,
    QUEUE,
    SILVER,
    TableSpec,
)
from milepost.sources.delimited import DelimitedFiles, open_files
from milepost.sources.landing import LandedFile, list_files
from milepost.sources.scratch import materialize_with_totals, scratch_scope
from milepost.sources.tables import Warehouse, create_local_df

DEFAULT_YEARS = ("2021", "2022", "2023")

# Large backlogs are ingested in batches. Each completed batch is recorded in the manifest, so a restart skips it.
MAX_BATCH_FILES = 4000
MAX_BATCH_BYTES = 512 * 2**30

_RANGES_SCHEMA = (
    "source_file string, source_year string, edition int, first_ordinal bigint, last_ordinal bigint, first_id bigint, "
    "complete boolean, stamp string"
)
_DIGEST_SQL = "bit_xor(xxhash64(row_ordinal, raw_data))"


class _FileCheckpoint(NamedTuple):
    """The last ingested ordinal of a file edition, and a digest of the records up to that ordinal."""

    edition: int = 1
    last_ordinal: int = 0
    digest: int | None = None


def ingest_years(
    warehouse: Warehouse,
    landing: str,
    years: Iterable[int | str] = DEFAULT_YEARS,
    max_records: int = 0,
    run: Run | None = None,
    verify: bool = False,
) -> int:
    """Ingest every ``acidentes_<year>.csv`` under the landing directory and return the new record count.

    ``max_records`` limits the records read per file; 0 means no limit. Missing years and zero-byte
    files are recorded as errors. Raises ``FileNotFoundError`` if no non-empty file is found.
    With ``verify``, files are compared with bronze even if their size and modification time are unchanged.
    """
    if max_records < 0:
        raise ValueError(f"max_records must not be negative, got {max_records}")
    years = sorted({str(year) for year in years})
    with recorded_stage(warehouse, INGESTION, run) as report, scratch_scope(
        warehouse.spark
    ):
        year_filters = [col("year") == year for year in years]
        files_df, file_counts = materialize_with_totals(
            list_files(warehouse.spark, landing).filter(col("year").isin(years)),
            **{
                f"files_{i}": count_if(year_filter)
                for i, year_filter in enumerate(year_filters)
            },
            **{
                f"empty_{i}": count_if(year_filter & (col("size") == 0))
                for i, year_filter in enumerate(year_filters)
            },
            readable=count_if(col("size") > 0),
        )
        for i, year in enumerate(years):
            report.errors("missing_file", 0 if file_counts[f"files_{i}"] else 1, year)
            report.errors("empty_file", file_counts[f"empty_{i}"], year)
        if not file_counts["readable"]:
            raise FileNotFoundError(
                f"no accident file for {', '.join(years)} below {landing}"
            )
        return ingest_files(warehouse, files_df, report, max_records, verify)


def ingest_files(
    warehouse: Warehouse,
    files_df: DataFrame,
    report: StageReport,
    max_records: int = 0,
    verify: bool = False,
) -> int:
    """Write new records from the given files to bronze and publish them to the queue."""
    pending_df = files_df.filter("size > 0")
    if not verify:
        is_ingested_sql = f"complete OR {max_records} BETWEEN 1 AND last_ordinal"
        manifest_by_file = warehouse.read(INGESTED_FILES).groupBy(
            col("source_file").alias("name")
        )
        ingested_df = manifest_by_file.agg(
            expr(f"max_by(IF({is_ingested_sql}, stamp, NULL), ingested_at) AS stamp")
        )
        pending_df = anti_join(pending_df, ingested_df, ["name", "stamp"]).select(
            *LandedFile._fields
        )
    ingested_count = 0
    for batch in _iter_file_batches(pending_df):
        for year, count in _ingest_batch(warehouse, batch, max_records).items():
            report.rows(count, year)
            ingested_count += count
    return ingested_count


def unpack_fields(bronze: DataFrame) -> DataFrame:
    """Reconstruct the source header names and field values from ingested bronze rows."""
    slice_args = f"1, size(record) - {len(LINEAGE_FIELDS)}"
    return bronze.withColumn(
        "record", from_json("raw_data", "map<string,string>")
    ).selectExpr(
        "source_file",
        "row_ordinal",
        f"element_at(map_values(record), -{len(LINEAGE_FIELDS)}) AS source_year",
        f"slice(map_keys(record), {slice_args}) AS field_names",
        f"slice(map_values(record), {slice_args}) AS field_values",
    )


def _iter_file_batches(files_df: DataFrame) -> Iterator[list[LandedFile]]:
    """Yield batches of files in name order, collecting only one batch at a time to the driver."""
    remaining_df = files_df
    while rows := remaining_df.orderBy("name").take(MAX_BATCH_FILES):
        batch, batch_bytes = [], 0
        for row in rows:
            if batch_bytes < MAX_BATCH_BYTES:
                batch.append(LandedFile(*row))
                batch_bytes += row.size
        yield batch
        if len(batch) == len(rows) < MAX_BATCH_FILES:
            return
        remaining_df = files_df.filter(col("name") > batch[-1].name)


def _ingest_batch(
    warehouse: Warehouse, files: Sequence[LandedFile], max_records: int
) -> Counter:
    """Write a batch of files to bronze, the queue and the manifest. Return new record counts by source year."""
    spark = warehouse.spark
    batch_filter = col("source_file").isin([file.name for file in files])

    def read_batch_rows(spec: TableSpec) -> DataFrame:
        df = warehouse.read(spec, lineage=True).filter(batch_filter)
        return df if spec is QUEUE else df.fillna(1, ["edition"])

    def read_checkpoints(
        spec: TableSpec, ordinal_column: str, digest_sql: str
    ) -> dict[str, _FileCheckpoint]:
        if not warehouse.exists(spec):
            return {}
        by_edition = (
            read_batch_rows(spec)
            .dropna(subset=ordinal_column)
            .groupBy("source_file", "edition")
        )
        return {
            name: _FileCheckpoint(*rest)
            for name, *rest in sorted(
                by_edition.agg(F.max(ordinal_column), expr(digest_sql)).collect()
            )
        }

    checkpoints, manifest = read_checkpoints(
        BRONZE, "row_ordinal", _DIGEST_SQL
    ), read_checkpoints(INGESTED_FILES, "last_ordinal", "NULL")
    # An edition with no records appears only in the manifest.
    checkpoints |= {
        name: entry
        for name, entry in manifest.items()
        if entry.edition > checkpoints.get(name, _FileCheckpoint()).edition
    }

    with scratch_scope(spark), open_files(spark, files) as reader:
        republished_files = _find_republished_files(
            warehouse, reader, files, checkpoints
        )
        # Bronze and silver share one id sequence because a record has the same id in both.
        last_id = warehouse.highest_key(BRONZE, SILVER)
        plan = _plan_ranges(
            files,
            reader.record_counts(),
            checkpoints,
            republished_files,
            max_records,
            last_id,
        )
        ranges_df = create_local_df(spark, plan, _RANGES_SCHEMA)
        warehouse.append(BRONZE, _build_bronze_rows(reader, ranges_df))

    counts_by_year = Counter()
    start_offsets = {}
    is_resuming = False
    for entry in plan:
        manifest_entry = manifest.get(entry["source_file"], _FileCheckpoint())
        committed_ordinal = (
            manifest_entry.last_ordinal
            if manifest_entry.edition == entry["edition"]
            else 0
        )
        if committed_ordinal + 1 != entry["first_ordinal"]:
            start_offsets[entry["source_file"]] = entry["edition"], committed_ordinal
        is_resuming |= committed_ordinal + 1 < entry["first_ordinal"]
        counts_by_year[entry["source_year"]] += (
            entry["last_ordinal"] - committed_ordinal
        )

    # The map lookup is a linear scan per record, so include only files where the manifest and bronze disagree.
    start_offset = from_json(
        lit(json.dumps(start_offsets)), "map<string,array<bigint>>"
    )[col("source_file")]
    is_after_offset = (col("edition") == start_offset[0]) & (
        col("row_ordinal") > start_offset[1]
    )
    pending_df = read_batch_rows(BRONZE).filter(
        when(start_offset.isNull(), col("id") > last_id).otherwise(is_after_offset)
    )
    if is_resuming:
        pending_df = anti_join_if_nonempty(
            pending_df,
            read_batch_rows(QUEUE).select(explode("record_ids").alias("id")),
            ["id"],
        )
    warehouse.append(
        QUEUE,
        pack_messages(
            pending_df if is_resuming else pending_df.filter(col("id") > last_id)
        ),
    )
    warehouse.append(INGESTED_FILES, ranges_df.coalesce(1))
    return counts_by_year


def _find_republished_files(
    warehouse: Warehouse,
    reader: DelimitedFiles,
    files: Sequence[LandedFile],
    checkpoints: dict[str, _FileCheckpoint],
) -> set[str]:
    """Return the names of files whose leading records no longer match those stored in bronze."""
    ingested_ranges = [
        {
            "source_file": file.name,
            "source_year": file.year,
            "first_ordinal": 1,
            "last_ordinal": checkpoint.last_ordinal,
        }
        for file in files
        if (checkpoint := checkpoints.get(file.name, _FileCheckpoint())).last_ordinal
    ]
    if not ingested_ranges:
        return set()
    records_df = _build_bronze_rows(
        reader, create_local_df(warehouse.spark, ingested_ranges, _RANGES_SCHEMA)
    )
    digests = dict(records_df.groupBy("source_file").agg(expr(_DIGEST_SQL)).collect())
    return {
        name
        for name in (entry["source_file"] for entry in ingested_ranges)
        if digests.get(name) != checkpoints[name].digest
    }


def _plan_ranges(
    files: Sequence[LandedFile],
    record_counts: dict[str, int],
    checkpoints: dict[str, _FileCheckpoint],
    republished_files: set[str],
    max_records: int,
    last_id: int,
) -> list[dict]:
    """Determine the edition and ordinal range to ingest for each file, and allocate consecutive ids."""
    plan = []
    for file in files:
        record_count = record_counts.get(file.name, 0)
        checkpoint = checkpoints.get(file.name, _FileCheckpoint())
        edition, ingested_count = (
            (checkpoint.edition + 1, 0)
            if file.name in republished_files
            else (checkpoint.edition, checkpoint.last_ordinal)
        )
        # max_records never limits a new edition to fewer records than were ingested from the previous one.
        last_ordinal = min(
            record_count, max(max_records or record_count, checkpoint.last_ordinal)
        )
        plan.append(
            {
                "source_file": file.name,
                "source_year": file.year,
                "edition": edition,
                "first_ordinal": ingested_count + 1,
                "last_ordinal": last_ordinal,
                "first_id": last_id + 1,
                "complete": last_ordinal == record_count,
                "stamp": file.stamp,
            }
        )
        last_id += last_ordinal - ingested_count
    return plan


def _build_bronze_rows(reader: DelimitedFiles, ranges_df: DataFrame) -> DataFrame:
    records_df = reader.records(
        ranges_df,
        keys=make_unique_json_keys(concat("field_names", lit(list(LINEAGE_FIELDS)))),
    )
    values = concat(
        "field_values", array("source_year", substring_index("source_file", "/", -1))
    )
    return records_df.select(
        expr("first_id + row_ordinal - first_ordinal AS id"),
        record_to_json(col("keys"), values).alias("raw_data"),
        "source_file",
        "row_ordinal",
        "edition",
    )
