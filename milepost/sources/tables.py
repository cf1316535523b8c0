"""Parquet table storage: a writable, versioned warehouse and its read-only exports."""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.concurrency import run_concurrently
from milepost.operators.joins import lookup_join
from milepost.operators.sizing import estimate_bytes
from milepost.schema import DIM_DATE, FACTS, LAYERS, TableSpec
from milepost.sources.filesystem import FileSystem, escape_glob
from milepost.sources.merging import merge_part_files
from milepost.sources.scratch import new_scratch_path

# Partition column for tables partitioned by year, and its value for nulls. It is not part of the table schema.
ACCIDENT_YEAR = "accident_year"
UNDATED = "undated"

COMPACTED_FILE_BYTES = 256 * 2**20

# On-disk bytes sorted by each compaction task. The rows take over ten times as much space in memory.
SLICE_BYTES = 16 * 2**20

_VERSION_PATTERN = re.compile(r"v\d{9}")
_FIRST_VERSION = "v000000000"
_PUBLISHED = "_PUBLISHED"
_DESCRIPTION = "_version.json"
_HIGHEST = "_highest.json"
_APPENDED = "appended"

# Maximum files per micro-batch. A stream processing a backlog checkpoints after each batch.
FILES_PER_BATCH = 10_000


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


class TableSource(Protocol):
    """Interface for batch and streaming table reads."""

    spark: SparkSession
    root: str

    def exists(self, spec: TableSpec) -> bool:
        """Return whether the table has been created."""

    def history(self, spec: TableSpec) -> list[str]:
        """Return the table's versions since its last non-append data change, oldest first."""

    def read(self, spec: TableSpec, lineage: bool = False) -> DataFrame:
        """Read the table's public columns. With ``lineage``, also include the columns that reruns rely on."""

    def stream(
        self,
        spec: TableSpec,
        start_version: str,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Stream a version from the table's history and all later appends, including lineage columns."""


def open_tables(spark: SparkSession, folder: str) -> TableSource:
    """Open a folder as a warehouse or an export, depending on its layout."""
    fs = FileSystem(spark, folder)
    is_warehouse = any(fs.exists(f"{folder}/{layer}") for layer in LAYERS)
    return Warehouse(spark, folder) if is_warehouse else Export(spark, folder)


def _read_file_stream(
    spark: SparkSession, pattern: str, spec: TableSpec, files_per_batch: int
) -> DataFrame:
    # Copied files often keep an old modification time, so raise maxFileAge to avoid skipping them.
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
    return (
        spark.readStream.schema(spec.ddl(lineage=True))
        .options(**options)
        .parquet(pattern)
    )


@dataclass(frozen=True)
class Export:
    """A read-only folder with one ``<table>.parquet`` file or folder per table."""

    spark: SparkSession
    folder: str

    @property
    def root(self) -> str:
        return FileSystem(self.spark, self.folder).qualified(self.folder)

    def exists(self, spec: TableSpec) -> bool:
        return FileSystem(self.spark, self.folder).exists(
            f"{self.folder}/{spec.name}.parquet"
        )

    def history(self, spec: TableSpec) -> list[str]:
        return [_FIRST_VERSION]

    def read(self, spec: TableSpec, lineage: bool = False) -> DataFrame:
        return self.spark.read.schema(spec.ddl(lineage)).parquet(
            f"{escape_glob(self.folder)}/{spec.name}.parquet"
        )

    def stream(
        self,
        spec: TableSpec,
        start_version: str,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        pattern = f"{escape_glob(self.folder)}/{{{spec.name}.parquet}}"
        return _read_file_stream(self.spark, pattern, spec, files_per_batch)


class Compaction(NamedTuple):
    """A table's data file counts before and after compaction."""

    files_before: int
    files_after: int


class _TableVersion(NamedTuple):
    """A version's folder name, reused year partitions (``inherits``) and compaction-only flag (``repacks``)."""

    name: str
    inherits: Sequence[str] = ()
    repacks: bool = False

    @property
    def appends(self) -> str:
        """The folder for appends, kept separate from compacted rows so that streams can skip rows already read."""
        return f"{self.name}/{_APPENDED}" if self.repacks else self.name


class Warehouse:
    """Parquet tables under ``<root>/<layer>/<table>/<version>``, for one writer and many readers.

    Appends go to a table's current version. An overwrite is written as the next version and
    becomes current when its commit marker is created, so readers never see a partial overwrite.
    Old versions are retained for readers that are still using them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = FileSystem(spark, root)
        self._published: dict[str, _TableVersion] = {}
        self.root = self._files.qualified(root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def copy_of(cls, source: TableSource, specs: Iterable[TableSpec]) -> Warehouse:
        """Create a temporary warehouse with copies of the given tables."""
        warehouse = cls.temporary(source.spark)
        warehouse.append_all({spec: source.read(spec) for spec in specs})
        return warehouse

    def history(self, spec: TableSpec) -> list[str]:
        return [version.name for version in self._history(spec)]

    def version(self, spec: TableSpec) -> str:
        """Return the table's base version, which is stable across appends and compactions."""
        return self._history(spec)[0].name

    def location(self, spec: TableSpec) -> str:
        """Return the folder of the table's current version."""
        return self.folders(spec)[0]

    def folders(self, spec: TableSpec) -> list[str]:
        """Return the current version's folder and the partition folders it inherits."""
        current = self._history(spec)[-1]
        return [
            f"{self._table_folder(spec)}/{folder}"
            for folder in (current.name, *current.inherits)
        ]

    def exists(self, spec: TableSpec) -> bool:
        return self._files.exists(self.location(spec))

    def create(self, spec: TableSpec) -> str:
        """Create the table's folder if it does not exist, and return its path."""
        location = self.location(spec)
        self._files.make_folder(location)
        return location

    def read(self, spec: TableSpec, lineage: bool = False) -> DataFrame:
        """Read a snapshot of the table. Later writes don't change the returned DataFrame."""
        folders = self.folders(spec)
        return self._scan(
            spec,
            map(escape_glob, folders) if self._files.exists(folders[0]) else [],
            lineage,
        )

    def read_years(
        self, spec: TableSpec, year_filter: Callable[[str], bool], lineage: bool = False
    ) -> DataFrame:
        """Read the partitions whose year value passes ``year_filter``, plus any unpartitioned files."""
        partitions = [
            partition
            for partition, year in self._parts(spec).items()
            if not year or year_filter(year)
        ]
        return self._scan(
            spec, (self._pattern(spec, partition) for partition in partitions), lineage
        )

    def read_between(
        self, spec: TableSpec, column: str, low: int, high: int
    ) -> DataFrame:
        """Read rows with ``column`` in ``[low, high]``, including lineage. Skip the scan above the high-water mark."""
        if low > self.highest(spec).get(column, low - 1):
            return self._scan(spec, [], lineage=True)
        return self.read(spec, lineage=True).where(F.col(column).between(low, high))

    def stream(
        self,
        spec: TableSpec,
        start_version: str,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        self.create(spec)
        first, *later = (
            version for version in self._history(spec) if version.name >= start_version
        )
        folders = ",".join(
            [first.name, *first.inherits, *(version.appends for version in later)]
        )
        return _read_file_stream(
            self.spark, self._pattern(spec, f"{{{folders}}}"), spec, files_per_batch
        )

    def append(self, spec: TableSpec, df: DataFrame) -> int:
        """Append rows to the table and return the number written."""
        high_water_marks = self.highest(spec)
        row_count, high_water_marks = self._write(
            spec, df, self._history(spec)[-1].appends, high_water_marks
        )
        self._note_highest(spec, high_water_marks)
        return row_count

    def append_all(self, tables: Mapping[TableSpec, DataFrame]) -> list[int]:
        """Append to several tables concurrently."""
        if FACTS in tables and DIM_DATE in tables:
            dim_date_df = self.read(DIM_DATE).unionByName(
                _conform_to_schema(DIM_DATE, tables[DIM_DATE])
            )
            tables = {**tables, FACTS: _with_calendar_year(tables[FACTS], dim_date_df)}
        return run_concurrently(
            self.spark, [partial(self.append, spec, df) for spec, df in tables.items()]
        )

    def replace(self, spec: TableSpec, df: DataFrame) -> int:
        """Overwrite the table with a new version and return the row count. Its streams restart from the beginning."""
        return self._publish(spec, df)

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(spec, df)
        return self.read(spec)

    def exchange(
        self, spec: TableSpec, leaving: DataFrame, arriving: DataFrame | None = None
    ) -> None:
        """Delete the ``leaving`` keys from a year-partitioned table and insert the ``arriving`` rows.

        Only partitions with deleted rows are rewritten. No version is published if no keys match
        and ``arriving`` is None.
        """
        partitions, leaving, affected_years = (
            self._parts(spec),
            leaving.select(spec.key),
            set(),
        )
        if partitions:
            year = regexp_extract(
                "_metadata.file_path", f"/{ACCIDENT_YEAR}=([^/]*)/[^/]*$", 1
            ).alias("year")
            matched_df = (
                self.read(spec)
                .select(spec.key, year)
                .join(leaving, spec.key, "left_semi")
            )
            affected_years = {
                row.year for row in matched_df.select("year").distinct().collect()
            }
        if not affected_years and arriving is None:
            return
        inherited = self._to_inherit(
            [
                path
                for path, year in partitions.items()
                if year and year not in affected_years
            ]
        )
        rewrite_df = self._scan(
            spec,
            (self._pattern(spec, path) for path in partitions if path not in inherited),
            True,
        )
        df = rewrite_df.join(leaving, spec.key, "left_anti")
        if arriving is not None:
            df = df.unionByName(_conform_to_schema(spec, arriving))
        self._publish(
            spec,
            self._with_year(spec, df).repartitionByRange(spec.key),
            inherits=inherited,
        )

    def repack(self, spec: TableSpec, df: DataFrame) -> int:
        """Rewrite the table's rows, or the subset still needed, into new files. Its streams keep their progress."""
        return self._publish(spec, df, repacks=True)

    def compact(
        self, spec: TableSpec, file_bytes: int = COMPACTED_FILE_BYTES
    ) -> Compaction:
        """Compact the small files left by appends into files of up to about ``file_bytes``, sorted by key.

        Rows are sorted in small range partitions, which are then concatenated. Task memory is therefore
        independent of both table size and file size.
        """
        if file_bytes < 1:
            raise ValueError(f"file_bytes must be positive, got {file_bytes}")
        current_df = self.read(spec, lineage=True)
        df = self._with_year(spec, current_df)
        sort_cols = [
            column for column in (ACCIDENT_YEAR, spec.key) if column in df.columns
        ]
        num_partitions = max(
            math.ceil(estimate_bytes(current_df) / min(file_bytes, SLICE_BYTES)), 1
        )
        version = self._next_version(spec)
        high_water_marks = self.highest(spec)
        folder = f"{self._table_folder(spec)}/{version}"
        staging = f"_slices-{uuid.uuid4().hex}"
        # Small row groups let several tasks read a large file in parallel.
        options = {"parquet.block.size": str(SLICE_BYTES), **spec.write_options}
        try:
            partitioned_df = df.repartitionByRange(num_partitions, *sort_cols)
            _, high_water_marks = self._write(
                spec,
                partitioned_df,
                f"{version}/{staging}",
                high_water_marks,
                in_key_order=True,
            )
            merge_part_files(
                self.spark,
                f"{folder}/{staging}",
                folder,
                file_bytes,
                spec.ddl(lineage=True),
                options,
            )
        finally:
            self._files.remove_folder(f"{folder}/{staging}")
        self._make_current(spec, version, high_water_marks, {"repacks": True})
        return Compaction(
            *(
                len(table_df._jdf.inputFiles())
                for table_df in (current_df, self.read(spec))
            )
        )

    def highest(self, spec: TableSpec) -> dict[str, int]:
        """Return the high-water mark of each ``spec.rising`` column that has ever held a value.

        Every write caches the marks in a metadata file. The table is scanned only if its files have
        changed since, for example when a job stopped between writing the data and updating the cache.
        """
        if not spec.rising:
            return {}
        cached = {"state": None, "highest": {}}
        path = f"{self._table_folder(spec)}/{_HIGHEST}"
        if self._files.exists(path):
            # A truncated cache file fails its checksum or doesn't parse, so fall back to the scan below.
            with suppress(json.JSONDecodeError, Py4JJavaError):
                cached = json.loads(self._files.read_start(path))
        if cached["state"] == self._state(spec):
            return cached["highest"]
        return _merge_high_water_marks(
            cached["highest"],
            self.read(spec, lineage=True)
            .agg(*_high_water_mark_exprs(spec))
            .first()
            .asDict(),
        )

    def highest_key(self, *specs: TableSpec) -> int:
        """Return the largest key that any of the tables has held, or 0 if there is none."""
        keys = (self.highest(spec).get(spec.key) for spec in specs)
        return max((key for key in keys if key is not None), default=0)

    def _table_folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"

    def _pattern(self, spec: TableSpec, relative_glob: str) -> str:
        return f"{escape_glob(self._table_folder(spec))}/{relative_glob}"

    def _versions(self, spec: TableSpec) -> list[str]:
        return [
            name
            for name in self._files.names_in(self._table_folder(spec))
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def _history(self, spec: TableSpec) -> list[_TableVersion]:
        history = []
        for name in reversed(
            [name for name in self._versions(spec) if name != _FIRST_VERSION]
        ):
            folder = f"{self._table_folder(spec)}/{name}"
            if folder not in self._published and self._files.exists(
                f"{folder}/{_PUBLISHED}"
            ):
                has_metadata = self._files.exists(f"{folder}/{_DESCRIPTION}")
                metadata = (
                    json.loads(self._files.read_start(f"{folder}/{_DESCRIPTION}"))
                    if has_metadata
                    else {}
                )
                self._published[folder] = _TableVersion(name, **metadata)
            if version := self._published.get(folder):
                history.insert(0, version)
                if not version.repacks:
                    return history
        return [_TableVersion(_FIRST_VERSION), *history]

    def _parts(self, spec: TableSpec) -> dict[str, str]:
        """Map each partition folder to its year, and each glob of unpartitioned files to an empty string."""
        current = self._history(spec)[-1]
        paths = list(current.inherits)
        for folder in {current.name, current.appends}:
            for name in self._files.names_in(f"{self._table_folder(spec)}/{folder}"):
                if name.startswith(f"{ACCIDENT_YEAR}=") or name.endswith(".parquet"):
                    paths.append(f"{folder}/{name if '=' in name else '*.parquet'}")
        return {path: path.partition("=")[2] for path in paths}

    def _to_inherit(self, unchanged_partitions: list[str]) -> list[str]:
        return unchanged_partitions

    def _scan(
        self, spec: TableSpec, patterns: Iterable[str], lineage: bool
    ) -> DataFrame:
        if patterns := list(patterns):
            return self.spark.read.schema(spec.ddl(lineage)).parquet(
                *patterns, recursiveFileLookup=True
            )
        columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in spec.types(lineage).items()
        )
        return self.spark.sql(f"SELECT {columns} WHERE false")

    def _with_year(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Add the partition column for year-partitioned tables. Facts get it only if the date dimension exists."""
        if not spec.by_year or ACCIDENT_YEAR in df.columns:
            return df
        if spec is not FACTS:
            return df.withColumn(ACCIDENT_YEAR, F.year("data_inversa"))
        return (
            _with_calendar_year(df, self.read(DIM_DATE))
            if self.exists(DIM_DATE)
            else df
        )

    def _publish(self, spec: TableSpec, df: DataFrame, **metadata) -> int:
        version = self._next_version(spec)
        row_count, high_water_marks = self._write(spec, df, version, self.highest(spec))
        self._make_current(spec, version, high_water_marks, metadata)
        return row_count

    def _next_version(self, spec: TableSpec) -> str:
        latest = max(self._versions(spec), default=_FIRST_VERSION)
        return f"v{int(latest[1:]) + 1:09d}"

    def _make_current(
        self, spec: TableSpec, version: str, high_water_marks: dict, metadata: dict
    ) -> None:
        if metadata:
            self._files.write_text(
                f"{self._table_folder(spec)}/{version}/{_DESCRIPTION}",
                json.dumps(metadata),
            )
        self._files.create_empty(f"{self._table_folder(spec)}/{version}/{_PUBLISHED}")
        self._note_highest(spec, high_water_marks)

    def _write(
        self,
        spec: TableSpec,
        df: DataFrame,
        folder: str,
        high_water_marks: dict,
        in_key_order: bool = False,
    ) -> tuple[int, dict]:
        """Append rows to ``folder`` and return the row count and updated high-water marks."""
        df = self._with_year(spec, df)
        observation = Observation()
        partition_cols = (
            [ACCIDENT_YEAR] if spec.by_year and ACCIDENT_YEAR in df.columns else []
        )
        df = _conform_to_schema(
            spec,
            df,
            *(
                f"coalesce(string({col}), '{UNDATED}') AS {col}"
                for col in partition_cols
            ),
        )
        df = df.observe(
            observation, expr("count(*) AS _rows"), *_high_water_mark_exprs(spec)
        )
        df = (
            df.sortWithinPartitions(*partition_cols, spec.key)
            if partition_cols or in_key_order
            else df
        )
        writer = df.write.partitionBy(*partition_cols) if partition_cols else df.write
        writer.options(**spec.write_options).mode("append").parquet(
            f"{self._table_folder(spec)}/{folder}"
        )
        metrics = observation.get
        return metrics.pop("_rows"), _merge_high_water_marks(high_water_marks, metrics)

    def _state(self, spec: TableSpec) -> str | None:
        """Fingerprint the current version by name and file count, which suffices because versions are append-only."""
        version = self._history(spec)[-1].name
        file_count = self._files.count_files(f"{self._table_folder(spec)}/{version}")
        return f"{version} with {file_count} files" if file_count else None

    def _note_highest(self, spec: TableSpec, high_water_marks: dict[str, int]) -> None:
        if spec.rising:
            payload = json.dumps(
                {"state": self._state(spec), "highest": high_water_marks}
            )
            self._files.write_text(f"{self._table_folder(spec)}/{_HIGHEST}", payload)


def _high_water_mark_exprs(spec: TableSpec) -> list:
    return [expr(f"max({column}) AS {column}") for column in spec.rising]


def _merge_high_water_marks(
    previous: dict[str, int], observed: dict[str, int | None]
) -> dict[str, int]:
    return previous | {
        column: max(value, previous.get(column, value))
        for column, value in observed.items()
        if value is not None
    }


def _with_calendar_year(facts_df: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    years_df = dim_date_df.select(
        DIM_DATE.key, F.year("data_completa").alias(ACCIDENT_YEAR)
    )
    return lookup_join(facts_df, years_df, [DIM_DATE.key], spread=FACTS.key)


def _conform_to_schema(spec: TableSpec, df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Reorder and cast columns to the table schema. Only lineage columns and those with defaults may be missing."""
    input_cols = set(df.columns)
    defaults = {**dict.fromkeys(spec.lineage, "NULL"), **spec.defaults}
    return df.selectExpr(
        *(
            f"CAST({name if name in input_cols else defaults.get(name, name)} AS {dtype}) AS {name}"
            for name, dtype in spec.types(lineage=True).items()
        ),
        *extra_exprs,
    )
