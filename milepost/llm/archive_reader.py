"""Read ZIP-packaged web archives (WACZ) without extracting them.

Reading has three steps: list the packages, locate record byte ranges from their indexes, and read
the records in those ranges. Each step returns a DataFrame that can be filtered before the next. The
ranges of a large package are distributed across many tasks.

Executors open packages through ``pyarrow.fs``: local or mounted paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm import warc_records as warc
from milepost.llm.zip_directory import (
    DEFLATED,
    STORED,
    CorruptArchiveError,
    ZipMember,
    members,
    read_range,
)
from milepost.sources.filesystem import escape_glob
from milepost.sources.scratch import materialize_with_totals

# Records that start within the same split of a package are read by the same task.
BYTES_PER_SPLIT = 2**22
_SPLITS_PER_TASK = 16
_READ_BYTES = 2**16
_BATCH_BYTES, _BATCH_ROWS = 2**22, 10_000

_RANGE_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "member": pa.string(),
        "url": pa.string(),
        "start": pa.int64(),
        "size": pa.int64(),
        "method": pa.int32(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "member": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``.wacz`` and ``.zip`` files in a folder, with their URIs in a ``package`` column."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return reader.load(escape_glob(folder)).select(
        col("_metadata.file_path").alias("package")
    )


def read_packages(packages: DataFrame, strict: bool = True) -> DataFrame:
    """Return one row per record in the packages. See :func:`locate_records` and :func:`read_records`."""
    return read_records(locate_records(packages, strict), strict)


def locate_records(packages: DataFrame, strict: bool = True) -> DataFrame:
    """Return the byte range (``start``, ``size``), ``member`` and ``url`` of each record in the packages.

    For archives stored without ZIP compression, ranges come from the package's CDXJ indexes. An
    unindexed or ZIP-compressed archive yields a single range with no URL. Null and duplicate
    ``package`` values are dropped. Corrupt data raises if ``strict`` is true, and otherwise
    produces a row with ``error`` set.
    """
    unique_packages = packages.select("package").dropna().distinct()
    repartitioned = unique_packages.repartition(
        packages.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.mapInArrow(
        partial(_locate_record_batches, strict=strict), from_arrow_schema(_RANGE_SCHEMA)
    )


def read_records(
    ranges: DataFrame, strict: bool = True, bytes_per_split: int = BYTES_PER_SPLIT
) -> DataFrame:
    """Read the records in the given ranges, with their main fields, all ``headers`` and full ``payload``.

    A revisit record has an empty payload, and its ``refers_to`` is the original's ``record_id``. Corrupt data
    raises if ``strict`` is true, and otherwise produces a row with ``error`` set without affecting other ranges.
    """
    ranges, totals = materialize_with_totals(
        ranges.select(*_RANGE_SCHEMA.names), size=F.sum("size")
    )
    num_partitions = (totals["size"] or 0) // (bytes_per_split * _SPLITS_PER_TASK)
    num_partitions = max(
        num_partitions, 2 * ranges.sparkSession.sparkContext.defaultParallelism
    )
    splits = ranges.drop("url").repartition(
        num_partitions, "package", floor(col("start") / bytes_per_split)
    )
    sorted_ranges = splits.sortWithinPartitions("package", "start")
    return sorted_ranges.mapInArrow(
        partial(_read_record_batches, strict=strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _open_package(package: str) -> pa.NativeFile:
    fs, path = resolve_filesystem(package)
    return fs.open_input_file(path)


def _locate_record_batches(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for package in batch["package"].to_pylist():
            with _open_package(package) as file:
                rows = _handle_corrupt_records(
                    _iter_record_ranges(file), {"package": package}, strict
                )
                while batch_rows := list(islice(rows, _BATCH_ROWS)):
                    yield pa.RecordBatch.from_pylist(batch_rows, _RANGE_SCHEMA)


def _iter_record_ranges(file: pa.NativeFile) -> Iterator[dict]:
    zip_members = list(members(file))
    archives = [
        member for member in zip_members if member.name.endswith((".warc", ".warc.gz"))
    ]
    archives_by_name = {
        posixpath.basename(archive.name): archive for archive in archives
    }
    indexed_archives = set()
    for index in (
        member
        for member in zip_members
        if member.name.endswith((".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz"))
    ):
        for line in warc.as_stream(_read_decompressed(file, index)):
            if not line.strip() or line.startswith(b"!"):
                continue
            url, name, offset, size = warc.parse_index_line(line)
            archive = archives_by_name.get(posixpath.basename(name))
            if (
                archive is None
                or archive.method == STORED
                and not 0 <= offset < offset + size <= archive.size
            ):
                raise CorruptArchiveError(
                    f"{index.name} points outside the archives, to {name} at {offset}"
                )
            if archive.method == STORED:
                indexed_archives.add(archive)
                start = archive.start + offset
                yield {
                    "member": archive.name,
                    "url": url,
                    "start": start,
                    "size": size,
                    "method": STORED,
                }
    for archive in archives:
        if archive not in indexed_archives:
            yield {
                "member": archive.name,
                "start": archive.start,
                "size": archive.size,
                "method": archive.method,
            }


def _read_decompressed(file: pa.NativeFile, part: ZipMember) -> Iterator[bytes]:
    """Read a byte range in chunks, decompressing ZIP deflate and, for ``.gz`` members, gzip."""
    if part.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{part.name} is compressed by the unknown method {part.method}"
        )
    end = part.start + part.size
    chunks = (
        read_range(file, start, min(_READ_BYTES, end - start))
        for start in range(part.start, end, _READ_BYTES)
    )
    chunks = (
        warc.decompress_chunks(chunks, warc.RAW_DEFLATE)
        if part.method == DEFLATED
        else chunks
    )
    return (
        warc.decompress_chunks(chunks, warc.GZIP)
        if part.name.endswith(".gz")
        else chunks
    )


def _read_record_batches(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for batch in batches:
        for package, ranges in groupby(batch.to_pylist(), lambda row: row["package"]):
            for row in _read_package_records(package, list(ranges), strict):
                buffered_rows.append(row)
                buffered_bytes += len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES or len(buffered_rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)
                    buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)


def _read_package_records(
    package: str, ranges: list[dict], strict: bool
) -> Iterator[dict]:
    yield from (row for row in ranges if row["error"])
    parts = [
        ZipMember(row["member"], row["method"], row["start"], row["size"])
        for row in ranges
        if not row["error"]
    ]
    with _open_package(package) as file:
        for source, part in _prefetch_ranges(file, parts):
            yield from _handle_corrupt_records(
                _parse_range_records(source, part),
                {"package": package, "member": part.name},
                strict,
            )


def _prefetch_ranges(
    file: pa.NativeFile, parts: list[ZipMember]
) -> Iterator[tuple[pa.NativeFile, ZipMember]]:
    """Coalesce adjacent ranges into a single read, since object stores charge per request."""
    groups: list[list[ZipMember]] = []
    for part in parts:
        end = part.start + part.size
        is_adjacent = (
            groups and part.start == groups[-1][-1].start + groups[-1][-1].size
        )
        if is_adjacent and end <= min(
            groups[-1][0].start + BYTES_PER_SPLIT, file.size()
        ):
            groups[-1].append(part)
        else:
            groups.append([part])
    for group in groups:
        if len(group) == 1:
            yield file, group[0]
            continue
        start = group[0].start
        buffer = pa.BufferReader(
            read_range(file, start, group[-1].start + group[-1].size - start)
        )
        yield from ((buffer, part._replace(start=part.start - start)) for part in group)


def _parse_range_records(file: pa.NativeFile, part: ZipMember) -> Iterator[dict]:
    for headers, status, payload in warc.parse_records(
        warc.as_stream(_read_decompressed(file, part))
    ):
        yield {
            "record_type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id"),
            "target_uri": headers.get("warc-target-uri"),
            "refers_to": headers.get("warc-refers-to"),
            "headers": headers,
            "http_status": status,
            "payload": payload,
        }


def _handle_corrupt_records(
    rows: Iterator[dict], origin: dict, strict: bool
) -> Iterator[dict]:
    try:
        yield from ({**origin, **row} for row in rows)
    except CorruptArchiveError as exc:
        if strict:
            raise ValueError(f"{origin['package']} is damaged: {exc}") from exc
        yield {**origin, "error": str(exc)}
