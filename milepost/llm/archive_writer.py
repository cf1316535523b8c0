"""Write web pages to ZIP-packaged WARC archives (WACZ), deduplicating large payloads."""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, unhex, when

from milepost.llm.archive_reader import resolve_filesystem
from milepost.llm.batches import iter_chunk_slices
from milepost.llm.corpus import text_or_empty
from milepost.llm.warc_records import format_record, format_index_line, escape_uri
from milepost.operators.joins import lookup_join
from milepost.sources.filesystem import FileSystem, escape_glob
from milepost.sources.scratch import materialize, scratch_scope

PAGE_ID_HEADER = "Milepost-Page-ID"

# Smaller payloads are not deduplicated, since a revisit record would save no space.
MIN_REVISIT_BYTES = 100

# Roll over to a new package at either limit. The record limit bounds the index that a task holds in memory.
PACKAGE_BYTES, _PACKAGE_RECORDS = 2**30, 200_000

_MANIFEST_SCHEMA = "package string, records bigint"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return :func:`read_package_manifest`.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` gets
    a response record and the others get revisit records. Null ``html`` becomes an empty payload, and a
    missing URL is replaced with a URN. Rows with a null ID are always responses, and duplicate rows
    produce duplicate records. Other columns are ignored, and empty input produces no packages.
    """
    spark = pages.sparkSession
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        "page_id", text_or_empty("url").alias("url"), payload.alias("payload")
    )
    records = records.withColumns(
        {"digest": unhex(sha2("payload", 256)), "size": length("payload")}
    )
    with scratch_scope(spark):
        originals = (
            records.filter(col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original"), F.max("page_id").alias("latest"))
            .filter("original < latest")
        )
        records = lookup_join(
            records, materialize(originals.drop("latest")), ["digest"], spread="page_id"
        )
        is_revisit = coalesce(col("original") != col("page_id"), lit(False))
        records = records.withColumn(
            "payload", when(is_revisit, b"").otherwise(col("payload"))
        )
        records = records.withColumn("original", when(is_revisit, col("original")))
        output_uri = quote(FileSystem(spark, folder).qualified(folder), safe="/:@")
        manifest = records.mapInArrow(
            partial(
                _write,
                folder=output_uri,
                package_bytes=package_bytes,
                now=datetime.now(timezone.utc),
            ),
            _MANIFEST_SCHEMA,
        )
        manifest.write.parquet(f"{folder}/manifest")
    return read_package_manifest(spark, folder)


def read_package_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest listing each ``package`` written to the folder and its number of ``records``.

    Each task attempt writes unique file names, and Spark commits manifest rows for only one attempt,
    so orphaned files from a lost executor are never read.
    """
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        escape_glob(f"{folder}/manifest")
    )


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, package_bytes: int, now: datetime
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_filesystem(folder)
    pages = (
        page
        for batch in batches
        for chunk in iter_chunk_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.wacz"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{filename}", buffer_size=2**20) as sink:
            record_count = _write_package(
                sink, chain([first_page], pages), package_bytes, now
            )
        yield pa.record_batch(
            {"package": [f"{folder}/{filename}"], "records": [record_count]}
        )


def _write_package(
    sink: BinaryIO, pages: Iterator[dict], package_bytes: int, now: datetime
) -> int:
    """Write pages until the package is full or the input is exhausted, and return the number written."""
    date = f"{now:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{now:%Y%m%d%H%M%S}"
    index = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages"}]
    size = 0
    digest = hashlib.sha256()
    with zipfile.ZipFile(sink, "w") as package:
        with package.open("archive/data.warc.gz", "w", force_zip64=True) as archive:
            for page in pages:
                uri = escape_uri(page["url"]) or f"urn:milepost:page:{page['page_id']}"
                record = _build_warc_record(page, uri, date)
                location = {
                    "filename": "data.warc.gz",
                    "offset": size,
                    "length": len(record),
                }
                index.append(format_index_line(uri, timestamp, location))
                page_entries.append({"url": uri, "ts": date})
                size += archive.write(record)
                digest.update(record)
                if size >= package_bytes or len(index) >= _PACKAGE_RECORDS:
                    break
        resources = [
            _build_resource_entry("archive/data.warc.gz", size, digest.hexdigest())
        ]
        text_files = {
            "indexes/index.cdxj": sorted(index),
            "pages/pages.jsonl": (json.dumps(page) + "\n" for page in page_entries),
        }
        for name, lines in text_files.items():
            content = "".join(lines).encode()
            package.writestr(name, content, zipfile.ZIP_DEFLATED, 1)
            resources.append(
                _build_resource_entry(
                    name, len(content), hashlib.sha256(content).hexdigest()
                )
            )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index)


def _build_warc_record(page: dict, uri: str, date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"

    digest = page["digest"].hex()
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(page["original"]) if is_revisit else None,
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return format_record(headers, http_header.encode() + page["payload"])


def _build_resource_entry(path: str, size: int, digest: str) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest}",
        "bytes": size,
    }
