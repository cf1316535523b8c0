"""List, stream and stage the delimited source files in the landing folder.

A landed file is either a single file or a folder of ordered ``part-<n>`` files, which is how Spark
writes a file that is too large for one task.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sort_array,
    struct,
    substr,
    try_url_decode,
    url_decode,
    when,
)

from milepost.sources.filesystem import PARALLEL_CALLS, FileSystem, escape_glob

_YEARLY_FILE_PATTERN = r"(?:\A|/)acidentes_([0-9]{4})\.csv\z"
_PART_FILE_PATTERN = r"(?<=[^/])/part-(\d+)[^/]*\z"
_ENCODED_NAME_PATTERN = r"\A%(?:[A-Za-z0-9]|%[0-9A-F]{2})*+\z"
_PORTABLE_NAME_PATTERN = re.compile(
    r"(?:[A-Za-z0-9][\w -]*/)*(?!part-\d)[A-Za-z0-9][\w .-]*\.csv", re.ASCII
)
_SCHEME_AND_HOST_PATTERN = r"^[^:]+:(//[^/]*)?"
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_COLUMNS = (
    "_metadata.file_path AS uri",
    "length",
    "unix_millis(modificationTime) AS modified",
)


class LandedFile(NamedTuple):
    """A source file, with its path relative to the landing folder and its ordered part file URIs.

    ``year`` is parsed from names like ``acidentes_2022.csv``. ``stamp`` changes when the file is rewritten.
    """

    name: str
    pieces: list[str]
    size: int
    stamp: str
    year: str | None


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files as :class:`LandedFile` rows without opening them, including zero-byte files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing_df = reader.load(
        [escape_glob(folder)] if FileSystem(spark, folder).exists(folder) else []
    )

    # The scan skips zero-byte files, so get their paths from Spark's file index.
    uris = spark._jvm.scala.Predef.genericWrapArray(
        listing_df._jdf.inputFiles()
    ).toList()
    uri_ds = spark._jsparkSession.createDataset(
        uris, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    paths_df = DataFrame(uri_ds.toDF(), spark).selectExpr("value", "0L", "0L")
    return group_part_files(
        listing_df.selectExpr(*_LISTING_COLUMNS).union(paths_df), folder
    )


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream with one row per non-empty file that arrives under the folder."""
    FileSystem(spark, folder).make_folder(folder)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    # Copied files often keep an old modification time, so raise maxFileAge to avoid skipping them.
    return (
        reader.option("maxFileAge", "36500d")
        .load(escape_glob(folder))
        .selectExpr(*_LISTING_COLUMNS)
    )


def group_part_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Group a listing of part files into one row per source file, as returned by :func:`list_files`."""
    root = re.sub(
        _SCHEME_AND_HOST_PATTERN,
        "",
        FileSystem(listing_df.sparkSession, folder).qualified(folder),
    ).rstrip("/")
    path = url_decode(
        replace(
            regexp_replace("uri", _SCHEME_AND_HOST_PATTERN, ""), lit("+"), lit("%2B")
        )
    )
    parts_df = listing_df.withColumn("stored", substr(path, lit(len(root) + 2)))
    part = struct(
        regexp_extract("stored", _PART_FILE_PATTERN, 1)
        .try_cast("bigint")
        .alias("piece_no"),
        "uri",
    )
    return (
        parts_df.groupBy(
            _decode_file_name(regexp_replace("stored", _PART_FILE_PATTERN, "")).alias(
                "name"
            )
        )
        .agg(
            sort_array(collect_list(when(col("length") > 0, part)))["uri"].alias(
                "pieces"
            ),
            F.sum("length").alias("size"),
            expr("concat(sum(length), ' bytes at ', max(modified)) AS stamp"),
        )
        .withColumn(
            "year", nullif(regexp_extract("name", _YEARLY_FILE_PATTERN, 1), lit(""))
        )
    )


class StagedFiles:
    """Files restored from archived lines and held in a hidden staging folder until they are landed.

    ``lines_df`` has ``source_file``, ``line_id`` and the bytes of each ``line``, which are written
    unchanged. Lines are distributed evenly across tasks, so a very large file is split into part files.
    """

    def __init__(self, lines_df: DataFrame, folder: str) -> None:
        self._folder = folder
        self._staging = f"{folder}/_staging-{uuid.uuid4().hex}"
        self._files = FileSystem(lines_df.sparkSession, folder)
        self.names = sorted(
            name for (name,) in lines_df.select("source_file").distinct().collect()
        )
        (
            lines_df.filter(col("line").isNotNull())
            .select(sha1("source_file").alias("file"), "line_id", "line")
            .orderBy("file", "line_id")
            .select("file", col("line").cast("string"))
            .write.partitionBy("file")
            .text(self._staging)
        )

    def land(self, names: Iterable[str] | None = None) -> None:
        """Move the named files (all by default) into the landing folder, each in a single operation."""
        with ThreadPoolExecutor(PARALLEL_CALLS) as pool:
            list(pool.map(self._land_one, self.names if names is None else names))

    def _land_one(self, name: str) -> None:
        staged_path = f"{self._staging}/file={hashlib.sha1(name.encode()).hexdigest()}"
        target_path = f"{self._folder}/{_encode_file_name(name)}"
        part_files = [
            entry
            for entry in self._files.names_in(staged_path)
            if entry.startswith("part-")
        ]
        if part_files:
            self._files.move(
                (
                    f"{staged_path}/{part_files[0]}"
                    if len(part_files) == 1
                    else staged_path
                ),
                target_path,
            )
        else:
            self._files.create_empty(target_path)


def _encode_file_name(name: str) -> str:
    """Percent-encode a name that could escape the landing folder, or that Spark would skip or try to decompress."""
    if _PORTABLE_NAME_PATTERN.fullmatch(name):
        return name
    return (
        "%"
        + re.sub(
            rb"[^A-Za-z0-9]", lambda match: b"%%%02X" % match[0][0], name.encode()
        ).decode()
    )


def _decode_file_name(name: Column) -> Column:
    """Decode a file name produced by :func:`_encode_file_name`."""
    return coalesce(
        when(name.rlike(_ENCODED_NAME_PATTERN), try_url_decode(substr(name, lit(2)))),
        name,
    )
