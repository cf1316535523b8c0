"""Read delimited landing zone files using per-file headers, tracking each record's exact position in its file.

Spark's CSV reader applies one header to all files, matches columns by position and can't detect an
extra empty field. Headers vary between these files, so they are read as text and parsed with
column expressions.

Lines are numbered in two passes to avoid grouping them by file. The first pass counts the lines in
each input split; the second numbers lines within a split as it reads them, and adds the line count
of the preceding splits.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    expr,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    row_number,
    when,
)

from milepost.functions.fields import (
    ENCODING,
    decode_line,
    count_fields,
    field_names,
    field_values,
    split_line,
)
from milepost.functions.tasks import extract_row_offset, extract_partition_id
from milepost.operators.shaping import compute_once
from milepost.operators.sizing import broadcast_limit
from milepost.sources.filesystem import PARALLEL_CALLS, FileSystem, uri_to_path
from milepost.sources.landing import LandedFile
from milepost.sources.scratch import materialize_with_totals
from milepost.sources.tables import create_local_df

_SPLIT_KEY = ["uri", "split_start"]
_SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"

# Estimated in-memory size of the split metadata, in bytes.
_ESTIMATED_BYTES_SQL = "coalesce(sum(octet_length(concat_ws('', uri, source_file, field_names)) + 16 * size(field_names) + 128), 0)"


class DelimitedFiles:
    """Reader for a set of delimited landing zone files. Create one with :func:`open_files`.

    The first non-empty line of a file is its header. Lines with more fields than the header are
    invalid and dropped, and shorter ones are padded with nulls.
    """

    def __init__(self, spark: SparkSession, files: Sequence[LandedFile]) -> None:
        parts = [
            {"uri": uri, "source_file": file.name, "piece_no": part_no, "mark": bom}
            for file, bom in zip(files, _read_byte_order_marks(spark, files))
            for part_no, uri in enumerate(file.pieces)
        ]
        self._lines = _scan(spark, [part["uri"] for part in parts])
        parts_df = create_local_df(
            spark, parts, "uri string, source_file string, piece_no int, mark string"
        )
        self._splits, totals = materialize_with_totals(
            _describe_splits(self._lines, parts_df), size=expr(_ESTIMATED_BYTES_SQL)
        )
        self._splits_fit_broadcast = totals["size"] <= broadcast_limit(spark)

    def record_counts(self) -> dict[str, int]:
        """Return the record count for each file that has a header."""
        line_counts = self._splits.groupBy("source_file").agg(F.sum("kept_lines"))
        return {name: line_count - 1 for name, line_count in line_counts.collect()}

    def records(self, read_ranges: DataFrame, **per_file_columns: Column) -> DataFrame:
        """Return one row per record, with ``row_ordinal`` (1-based), ``field_names`` and ``field_values``.

        ``read_ranges`` has one row per ``source_file`` with the ``first_ordinal`` and ``last_ordinal`` to
        read. Its other columns are passed through to the file's records, as are the ``per_file_columns``
        expressions, which may reference ``field_names`` and are not re-evaluated for every record.
        """
        splits = (
            self._splits.join(read_ranges, "source_file")
            .filter(
                "lines_before <= last_ordinal AND lines_before + kept_lines > first_ordinal"
            )
            .withColumns(per_file_columns)
        )
        numbered_df = (
            self._number_in_place(splits)
            if self._splits_fit_broadcast
            else self._number_by_sorting(splits)
        )
        valid_line_no = when(expr("line_no BETWEEN 1 AND kept_lines"), col("line_no"))
        line_no = valid_line_no.otherwise(
            raise_error(concat("uri", lit(" changed while it was being read")))
        )
        return (
            numbered_df.withColumn("row_ordinal", col("lines_before") + line_no - 1)
            .filter("row_ordinal BETWEEN greatest(first_ordinal, 1) AND last_ordinal")
            .withColumn("field_values", field_values(col("fields"), col("field_names")))
            .select(
                *read_ranges.columns,
                *per_file_columns,
                "row_ordinal",
                "field_names",
                "field_values",
            )
        )

    def _number_in_place(self, splits: DataFrame) -> DataFrame:
        """Number each split's valid lines without a shuffle. Relies on each task reading its splits sequentially."""
        task_window = Window.partitionBy(
            extract_partition_id("first_position")
        ).orderBy("first_position")
        splits = splits.withColumn(
            "read_earlier", F.sum("kept_lines").over(task_window) - col("kept_lines")
        )
        line_no = (
            extract_row_offset(monotonically_increasing_id()) - col("read_earlier") + 1
        )
        return self._kept_lines(broadcast(splits)).withColumn("line_no", line_no)

    def _number_by_sorting(self, splits: DataFrame) -> DataFrame:
        split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("position")
        return self._kept_lines(splits).withColumn(
            "line_no", row_number().over(split_window)
        )

    def _kept_lines(self, splits: DataFrame) -> DataFrame:
        lines = compute_once(
            self._lines.join(splits, _SPLIT_KEY), fields=split_line(col("line"))
        )
        return lines.filter("size(fields) <= size(field_names)")


@contextmanager
def open_files(
    spark: SparkSession, files: Sequence[LandedFile]
) -> Iterator[DelimitedFiles]:
    """Yield a reader for ``files``. Its records must be written inside the ``with`` block.

    Spark sizes input splits by the number of available cores. That number is pinned here so that both
    passes see the same splits, even if executors are added or removed between them.
    """
    pinned_by_user = spark.conf.get(_SPLIT_COUNT_SETTING, None) is not None
    if not pinned_by_user:
        spark.conf.set(_SPLIT_COUNT_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield DelimitedFiles(spark, files)
    finally:
        if not pinned_by_user:
            spark.conf.unset(_SPLIT_COUNT_SETTING)


def _read_byte_order_marks(
    spark: SparkSession, files: Sequence[LandedFile]
) -> list[str]:
    """Return the UTF-8 BOM of each file's header decoded as Latin-1, or an empty string if there is none.

    Spark's text reader strips these three bytes even though they are valid Latin-1 characters.
    """
    fs = FileSystem(spark, unquote(files[0].pieces[0]))

    def read_bom(file: LandedFile) -> str:
        prefix = fs.read_start(unquote(file.pieces[0]), len(codecs.BOM_UTF8) + 1)
        return (
            codecs.BOM_UTF8.decode(ENCODING)
            if prefix[:-1] == codecs.BOM_UTF8 and prefix[-1] not in b"\r\n"
            else ""
        )

    with ThreadPoolExecutor(PARALLEL_CALLS) as pool:
        return list(pool.map(read_bom, files))


def _scan(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    return (
        spark.read.text([uri_to_path(uri) for uri in uris])
        .filter("octet_length(value) > 0")
        .select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("position"),
            decode_line(col("value").cast("binary")).alias("line"),
        )
    )


def _describe_splits(lines: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Return each split's field names and the counts of valid lines in and before it, including the header."""
    file_window = Window.partitionBy("source_file").orderBy("piece_no", "split_start")
    line_stats = lines.groupBy(
        *_SPLIT_KEY, count_fields(col("line")).alias("width")
    ).agg(
        count("*").alias("lines"),
        F.min("position").alias("position"),
        min_by("line", "position").alias("line"),
    )
    header = concat(
        "mark",
        first("line").over(file_window.orderBy("piece_no", "split_start", "position")),
    )
    valid_line_count = when(
        col("width") <= count_fields(col("header")), col("lines")
    ).otherwise(0)
    return (
        line_stats.join(parts_df, "uri")
        .withColumn("header", header)
        .groupBy("source_file", "piece_no", *_SPLIT_KEY, "header")
        .agg(
            F.sum(valid_line_count).alias("kept_lines"),
            F.min("position").alias("first_position"),
        )
        .select(
            "source_file",
            *_SPLIT_KEY,
            field_names(col("header")).alias("field_names"),
            "first_position",
            "kept_lines",
            (F.sum("kept_lines").over(file_window) - col("kept_lines")).alias(
                "lines_before"
            ),
        )
    )
