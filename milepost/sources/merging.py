"""Merge ordered Parquet part files into larger files without re-sorting them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession

from milepost.concurrency import run_concurrently
from milepost.operators.shaping import union_all
from milepost.sources.filesystem import FileSystem, escape_glob


def merge_part_files(
    spark: SparkSession,
    staging: str,
    target: str,
    file_bytes: int,
    ddl: str,
    options: Mapping[str, str],
) -> None:
    """Merge adjacent part files in ``staging`` up to ``file_bytes`` and move them to the same partitions of ``target``.

    Each merged file is written by a single task that reads its part files sequentially. This
    preserves row order and holds only one row group in memory at a time.
    """
    fs = FileSystem(spark, staging)
    folders = ["", *(f"/{name}" for name in fs.names_in(staging) if "=" in name)]
    groups = [
        (folder, group)
        for folder in folders
        for group in _group_by_size(
            _get_part_file_sizes(fs, staging + folder), file_bytes
        )
    ]

    def merge_groups(indices: Sequence[int]) -> None:
        for index in indices:
            folder, names = groups[index]
            source = staging + folder
            if len(names) > 1:
                # Read each part file separately, because a single scan would order them by size.
                df = union_all(
                    spark.read.schema(ddl).parquet(escape_glob(f"{source}/{name}"))
                    for name in names
                )
                source = f"{staging}/joined-{index}"
                df.coalesce(1).write.options(**options).parquet(source)
                names = _get_part_file_sizes(fs, source)
            for name in names:
                fs.move(f"{source}/{name}", f"{target}{folder}/{name}")

    num_workers = min(len(groups), spark.sparkContext.defaultParallelism)
    run_concurrently(
        spark,
        [
            partial(merge_groups, range(i, len(groups), num_workers))
            for i in range(num_workers)
        ],
    )


def _get_part_file_sizes(fs: FileSystem, folder: str) -> dict[str, int]:
    """Return the sizes of a folder's part files, keyed by name and ordered by part number."""
    names = [name for name in fs.names_in(folder) if name.startswith("part-")]
    return {
        name: fs.size(f"{folder}/{name}")
        for name in sorted(names, key=lambda name: int(name.split("-")[1]))
    }


def _group_by_size(sizes: Mapping[str, int], max_bytes: int) -> Iterator[list[str]]:
    """Yield groups of consecutive files totalling at most ``max_bytes``. An oversized file gets its own group."""
    group, group_bytes = [], 0
    for name, size in sizes.items():
        if group and group_bytes + size > max_bytes:
            yield group
            group, group_bytes = [], 0
        group.append(name)
        group_bytes += size
    if group:
        yield group
