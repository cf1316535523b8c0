"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Number of per-file calls to run concurrently, since they are mostly I/O-bound.
PARALLEL_CALLS = 8


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def uri_to_path(uri: str) -> str:
    """Convert a ``_metadata.file_path`` URI to a path that a Spark reader can load."""
    return escape_glob(unquote(uri))


class FileSystem:
    """Wrapper around the Hadoop file system (HDFS, an object store or local disk) for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        return self._hadoop.getFileStatus(self._path(path)).getLen()

    def count_files(self, folder: str) -> int:
        """Count the files in a directory recursively, without opening them."""
        return (
            self._hadoop.getContentSummary(self._path(folder)).getFileCount()
            if self.exists(folder)
            else 0
        )

    def read_start(self, path: str, max_bytes: int = 2**24) -> bytes:
        """Read up to ``max_bytes`` from the start of a file. The default reads a small file in full."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def write_text(self, path: str, text: str) -> None:
        with closing(self._hadoop.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def create_empty(self, path: str) -> None:
        """Create an empty file; fail if the path already exists."""
        self._hadoop.create(self._path(path), False).close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory; fail if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def remove_folder(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)
