"""Helpers for processing Arrow batches of text on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Small enough for the arrays derived from one chunk of text to fit in the CPU cache.
CHUNK_BYTES = 2**20

BATCH_BYTES = 3 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default suits narrow rows. With full documents, batch copies use hundreds of megabytes of
    off-heap memory per task. The setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on small batches, releasing unused memory after each task because workers are reused."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes. Texts are never split, even if they are larger."""
    overhead_per_text = 256
    chunk_ids = (
        np.cumsum(
            pc.binary_length(texts).to_numpy().astype(np.int64) + overhead_per_text
        )
        // chunk_bytes
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts on ASCII whitespace and return each word's row index and the dictionary-encoded words."""
    word_lists = pc.ascii_split_whitespace(texts)
    row_indices = pc.list_parent_indices(word_lists)
    words = word_lists.flatten().dictionary_encode()
    is_word = pc.not_equal(words.dictionary, "").take(words.indices)
    return row_indices.filter(is_word).to_numpy(), words.filter(is_word)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per input array. Requires at least one array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
