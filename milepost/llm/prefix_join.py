"""Sort-merge range join of keys to their matching prefixes, using built-in Spark expressions.

In byte order, the keys sharing a prefix form one interval, and any two such intervals are nested or
disjoint. A single sweep over the sorted keys and endpoints can therefore track open intervals on a stack.
"""

from __future__ import annotations

import base64
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    desc,
    explode,
    from_json,
    get,
    last,
    lit,
    sequence,
    struct,
    when,
)

from milepost.llm.corpus import sample_by_hash
from milepost.operators.shaping import union_all

_SAMPLES_PER_PARTITION = 20
_OPEN, _PROBE, _CLOSE = 1, 0, -1

# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_MAX_KEY_SENTINEL = b"\xff"


def join_matching_prefixes(
    df: DataFrame, prefixes: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Replace each row's ``key`` with ``stack``: the ``entry`` of every matching ``prefix``, shortest first.

    Keys and prefixes must be non-null strings, and prefixes must be distinct. The data is split into
    ``num_partitions`` range partitions of similar size (default: the shuffle partition count), and
    equal keys can span several. Each interval is replicated to every partition it overlaps, so the
    partitions are swept in parallel. Nothing is broadcast, and neither side has a size limit. Both
    inputs are read more than once.
    """
    probes = df.select(
        col("key").cast("binary").alias("key"),
        struct(*df.drop("key").columns).alias("row"),
    ).withColumn("tie", F.abs(F.hash("row") % 2**30))
    low = col("prefix").cast("binary")
    intervals = prefixes.select(
        low.alias("low"), concat(low, lit(_MAX_KEY_SENTINEL)).alias("high"), "entry"
    )

    sort_keys = probes.select("key", "tie").union(intervals.select("low", lit(-1)))
    bounds = _compute_range_bounds(
        sort_keys,
        num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partition_ids = sequence(
        _find_range_partition(col("low"), lit(-1), bounds),
        _find_range_partition(col("high"), lit(-1), bounds),
    )
    replicated = intervals.withColumn("slice", explode(partition_ids))
    endpoints = union_all(
        [
            replicated.select(
                "slice", col("low").alias("key"), lit(_OPEN).alias("step"), "entry"
            ),
            replicated.select(
                "slice", col("high").alias("key"), lit(_CLOSE).alias("step")
            ),
        ]
    )
    probe_partition_id = _find_range_partition(col("key"), col("tie"), bounds)
    probe_events = probes.select(
        probe_partition_id.alias("slice"), "key", "row", lit(_PROBE).alias("step")
    )

    # Stack position n holds the interval most recently opened at depth n.
    window = (
        Window.partitionBy("slice")
        .orderBy("key", desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(window).alias("height")
    max_depth = endpoints.select(depth).agg(F.max("height")).first()[0] or 1
    opens_at_depth = [
        (col("step") == _OPEN) & (col("height") == i + 1) for i in range(max_depth)
    ]
    stack = array(
        *(
            last(when(cond, col("entry")), ignorenulls=True).over(window)
            for cond in opens_at_depth
        )
    )
    events = union_all([endpoints, probe_events]).select("*", depth)
    events_with_stack = events.withColumn(
        "stack", F.slice(stack, 1, col("height").cast("int"))
    )
    return events_with_stack.filter(col("step") == _PROBE).select("row.*", "stack")


def _compute_range_bounds(
    sort_keys: DataFrame, num_partitions: int
) -> list[tuple[bytes, int]]:
    """Compute partition lower bounds from a sample. They become plan literals, so they are stable on task retry."""
    sample = sample_by_hash(
        sort_keys, num_partitions * _SAMPLES_PER_PARTITION, "key", "tie"
    ).collect()
    sorted_sample = sorted((bytes(key), salt) for key, salt in sample) or [(b"", 0)]
    return sorted(
        {
            sorted_sample[len(sorted_sample) * i // num_partitions]
            for i in range(num_partitions)
        }
    )


def _find_range_partition(
    key: Column, salt: Column, bounds: list[tuple[bytes, int]]
) -> Column:
    """Binary search for the index of the last bound at or below ``(key, salt)``, or 0 if there is none."""
    keys = from_json(lit(_to_base64_json([key for key, _ in bounds])), "array<binary>")
    salts = from_json(lit(str([salt for _, salt in bounds])), "array<int>")

    def advance(index: Column, stride: Column) -> Column:
        bound_key = get(keys, index + stride)
        bound_salt = get(salts, index + stride)
        return when(
            (bound_key < key) | ((bound_key == key) & (bound_salt <= salt)),
            index + stride,
        ).otherwise(index)

    return aggregate(
        lit([2**n for n in reversed(range(len(bounds).bit_length()))]), lit(0), advance
    )


def _to_base64_json(values: list[bytes]) -> str:
    return json.dumps([base64.b64encode(value).decode() for value in values])
