"""Near-duplicate document clustering using locality-sensitive hashing (LSH) on SetSketch registers.

1. Sketch every text, and keep one representative of each distinct shingle set.
2. Bucket documents that match on a band of registers. Merge overlapping buckets into candidate
   groups (``hood``), so that each text is shuffled roughly once rather than once per band.
3. Split each group into blocks of bounded size. A task estimates and verifies the pairs in one
   block, and emits only a spanning forest of its edges.
4. Replicate each group's most central document (``hub``) to all of its blocks, which connects a large
   cluster of near-duplicates at linear cost. Flag documents not connected to the hub as ``stray``.
5. If the flagged documents exceed one block, they may form large clusters that were split across
   blocks. Merge these through one leader per component, also at linear cost. Clear the flag on
   members of a large cluster that share too few shingles with the other large clusters.
6. Compare each flagged document with every block if it still has enough shared shingles to match
   another document.

Bucket sizes are not capped, and a document pair only becomes a row once it is a verified edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from milepost.llm import setsketch
from milepost.llm.batches import map_batches, iter_chunk_slices
from milepost.llm.corpus import select_id_and_text, materialize_join_ids
from milepost.llm.shingles import (
    SimilarityConfig,
    build_shingle_sets,
    find_spanning_edges,
)
from milepost.operators.components import connected_components
from milepost.operators.joins import lookup_join
from milepost.operators.sizing import repartition_if_small
from milepost.sources.scratch import materialize, materialize_with_totals

# Target number of shingles per block. Each document adds a fixed overhead, which bounds the pairs per block.
BLOCK_WEIGHT = 500_000
_DOCUMENT_OVERHEAD_WEIGHT = 250

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_digest binary, registers binary"
_MEMBER_KEYS = ["hood", "doc_id"]
_TEXT_KEYS = [*_MEMBER_KEYS, "text_hash"]


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept`` for each row.

    Null texts and texts without words have no shingles and match nothing. Texts are never truncated.
    Rows that share a ``doc_id`` are treated as one document, with the edges of all their texts. Rows
    with a null id are not clustered: they are kept and have a null component. Other columns are
    ignored, and empty input returns no rows. The result doesn't depend on ``block_weight``.
    """
    texts = select_id_and_text(documents)
    raw_sketches = map_batches(
        repartition_if_small(texts, "doc_id"),
        partial(_sketch_batches, width=similarity.words),
        _SKETCH_SCHEMA,
    )
    sketches = materialize(raw_sketches)
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = materialize(
        valid_sketches.groupBy("set_digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            first("registers").alias("registers"),
        )
    )
    representatives = distinct_sets.filter("copies > 1").select(
        "set_digest", col("doc_id").alias("source")
    )
    duplicates = lookup_join(
        valid_sketches.selectExpr("set_digest", "doc_id AS target"),
        representatives,
        ["set_digest"],
        "target",
        "inner",
    )
    exact_edges = duplicates.filter("source != target").select("source", "target")
    components = connected_components(
        exact_edges.union(
            _find_near_duplicate_edges(distinct_sets, texts, similarity, block_weight)
        )
    )

    component_id = coalesce("component", "doc_id")
    return sketches.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(documents, similarity).filter(
        "doc_id IS NOT NULL"
    )
    id_counts = (
        clusters.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    affected_ids, totals = materialize_with_totals(id_counts, repeated=count_if("kept"))

    rows = documents.select("doc_id", struct("*").alias("row"))
    deduplicated = rows.join(
        materialize_join_ids(affected_ids.select("doc_id")), "doc_id", "left_anti"
    )
    if totals["repeated"]:
        duplicate_id_rows = rows.join(
            materialize_join_ids(affected_ids.filter("kept").select("doc_id")),
            "doc_id",
            "left_semi",
        )
        first_row = min_by("row", struct("row.text", to_json("row")))
        deduplicated = deduplicated.union(
            duplicate_id_rows.groupBy("doc_id").agg(first_row)
        )
    return deduplicated.select("row.*")


def _find_near_duplicate_edges(
    distinct_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return verified edges that span each near-duplicate cluster of distinct shingle sets."""
    members = materialize(_build_candidate_groups(distinct_sets, similarity))
    group_stats, totals = materialize_with_totals(
        members.groupBy("hood").agg(
            _parts(block_weight).alias("blocks"),
            max_by("doc_id", struct("centrality", "doc_id")).alias("hub"),
            F.min("n_shingles").alias("smallest"),
        ),
        split=count_if(col("blocks") > 1),
    )
    assigned_docs = lookup_join(members, group_stats, ["hood"], "doc_id", "inner")
    assigned_docs = assigned_docs.withColumn(
        "block", pmod(xxhash64("doc_id"), col("blocks"))
    )
    candidate_texts = texts.join(
        materialize_join_ids(members.select("doc_id")), "doc_id", "left_semi"
    )
    assigned_docs = assigned_docs.join(candidate_texts.distinct(), "doc_id").withColumn(
        "text_hash", xxhash64("text")
    )
    if totals["split"]:
        assigned_docs = materialize(assigned_docs)

    block_ids = when(col("doc_id") == col("hub"), _index_sequence("blocks")).otherwise(
        array("block")
    )
    block_members = assigned_docs.withColumn("block", explode(block_ids)).withColumn(
        "probe", lit(True)
    )
    edges = _verified_links(block_members, ["hood", "block"], similarity)
    if not totals["split"]:
        return edges
    return _add_cross_block_edges(
        assigned_docs.filter("blocks > 1"), materialize(edges), similarity, block_weight
    )


def _build_candidate_groups(
    distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign documents that share an LSH bucket to candidate groups, without splitting any bucket.

    A document's ``home`` is the smallest id in its buckets, and each bucket is assigned to the smallest
    ``home`` of its documents. Propagation stops at two hops, so bucket chains can't form unbounded groups.
    """
    band_width = setsketch.registers_per_band(similarity.threshold)
    band_bytes = band_width * setsketch.REGISTER_TYPE.itemsize
    bands = distinct_sets.withColumn(
        "band",
        explode(sequence(lit(0), lit(setsketch.NUM_REGISTERS // band_width - 1))),
    )
    bucket_key = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, lit(band_bytes))
    )
    entries = bands.select(bucket_key.alias("bucket"), "doc_id", "n_shingles")
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("lowest")
    )

    candidates = materialize(
        lookup_join(
            entries,
            materialize(bucket_stats.filter("size > 1")),
            ["bucket"],
            "doc_id",
            "inner",
        )
        .groupBy("doc_id", "n_shingles")
        .agg(
            *map(
                expr,
                (
                    "collect_list(bucket) AS buckets",
                    "min(lowest) AS home",
                    "sum(size) AS centrality",
                ),
            )
        )
    )
    entries = candidates.select(
        "doc_id", "n_shingles", "home", "centrality", explode("buckets").alias("bucket")
    )
    bucket_groups = materialize(
        entries.groupBy("bucket").agg(F.min("home").alias("hood"))
    )
    return (
        lookup_join(entries, bucket_groups, ["bucket"], "doc_id", "inner")
        .drop("bucket", "home")
        .distinct()
    )


def _add_cross_block_edges(
    assigned_docs: DataFrame,
    edges: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return ``edges`` plus the cross-block edges that hub replication missed in multi-block groups."""
    members = _with_components(
        _filter_linkable_members(assigned_docs, similarity), edges
    )
    block_counts, max_blocks = _count_blocks_per_group(
        members.filter("stray"), block_weight
    )
    if max_blocks > 1:
        members = materialize(
            lookup_join(members, block_counts, ["hood"], "doc_id", "inner")
        )
        small_groups, large_groups = (
            members.filter(condition).drop("parts")
            for condition in ("parts = 1", "parts > 1")
        )
        large_groups, edges = _merge_components_by_leader(
            large_groups, assigned_docs, edges, similarity, block_weight
        )
        members = materialize(
            small_groups.unionByName(
                _prune_isolated_components(
                    large_groups, assigned_docs, similarity, block_weight
                )
            )
        )
        block_counts, max_blocks = _count_blocks_per_group(
            members.filter("stray"), block_weight
        )
    if not max_blocks:
        return edges

    members = lookup_join(
        members.select(*_MEMBER_KEYS, "stray").distinct(),
        block_counts,
        ["hood"],
        "doc_id",
        "inner",
    )
    members = assigned_docs.join(members, _MEMBER_KEYS)
    probes = members.filter("stray").withColumn(
        "block", explode(_index_sequence("blocks"))
    )
    probes = probes.withColumns(
        {"part": pmod(F.hash("doc_id"), col("parts")), "probe": lit(True)}
    )
    candidates = members.withColumn(
        "part", explode(_index_sequence("parts"))
    ).withColumn("probe", lit(False))
    return edges.union(
        _verified_links(
            probes.unionByName(candidates), ["hood", "block", "part"], similarity
        )
    )


def _with_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each member's connected ``component``, and a ``stray`` flag set if it differs from the hub's."""
    components = connected_components(edges)
    members = members.drop("component", "stray").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "doc_id"))
    )
    members = lookup_join(
        members,
        components.selectExpr("node AS hub", "component AS hub_component"),
        ["hub"],
        "doc_id",
    )
    is_disconnected = col("component") != coalesce("hub_component", "hub")
    return materialize(
        members.withColumn("stray", is_disconnected).drop("hub_component")
    )


def _merge_components_by_leader(
    members: DataFrame,
    assigned_docs: DataFrame,
    edges: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> tuple[DataFrame, DataFrame]:
    """Merge components disconnected from the hub by comparing their leaders; return the updated members and edges.

    A leader is its component's most central member. Leaders are compared in blocks, and each set of
    connected leaders promotes one to the next level, so every level at least halves their number.
    """
    candidates = members.filter("stray")
    most_central = F.max(struct("centrality", "doc_id", "n_shingles"))
    for level in count():
        leaders = candidates.groupBy("hood", "component").agg(
            most_central.alias("best"), F.count("*").alias("size")
        )
        leaders = materialize(
            leaders.filter("size > 1").select("hood", "best.doc_id", "best.n_shingles")
        )
        block_counts, max_blocks = _count_blocks_per_group(leaders, block_weight)
        if not max_blocks:
            return members, edges
        leaders = lookup_join(
            leaders.select(*_MEMBER_KEYS), block_counts, ["hood"], "doc_id", "inner"
        )
        partition_id = pmod(F.hash("doc_id", lit(level)), col("parts"))
        partitioned_leaders = assigned_docs.join(leaders, _MEMBER_KEYS).withColumns(
            {"part": partition_id, "probe": lit(True)}
        )
        edges = edges.union(
            materialize(
                _verified_links(partitioned_leaders, ["hood", "part"], similarity)
            )
        )
        members = _with_components(members, edges)
        candidates = members.join(
            leaders.filter("parts > 1"), _MEMBER_KEYS, "left_semi"
        )


def _prune_isolated_components(
    members: DataFrame,
    assigned_docs: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Clear the ``stray`` flag on members of a large component that cannot match any other large component.

    A component counts as large if it contains the hub or exceeds one block. Members of all other
    components stay flagged, so their edges to large components are still found when they are probed.
    """
    component_keys = ["hood", "component"]
    is_large = (_parts(block_weight) > 1) | ~bool_or("stray")
    large_components = materialize(
        members.groupBy(*component_keys)
        .agg(is_large.alias("is_crowd"))
        .filter("is_crowd")
    )
    component_members = (
        lookup_join(members, large_components, component_keys, "doc_id", "left_semi")
        .select(*_MEMBER_KEYS, "component")
        .distinct()
    )
    texts = materialize(
        assigned_docs.join(component_members, _MEMBER_KEYS).select(
            *_TEXT_KEYS, "component", "smallest", "text"
        )
    )

    shingles = _explode_shingles(repartition_if_small(texts, "doc_id"), similarity)
    shingle_stats = shingles.groupBy("hood", "shingle").agg(
        (F.min("component") < F.max("component")).alias("several")
    )
    shared_shingles = lookup_join(
        shingles,
        materialize(shingle_stats.filter("several")),
        ["hood", "shingle"],
        "doc_id",
        "left_semi",
    )
    shared_counts = shared_shingles.groupBy(*_TEXT_KEYS, "size", "smallest").agg(
        least("size", F.count("*")).alias("shared")
    )
    isolated = (
        texts.select(*_MEMBER_KEYS)
        .distinct()
        .join(
            shared_counts.filter(_has_enough_shared_shingles(similarity)),
            _MEMBER_KEYS,
            "left_anti",
        )
    )
    flagged = members.join(
        isolated.withColumn("settled", lit(True)), _MEMBER_KEYS, "left"
    )
    return flagged.withColumn("stray", col("stray") & col("settled").isNull()).drop(
        "settled"
    )


def _filter_linkable_members(
    assigned_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with their candidate group to possibly match within it."""
    owner_columns = (
        F.min(name).alias(name) for name in ("doc_id", "text_hash", "size")
    )
    shared_counts = (
        _explode_shingles(assigned_docs.select(*_TEXT_KEYS, "text"), similarity)
        .groupBy("hood", "shingle")
        .agg(F.count("*").alias("owners"), *owner_columns)
        .filter("owners = 1")
        .groupBy(*_TEXT_KEYS, "size")
        .agg((col("size") - F.count("*")).alias("shared"))
    )
    linkable = assigned_docs.join(shared_counts, _TEXT_KEYS, "left").filter(
        col("shared").isNull() | _has_enough_shared_shingles(similarity)
    )
    return linkable.select(*_MEMBER_KEYS, "hub", "n_shingles", "centrality")


def _has_enough_shared_shingles(similarity: SimilarityConfig) -> Column:
    """Check whether a text would match the smallest possible document containing all its ``shared`` shingles."""
    return similarity.reached(
        col("shared"), col("size"), greatest("shared", "smallest")
    )


def _explode_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Explode each text into one row per ``shingle``, adding the set ``size`` and keeping the other columns."""
    schema = texts.drop("text").schema.add("size", "long").add("shingle", "long")
    return map_batches(texts, partial(_with_shingles, width=similarity.words), schema)


def _verified_links(
    members: DataFrame, tile: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Group by the ``tile`` columns and return verified edges between each group's ``probe`` rows and all its rows."""

    def verify_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("probe", "descending"), ("is_hub", "descending"), ("doc_id", "ascending")]
        )
        shingle_sets = build_shingle_sets(
            table["text"].combine_chunks(), similarity.words
        )
        pairs = list(
            find_spanning_edges(
                shingle_sets,
                _compute_registers(shingle_sets),
                table["probe"].to_numpy().sum(),
                similarity,
            )
        )
        edges = table["doc_id"].to_numpy()[np.array(pairs, np.int64).reshape(-1, 2)]
        return pa.table({"source": edges[:, 0], "target": edges[:, 1]})

    candidates = members.select(
        *tile, "doc_id", "text", "probe", (col("doc_id") == col("hub")).alias("is_hub")
    )
    return candidates.groupBy(*tile).applyInArrow(
        verify_tile, "source bigint, target bigint"
    )


def _parts(block_weight: int) -> Column:
    return ceil(F.sum(col("n_shingles") + _DOCUMENT_OVERHEAD_WEIGHT) / block_weight)


def _count_blocks_per_group(
    members: DataFrame, block_weight: int
) -> tuple[DataFrame, int]:
    """Return the number of blocks (``parts``) each candidate group's members need, and the maximum over all groups."""
    counts = members.groupBy("hood").agg(_parts(block_weight).alias("parts"))
    block_counts, totals = materialize_with_totals(counts, most=F.max("parts"))
    return block_counts, totals["most"] or 0


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _compute_registers(shingle_sets: list[np.ndarray]) -> np.ndarray:
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    return setsketch.build_sketches(
        set_indices, np.concatenate(shingle_sets), len(shingle_sets)
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"]):
            shingle_sets = build_shingle_sets(batch["text"][row_slice], width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "registers": [
                        registers.tobytes()
                        for registers in _compute_registers(shingle_sets)
                    ],
                }
            )


def _with_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"]):
            shingle_sets = build_shingle_sets(batch["text"][row_slice], width)
            sizes = [len(shingles) for shingles in shingle_sets]
            members = (
                batch[row_slice]
                .drop_columns(["text"])
                .append_column("size", pa.array(sizes))
            )
            exploded = members.take(np.repeat(np.arange(len(shingle_sets)), sizes))
            yield exploded.append_column(
                "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )
