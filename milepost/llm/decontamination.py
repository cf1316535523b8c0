"""Benchmark questions in a corpus, also where their numbers, names and units have been changed.

A text is read in two views. The literal view is its lower-cased words. In the template view, typed
placeholders stand for numbers, names and units. Windows of both views are hashed and joined with
the benchmark's. A template match counts only if its slots are filled consistently: whatever
replaces a value of the question must replace it everywhere, and two names must stay two names.

Only built-in expressions are used. With a benchmark that can be broadcast, just the matching
windows are shuffled. A short instruction that many items share is matched once, not once per item.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from milepost.llm.corpus import select_id_and_text, materialize_join_ids, text_or_empty
from milepost.operators.joins import join_on, lookup_join
from milepost.operators.shaping import union_all
from milepost.operators.sizing import repartition_if_small
from milepost.sources.scratch import materialize, materialize_with_totals

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# A benchmark of up to this many windows, about 200 bytes each, is broadcast. A larger one is joined by shuffle.
MAX_BROADCAST_NGRAMS = 500_000

# A window that the benchmark has more often than this is boilerplate. That changes its cost, never a result.
_BOILERPLATE_COPIES = 8

_WORD_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+"
_VIEWS = ("literal", "template")
_ITEM_VIEW_KEYS = ["item_hash", "view"]

# English numerals.
_NUMERALS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and others, by name; each also stands for its plural in -s.
_UNIT_NAMES = """
millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile acre hectare
milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
second minute hour day week month year cent dollar euro rupee degree percent volt watt joule calorie byte
""".split()

# Irregular plurals and symbols of units.
_UNIT_FORMS = "inches feet mm cm m km ft yd mi mg g kg oz lb lbs ml l gal sec min h hr hrs mph kph usd eur gbp".split()

_UNITS = [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNIT_FORMS]


@dataclass(frozen=True)
class OverlapConfig:
    """When a document counts as holding a question.

    Matching windows of ``window`` words must cover ``min_words`` of the question's words, or
    ``min_share`` of them. A shorter question must match whole, and one of fewer than
    ``shortest_item`` words is too unspecific to match at all.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.6
    shortest_item: int = 4
    max_conflicts: int = 0


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    broadcast_windows: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """One row per document and benchmark item (``item_id``, ``text``) that it holds.

    ``kind`` is ``verbatim``, or ``reparameterised`` if the best match has ``changed_slots``.
    ``matched_words`` and ``coverage`` tell how much of the item was found. Case, punctuation and
    white space don't matter, and texts are searched whole. Null and empty texts match nothing, and
    a null id is an id like any other. Repeated rows are reported once. Other columns are ignored,
    and if either table is empty there are no rows.
    """
    return _find_matches(documents, benchmark, overlap, broadcast_windows).drop(
        "text_hash"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """The rows, with all their columns, whose own text holds no benchmark item."""
    found = _find_matches(documents, benchmark, overlap, MAX_BROADCAST_NGRAMS)
    flagged = materialize_join_ids(found.select("doc_id", "text_hash").distinct())
    rows = documents.select(
        "doc_id", xxhash64(text_or_empty()).alias("text_hash"), struct("*").alias("row")
    )
    same_row = (rows.doc_id.eqNullSafe(flagged.doc_id)) & (
        rows.text_hash == flagged.text_hash
    )
    return rows.join(flagged, same_row, "left_anti").select("row.*")


def canonicalize_texts(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its two views, ``literal`` and ``template``, word for word.

    A name is any word with a capital that isn't all capitals. The first word of a sentence is thus
    one too, which costs nothing: the same word fills that slot in a copy.
    """

    def placeholder(word: Column, lower: Column) -> Column:
        return (
            when((lower < ":") | lower.isin(_NUMERALS), NUMBER)
            .when(lower.isin(_UNITS), UNIT)
            .when((word != lower) & (word != upper(word)), NAME)
            .otherwise(lower)
        )

    words = texts.withColumn("words", regexp_extract_all("text", lit(_WORD_PATTERN), 0))
    words = words.withColumn("literal", transform("words", lambda word: F.lower(word)))
    return words.withColumn("template", zip_with("words", "literal", placeholder)).drop(
        "text", "words"
    )


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig,
    broadcast_windows: int,
) -> DataFrame:
    index, totals = materialize_with_totals(
        _build_benchmark_ngrams(benchmark, overlap),
        windows=count("*"),
        widths=collect_set("width"),
    )
    texts = repartition_if_small(select_id_and_text(documents), "doc_id").withColumn(
        "text_hash", xxhash64("text")
    )
    widths = lit(sorted(totals["widths"]) or [overlap.window])
    windows = _hash_ngrams(canonicalize_texts(texts), widths).select(
        "doc_id", "text_hash", "window", "place", "fill"
    )
    hits = _hits(
        windows, index, overlap, broadcast=totals["windows"] <= broadcast_windows
    )

    # The hits of one occurrence lie on one diagonal. They are reduced to one row per word of the item.
    pair = ["doc_id", "text_hash", "item_id"]
    occurrence = [*pair, "item_hash", "item_words", "view", "diagonal"]
    aligned = hits.select(
        *occurrence[:-1],
        (col("place") - col("item_place")).alias("diagonal"),
        "item_place",
        posexplode(arrays_zip("slots", "item_fill", "fill")),
    ).select(*occurrence, (col("item_place") + col("pos")).alias("word_no"), "col.*")
    word = struct("word_no", "slots", "item_fill", "fill")
    occurrences = aligned.groupBy(*occurrence).agg(collect_set(word).alias("words"))

    words = col("words")
    judged = occurrences.select(
        *pair,
        "item_words",
        size(words).alias("matched_words"),
        *_count_slot_mismatches(words),
    )
    judged = judged.withColumn("coverage", col("matched_words") / col("item_words"))
    best_first = Window.partitionBy(*pair).orderBy(
        desc("matched_words"), "changed_slots", "item_words"
    )
    best = (
        judged.filter(
            _meets_overlap_threshold(overlap)
            & (col("conflicts") <= overlap.max_conflicts)
        )
        .withColumn("choice", row_number().over(best_first))
        .filter("choice = 1")
    )
    kind = when(col("changed_slots") > 0, "reparameterised").otherwise("verbatim")
    return best.select(
        *pair, kind.alias("kind"), "matched_words", "coverage", "changed_slots"
    )


def _hits(
    windows: DataFrame, index: DataFrame, overlap: OverlapConfig, broadcast: bool
) -> DataFrame:
    """The matches of the documents' windows with the benchmark's, or at least all that a finding can rest on.

    Where an item's boilerplate is too short for a finding, every finding has one of its other windows
    too. That boilerplate is thus tied to the item only at the places where those windows expect it.
    """

    def matching(table: DataFrame) -> DataFrame:
        if broadcast:
            return windows.join(F.broadcast(table), "window")
        return lookup_join(windows, table, ["window"], "doc_id", "inner")

    frequent = (
        index.groupBy("window").count().filter(col("count") > _BOILERPLATE_COPIES)
    )
    frequent, totals = materialize_with_totals(frequent, windows=count("*"))
    if not totals["windows"]:
        return matching(index)

    boilerplate = (
        lookup_join(index, frequent, ["window"], "item_id", "left_semi")
        .drop("item_id")
        .distinct()
    )
    deferred = materialize(_find_low_coverage_ngrams(boilerplate, overlap))
    telling = index.join(deferred, ["item_hash", "window"], "left_anti")
    found = materialize(
        matching(union_all([telling, deferred.select("window").distinct()]))
    )
    hits = found.filter("item_hash IS NOT NULL")
    unassigned = found.filter("item_hash IS NULL").select(*windows.columns)

    occurrences = hits.selectExpr(
        "doc_id",
        "text_hash",
        "item_id",
        *_ITEM_VIEW_KEYS,
        "place - item_place AS diagonal",
    )
    expected = lookup_join(
        occurrences.distinct(), deferred, _ITEM_VIEW_KEYS, "doc_id", "inner"
    )
    expected = expected.withColumn("place", col("diagonal") + col("item_place")).drop(
        "diagonal"
    )
    spot = ["doc_id", "text_hash", "window", "place"]
    return hits.unionByName(
        join_on(expected, unassigned.distinct(), spot, "inner", nulls_match=True)
    )


def _find_low_coverage_ngrams(windows: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Of some windows of the benchmark, those that all together cover too little of their item for a finding."""
    words = sequence("item_place", col("item_place") + col("width") - 1)
    covered = size(array_distinct(flatten(collect_list(words))))
    items = windows.groupBy(*_ITEM_VIEW_KEYS, "item_words").agg(
        covered.alias("matched_words")
    )
    return windows.join(
        items.filter(~_meets_overlap_threshold(overlap)), _ITEM_VIEW_KEYS, "left_semi"
    )


def _meets_overlap_threshold(overlap: OverlapConfig) -> Column:
    matched = col("matched_words")
    return (matched >= overlap.min_words) | (
        matched / col("item_words") >= overlap.min_share
    )


def _build_benchmark_ngrams(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """The items' windows. A template window that is mostly placeholders would fit any table, and is left out."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    items = canonicalize_texts(
        items.withColumn("item_hash", xxhash64("text"))
    ).withColumn("item_words", size("literal"))
    width = when(
        col("item_words") >= overlap.shortest_item,
        least(col("item_words"), lit(overlap.window)),
    )
    slots = F.slice("template", col("place") + 1, col("width"))
    windows = _hash_ngrams(items, array(width)).withColumn("slots", slots)
    is_specific = 4 * size(F.filter("slots", _is_slot)) <= 3 * col("width")
    return windows.filter(
        (col("view") == _VIEWS.index("literal")) | is_specific
    ).select(
        "window",
        "item_id",
        "item_hash",
        "item_words",
        "view",
        "width",
        "slots",
        col("place").alias("item_place"),
        col("fill").alias("item_fill"),
    )


def _hash_ngrams(views: DataFrame, widths: Column) -> DataFrame:
    """The hash of every ``window`` of those widths in both views, its ``place``, and the words that ``fill`` it."""
    hashed = [transform(view, lambda word: xxhash64(word)) for view in _VIEWS]
    rows = views.select("*", posexplode(array(*hashed)).alias("view", "hashes"))
    rows = rows.withColumn("width", explode(widths))
    last = size("hashes") - col("width")
    rows = rows.withColumn("place", explode(when(last >= 0, sequence(lit(0), last))))
    first, width = col("place") + 1, col("width")
    return rows.withColumns(
        {
            "window": xxhash64("view", F.slice("hashes", first, width)),
            "fill": F.slice("literal", first, width),
        }
    )


def _count_slot_mismatches(words: Column) -> list[Column]:
    """How many slots of an occurrence have another value than in the item, and how many contradict each other."""
    slots = F.filter(words, lambda word: _is_slot(word["slots"]))
    names = F.filter(words, lambda word: word["slots"] == NAME)

    def distinct(found: Column, *fields: str) -> Column:
        return size(
            array_distinct(
                transform(
                    found, lambda word: concat_ws(" ", *(word[f] for f in fields))
                )
            )
        )

    split_values = distinct(slots, "item_fill", "fill") - distinct(slots, "item_fill")
    merged_names = distinct(names, "item_fill", "fill") - distinct(names, "fill")
    changed = size(F.filter(words, lambda word: word["fill"] != word["item_fill"]))
    return [
        changed.alias("changed_slots"),
        (split_values + merged_names).alias("conflicts"),
    ]


def _is_slot(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)
