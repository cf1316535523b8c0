"""Detect credentials in text, using regexes for known formats and a randomness model for the rest.

Two first-order character Markov chains are trained from labelled samples, one on random strings
and one on ordinary identifiers. A token is flagged if it is far more likely under the first.
Training and scanning both use built-in expressions only, and scanning needs no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    greatest,
    initcap,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from milepost.functions.binding import let
from milepost.functions.numeric import numeric_array_literal
from milepost.llm.corpus import sample_by_hash, select_id_and_text, text_or_empty
from milepost.llm.spans import find_matches, redact_spans, prefix_scan
from milepost.operators.sizing import repartition_if_small

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
MARKER = "[SECRET]"

# Maximum number of documents used to generate non-random training samples.
MAX_SAMPLE_DOCUMENTS = 2_000

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_NUM_ASCII_CODES = 128
_SORTABLE_SPANS_TYPE = "array<struct<start: int, kind: string, end: int>>"

# Words that are common in source code and configuration but may be missing from a prose corpus.
_IDENTIFIER_WORDS = """
abstract access account adapter address application argument array async authorization background base64 binary
buffer builder button cache callback channel check child class client column command component configuration
connection constant container content context controller count create current database debug default delete
directory display document download element encoding engine environment error event exception execute export
factory field file filter format function get global graph group handler header http2 image implementation import
index input instance int32 interface item java job json key keyboard layout length library listener load local
manager map maximum message method model module name network node number object offset option output package
parameter parser path plugin pointer process project property provider proxy python3 query queue reader
repository request resource response result row schema search server service session set settings sha256 size
source state static stream string switch system table task template test thread timeout type update user utf8
util v1 v2 value variable version view widget window worker writer x86 zone 2020 2024
"""


@dataclass(frozen=True)
class RandomnessModel:
    """``log P(next | previous, random) - log P(next | previous, ordinary)`` for all pairs of ASCII codes."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: Column) -> Column:
        """Return the log-likelihood ratio of an ASCII token in nats. Positive values suggest a random token."""

        def sum_log_ratios(lookup: Column) -> Column:
            return aggregate(
                _encode_bigrams(token),
                lit(0.0),
                lambda acc, transition: acc + lookup[transition],
            )

        return let(numeric_array_literal(self.log_ratios, "double"), sum_log_ratios)


@dataclass(frozen=True)
class DetectionThresholds:
    """Minimum length and log-likelihood ratio, in nats, for flagging a token as a secret."""

    min_length: int = 16
    min_evidence: float = 12.0
    min_evidence_per_character: float = 0.5


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train the model by counting character transitions in samples with ``token`` and ``is_random`` columns.

    Rows with nulls and tokens with characters outside the token alphabet are ignored. Duplicate rows
    are all counted. Counts use add-one smoothing, so no token scores as random if there are no samples.
    """
    valid_samples = samples.filter(
        col("is_random").isNotNull()
        & col("token").rlike(rf"\A{_TOKEN_CHAR_PATTERN}{{2,}}\z")
    )
    transitions = valid_samples.select(
        "is_random", explode(_encode_bigrams(col("token"))).alias("transition")
    )
    # Safe to collect: there are at most two rows per character bigram.
    count_rows = transitions.groupBy("is_random", "transition").count().collect()
    counts = Counter(
        {(is_random, transition): count for is_random, transition, count in count_rows}
    )

    log_ratios = [0.0] * _NUM_ASCII_CODES**2
    for prev_char in _ALPHABET:
        outgoing = [
            ord(prev_char) * _NUM_ASCII_CODES + ord(next_char)
            for next_char in _ALPHABET
        ]
        for is_random, sign in ((True, 1), (False, -1)):
            total = sum(counts[is_random, transition] + 1 for transition in outgoing)
            for transition in outgoing:
                log_ratios[transition] += sign * math.log(
                    (counts[is_random, transition] + 1) / total
                )
    return RandomnessModel(tuple(round(ratio, 3) for ratio in log_ratios))


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = MAX_SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training samples for an unlabelled corpus.

    Non-random samples are identifiers in common naming styles, built from adjacent words in at most
    ``max_documents`` documents and from programming terms. Random samples are digests of the same
    words, in encodings commonly used for keys.
    """
    corpus_words = sample_by_hash(
        select_id_and_text(documents), max_documents, "doc_id"
    ).select(
        regexp_extract_all(
            lower("text"), lit(r"(?<![a-z0-9])[a-z]{2,30}(?![a-z0-9])"), 0
        ).alias("words")
    )
    vocabulary = split(lit(" ".join(_IDENTIFIER_WORDS.split())), " ")
    shuffled = sort_array(
        transform(
            vocabulary, lambda word: struct(F.hash("id", word), word.alias("word"))
        )
    )
    code_words = documents.sparkSession.range(0, 200, numPartitions=1).select(
        shuffled["word"].alias("words")
    )

    # Take a trigram at every tenth word, which is enough to estimate a few thousand transitions.
    starts = explode(
        when(size("words") >= 3, sequence(lit(0), size("words") - 3, lit(10)))
    )
    trigrams = corpus_words.union(code_words).select("words", starts.alias("start"))
    trigrams = trigrams.select(
        *(col("words")[col("start") + n].alias(name) for n, name in enumerate("abc"))
    )

    a, b, c = col("a"), col("b"), col("c")
    bucket = pmod(F.hash(a, b, c), lit(1_000_000))
    identifiers = [
        concat(a, b, c),
        concat_ws("_", a, b, c),
        concat(a, initcap(b), initcap(c)),
        upper(concat(a, lit("_"), b, c)),
        concat(
            initcap(a),
            lit("-"),
            b,
            lit("-"),
            initcap(c),
            lit("-"),
            (bucket % 2031).cast("string"),
        ),
        concat(a, lit("/"), b, (bucket % 101).cast("string"), lit("/"), initcap(c)),
    ]
    digest = sha2(concat_ws(" ", a, b, c), 256)
    base64 = substring(F.base64(unhex(digest)), 1, 40)
    alnum = translate(base64, "+/", "")
    short_hex = substring(digest, 1, 16)
    keys = [
        short_hex,
        upper(short_hex),
        base64,
        translate(base64, "+/", "-_"),
        lower(alnum),
        upper(alnum),
    ]

    def make_sample(styles: list[Column], is_random: bool) -> Column:
        return struct(
            elt(bucket % len(styles) + 1, *styles).alias("token"),
            lit(is_random).alias("is_random"),
        )

    return trigrams.select(
        inline(array(make_sample(identifiers, False), make_sample(keys, True)))
    )


def secret_spans(
    text: Column,
    model: RandomnessModel,
    thresholds: DetectionThresholds = DetectionThresholds(),
) -> Column:
    """Return the spans of secrets in a non-null text, sorted by start offset.

    ``assign``, ``access`` and ``hex`` spans are full regex matches and may overlap each other.
    ``random`` spans are tokens flagged by the model that are not contained in any of those matches.
    """

    def to_spans(kind: str, matches: Column) -> Column:
        return transform(
            matches, lambda match: struct(match["start"], lit(kind), match["end"])
        ).cast(_SORTABLE_SPANS_TYPE)

    def has_long_value(match: Column) -> Column:
        return (
            F.length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_VALUE_LENGTH
        )

    def looks_random(token: Column) -> Column:
        scaled_threshold = thresholds.min_evidence_per_character * (
            token["end"] - token["start"]
        )
        min_score = greatest(lit(thresholds.min_evidence), scaled_threshold)
        return token["value"].rlike("[A-Za-z].*[A-Za-z]") & (
            model.evidence(token["value"]) >= min_score
        )

    def find_candidate_spans(text: Column) -> Column:
        return concat(
            to_spans(
                "assign",
                F.filter(find_matches(text, _ASSIGNMENT_PATTERN), has_long_value),
            ),
            to_spans("access", find_matches(text, _ACCESS_KEY_PATTERN)),
            to_spans("hex", find_matches(text, _HEX_PATTERN)),
            to_spans(
                "random",
                F.filter(
                    find_matches(
                        text, f"{_TOKEN_CHAR_PATTERN}{{{thresholds.min_length},}}"
                    ),
                    looks_random,
                ),
            ),
        )

    return let(sort_array(let(text, find_candidate_spans)), _drop_contained_tokens)


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    thresholds: DetectionThresholds = DetectionThresholds(),
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from :func:`secret_spans` for each row.

    Each row is scanned independently and in full, including duplicates and rows with a null id. Null
    or empty text has no spans. Other columns are ignored, and empty input returns no rows.
    """
    texts = repartition_if_small(select_id_and_text(documents), "doc_id")
    return texts.select(
        "doc_id", secret_spans(col("text"), model, thresholds).alias("spans")
    )


def redact_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    thresholds: DetectionThresholds = DetectionThresholds(),
    length: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with a marker, preserving all rows and columns. Null text stays null.

    ``length`` names an optional character count column, which is recomputed where the text changes.
    """
    redacted_text = redact_spans(
        col("text"), secret_spans(text_or_empty(), model, thresholds), MARKER
    )
    rows = documents.select(struct("*").alias("row"), redacted_text.alias("clean"))
    row = col("row").withField("text", col("clean"))
    if length:
        new_length = when(col("clean") != col("row.text"), F.length("clean")).otherwise(
            col("row")[length]
        )
        row = row.withField(length, new_length)
    return rows.select(row.alias("row")).select("row.*")


def _drop_contained_tokens(spans: Column) -> Column:
    """Drop ``random`` spans that are contained in a regex match.

    The spans must be sorted. ``random`` sorts last for a given start, so a containing match always precedes it.
    """

    def null_if_contained(span: Column, max_end: Column) -> Column:
        fields = (span[name].alias(name) for name in ("kind", "start", "end"))
        return when(
            (span["kind"] != "random") | (span["end"] > max_end), struct(*fields)
        )

    match_ends = transform(
        spans, lambda span: when(span["kind"] != "random", span["end"]).otherwise(0)
    )
    running_max_ends = prefix_scan(
        match_ends, lambda max_end, end: greatest(max_end, end)
    )
    return array_compact(zip_with(spans, running_max_ends, null_if_contained))


def _encode_bigrams(token: Column) -> Column:
    """Encode each character bigram as a single integer."""

    def encode_pairs(codes: Column) -> Column:
        count = greatest(size(codes) - 1, lit(0))
        return zip_with(
            F.slice(codes, 1, count),
            F.slice(codes, 2, count),
            lambda left, right: left * _NUM_ASCII_CODES + right,
        )

    return let(transform(split(token, ""), lambda char: F.ascii(char)), encode_pairs)
