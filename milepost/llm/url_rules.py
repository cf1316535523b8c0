"""Apply URL allowlists and blocklists of any size.

Reversing a host's labels gives a key (``com.example.``) that is a prefix of all its subdomains'
keys. The first prefix join uses this to find every listed host that matches a URL. The second
joins on each matched host key plus the path to find that host's matching rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
    try_element_at,
    when,
)

from milepost.llm.corpus import text_or_empty
from milepost.llm.prefix_join import join_matching_prefixes
from milepost.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, slices: int | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each page's ``url``.

    A rule (``action``, ``host``, ``path``) matches its host and any subdomain if its path is a prefix of
    the URL's path. The longest rule takes precedence, with ties broken by longer host, then block over allow.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Hosts are ASCII-lowercased.

    A URL that is null or lacks ``://`` has an empty host and path. Rules without a host or a known
    action are ignored, and a null rule path matches every path. Duplicates and rows with a null id are all
    evaluated. URLs are never truncated. Other columns are ignored, and empty ``pages`` returns no rows.
    """
    valid_rules = rules.select(
        "action",
        _ascii_lower(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    valid_rules = valid_rules.filter(
        col("action").isin(ALLOW, BLOCK) & col("host").rlike(r"\A[^/?#]+\z")
    )
    valid_rules = materialize(
        valid_rules.groupBy("host", "path").agg(
            bool_or(col("action") == BLOCK).alias("blocks")
        )
    )
    rule = concat("host", "path")
    host_prefixes = (
        valid_rules.select(_reverse_host("host").alias("prefix"))
        .distinct()
        .withColumn("entry", col("prefix"))
    )
    path_prefixes = valid_rules.select(
        _path_key(_reverse_host("host")).alias("prefix"),
        struct(length(rule), length("host"), "blocks", rule.alias("rule")).alias(
            "entry"
        ),
    )

    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    host_matches = join_matching_prefixes(
        urls.withColumn("key", _reverse_host("host")), host_prefixes, slices
    )
    host_matches = materialize(
        host_matches.select(
            *urls.columns, posexplode_outer("stack").alias("level", "site")
        )
    )
    path_matches = join_matching_prefixes(
        host_matches.withColumn("key", _path_key(col("site"))).drop("site"),
        path_prefixes,
        slices,
    )

    best_matches = path_matches.groupBy(*urls.columns).agg(
        F.max(try_element_at("stack", lit(-1))).alias("best"),
        count_if(coalesce("level", lit(0)) == 0).alias("copies"),
    )
    verdict = (
        when(col("best.blocks"), BLOCK)
        .when(col("best").isNotNull(), ALLOW)
        .otherwise(default)
    )
    with_duplicates = best_matches.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return with_duplicates.select(*urls.columns, "best.rule", verdict.alias("verdict"))


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host(host_col: str) -> Column:
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))


def _path_key(host_key: Column) -> Column:
    """Build the join key for a host and path. Hosts never contain ``?``, so it is an unambiguous separator."""
    return concat(coalesce(host_key, lit("")), lit("?"), "path")
