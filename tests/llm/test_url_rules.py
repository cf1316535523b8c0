from __future__ import annotations

import random
import re

import pytest

from milepost.llm.definitions import URL_REPORT
from milepost.llm.prefix_join import join_matching_prefixes
from milepost.llm.queries import url_report
from milepost.llm.url_rules import apply_url_rules
from tests.compare import assert_same_rows, connect_duckdb
from tests.llm.corpus import assert_runs_in_the_jvm, table, with_conflicting_columns


def collect_rule_matches(
    spark, pages: list[tuple], rules: list[tuple], **options
) -> list[tuple]:
    pages_df = with_conflicting_columns(
        table(spark, pages, "page_id bigint, url string")
    )
    result_df = apply_url_rules(
        pages_df,
        table(spark, rules, "action string, host string, path string"),
        **options,
    )
    return sorted(map(tuple, result_df.collect()), key=str)


def brute_force_rule_match(
    key: int | None, url: str | None, rules: list[tuple]
) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), action, rule_host + prefix)
        for action, rule_host, prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    *_, action, rule = max(matching_rules, default=("allow", None))
    return key, host, path, rule, action


def test_report_matches_reference_sql(spark, data_dir):
    report_df = url_report(spark, str(data_dir / "sf0.01"))
    assert_same_rows(
        report_df.toArrow(), connect_duckdb(data_dir / "sf0.01"), URL_REPORT
    )
    assert_runs_in_the_jvm(report_df)


@pytest.mark.parametrize("slices", [1, 7, 200])
def test_prefix_join_finds_all_prefixes_regardless_of_slice_boundaries(spark, slices):
    rng = random.Random(slices)
    words = [
        "".join(rng.choices("ab\0\U0010ffff", k=rng.randint(0, 5))) for _ in range(500)
    ]
    keys = words[:400] + ["ab"] * 200
    prefixes = sorted(set(words[400:]))
    keys_df = table(spark, enumerate(keys), "number bigint, key string")
    joined_df = join_matching_prefixes(
        keys_df,
        table(spark, zip(prefixes, prefixes), "prefix string, entry string"),
        slices,
    )
    assert sorted(joined_df.collect()) == [
        (n, list(filter(key.startswith, prefixes))) for n, key in enumerate(keys)
    ]


def test_nested_rules_and_edge_case_urls_match_brute_force(spark, as_if_large):
    rng = random.Random(1)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 3)))

    def generate_path() -> str:
        return "".join(rng.choices(["/", "/en", "/e", "/😀"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(150)
    ]
    urls = [
        f"https://{generate_host().upper()}{generate_path()}{rng.choice(['', '?q=/x', '#/y'])}"
        for _ in range(600)
    ]
    edge_case_urls = [
        None,
        "",
        "a.a/en",
        "://",
        "x://a:80/",
        "x://a./",
        "x://.a/",
        "x://a?u=http://ab/",
        "x://a/" + "e" * 300_000,
    ]
    pages = [
        *enumerate(urls + edge_case_urls + ["http://a.a/en"] * 300),
        (0, urls[0]),
        (None, urls[1]),
        (None, urls[1]),
    ]
    assert collect_rule_matches(spark, pages, rules, slices=9) == sorted(
        (brute_force_rule_match(*page, rules) for page in pages), key=str
    )


def test_invalid_rules_are_ignored_and_default_action_applies(spark):
    rules = [
        ("block", None, "/"),
        (None, "org", "/"),
        ("maybe", "org", "/"),
        ("allow", "COM", None),
    ]
    assert collect_rule_matches(
        spark, [(1, "http://a.org/"), (2, "http://a.com")], rules, default="block"
    ) == [
        (1, "a.org", "/", None, "block"),
        (2, "a.com", "", "com", "allow"),
    ]


def test_empty_tables(spark):
    assert collect_rule_matches(spark, [], [("block", "org", "/")]) == []
    assert collect_rule_matches(spark, [(1, "http://a.org/")], []) == [
        (1, "a.org", "/", None, "allow")
    ]
