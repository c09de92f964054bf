from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from geoevents.llm.recipe import URL_RULES
from geoevents.llm.url_rules import RULE_SCHEMA, apply_url_rules, with_matching_prefixes
from geoevents.workspace import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string"


def reference_verdict(host, path, rules):
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return max(matching_rules)[:1:-1] if matching_rules else (None, "allow")


def test_nested_rules_match_brute_force(spark, as_if_large):
    rng = random.Random(2)

    def make_host_and_path(max_labels, max_segments):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(
                ["/", "/x", "/xy", "/\U0010ffff"], k=rng.randint(0, max_segments)
            )
        )

    rules = [
        (*make_host_and_path(3, 2), rng.choice(["allow", "block"])) for _ in range(90)
    ]
    host_paths = [make_host_and_path(4, 3) for _ in range(400)] + [("a.a", "/x/")] * 200
    pages_df = create_local_df(
        spark,
        [(i, f"https://{host}{path}") for i, (host, path) in enumerate(host_paths)],
        PAGES_SCHEMA,
    )
    result = (
        apply_url_rules(pages_df, create_local_df(spark, rules, RULE_SCHEMA))
        .drop("url")
        .collect()
    )
    assert_same_rows(
        result,
        [
            (i, *host_path, *reference_verdict(*host_path, rules))
            for i, host_path in enumerate(host_paths)
        ],
    )


def test_matches_prefixes_nested_deeper_than_64_levels(spark, as_if_large):
    prefixes = ["x" * length for length in range(1, 150)]
    keys = ["", "x" * 64, "x" * 65, "x" * 200, "y"]
    keys_df = create_local_df(
        spark, [(key, key) for key in keys], "key string, copy string"
    )
    prefixes_by_key = dict(
        with_matching_prefixes(
            keys_df, create_local_df(spark, zip(prefixes), "key string")
        ).collect()
    )
    assert prefixes_by_key == {
        key: [prefix for prefix in prefixes if key.startswith(prefix)] for key in keys
    }


def test_edge_case_rows(spark):
    long_path = "/en/" + "x" * 100_000
    cases = [
        (1, None, "", "", None, "allow"),
        (2, "example.net/", "", "", None, "allow"),
        (
            3,
            "HTTP://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        (4, "http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (5, "http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        (6, "http://example.net?to=http://a.net/", "example.net", "", None, "allow"),
        (7, "://É.org/fr/\nx#/", "É.org", "/fr/\nx", "org/fr/", "allow"),
        (
            8,
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        *[(None, "http://x.test", "x.test", "", "test", "block")] * 2,
    ]
    edge_case_rules = [
        ("TEST", None, "block"),
        ("test", "", "allow"),
        (None, "/", "block"),
        ("", "", "block"),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, [case[:2] for case in cases], PAGES_SCHEMA)
    )
    result_df = apply_url_rules(
        pages_df.withColumn("rule", F.lit(0)),
        create_local_df(spark, [*URL_RULES, *edge_case_rules], RULE_SCHEMA),
    )
    assert_same_rows(
        result_df.select("page_id", "url", "host", "path", "rule", "verdict").collect(),
        cases,
    )
    assert_conflicting_columns_preserved(result_df.collect(), but=["path"])


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            create_local_df(spark, [], PAGES_SCHEMA),
            create_local_df(spark, URL_RULES, RULE_SCHEMA),
        ).collect()
        == []
    )
    pages_df = create_local_df(spark, [(1, "http://a.net/")], PAGES_SCHEMA)
    assert (
        apply_url_rules(
            pages_df, create_local_df(spark, [], RULE_SCHEMA), default="block"
        )
        .first()
        .verdict
        == "block"
    )


@pytest.mark.parametrize("verdict", ["deny", None])
def test_rejects_unknown_verdict(spark, verdict):
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(
            create_local_df(spark, [], PAGES_SCHEMA),
            create_local_df(spark, [("net", "/", verdict)], RULE_SCHEMA),
        )
