"""Tests for URL rule matching against known cases and a brute-force reference."""

import random

import pytest
from pyspark.sql import functions as F

from roadgauge.llm.queries import URL_RULES
from roadgauge.llm.urls import build_rule_index, classify_urls
from roadgauge.session import create_small_df
from tests.llm.texts import assert_extra_columns_preserved, with_conflicting_columns

# Synthetic URLs mapped to their expected host, path, rule and verdict.
CASES = {
    "http://WWW.Example.ORG/es/1?q=/x": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12#top": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "x://com/de/http://a.org/": ("com", "/de/http://a.org/", "com/de/", "block"),
    "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, "allow"),
    f"http://{'a.' * 9000}com/de/": (f"{'a.' * 9000}com", "/de/", "com/de/", "block"),
    "example.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def create_rules_df(spark, rows):
    return create_small_df(spark, rows, "host string, path string, verdict string")


def pages(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def test_classifies_known_urls_with_duplicates_and_extra_columns(spark):
    index = build_rule_index(create_rules_df(spark, URL_RULES))
    result = classify_urls(
        with_conflicting_columns(pages(spark, [*CASES] * 2), "host", "rule"), index
    )
    rows = result.collect()
    assert len(rows) == 2 * len(CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == CASES
    assert_extra_columns_preserved(result)
    assert classify_urls(pages(spark, []), index).collect() == []


@pytest.mark.parametrize("digest", [F.xxhash64, lambda rule: F.xxhash64(rule) % 5])
def test_index_matches_brute_force_despite_hash_collisions(spark, digest):
    rng = random.Random(0)

    def generate_host_and_path(max_depth: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_depth)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randint(1, max_depth)))

    rules = {
        generate_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(80)
    }
    index = build_rule_index(
        create_rules_df(spark, [(*rule, verdict) for rule, verdict in rules.items()]),
        1000,
        digest=digest,
    )
    assert len(index.files) > 1
    urls = ["http://" + "".join(generate_host_and_path(5)) for _ in range(500)]
    for row in classify_urls(pages(spark, urls), index, default="block").collect():
        matches = [
            (len(host + path), len(host), host + path, verdict)
            for (host, path), verdict in rules.items()
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == (
            max(matches)[2:] if matches else (None, "block")
        )


def test_handles_edge_case_rules_and_enforces_size_limit(spark):
    edge_case_rules = [
        ("A.example", None, "block"),
        ("b.example", "x", "allow"),
        ("b.example", "/x", "block"),
        ("c.example", "/", None),
        (None, "/", "block"),
    ]
    urls_df = pages(
        spark, ["http://a.example", "http://b.example/x", "http://c.example/"]
    )
    classified_df = classify_urls(
        urls_df, build_rule_index(create_rules_df(spark, edge_case_rules))
    ).orderBy("url")
    assert [row.verdict for row in classified_df.collect()] == [
        "block",
        "block",
        "allow",
    ]
    unmatched_df = classify_urls(urls_df, build_rule_index(create_rules_df(spark, [])))
    assert {(row.rule, row.verdict) for row in unmatched_df.collect()} == {
        (None, "allow")
    }
    with pytest.raises(ValueError, match="over the limit"):
        build_rule_index(create_rules_df(spark, edge_case_rules), max_bytes=10)
