"""Tests for classifying URLs with allow and block rules."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from meterhouse.llm.url_filter import classify_urls
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    frame,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "host string, path string, verdict string"


def find_best_matching_rule(host: str, path: str, rules: list[tuple]) -> tuple:
    matches = [
        (len(h + p), verdict == "block", h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return max(matches)[2:] if matches else (None, "allow")


def test_classification_matches_brute_force(spark):
    rng = random.Random(5)

    def generate_address(min_labels: int) -> tuple[str, str]:
        labels = rng.choices(
            ["a", "ab", "a-b", "b", "é", "😀"], k=rng.randint(min_labels, 4)
        )
        return ".".join(labels), "".join(
            rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3))
        )

    rules = [(*generate_address(2), rng.choice(["allow", "block"])) for _ in range(300)]
    rules += [("a", "/x", "block"), ("b", "", "allow"), ("b", "", "block")]
    addresses = [generate_address(1) for _ in range(2000)]
    pages_df = frame(
        spark,
        [(i, f"http://{h}{p}?q=/x") for i, (h, p) in enumerate(addresses)],
        PAGE_SCHEMA,
    )
    classified_df = classify_urls(pages_df, frame(spark, rules, RULE_SCHEMA)).orderBy(
        "page_id"
    )
    expected = [
        (*parts, *find_best_matching_rule(*parts, rules)) for parts in addresses
    ]
    assert classified_df.select("host", "path", "rule", "verdict").collect() == expected


def test_skewed_url_is_spread_across_partitions_and_still_matches_rules(spark):
    pages_df = spark.range(4000).selectExpr(
        "id AS page_id", "'http://hot.example.net/a' AS url"
    )
    classified_df = classify_urls(
        pages_df, frame(spark, [("net", "/", "block")], RULE_SCHEMA)
    )
    partition_counts = (
        classified_df.groupBy(spark_partition_id(), "verdict").count().collect()
    )
    assert len(partition_counts) == 4 and all(
        row.verdict == "block" and row["count"] < 1200 for row in partition_counts
    )


@pytest.mark.parametrize("canonical, verdict", [(True, "block"), (False, "allow")])
def test_host_canonicalization_strips_userinfo_port_and_trailing_dot(
    spark, canonical, verdict
):
    urls = [
        "http://me:pw@Bad.example/",
        "http://bad.example:8080/",
        "http://bad.example./",
    ]
    rules_df = frame(spark, [("BAD.example", None, "block")], RULE_SCHEMA)
    classified_df = classify_urls(
        frame(spark, enumerate(urls), PAGE_SCHEMA), rules_df, canonical_hosts=canonical
    )
    assert [row.verdict for row in classified_df.collect()] == [verdict] * 3


def test_handles_edge_cases(spark):
    long_path = "/" + "p" * 500_000
    urls = [
        (1, None),
        (2, ""),
        (3, "a.net/x"),
        (None, "x://A.net#/"),
        (5, f"x://a.net{long_path}"),
    ]
    urls += [(6, "x://a.net/\n?y://b.org/")] * 2
    rules_df = frame(
        spark,
        [("net", "/", "block"), (None, "/", "block"), ("a.net", "/", None)],
        RULE_SCHEMA,
    )
    pages_df = with_conflicting_columns(
        frame(spark, urls, PAGE_SCHEMA), "Host", "verdict"
    )
    classified_rows = assert_conflicting_columns_preserved(
        classify_urls(pages_df, rules_df)
    )
    assert Counter(
        (row.page_id, row.host, row.path, row.rule, row.verdict)
        for row in classified_rows
    ) == {
        **{(page_id, "", "", None, "block"): 1 for page_id in (1, 2, 3)},
        (None, "a.net", "", None, "allow"): 1,
        (5, "a.net", long_path, "net/", "block"): 1,
        (6, "a.net", "/\n", "net/", "block"): 2,
    }
    assert classify_urls(frame(spark, [], PAGE_SCHEMA), rules_df).collect() == []
    unmatched_df = classify_urls(
        frame(spark, urls[3:4], PAGE_SCHEMA),
        frame(spark, [], RULE_SCHEMA),
        default="block",
    )
    assert unmatched_df.first().verdict == "block"
