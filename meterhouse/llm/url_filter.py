"""Classify URLs against allow and block rules with a sort-merge range join.

With its labels reversed, ``blog.example.net`` has the key ``net.example.blog.``. A host and all its
subdomains share the host's key as a prefix, so they form one interval of the sorted keys, and any
two such intervals are nested or disjoint. URLs and rules are partitioned into the same key ranges
and sorted together, then a single stack-based sweep tracks which rule hosts enclose each URL.

The rules are never broadcast, so the join scales to millions of hosts.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sequence,
    split,
    struct,
    substring,
    substring_index,
    translate,
    when,
)
from pyspark.sql.types import StructType

from meterhouse.llm.columns import named, get_shuffle_partitions, sanitize_text
from meterhouse.llm.kernels import map_partitions, with_kernel_columns

VERDICTS = ("allow", "block")

_SAMPLED_KEYS_PER_RANGE = 40
_BOUND_CHARS = 255


@dataclass
class _ActiveHostRules:
    """Rules for a host whose interval contains the current key, as ``path: (rule, verdict)``."""

    key: str
    rules: dict[str, tuple[str, str]] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, rule: str, verdict: str) -> None:
        if path not in self.rules or verdict == "block":
            self.rules[path] = rule, verdict
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        return filter(
            None, (self.rules.get(path[:length]) for length in self.path_lengths)
        )


def _precedence(found: tuple[str, str]) -> tuple:
    rule, verdict = found
    return len(rule), verdict == "block", rule


def _sweep_range(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Classify the URLs in one range. Input must be sorted by key, with rules before URLs."""
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        decisions = []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = (match for entry in stack for match in entry.fitting(path))
                decisions.append(max(matches, key=_precedence, default=(None, None)))
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHostRules(key))
            stack[-1].add(path, host + path, verdict)
        if decisions:
            urls = batch.filter(batch["verdict"].is_null())
            yield [urls["page"], urls["host"], urls["path"], *zip(*decisions)]


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _canonicalize_host(host: Column) -> Column:
    return rtrim(
        regexp_replace(substring_index(host, "@", -1), r":\d*\z", ""), lit(".")
    )


def split_url(url: Column, canonical_hosts: bool = True) -> tuple[Column, Column]:
    """Extract a URL's host and path, as described in `classify_urls`."""
    pattern = "://([^/?#]*)([^?#]*)"
    host = _lower_ascii(regexp_extract(url, pattern, 1))
    path = regexp_extract(url, pattern, 2)
    return _canonicalize_host(host) if canonical_hosts else host, path


def _with_host_key(df: DataFrame) -> DataFrame:
    labels = reverse(split("host", r"\."))
    return df.withColumn("key", concat(array_join(labels, "."), lit(".")))


def _sample_range_bounds(keys: DataFrame, n_ranges: int) -> list[str]:
    """Return boundary keys for evenly sized ranges. A frequent key may appear more than once.

    The sample size depends only on ``n_ranges``. The bounds affect load balancing but never the
    verdicts.
    """
    fraction = min(1.0, _SAMPLED_KEYS_PER_RANGE * n_ranges / max(keys.count(), 1))
    sample = keys.sample(fraction=fraction, seed=0).select(
        substring("key", 1, _BOUND_CHARS)
    )
    sorted_keys = sorted(row[0] for row in sample.collect())
    return (
        [sorted_keys[i * len(sorted_keys) // n_ranges] for i in range(1, n_ranges)]
        if sorted_keys
        else []
    )


def _assign_ranges(entries: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Replicate each rule to every range it overlaps, and route each URL to one range for its key.

    A hot host spans several ranges, and its URLs are distributed across them by ``salt``.
    """

    def find_range_span(keys: pa.Array, is_rule: pa.Array) -> list:
        lows = keys.to_pylist()
        # Keys end with ".", and "/" is the next character, so it gives the prefix's upper bound.
        highs = (
            key[:-1] + "/" if rule else key
            for key, rule in zip(lows, is_rule.to_pylist())
        )
        return [
            [bisect_left(bounds, k) for k in lows],
            [bisect_right(bounds, k) for k in highs],
        ]

    is_rule = col("verdict").isNotNull()
    with_spans = with_kernel_columns(
        entries, [col("key"), is_rule], "low int, high int", find_range_span
    )
    salted_range = expr("array(low + pmod(salt, high - low + 1))")
    targets = explode(when(is_rule, sequence("low", "high")).otherwise(salted_range))
    assigned = with_spans.select(
        "key", "host", "path", "verdict", "page", targets.alias("range")
    )
    return assigned.repartitionById(len(bounds) + 1, col("range")).drop("range")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    canonical_hosts: bool = True,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    follows it up to ``?`` or ``#``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's. ``rule`` is the host and path of the longest match, or null. Block rules
    win ties between equally long or duplicate rules.

    A URL that is null or has no ``://`` has an empty host and path, and one without a host is
    blocked. URLs may have any length, and every row is returned once, including duplicates and null
    ids. Existing columns with the four output names are replaced. Empty input gives empty output.

    All columns pass through a single shuffle, so prune unneeded ones first. A task holds only the
    rules for the current host and its parent domains in memory.

    Args:
        pages: Rows with a URL.
        rules: ``host``, ``path`` (null matches any) and ``verdict`` (``allow`` or ``block``). Rows
            without a host or with another verdict are ignored.
        default: The verdict when no rule matches.
        canonical_hosts: Whether to strip userinfo, port and trailing dots from hosts, so that
            ``me@example.net.:80`` can't bypass a rule.
        id_col: ID column, used to salt the rows of a hot host or URL across tasks.
        url_col: URL column.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    host, path = split_url(sanitize_text(url_col), canonical_hosts)
    passthrough_cols = [
        c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")
    ]
    urls = pages.select(
        host.alias("host"),
        path.alias("path"),
        F.hash(named(id_col), sanitize_text(url_col)).alias("salt"),
        struct(*map(named, passthrough_cols)).alias("page"),
    )
    rule_host = _lower_ascii(sanitize_text("host"))
    valid_rules = rules.select(
        (_canonicalize_host(rule_host) if canonical_hosts else rule_host).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    ).filter((col("host") != "") & col("verdict").isin(*VERDICTS))

    entries = _with_host_key(urls.unionByName(valid_rules, allowMissingColumns=True))
    partitioned = _assign_ranges(
        entries,
        _sample_range_bounds(entries.select("key"), get_shuffle_partitions(pages)),
    )
    sorted_entries = partitioned.sortWithinPartitions(
        "key", col("verdict").asc_nulls_last()
    )
    decision_schema = StructType.fromDDL(
        "host string, path string, rule string, verdict string"
    )
    classified = map_partitions(
        sorted_entries,
        StructType([entries.schema["page"], *decision_schema]),
        _sweep_range,
    )
    fallback = when(col("host") == "", "block").otherwise(default)
    return classified.select(
        "page.*", "host", "path", "rule", coalesce("verdict", fallback).alias("verdict")
    )
