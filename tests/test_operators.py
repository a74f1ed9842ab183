"""Compare generic operators with brute force, on random rows with ties, nulls and hot keys."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import numpy as np
import pyarrow as pa
import pytest

from meterhouse.operators import duplicates, graphs, intervals, lookups, quantiles
from meterhouse.operators.sampling import stratified_sample
from tests.city import values


def frame(spark, schema: str, rows: list[tuple]):
    names = [column.split()[0] for column in schema.split(",")]
    table = pa.Table.from_pylist([dict(zip(names, row, strict=True)) for row in rows])
    return spark.createDataFrame(table, schema)


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows in one partition, a third with key 0 and some with a null key."""
    key = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 1000 = 1 THEN NULL ELSE id DIV 4 + 1 END"
    )
    return spark.range(60_000, numPartitions=1).selectExpr(
        f"{key} AS key", "id * 7 % 101 AS rank"
    )


@pytest.mark.parametrize("max_listed", [0, 1000])
def test_all_but_first_row_per_key_are_marked_duplicate(
    skewed, monkeypatch, max_listed
):
    monkeypatch.setattr(duplicates, "MAX_LISTED_HOT_KEYS", max_listed)
    marked = duplicates.mark_duplicates(skewed, ["key"], ["rank DESC"])
    rows = marked.selectExpr("*", "spark_partition_id() AS task").collect()
    max_ranks = {}
    for key, rank in skewed.collect():
        max_ranks[key] = max(rank, max_ranks.get(key, rank))
    assert Counter((r.key, r.rank) for r in rows) == Counter(
        map(tuple, skewed.collect())
    )
    assert Counter((r.key, r.rank) for r in rows if not r.is_duplicate) == Counter(
        max_ranks.items()
    )
    assert (
        dict(duplicates.keep_first_per_key(skewed, ["key"], ["rank DESC"]).collect())
        == max_ranks
    )


def test_hot_key_duplicates_are_spread_across_tasks(skewed):
    marked = duplicates.mark_duplicates(skewed, ["key"], ["rank"], cluster_by="key")
    rows = marked.selectExpr(
        "key", "spark_partition_id() AS task", "is_duplicate"
    ).collect()
    rows_per_task = Counter(row.task for row in rows if row.key == 0)
    assert max(rows_per_task.values()) < 0.4 * rows_per_task.total()


def test_lookup_handles_duplicate_keys_and_column_name_collisions(spark):
    df = frame(spark, "code bigint", [(1,), (2,), (None,)])
    catalog = frame(spark, "code bigint", [(1,), (1,), (None,)])
    conformed = df.withColumn("code", lookups.conform_code("code", catalog, "code", 99))
    assert values(conformed, "code") == [1, 99, 99]


def test_only_small_tables_are_marked_for_broadcast(spark):
    small, large = spark.range(10), spark.range(10**9)
    assert lookups.broadcast_if_small(small) is not small
    assert lookups.broadcast_if_small(large) is large


def test_order_statistics_match_sorted_lists(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 2, None]), rng.randrange(30)) for _ in range(500)]
    rows += [(3, 7), (3, None), (4, None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    expected = {
        key: (
            len(v),
            v[(len(v) - 1) // 2],
            v[len(v) // 2],
            v[math.ceil(len(v) * 0.9) - 1],
            sum(v),
        )
        for key, v in ((key, sorted(group)) for key, group in groups.items())
    }
    positions = {
        "lower": quantiles.LOWER_MEDIAN_POSITION,
        "upper": quantiles.UPPER_MEDIAN_POSITION,
        "p90": quantiles.percentile_position(90),
    }
    df = frame(spark, "key bigint, value bigint", rows)
    actual = quantiles.order_statistics(
        df, ["key"], "value", positions, {"total": "value"}
    )
    assert {row.key: tuple(row)[1:] for row in actual.collect()} == expected


def test_daily_peak_concurrency_matches_brute_force(spark):
    rng = random.Random(3)
    origin = datetime(2025, 3, 8)
    rows = []
    for unit in (timedelta(hours=3), timedelta(seconds=7.5)):
        for _ in range(60):
            start = origin + unit * rng.randrange(30)
            rows.append((rng.randrange(3), start, start + unit * rng.randrange(1, 20)))
    rows.append((9, origin - timedelta(hours=1), origin))

    expected = {}
    midnights = [
        datetime.combine(origin.date() + timedelta(n), time()) for n in range(10)
    ]
    for key, ts in itertools.product(
        (0, 1, 2, 9), sorted([r[1] for r in rows] + midnights)
    ):
        concurrency = sum(k == key and start <= ts < end for k, start, end in rows)
        if concurrency > expected.get((key, ts.date()), (0,))[0]:
            expected[key, ts.date()] = (concurrency, ts)

    df = frame(spark, "key bigint, start timestamp_ntz, stop timestamp_ntz", rows)
    peaks = intervals.daily_peak_concurrency(df, ["key"], "start", "stop").collect()
    assert {(row.key, row.day): (row.peak, row.peak_at) for row in peaks} == expected


def test_sessionize_matches_sequential_scan(spark):
    rng = random.Random(4)
    gap = timedelta(minutes=15)
    steps = [timedelta(0), gap / 3, gap, gap + timedelta(microseconds=1), 3 * gap]
    rows, expected = [], []
    for key in (1, 2):
        ts = datetime(2025, 3, 8, 22)
        for n in range(150):
            step = rng.choice(steps)
            ts += step
            rows.append((key, ts))
            if n == 0 or step > gap:
                expected.append((key, ts, ts, 1))
            else:
                expected[-1] = (key, expected[-1][1], ts, expected[-1][3] + 1)
    rng.shuffle(rows)
    df = frame(spark, "key bigint, moment timestamp_ntz", rows)
    assert values(intervals.sessionize(df, ["key"], "moment", 900)) == expected


EDGE_SCHEMA = "source bigint, target bigint, weight bigint"


def generate_random_edges(
    seed: int, num_nodes: int, num_edges: int, lightest: int
) -> list[tuple]:
    rng = random.Random(seed)
    pairs = rng.sample(list(itertools.product(range(num_nodes), repeat=2)), num_edges)
    return [(a, b, rng.randrange(lightest, 5)) for a, b in pairs]


def test_page_rank_solves_the_linear_system(spark):
    size = 10
    edges = generate_random_edges(5, 8, 30, lightest=1) + [(0, 8, 3)]
    transitions = np.zeros((size, size))
    for source, target, weight in edges:
        transitions[source, target] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
    )

    scores = graphs.page_rank(
        spark.range(size).toDF("node"), frame(spark, EDGE_SCHEMA, edges)
    )
    assert [score for _, score in values(scores)] == pytest.approx(expected, rel=1e-8)


def test_shortest_paths_match_floyd_warshall(spark):
    edges = generate_random_edges(6, 10, 25, lightest=0) + [
        (n, n + 1, 2) for n in range(9, 21)
    ]
    shortest = {(a, b): (weight, 1) for a, b, weight in edges if a != b}
    for via, a, b in itertools.product(range(22), repeat=3):
        if a != b and (a, via) in shortest and (via, b) in shortest:
            candidate = tuple(
                map(sum, zip(shortest[a, via], shortest[via, b], strict=True))
            )
            shortest[a, b] = min(candidate, shortest.get((a, b), candidate))
    actual = values(graphs.shortest_paths(frame(spark, EDGE_SCHEMA, edges)))
    assert actual == sorted(pair + path for pair, path in shortest.items())


def test_connected_components_follow_long_chains_in_both_directions(spark):
    chain = [(n, n + 1, 1) if n % 3 else (n + 1, n, 1) for n in range(2, 14)]
    edges = frame(spark, EDGE_SCHEMA, [*chain, (15, 0, 1)])
    actual = dict(
        graphs.connected_components(spark.range(16).toDF("node"), edges).collect()
    )
    assert actual == {0: 0, 1: 1, 15: 0, **dict.fromkeys(range(2, 15), 2)}


def test_sample_is_deterministic_and_keeps_all_rows_of_small_strata(spark):
    rows = [("large", n) for n in range(50)] + [(None, 1), (None, 1), (None, None)]

    def draw_sample(rows: list[tuple], seed: int) -> list[tuple]:
        df = frame(spark, "stratum string, value bigint", rows)
        return values(stratified_sample(df, ["stratum"], 5, seed))

    sample = draw_sample(rows, 1)
    assert sample == draw_sample(rows[::-1], 1) != draw_sample(rows, 2)
    large, small = sample[:5], sample[5:]
    assert sorted(row[2:] for row in large) == [(n, 50, 10.0) for n in range(1, 6)]
    assert [row[1] for row in small] == [1, 1, None]
    assert sorted(row[2:] for row in small) == [(n, 3, 1.0) for n in range(1, 4)]


def test_duplicates_are_sampled_like_distinct_rows(spark):
    num_strata, sample_size = 600, 5
    df = spark.range(num_strata * 20).selectExpr(
        "id DIV 20 AS stratum", "greatest(id % 20, 9) AS v"
    )
    sample = stratified_sample(df, ["stratum"], sample_size, seed=0).collect()
    duplicates_per_stratum = Counter(row.stratum for row in sample if row.v == 9)
    counts = np.array(
        [duplicates_per_stratum[stratum] for stratum in range(num_strata)]
    )
    # Ten of a stratum's twenty rows are identical, so their count in a sample is hypergeometric.
    assert counts.mean() == pytest.approx(2.5, abs=0.15)
    assert counts.var() == pytest.approx(sample_size * 0.25 * 15 / 19, abs=0.2)
