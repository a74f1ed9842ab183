"""Compare approximate and graph queries with exact results, on test tables and edge cases."""

import heapq
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from meterhouse.audits import profiles
from meterhouse.audits import queries as audits
from meterhouse.audits.profiles import MEASURES
from meterhouse.plans.sql import CONFORM_TRIPS, DIM_LOCATION, FCT_TRIPS, STAGE_TRIPS
from meterhouse.reports import network, routes
from meterhouse.reports import queries as reports
from meterhouse.reports.sql import EXACT_DISTINCT_ROUTES
from tests.city import make_trip, values
from tests.comparison import get_data_dir, run_sql


def test_distinct_routes_are_within_two_percent(spark):
    data_dir = get_data_dir("sf0.01")
    exact = {
        row["year_month"]: row
        for row in run_sql(EXACT_DISTINCT_ROUTES, data_dir).to_pylist()
    }
    estimated = reports.approx_distinct_routes(spark, data_dir).collect()
    assert sorted(row.year_month for row in estimated) == sorted(exact)
    for row in estimated:
        assert row.trips == exact[row.year_month]["trips"]
        for column in ("routes", "route_hours"):
            assert row[column] == pytest.approx(exact[row.year_month][column], rel=0.02)


def test_approx_percentiles_are_within_rank_tolerance(spark):
    data_dir = get_data_dir("sf0.01")
    values_by_group = defaultdict(list)
    for row in (
        run_sql(CONFORM_TRIPS, data_dir)
        .select(["_source_period", *MEASURES])
        .to_pylist()
    ):
        for measure in MEASURES:
            if row[measure] is not None:
                values_by_group[row["_source_period"], measure].append(row[measure])
    estimates = audits.approx_measure_percentiles(spark, data_dir).collect()
    assert len(estimates) == 6 * len(values_by_group)
    for period, measure, per_mille, n, estimate in estimates:
        group_values = values_by_group[period, measure]
        min_rank = 1 + sum(value < estimate for value in group_values)
        max_rank = sum(value <= estimate for value in group_values)
        assert n == len(group_values) and min_rank <= max_rank
        assert (
            min_rank - n / 2000 - 1 <= n * per_mille / 1000 <= max_rank + n / 2000 + 1
        )


def test_audit_sample_contains_staged_rows_from_every_stratum(spark):
    data_dir = get_data_dir("sf0.001")
    columns = ["pickup_datetime", "dropoff_datetime", "trip_distance", "total_amount"]
    staged = Counter(
        (
            row["_source_period"],
            row["rejection_reason"] or "valid",
            *map(row.get, columns),
        )
        for row in run_sql(STAGE_TRIPS, data_dir).to_pylist()
    )
    stratum_sizes = Counter(row[:2] for row in staged.elements())
    sample = audits.stratified_audit_sample(spark, data_dir).collect()
    assert Counter((*row[:2], *row[-4:]) for row in sample) <= staged
    assert Counter(row[:5] for row in sample) == Counter(
        (*stratum, draw + 1, size, size / min(size, 25))
        for stratum, size in stratum_sizes.items()
        for draw in range(min(size, 25))
    )


def read_route_durations(data_dir: str) -> dict[tuple[int, int], list]:
    durations = defaultdict(list)
    for row in run_sql(FCT_TRIPS, data_dir).to_pylist():
        route = row["pickup_location_key"], row["dropoff_location_key"]
        durations[route].append(row["trip_duration_minutes"])
    return durations


def test_zone_ranks_solve_the_flow_equations(spark):
    data_dir = get_data_dir("sf0.001")
    zones = sorted(run_sql(DIM_LOCATION, data_dir)["location_key"].to_pylist())
    size = len(zones)
    flows = np.zeros((size, size))
    for (source, target), durations in read_route_durations(data_dir).items():
        flows[zones.index(source), zones.index(target)] = len(durations)
    transitions = np.where(flows.any(axis=1, keepdims=True), flows, 1)
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
    )

    ranked = sorted(reports.zone_flow_rank(spark, data_dir).collect())
    assert [row[:3] for row in ranked] == list(
        zip(zones, flows.sum(axis=1), flows.sum(axis=0))
    )
    assert [row.score for row in ranked] == pytest.approx(scores, rel=1e-8)


def test_fastest_paths_match_dijkstra(spark):
    data_dir = get_data_dir("sf0.001")
    edges = defaultdict(dict)
    for (source, target), durations in read_route_durations(data_dir).items():
        if source != target and len(durations) >= 3:
            edges[source][target] = sorted(durations)[(len(durations) - 1) // 2]
    expected = []
    for origin in list(edges):
        visited, queue = set(), [(0, 0, origin)]
        while queue:
            minutes, hops, zone = heapq.heappop(queue)
            if zone not in visited:
                visited.add(zone)
                expected.append((origin, zone, minutes, hops, edges[origin].get(zone)))
                for neighbor, edge_minutes in edges[zone].items():
                    heapq.heappush(queue, (minutes + edge_minutes, hops + 1, neighbor))
    actual = sorted(map(tuple, reports.zone_fastest_paths(spark, data_dir).collect()))
    assert actual == sorted(path for path in expected if path[0] != path[1])


def test_percentiles_handle_null_period_and_all_null_measure(layers_of):
    overrides = {"_source_file": "by hand", "fare_amount": None}
    rows = [
        make_trip(trip_distance=miles, **overrides)
        for miles in (-1.0, 2.0, 2.0, None, 900.01)
    ]
    result = profiles.approx_measure_percentiles(
        layers_of(rows), per_milles=(10, 500, 999)
    )
    assert values(result.filter("measure IN ('fare_amount', 'trip_distance')")) == [
        *((None, "fare_amount", per_mille, 0, None) for per_mille in (10, 500, 999)),
        (None, "trip_distance", 10, 4, -1),
        (None, "trip_distance", 500, 4, 2),
        (None, "trip_distance", 999, 4, Decimal("900.01")),
    ]


def test_route_in_multiple_months_counts_once_overall(layers_of):
    rows = [
        make_trip(),
        make_trip(),
        make_trip("2025-02-12 08:30"),
        make_trip("2025-02-13"),
        make_trip(dolocationid=None),
    ]
    rows.append(make_trip(pulocationid=2, dolocationid=1))
    assert values(routes.approx_distinct_routes(layers_of(rows))) == [
        ("2025-01", 2, 2, 2),
        ("2025-02", 2, 1, 2),
        ("all", 4, 2, 3),
    ]


def test_fastest_paths_use_faster_detours_and_ignore_duplicates(layers_of):
    def make_trips(source: int, target: int, *seconds: float) -> list[dict]:
        return [
            make_trip(seconds=duration, pulocationid=source, dolocationid=target)
            for duration in seconds
        ]

    rows = (
        make_trips(1, 2, 60, 120, 180, 9000)
        + make_trips(2, 3, 0.1, 0.2, 0.3)
        + make_trips(1, 3, 540, 600, 660)
    )
    rows += make_trips(3, 4, 60, 60, 60) + make_trips(4, 4, 60, 120, 180)
    assert values(network.zone_fastest_paths(layers_of(rows))) == [
        (1, 2, 2, 1, 2),
        (1, 3, 2, 2, 10),
        (2, 3, 0, 1, 0),
    ]
