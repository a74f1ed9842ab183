"""Tests for each type of data quality check, using deliberately invalid rows."""

from collections import Counter
from decimal import Decimal

import pytest

from meterhouse.operators.frames import create_literal_df
from meterhouse.plans import gold
from meterhouse.plans.layers import Layers
from meterhouse.quality import checks, findings, offenders, reconcile
from meterhouse.quality.suite import ALL_CHECKS, LAYER_CHECKS
from tests.city import make_trip, values


@pytest.fixture
def spoiled(spark):
    child_rows = [
        (1, "a"),
        (1, "x"),
        (2, "x"),
        (2, ""),
        (2, None),
        (None, "a"),
        (None, "a"),
        (7, "a"),
    ]
    relations = {
        "child": create_literal_df(spark, {"id": "int", "code": "string"}, child_rows),
        "parent": create_literal_df(spark, {"id": "bigint"}, [(1,), (1,), (None,)]),
    }
    return Layers(spark, relations.get)


def test_suite_has_91_distinct_checks():
    assert [len(layer) for layer in LAYER_CHECKS.values()] == [17, 30, 42]
    assert (
        len({(check.relation, check.kind, check.subject) for check in ALL_CHECKS}) == 91
    )
    assert Counter(check.kind for check in ALL_CHECKS) == {
        "not_null": 53,
        "unique": 15,
        "relationship": 14,
        "expression": 6,
        "reconciliation": 2,
        "accepted_values": 1,
    }


def test_each_check_type_reports_expected_failure_count(spoiled):
    expected = {
        checks.NotNull("child", "id"): 2,
        checks.Unique("child", "id"): 2,
        checks.Unique("child", "code"): 2,
        checks.Unique("parent", "id"): 1,
        checks.Relationship("child", "id", "parent", "id"): 4,
        checks.AcceptedValues("child", "code", ("a", "b")): 2,
        checks.Expression("child", "small", "id < 2"): 4,
        checks.Expression("child", "both", "id > 0 AND code != 'a'"): 4,
        checks.Expression("child", "positive", "id > 0"): 0,
    }
    batch_results = checks.run_checks(spoiled, list(expected))
    assert {result.check: result.failures for result in batch_results} == expected
    assert [result.passed for result in batch_results] == [False] * 8 + [True]
    for check, failures in expected.items():
        assert checks.run_checks(spoiled, [check])[0].failures == failures
        assert check.offenders(spoiled).count() == failures


def test_finds_violating_rows(spoiled):
    child_df = spoiled["child"]
    parent_df = spoiled["parent"]
    assert values(
        offenders.find_null_rows(child_df, ["id", "code"]), "column_name"
    ) == ["code", "id", "id"]
    assert values(offenders.find_duplicate_keys(child_df, ["id"])) == [(1, 2), (2, 3)]
    assert values(
        offenders.find_orphan_rows(child_df, "id", parent_df, "id"), "id"
    ) == [2, 2, 2, 7]
    assert values(offenders.find_unaccepted_values(child_df, "code", ["a"])) == [
        ("", 1),
        ("x", 2),
    ]
    assert values(offenders.find_failing_rows(child_df, {"small": "id < 7"})) == [
        ("small", 7, "a")
    ]


def test_reconciliation_detects_one_row_and_one_cent_differences(spark):
    schema = {"_source_period": "string", "total_amount": "decimal(10,2)"}
    common_rows = [("same", 1), ("row", 0), (None, 1)]
    upstream_df = create_literal_df(
        spark, schema, [*common_rows, ("row", 0), ("cent", 1), ("lost", 1)]
    )
    downstream_df = create_literal_df(
        spark, schema, [*common_rows, ("cent", 1.01), ("stale", 1)]
    )

    assert values(reconcile.reconcile_row_counts(upstream_df, downstream_df)) == [
        ("lost", 1, None),
        ("row", 2, 1),
        (None, 1, None),
    ]
    assert values(reconcile.reconcile_totals(upstream_df, downstream_df)) == [
        ("cent", 1, 1, 1, Decimal("1.01")),
        ("lost", 1, None, 1, None),
        ("row", 2, 1, 0, 0),
        ("stale", None, 1, None, 1),
        (None, 1, None, 1, None),
        (None, None, 1, None, 1),
    ]
    upstream_totals = {
        "same": (1, 100),
        "row": (2, 0),
        None: (1, 100),
        "cent": (1, 100),
        "lost": (1, 100),
    }
    downstream_totals = {
        "same": (1, 100),
        "row": (1, 0),
        None: (1, 100),
        "cent": (1, 101),
        "stale": (1, 100),
    }
    assert reconcile.count_unaccounted(upstream_totals, downstream_totals) == 3
    assert reconcile.count_differing(upstream_totals, downstream_totals) == 6


def test_suite_reports_a_violation_for_every_failure(layers_of):
    rows = [
        make_trip(),
        make_trip(),
        make_trip(dolocationid=77),
        make_trip(total_amount=1.005, _source_file="by hand"),
    ]
    layers = layers_of(rows)
    staged_df = layers["stage_trips"].replace("duplicate", "twice", "rejection_reason")
    invalid_layers = layers.using(
        stage_trips=staged_df, fct_trips=gold.fct_trips(staged_df)
    )
    violations_df = findings.check_offenders(invalid_layers)
    select_exprs = [
        "found_value",
        "n_records",
        "expected_records",
        "trip_id IS NOT NULL",
        "total_amount",
    ]
    assert values(
        violations_df.filter("subject != 'totals'"), "relation", "kind", *select_exprs
    ) == [
        ("bronze_trips", "not_null", None, None, None, False, Decimal("1.01")),
        ("fct_trips", "not_null", None, None, None, True, Decimal("1.01")),
        ("fct_trips", "relationship", "77", None, None, True, 18),
        ("fct_trips", "unique", None, 2, None, True, None),
        ("stage_trips", "accepted_values", "twice", 1, None, False, None),
        ("stage_trips", "not_null", None, None, None, True, Decimal("1.01")),
        ("stage_trips", "reconciliation", None, None, 1, False, None),
    ]
    totals_df = findings.find_violations(
        invalid_layers, "fct_trips.reconciliation.totals"
    )
    assert values(totals_df)[0] == ("2025-01", 1, 3, 18, 54)
    orphans_df = findings.find_violations(
        invalid_layers, "fct_trips.relationship.dropoff_location_key"
    )
    assert orphans_df.columns == invalid_layers["fct_trips"].columns


def test_exact_trip_id_check_runs_only_on_duplicate_hashes(spark, monkeypatch):
    exact_check_ids = []
    original_exact_failures = checks._exact_failures

    def spy_exact_failures(layers, checks_by_id, by_period):
        exact_check_ids.extend(checks_by_id)
        return original_exact_failures(layers, checks_by_id, by_period)

    def count_failures(*ids: str | None) -> int:
        fact_df = create_literal_df(
            spark, {"trip_id": "string"}, [(value,) for value in ids]
        )
        layers = Layers(spark, {"fct_trips": fact_df}.get)
        return checks.run_checks(layers, [checks.Unique("fct_trips", "trip_id")])[
            0
        ].failures

    monkeypatch.setattr(checks, "_exact_failures", spy_exact_failures)
    assert count_failures("a", "b", None, None) == 0 and not exact_check_ids
    assert count_failures("a", "a", "a", "b", "b", "c") == 2 and exact_check_ids == [0]
    collision_df = spark.sql(
        "SELECT 0 AS number, string(NULL) AS period, 1L AS failures"
    )
    monkeypatch.setattr(checks, "_repeated_hashes", lambda *_: collision_df)
    assert count_failures("a", "b") == 0
