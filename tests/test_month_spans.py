"""Tests for filtering trips by month using timestamp ranges. All trips are synthetic."""

import pytest

from meterhouse.functions import wallclock
from meterhouse.plans import silver
from tests.city import make_trip, values
from tests.test_update_costs import get_optimized_plan


def test_duplicate_candidates_are_selected_without_extracting_month(layers_of):
    rows = [
        make_trip(),
        make_trip("2025-02-28", period="2025-03"),
        make_trip("2025-03-01", period="2025-02"),
    ]
    candidates = silver.select_with_duplicate_candidates(
        layers_of(rows)["bronze_trips"].localCheckpoint(), ["2025-02"]
    )
    assert values(candidates, "_source_period") == ["2025-02", "2025-03"]
    assert "expressions.Month" not in get_optimized_plan(candidates)


@pytest.mark.parametrize(
    "months",
    [
        ["2025-12", "2026-01", "2026-03"],
        ["2025-13", "2026-00", "other"],
        ["0000-12", "9999-12"],
    ],
)
def test_is_in_months_matches_year_month_at_boundaries(spark, months):
    starts = (
        "0001-01",
        "2025-12",
        "2026-01",
        "2026-02",
        "2026-03",
        "2026-04",
        "+10000-01",
    )
    df = spark.range(-1, 2).selectExpr("id", f"explode(array{starts}) AS start")
    times = df.selectExpr(
        "cast(start AS timestamp_ntz) + id * INTERVAL 1 MICROSECOND AS time"
    )
    string_predicate = f"({wallclock.year_month('time')} IN {tuple(months)})"
    assert (
        values(times, f"{wallclock.is_in_months('time', months)} = {string_predicate}")
        == [True] * 21
    )
