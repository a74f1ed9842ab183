"""Tests for the fact table, dimensions and main reports against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from meterhouse.audits import rejections
from meterhouse.cli import REPORTS
from meterhouse.plans import star
from meterhouse.reports import revenue
from meterhouse.settings import Settings
from tests.city import make_trip, values


def test_date_and_time_keys_use_wall_clock_time(layers_of):
    fact_df = layers_of(
        [make_trip("2025-01-31 23:55"), make_trip("2025-03-09 01:50", 2400)]
    )["fct_trips"]
    keys = [
        f"{event}_{part}_key"
        for event in ("pickup", "dropoff")
        for part in ("date", "time")
    ]
    assert values(fact_df, *keys) == [
        (20250131, 2355, 20250201, 10),
        (20250309, 150, 20250309, 230),
    ]


def test_speed_uses_stored_duration_and_is_not_capped(layers_of):
    rows = [
        make_trip(seconds=1, trip_distance=1.0),
        make_trip(seconds=7200, trip_distance=0.01),
        make_trip(seconds=0.5),
        make_trip(),
    ]
    speeds = values(layers_of(rows)["fct_trips"], "avg_speed_mph")
    assert speeds == [Decimal("0.01"), 12, 3000, None]


def test_date_dimension_has_iso_weeks_and_unnamed_holidays(layers_of):
    layers = layers_of(
        [], Settings(first_day=date(2025, 1, 2), last_day=date(2025, 12, 29))
    )
    days_by_key = {row.date_key: row for row in layers["dim_date"].collect()}
    assert len(days_by_key) == 362
    assert tuple(days_by_key[20251229])[2:11] == (
        2025,
        4,
        12,
        "December",
        "2025-12",
        29,
        1,
        "Mon",
        1,
    )
    assert [tuple(day)[-3:] for day in days_by_key.values() if day.is_holiday] == [
        (True, True, None)
    ]


def test_time_dimension_has_day_parts_and_rush_hours(layers_of):
    minutes_by_key = {
        row.time_key: tuple(row)[3:] for row in layers_of([])["dim_time"].collect()
    }
    assert len(minutes_by_key) == 1440
    assert minutes_by_key[559] == ("05:59", "Madrugada", False)
    assert minutes_by_key[959] == ("09:59", "Mañana", True)
    assert minutes_by_key[1200] == ("12:00", "Tarde", False)
    assert minutes_by_key[1959] == ("19:59", "Noche", True)


def test_location_dimension_cleans_zones_and_flags_airports_by_name(layers_of):
    assert values(layers_of([])["dim_location"])[1:] == [
        (2, "North", "Old Harbour", "Inner", False),
        (3, "South", "Lakeside AIRPORT", "Outer", True),
        (4, "South", "Mill Lane", "Airports", False),
        (5, "Unknown", "Unknown", "Unknown", False),
    ]


def test_star_join_excludes_trips_outside_date_dimension(layers_of):
    layers = layers_of(
        [make_trip("2025-01-01 23:55", dolocationid=3), make_trip("2027-12-31 23:55")]
    )
    assert layers["fct_trips"].count() == 2
    columns = [
        "pickup_is_holiday",
        "dropoff_is_holiday",
        "dropoff_is_airport",
        "vendor_name",
    ]
    assert values(star.star_join(layers), *columns) == [
        (True, False, True, "Brass Meters")
    ]


def test_unreliable_fares_count_as_trips_but_not_as_revenue(layers_of):
    rows = [
        make_trip(total_amount=10.0, pulocationid=3),
        make_trip(total_amount=20.01, pulocationid=3, trip_distance=0.0),
        make_trip(total_amount=4.3, pulocationid=4, fare_amount=-4.0),
        make_trip(total_amount=4.3, fare_amount=-4.0),
        make_trip("2025-02-01"),
    ]
    assert [
        tuple(row) for row in revenue.trips_by_borough_month(layers_of(rows)).collect()
    ] == [
        ("2025-01", "South", 3, Decimal("30.01"), 15.005, 2.0),
        ("2025-01", "North", 1, None, None, 3.0),
        ("2025-02", "North", 1, 18, 18.0, 3.0),
    ]


def test_tip_percentage_is_mean_of_ratios_excluding_zero_fares(layers_of):
    rows = [make_trip(fare_amount=fare) for fare in (10.0, 30.0, 0.0, -4.0)]
    rows.append(make_trip("2025-01-15 20:00", fare_amount=0.0))
    report = revenue.tips_by_payment_and_daypart(layers_of(rows)).collect()
    assert [tuple(row) for row in report] == [
        ("Card", "Mañana", 3, pytest.approx(20.0)),
        ("Card", "Noche", 1, None),
    ]


def test_rejection_summary_is_sorted_by_period_and_frequency(layers_of):
    rows = [
        make_trip("2025-02-01", 0),
        make_trip(seconds=0),
        make_trip(pulocationid=9),
        make_trip(pulocationid=9),
    ]
    assert [
        tuple(row) for row in rejections.rejection_summary(layers_of(rows)).collect()
    ] == [
        ("2025-01", "unknown_location", 2),
        ("2025-01", "non_positive_duration", 1),
        ("2025-02", "non_positive_duration", 1),
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_handle_empty_input(layers_of, name):
    expected_row_counts = {
        "approx_distinct_routes": 1,
        "demand_by_minute": 1440,
        "limit_sensitivity": 20,
        "zone_catchments": 5,
        "zone_flow_rank": 5,
    }
    assert len(REPORTS[name](layers_of([])).collect()) == expected_row_counts.get(
        name, 0
    )
