"""Boundary tests for standardization, trip ID generation, conforming and validation rules."""

import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from meterhouse.plans import silver
from meterhouse.settings import Limits, Settings
from meterhouse.sources.errors import SPARK_ERRORS
from tests.city import LATER_LOAD, make_trip, values

EDGE_CASE_ROWS = [
    (make_trip(), None),
    (make_trip(tpep_pickup_datetime=None), "missing_timestamp"),
    (make_trip(tpep_dropoff_datetime=None, total_amount=-1.0), "missing_timestamp"),
    (
        make_trip("2024-12-31 23:59:59", 200_000, period="2025-01"),
        "pickup_outside_file_period",
    ),
    (make_trip("0001-01-01 00:00", period="2025-01"), "pickup_outside_file_period"),
    (make_trip("2026-01-15", period="2025-13"), "pickup_outside_file_period"),
    (make_trip("2025-01-31 23:55"), None),
    (make_trip(_source_file="yellow/by_hand.parquet"), None),
    (make_trip(seconds=0), "non_positive_duration"),
    (make_trip(seconds=-60), "non_positive_duration"),
    (make_trip(seconds=0.000001), None),
    (make_trip(seconds=86_400), None),
    (make_trip(seconds=86_401), "duration_over_limit"),
    (make_trip(trip_distance=None), "invalid_distance"),
    (make_trip(trip_distance=-0.01), "invalid_distance"),
    (make_trip(trip_distance=-0.004), None),
    (make_trip(trip_distance=500.004), None),
    (make_trip(trip_distance=500.005), "distance_over_limit"),
    (make_trip(total_amount=None), "non_positive_total_amount"),
    (make_trip(total_amount=0.004), "non_positive_total_amount"),
    (make_trip(total_amount=-5.0, fare_amount=None), "non_positive_total_amount"),
    (make_trip(fare_amount=None), "missing_fare_amount"),
    (make_trip(fare_amount=-4.0), None),
    (make_trip(pulocationid=None), "unknown_location"),
    (make_trip(dolocationid=999), "unknown_location"),
    (make_trip(pulocationid=5, vendorid=42, ratecodeid=None, payment_type=9), None),
]


def standardize_bronze_trips(layers):
    return silver.standardize(layers["bronze_trips"])


def test_rejection_reason_is_first_failed_rule(layers_of):
    rows = [
        row | {"request_source": str(n)} for n, (row, _) in enumerate(EDGE_CASE_ROWS)
    ]
    layers = layers_of(rows)
    expected = [(n, reason) for n, (_, reason) in enumerate(EDGE_CASE_ROWS)]
    assert (
        values(layers["stage_trips"], "int(request_source)", "rejection_reason")
        == expected
    )
    valid_indices = [n for n, reason in expected if reason is None]
    assert values(layers["valid_trips"], "int(request_source)") == valid_indices


def test_trip_limits_are_configurable(layers_of):
    rows = [
        make_trip(seconds=600),
        make_trip(seconds=601),
        make_trip(seconds=60, trip_distance=3.01),
    ]
    staged_df = layers_of(rows, Settings(Limits(max_minutes=10, max_miles=3)))[
        "stage_trips"
    ]
    reasons = ["distance_over_limit", "duration_over_limit", None]
    assert values(staged_df, "rejection_reason") == reasons


def test_amounts_match_decimal_half_up_rounding(layers_of):
    rng = random.Random(1)
    midpoints = [(2 * rng.randrange(-(10**9), 10**9) + 1) / 200 for _ in range(200)]
    amounts = [1.005, -1.005, 0.1 + 0.2, -0.0, 1e-9, 99_999_999.99, *midpoints]
    amounts += [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (-math.inf, math.inf)
    ]
    amounts += [rng.randrange(10**10) / 100 for _ in range(200)]
    expected = [
        Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in amounts
    ]
    standardized_df = standardize_bronze_trips(
        layers_of([make_trip(extra=amount) for amount in amounts])
    )
    assert values(standardized_df, "extra_amount") == sorted(expected)


def test_counts_round_half_away_from_zero(layers_of):
    rows = [
        make_trip(passenger_count=n, ratecodeid=n)
        for n in (-2.5, 0.49999999999999994, 1.5, 2.5)
    ]
    actual = values(
        standardize_bronze_trips(layers_of(rows)), "passenger_count", "rate_code_id"
    )
    assert actual == [(-3, -3), (0, 0), (2, 2), (3, 3)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "unfit",
    [
        {"tip_amount": math.nan},
        {"trip_distance": -math.inf},
        {"extra": 99_999_999.995},
        {"passenger_count": 2.0**31},
        {"ratecodeid": math.nan},
    ],
    ids=str,
)
def test_overflow_or_non_finite_value_fails_job(spark, layers_of, ansi, unfit):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert (
            len(standardize_bronze_trips(layers_of([make_trip(extra=None)])).collect())
            == 1
        )
        with pytest.raises(SPARK_ERRORS):
            standardize_bronze_trips(layers_of([make_trip(**unfit)])).select(
                "vendor_id"
            ).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_strings_are_uppercased_and_trimmed_of_spaces_only(layers_of):
    rows = [
        make_trip(request_source=t, store_and_fwd_flag=t)
        for t in (" straße í ", "  ", "\ty", None)
    ]
    actual = values(
        standardize_bronze_trips(layers_of(rows)),
        "store_and_fwd_flag",
        "request_source",
    )
    assert actual == [
        ("", None),
        ("\tY", "\tY"),
        ("STRASSE Í", "STRASSE Í"),
        (None, None),
    ]


def test_codes_charges_and_flags_are_conformed(layers_of):
    rows = [
        make_trip(
            vendorid=42,
            ratecodeid=7.0,
            payment_type=9,
            passenger_count=0.0,
            fare_amount=-4.0,
        ),
        make_trip(
            vendorid=None,
            ratecodeid=None,
            payment_type=None,
            fare_amount=None,
            tip_amount=None,
        ),
        make_trip(
            vendorid=2,
            ratecodeid=1.5,
            payment_type=0,
            fare_amount=0.0,
            store_and_fwd_flag=" y",
        ),
        make_trip(store_and_fwd_flag="X"),
    ]
    columns = "vendor_id rate_code_id payment_type_id passenger_count tip_amount"
    columns += " is_fare_reliable is_store_and_forward"
    assert values(layers_of(rows).conformed_trips(), *columns.split()) == [
        (1, 1, 1, 1, 3, True, None),
        (2, 2, 0, 1, 3, True, True),
        (99, 99, 5, 1, 0, False, False),
        (99, 99, 5, None, 3, False, False),
    ]


@pytest.mark.parametrize(
    ("pickup", "seconds", "minutes"),
    [
        ("2025-03-09 01:50", 2400, "40.00"),
        ("2025-11-02 00:30", 7200, "120.00"),
        ("2025-01-15 08:00:00.9", 0.2, "0.02"),
        ("2025-01-15 08:00:00.1", 0.8, "0.00"),
        ("1969-12-31 23:59:59.9", 0.2, "0.02"),
        ("2025-01-15 08:00", -61, "-1.02"),
    ],
)
def test_duration_counts_wall_clock_seconds(layers_of, pickup, seconds, minutes):
    conformed_df = layers_of([make_trip(pickup, seconds)]).conformed_trips()
    assert values(conformed_df, "trip_duration_minutes") == [Decimal(minutes)]


def test_trip_id_ignores_formatting_and_lineage(layers_of):
    rows = [
        make_trip(request_source="app"),
        make_trip(
            request_source=" APP ",
            extra=-0.0,
            fare_amount=15.001,
            store_and_fwd_flag="n",
        ),
        make_trip(
            request_source="App", extra=-0.001, period="2025-02", _loaded_at=LATER_LOAD
        ),
    ]
    assert len(set(values(layers_of(rows).conformed_trips(), "trip_id"))) == 1


def test_trip_id_differs_when_any_business_column_changes_or_is_null(layers_of):
    base_trip = make_trip(request_source="APP")
    replacement_by_type = {
        int: 4,
        float: 77.0,
        str: "Q",
        datetime: datetime(2025, 1, 2),
    }
    columns = silver.BUSINESS_COLUMNS.values()
    rows = [base_trip, base_trip | {"store_and_fwd_flag": ""}]
    rows += [base_trip | {"store_and_fwd_flag": "NA", "request_source": "PP"}]
    rows += [base_trip | {column: None} for column in columns]
    rows += [
        base_trip | {column: replacement_by_type[type(base_trip[column])]}
        for column in columns
    ]
    assert len(set(values(layers_of(rows).conformed_trips(), "trip_id"))) == len(rows)


def test_deduplication_keeps_latest_load_of_valid_trip(layers_of):
    rows = [
        make_trip(),
        make_trip(_loaded_at=LATER_LOAD),
        make_trip(),
        *[make_trip(total_amount=0.0)] * 2,
    ]
    layers = layers_of(rows)
    reasons = ["duplicate"] * 2 + ["non_positive_total_amount"] * 2
    assert values(layers["rejected_trips"], "rejection_reason") == reasons
    for valid_df in (layers["valid_trips"], silver.valid_trips(layers["stage_trips"])):
        assert values(valid_df, "unix_seconds(_loaded_at)") == [LATER_LOAD.timestamp()]


def test_out_of_period_duplicate_displaces_trip_unless_ranked_within_period(layers_of):
    rows = [make_trip(), make_trip(period="2025-02", _loaded_at=LATER_LOAD)]
    across_periods = layers_of(rows)
    within_period = layers_of(rows, Settings(rank_within_period=True))
    out_of_period_reason = "pickup_outside_file_period"
    assert values(across_periods["stage_trips"], "rejection_reason") == [
        "duplicate",
        out_of_period_reason,
    ]
    assert values(within_period["stage_trips"], "rejection_reason") == [
        out_of_period_reason,
        None,
    ]
    assert (
        across_periods["valid_trips"].count(),
        within_period["valid_trips"].count(),
    ) == (0, 1)


def test_load_time_ties_are_broken_by_ascending_file_name(layers_of):
    assert (
        layers_of([make_trip(), make_trip(period="2025-02")])["valid_trips"].count()
        == 1
    )
    assert (
        layers_of([make_trip(), make_trip(period="2024-12")])["valid_trips"].count()
        == 0
    )
