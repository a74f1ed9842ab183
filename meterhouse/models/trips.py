"""Trip-level predictions: duration, true fare and tip.

Each model trains on one split of the fact table and returns the other split with predictions
alongside the actual values.
"""

from datetime import date

from pyspark.sql import DataFrame

from meterhouse.models.learning import (
    Features,
    linear_spline_features,
    estimate_probability,
    estimate_quantity,
    log_bucket,
)
from meterhouse.plans.layers import Layers
from meterhouse.plans.star import ROUTE_KEYS, join_dimension_role

CARD_PAYMENT = 1
DEFAULT_CUTOFF = date(2026, 1, 1)

_TRIP_COLUMNS = ("trip_id", "pickup_datetime", *ROUTE_KEYS)
_LOG_MILES = log_bucket("trip_distance", step=0.05)
_LOG_MINUTES = log_bucket("trip_duration_minutes", step=0.05)
_IS_ZERO_DISTANCE = "double(trip_distance = 0)"
_DISTANCE_FEATURES = {
    **linear_spline_features("miles", _LOG_MILES, knots=(0.5, 1.5, 4)),
    "no_distance": _IS_ZERO_DISTANCE,
}

DURATION_FEATURES = Features(
    numbers=_DISTANCE_FEATURES,
    categories={
        "weekly_hour": "concat(weekday(pickup_datetime) >= 5, hour(pickup_datetime))",
        "origin": "pickup_borough",
        "destination": "dropoff_borough",
        "tariff": "rate_code_key",
    },
)

FARE_FEATURES = Features(
    numbers={
        **_DISTANCE_FEATURES,
        **linear_spline_features("minutes", _LOG_MINUTES, knots=(5, 15)),
        "slowness": f"greatest({_LOG_MINUTES} - {_LOG_MILES} - 1.5, 0)",
        "minutes_alone": f"{_IS_ZERO_DISTANCE} * {_LOG_MINUTES}",
    },
    categories={
        "tariff_by_length": f"concat(rate_code_key, ' ', floor(2 * {_LOG_MILES}))",
        "payment": "payment_type_key",
    },
)

TIP_FEATURES = Features(
    numbers={"fare": log_bucket("fare_amount", step=0.1)},
    categories={
        "hour": "hour(pickup_datetime)",
        "origin": "pickup_borough",
        "vendor": "vendor_key",
    },
)


def _with_boroughs(layers: Layers) -> DataFrame:
    trips = join_dimension_role(
        layers["fct_trips"], layers, "pickup_location_key", pickup_borough="borough"
    )
    return join_dimension_role(
        trips, layers, "dropoff_location_key", dropoff_borough="borough"
    )


def _train_test_split(
    layers: Layers, trips: DataFrame, is_training: str
) -> tuple[DataFrame, DataFrame]:
    reusable_trips = layers.reusable(trips)
    return reusable_trips.filter(is_training), reusable_trips.filter(
        f"NOT ({is_training})"
    )


def predict_trip_duration(layers: Layers, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Predict minutes for each trip from ``cutoff`` on, using distance, location and pickup time."""
    output_cols = [*_TRIP_COLUMNS, "trip_distance", "trip_duration_minutes"]
    trips = _with_boroughs(layers).selectExpr(
        *output_cols, "pickup_borough", "dropoff_borough", "rate_code_key"
    )
    train_df, test_df = _train_test_split(
        layers, trips, f"pickup_datetime < TIMESTAMP_NTZ '{cutoff}'"
    )
    predictions = estimate_quantity(
        train_df, test_df, DURATION_FEATURES, "trip_duration_minutes"
    )
    return predictions.selectExpr(*output_cols, "estimate AS predicted_minutes")


def estimate_unreliable_fares(
    layers: Layers, holdout_days: tuple[int, ...] = (5, 10, 15, 20, 25, 30)
) -> DataFrame:
    """Estimate the true fare of trips with a negative recorded fare, using no monetary features.

    This quantifies the revenue excluded from reports. Reliable trips on ``holdout_days`` of the
    month are held out of training and also scored, so the estimates can be evaluated.
    """
    is_holdout = f"day(pickup_datetime) IN ({', '.join(map(str, holdout_days))})"
    trips = layers["fct_trips"].selectExpr(
        *_TRIP_COLUMNS,
        f"if(is_fare_reliable, if({is_holdout}, 'holdout', 'training'), 'unreliable') AS role",
        "fare_amount",
        "trip_distance",
        "trip_duration_minutes",
        "rate_code_key",
        "payment_type_key",
    )
    train_df, scoring_df = _train_test_split(layers, trips, "role = 'training'")
    predictions = estimate_quantity(train_df, scoring_df, FARE_FEATURES, "fare_amount")
    return predictions.selectExpr(
        *_TRIP_COLUMNS, "role", "fare_amount", "estimate AS estimated_fare"
    )


def predict_generous_tip(layers: Layers, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Predict the probability of a tip of at least 20% of the fare for card trips from ``cutoff`` on.

    Other payment types are excluded because cash tips aren't recorded.
    """
    output_cols = [*_TRIP_COLUMNS, "fare_amount"]
    trips = (
        _with_boroughs(layers)
        .filter(f"payment_type_key = {CARD_PAYMENT} AND fare_amount > 0")
        .selectExpr(
            *output_cols,
            "tip_amount * 5 >= fare_amount AS is_generous",
            "pickup_borough",
            "vendor_key",
        )
    )
    train_df, test_df = _train_test_split(
        layers, trips, f"pickup_datetime < TIMESTAMP_NTZ '{cutoff}'"
    )
    predictions = estimate_probability(train_df, test_df, TIP_FEATURES, "is_generous")
    return predictions.selectExpr(*output_cols, "is_generous", "probability")
