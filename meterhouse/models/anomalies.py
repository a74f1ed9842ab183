"""Anomaly scoring for valid trips, to find data errors that the validation rules miss."""

from pyspark.sql import DataFrame

from meterhouse.audits.amounts import BILLING_GAP
from meterhouse.operators.frames import to_select_exprs
from meterhouse.operators.lookups import broadcast_if_small
from meterhouse.operators.quantiles import (
    LOWER_MEDIAN_POSITION,
    order_statistics,
    percentile_position,
)
from meterhouse.plans.layers import Layers
from meterhouse.plans.star import ROUTE_KEYS
from meterhouse.sources.scratch import materialize

# Log-scale ratios that are similar for normal trips of any length.
SIGNALS = {
    "distance_for_route": "ln((miles + 0.5) / (coalesce(route_miles, miles) + 0.5))",
    "duration_for_distance": "ln((minutes + 1) / pow(miles + 0.25, 0.75))",
    "fare_for_ride": "asinh(fare) - ln(1 + miles + minutes / 5)",
    "tip_for_fare": "asinh(tip / (abs(fare) + 1))",
    "total_for_charges": "asinh(gap / (abs(fare) + 1))",
}

# Some signals are identical for most trips; without a floor, a one-cent difference would be an outlier.
MIN_SPREAD = 0.15
MIN_ROUTE_TRIPS = 5


def score_trip_anomalies(layers: Layers) -> DataFrame:
    """Return every valid trip with an ``anomaly_score`` and its top contributor, ``main_signal``.

    Each signal is converted to a robust z-score around its median, so outliers don't distort the
    baseline. The score is the Euclidean norm of those z-scores: about 2 for a normal trip, and
    over 6 for one worth investigating.
    """
    output_cols = [
        "trip_id",
        "pickup_datetime",
        *ROUTE_KEYS,
        "trip_distance",
        "trip_duration_minutes",
        "fare_amount",
        "total_amount",
    ]
    trips = layers.reusable(
        layers["fct_trips"].selectExpr(
            *output_cols, "double(tip_amount) AS tip", f"double({BILLING_GAP}) AS gap"
        )
    )
    routes = (
        order_statistics(
            trips, ROUTE_KEYS, "trip_distance", {"median": LOWER_MEDIAN_POSITION}
        )
        .filter(f"n >= {MIN_ROUTE_TRIPS}")
        .selectExpr(*ROUTE_KEYS, "double(median) AS route_miles")
    )
    signals = (
        trips.join(broadcast_if_small(materialize(routes)), list(ROUTE_KEYS), "left")
        .selectExpr(
            "*",
            "double(trip_distance) AS miles",
            "double(trip_duration_minutes) AS minutes",
            "double(fare_amount) AS fare",
        )
        .selectExpr(*output_cols, *to_select_exprs(SIGNALS))
    )
    z_scores = signals.selectExpr(
        *output_cols, *to_select_exprs(_robust_z_scores(signals))
    )
    signal_structs = ", ".join(
        f"struct({name} AS size, '{name}' AS name)" for name in SIGNALS
    )
    return z_scores.selectExpr(
        *output_cols,
        f"sqrt({' + '.join(f'{name} * {name}' for name in SIGNALS)}) AS anomaly_score",
        f"greatest({signal_structs}).name AS main_signal",
    )


def _robust_z_scores(signals: DataFrame) -> dict[str, str]:
    """Return SQL for each signal's absolute robust z-score, centered on its median."""
    values = signals.selectExpr(
        f"posexplode(array({', '.join(SIGNALS)})) AS (signal, value)"
    ).selectExpr("signal", "rint(value * 100) / 100 AS value")
    positions = {
        f"p{percent}": percentile_position(percent) for percent in (16, 50, 84)
    }
    z_scores = dict.fromkeys(SIGNALS, "0D")
    for stats in order_statistics(values, ["signal"], "value", positions).collect():
        name = list(SIGNALS)[stats.signal]
        spread = max((stats.p84 - stats.p16) / 2, MIN_SPREAD)
        z_scores[name] = f"abs({name} - ({stats.p50}D)) / {spread}D"
    return z_scores
