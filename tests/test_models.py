"""Tests for model accuracy on held-out trips."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from meterhouse.models import anomalies, queries, trips, zones
from meterhouse.plans.sql import FCT_TRIPS
from tests.city import make_trip, values
from tests.comparison import get_data_dir, run_sql


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def fact(folder) -> pd.DataFrame:
    return run_sql(FCT_TRIPS, folder).to_pandas()


def compute_error_ratio(
    actual: pd.Series, predicted: pd.Series, training: pd.Series
) -> float:
    """Return the median absolute error relative to a baseline predicting the training median."""
    actual = actual.astype(float)
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    baseline = (actual - training.astype(float).median()).abs().median()
    return (actual - predicted).abs().median() / baseline


def test_duration_model_halves_baseline_error(spark, folder, fact):
    result = queries.predict_trip_duration(spark, folder).toArrow().to_pandas()
    training = fact[fact.pickup_datetime < "2026-01-01"].trip_duration_minutes
    assert len(result) == len(fact) - len(training)
    assert (
        compute_error_ratio(
            result.trip_duration_minutes, result.predicted_minutes, training
        )
        <= 0.5
    )


def test_fare_model_beats_baseline_on_holdout_days(spark, folder, fact):
    result = queries.estimate_unreliable_fares(spark, folder).toArrow().to_pandas()
    training = fact[
        fact.is_fare_reliable & (fact.pickup_datetime.dt.day % 5 != 0)
    ].fare_amount
    assert len(result) == len(fact) - len(training)
    assert ((result.role == "unreliable") == (result.fare_amount < 0)).all()
    holdout = result[result.role == "holdout"]
    assert (
        compute_error_ratio(holdout.fare_amount, holdout.estimated_fare, training)
        <= 0.4
    )


def test_generous_tip_model_meets_auc_threshold(spark, folder, fact):
    result = queries.predict_generous_tip(spark, folder).toArrow().to_pandas()
    card_trips = fact[(fact.payment_type_key == 1) & (fact.fare_amount > 0)]
    assert len(result) == (card_trips.pickup_datetime >= "2026-01-01").sum()
    assert result.probability.between(0, 1).all()
    ranks = result.probability.rank()[result.is_generous]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(result) - len(ranks))
    assert auc >= 0.68


def test_forecast_beats_seasonal_naive_baseline(spark, folder, fact):
    result = queries.forecast_zone_demand(spark, folder).collect()
    daily_counts = (
        fact.groupby(["pickup_location_key", fact.pickup_datetime.dt.date])
        .size()
        .to_dict()
    )
    start = fact.pickup_datetime.max().date() - timedelta(27)
    assert {row.pickup_date for row in result} == {
        start + timedelta(n) for n in range(28)
    }
    error = naive_error = 0
    for zone, day, actual, forecast in result:
        assert actual == daily_counts.get((zone, day), 0) and forecast >= 0
        baseline_day = start - timedelta(7) + timedelta((day - start).days % 7)
        error += (actual - forecast) ** 2
        naive_error += (actual - daily_counts.get((zone, baseline_day), 0)) ** 2
    assert error <= naive_error


def test_clusters_are_compact_and_stable(spark, folder, fact):
    result = queries.cluster_zone_profiles(spark, folder).toArrow().to_pandas()
    result = result.set_index("location_key").sort_index()
    counts = pd.crosstab(fact.pickup_location_key, fact.pickup_datetime.dt.hour)
    assert result.trips.tolist() == counts.sum(axis=1).tolist()
    assert (result.cluster.notna() == (result.trips >= 30)).all()

    members = result.dropna()
    profiles = counts.loc[members.index].div(members.trips, axis=0)
    centroids = profiles.groupby(members.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert members.cluster.unique().tolist() == [0, 1, 2, 3]
    assert members.distance.tolist() == pytest.approx(distances.min(axis=1))
    assert (members.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_holdout_trips_do_not_leak_into_training(layers_of):
    training = [
        make_trip(seconds=300 * miles, trip_distance=float(miles))
        for miles in range(1, 9)
    ]
    predictions = [
        values(
            trips.predict_trip_duration(layers_of([*training, holdout])),
            "predicted_minutes",
        )
        for holdout in (
            make_trip("2026-01-01", seconds, pulocationid=5) for seconds in (60, 9000)
        )
    ]
    assert len(predictions[0]) == 1 and predictions[0] == pytest.approx(predictions[1])


def test_long_trip_predictions_are_robust_to_outliers(layers_of):
    def make_metered_trip(day: str, miles: float, minutes: float) -> dict:
        return make_trip(
            day, 60 * minutes, trip_distance=float(miles), fare_amount=4.0 * miles
        )

    normal_trips = [
        make_metered_trip("2025-03-03", miles, 2 * miles) for miles in range(1, 240, 2)
    ]
    # Synthetic outliers: a meter that overstates distance, and one that is left running.
    outliers = [
        make_metered_trip("2025-03-03", 490, 3),
        make_metered_trip("2025-03-03", 2, 1400),
    ]
    holdout = [
        make_metered_trip("2026-01-05", miles, 2 * miles) for miles in (51, 120, 200)
    ]
    layers = layers_of(normal_trips + outliers + holdout)
    minutes = values(
        trips.predict_trip_duration(layers), "trip_distance", "predicted_minutes"
    )
    assert [predicted for _, predicted in minutes] == pytest.approx(
        [102, 240, 400], rel=0.03
    )
    fares = values(trips.estimate_unreliable_fares(layers), "estimated_fare")
    assert fares == pytest.approx([204, 480, 800], rel=0.05)


def test_forecast_covers_full_horizon_with_short_history(layers_of):
    history = [make_trip(datetime(2025, 2, 1) + timedelta(days)) for days in range(10)]
    result = zones.forecast_zone_demand(layers_of(history))
    assert values(
        result, "count(*)", "sum(actual_trips)", "count_if(forecast_trips >= 0)"
    ) == [(5 * 28, 10, 5 * 28)]


def test_predictions_are_null_only_without_training_data(layers_of):
    holdout = make_trip("2026-01-05")
    models = {
        trips.predict_trip_duration: ("predicted_minutes", 15.0),
        trips.estimate_unreliable_fares: ("estimated_fare", 15.0),
        trips.predict_generous_tip: ("probability", 0.0),
    }
    for model, (column, expected) in models.items():
        assert values(model(layers_of([holdout])), column) == [None]
        predictions = model(
            layers_of([holdout, make_trip("2025-01-02", tip_amount=0.0)])
        )
        assert values(predictions, column) == [pytest.approx(expected)]


def test_horizon_actuals_do_not_leak_into_forecast(layers_of):
    history = [make_trip(datetime(2025, 2, 1) + timedelta(days)) for days in range(14)]
    horizon = [make_trip("2025-02-15", seconds) for seconds in range(1, 50)]
    result = zones.forecast_zone_demand(layers_of(history + horizon), horizon_days=1)
    day = date(2025, 2, 15)
    zero_demand_rows = [(zone, day, 0, 0.0) for zone in (2, 3, 4, 5)]
    assert values(result) == [(1, day, 49, pytest.approx(1.0)), *zero_demand_rows]


def test_fewer_profiles_than_clusters(layers_of):
    rows = [make_trip(), make_trip(seconds=60), make_trip(pulocationid=2)]
    result = zones.cluster_zone_profiles(layers_of(rows), min_trips=2)
    assert values(result) == [(1, 2, 0, 0.0), (2, 1, None, None)]


def test_injected_anomalies_score_highest_and_report_main_signal(layers_of):
    def make_paid_trip(seconds=900, miles=3.0, fare=15.0, tip=3.0, surplus=0.0):
        amounts = {
            "fare_amount": fare,
            "tip_amount": tip,
            "total_amount": fare + tip + surplus,
        }
        return make_trip(seconds=seconds, trip_distance=miles, **amounts)

    normal_trips = [
        make_paid_trip(800 + 3 * n, 2.5 + n / 70, 13 + n / 20) for n in range(70)
    ]
    # Synthetic anomalies that still pass every validation rule.
    anomaly_by_signal = {
        "distance_for_route": make_paid_trip(9000, miles=60.0, fare=200.0, tip=40.0),
        "duration_for_distance": make_paid_trip(seconds=5),
        "fare_for_ride": make_paid_trip(fare=400.0, tip=80.0),
        "tip_for_fare": make_paid_trip(tip=150.0),
        "total_for_charges": make_paid_trip(surplus=200.0),
    }
    scored = anomalies.score_trip_anomalies(
        layers_of([*normal_trips, *anomaly_by_signal.values()])
    )
    assert scored.count() == 75
    assert values(scored.where("anomaly_score > 6"), "main_signal") == list(
        anomaly_by_signal
    )
