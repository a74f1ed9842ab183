"""Query entry points that run the models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.models import anomalies, trips, zones
from meterhouse.plans.layers import Layers


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration in minutes of trips from 2026 on, training on earlier trips."""
    return trips.predict_trip_duration(Layers.of_folder(spark, data_dir))


def estimate_unreliable_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fares for trips with a negative recorded fare and for a holdout of reliable trips."""
    return trips.estimate_unreliable_fares(Layers.of_folder(spark, data_dir))


def predict_generous_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict generous-tip probability for card trips from 2026 on, training on earlier ones."""
    return trips.predict_generous_tip(Layers.of_folder(spark, data_dir))


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual pickups per zone for the last four weeks."""
    return zones.forecast_zone_demand(Layers.of_folder(spark, data_dir))


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by their hourly demand profile."""
    return zones.cluster_zone_profiles(Layers.of_folder(spark, data_dir))


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid trip with an anomaly score and its top contributing signal."""
    return anomalies.score_trip_anomalies(Layers.of_folder(spark, data_dir))
