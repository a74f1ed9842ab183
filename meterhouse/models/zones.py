"""Demand models per pickup zone. Trips are aggregated to counts before training."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterhouse.functions.numbers import ratio
from meterhouse.operators.frames import summarize
from meterhouse.operators.intervals import date_bounds, fill_missing_dates
from meterhouse.operators.lookups import exists_in_catalog
from meterhouse.plans.layers import Layers
from meterhouse.plans.star import PICKUP_DATE
from meterhouse.session import run_concurrently
from meterhouse.sources.scratch import materialize

_ZONE = "pickup_location_key AS location_key"

# Half-life of the exponential decay used to weight historical days.
HALF_LIFE_DAYS = 56
# Prior strength: a zone's own weekly pattern outweighs the citywide one beyond this many trips.
PATTERN_TRIPS = 50


def forecast_zone_demand(layers: Layers, horizon_days: int = 28) -> DataFrame:
    """Forecast daily pickups per zone for the last ``horizon_days`` from the preceding history.

    The forecast is the zone's recent level times a seasonal factor for the day type (day of week
    or holiday). The zone's factor is shrunk toward the citywide one, with less shrinkage the more
    trips the zone has.
    """
    daily = materialize(
        summarize(layers["fct_trips"], [_ZONE, PICKUP_DATE], trips="count(*)")
    )
    age = f"datediff(span.last, pickup_date) - {horizon_days}"
    series = (
        fill_missing_dates(
            daily,
            layers["dim_location"].select("location_key"),
            "pickup_date",
            horizon_days,
        )
        .withColumn("span", date_bounds(daily, "pickup_date"))
        .withColumn(
            "is_holiday",
            exists_in_catalog("pickup_date", layers["holidays"], "holiday_date"),
        )
        .selectExpr(
            "location_key",
            "pickup_date",
            "coalesce(trips, 0) AS actual_trips",
            "if(is_holiday, 'holiday', dayname(pickup_date)) AS kind",
            f"{age} < 0 AS is_horizon",
            f"if({age} < 0, 0D, pow(0.5, ({age}) / {HALF_LIFE_DAYS})) AS weight",
        )
    )
    history = summarize(
        series,
        ["location_key", "kind"],
        trips="sum(weight * actual_trips)",
        days="sum(weight)",
    )
    zone_window = "OVER (PARTITION BY location_key)"
    day_type_window = "OVER (PARTITION BY kind)"
    level = ratio(f"sum(trips) {zone_window}", f"sum(days) {zone_window}")
    city_factor = ratio(
        f"sum(trips) {day_type_window}", f"sum(level * days) {day_type_window}"
    )
    zone_factor = f"(trips + {PATTERN_TRIPS}) / (expected * days + {PATTERN_TRIPS})"
    rates = (
        history.selectExpr("*", f"coalesce({level}, 0) AS level")
        .selectExpr("*", f"level * coalesce({city_factor}, 1) AS expected")
        .selectExpr(
            "location_key", "kind", f"expected * {zone_factor} AS forecast_trips"
        )
    )
    return (
        series.filter("is_horizon")
        .join(rates, ["location_key", "kind"])
        .select("location_key", "pickup_date", "actual_trips", "forecast_trips")
    )


def cluster_zone_profiles(
    layers: Layers, clusters: int = 4, min_trips: int = 30, starts: int = 4
) -> DataFrame:
    """Cluster pickup zones by the share of their pickups in each hour of the day.

    Runs k-means to convergence from ``starts`` initializations and keeps the lowest-cost model.
    Clusters are numbered in order of their smallest zone key. ``distance`` is the Euclidean distance
    from a zone's profile to its centroid. Both are null for zones under ``min_trips`` pickups.
    """
    shares = ", ".join(
        f"sum(if(hour = {hour}, trips, 0)) / sum(trips)" for hour in range(24)
    )
    hourly = summarize(
        layers["fct_trips"], [_ZONE, "hour(pickup_datetime) AS hour"], trips="count(*)"
    )
    zones = materialize(
        summarize(
            hourly, ["location_key"], trips="sum(trips)", profile=f"array({shares})"
        )
    )
    members = _assign_clusters(zones.filter(f"trips >= {min_trips}"), clusters, starts)
    centroids = summarize(
        members,
        ["label"],
        first_zone="min(location_key)",
        centre=f"array({', '.join(f'avg(profile[{hour}])' for hour in range(24))})",
    )
    numbered_centroids = summarize(
        centroids,
        [],
        centres="sort_array(collect_list(struct(first_zone, label, centre)))",
    ).selectExpr("posexplode(centres) AS (cluster, found)")
    squared_diffs = "zip_with(profile, centre, (share, mean) -> pow(share - mean, 2))"
    assignments = members.join(
        numbered_centroids.select("cluster", "found.*"), "label"
    ).selectExpr(
        "location_key",
        "cluster",
        f"sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)) AS distance",
    )
    return zones.select("location_key", "trips").join(
        assignments, "location_key", "left"
    )


def _assign_clusters(profiles: DataFrame, clusters: int, starts: int) -> DataFrame:
    """Add a cluster ``label`` to each profile."""
    clusters = min(clusters, profiles.select("profile").distinct().count())
    if clusters < 2:
        return profiles.withColumn("label", lit(0))
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    estimators = [
        KMeans(k=clusters, seed=seed, tol=0.0, maxIter=1000, predictionCol="label")
        for seed in range(starts)
    ]
    models = run_concurrently(
        profiles.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
