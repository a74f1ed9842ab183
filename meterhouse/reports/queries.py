"""Query entry points that run reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.plans.layers import Layers
from meterhouse.reports import demand, network, revenue, routes


def trips_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, revenue, mean total amount and mean distance per month and pickup borough."""
    return revenue.trips_by_borough_month(Layers.of_folder(spark, data_dir))


def revenue_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue per month and pickup borough."""
    return revenue.revenue_by_borough_month(Layers.of_folder(spark, data_dir))


def tips_by_payment_and_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tip percentage per payment type and day part."""
    return revenue.tips_by_payment_and_daypart(Layers.of_folder(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each charge by month, vendor, rate code and payment type, with all subtotals."""
    return revenue.revenue_cube(Layers.of_folder(spark, data_dir))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth per month and pickup borough."""
    return revenue.year_over_year_growth(Layers.of_folder(spark, data_dir))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips from and to each airport."""
    return demand.airport_traffic(Layers.of_folder(spark, data_dir))


def demand_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly demand and occupancy for workdays, weekends and holidays."""
    return demand.demand_by_day_type(Layers.of_folder(spark, data_dir))


def demand_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs for each minute of the day."""
    return demand.demand_by_minute(Layers.of_folder(spark, data_dir))


def request_source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request source's monthly share of trips."""
    return demand.request_source_share(Layers.of_folder(spark, data_dir))


def zone_daily_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling demand and month-to-date revenue per pickup zone and day."""
    return demand.zone_daily_rolling(Layers.of_folder(spark, data_dir))


def peak_active_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent trips per vendor and day."""
    return demand.peak_active_trips(Layers.of_folder(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip flows between boroughs."""
    return routes.borough_flow_matrix(Layers.of_folder(spark, data_dir))


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes of each month."""
    return routes.top_routes_by_month(Layers.of_folder(spark, data_dir))


def rush_hour_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rush-hour and off-peak travel speeds."""
    return routes.rush_hour_speed(Layers.of_folder(spark, data_dir))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact trip duration percentiles for each route."""
    return routes.route_duration_percentiles(Layers.of_folder(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with at least 0.2% of all trips."""
    return routes.approx_heavy_routes(Layers.of_folder(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones with PageRank over trip flows."""
    return network.zone_flow_rank(Layers.of_folder(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel times between all connected zones."""
    return network.zone_fastest_paths(Layers.of_folder(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas."""
    return network.zone_catchments(Layers.of_folder(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts per month and overall from stored monthly sketches."""
    return routes.approx_distinct_routes(Layers.of_folder(spark, data_dir))
