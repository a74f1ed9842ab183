"""Trip demand reports by time, location and request source."""

from pyspark.sql import DataFrame

from meterhouse.functions import wallclock
from meterhouse.functions.numbers import ratio
from meterhouse.operators.frames import summarize
from meterhouse.operators.intervals import (
    daily_peak_concurrency,
    date_bounds,
    fill_missing_dates,
)
from meterhouse.operators.lookups import join_dimension
from meterhouse.plans.layers import Layers
from meterhouse.plans.star import PICKUP_DATE, PICKUP_MONTH, REVENUE, if_reliable
from meterhouse.sources.scratch import materialize


def airport_traffic(layers: Layers) -> DataFrame:
    """Aggregate trips from and to each airport by the month and day part at the airport."""
    endpoints = layers["fct_trips"].selectExpr(
        "*",
        """inline(array(
            named_struct('direction', 'from', 'zone', pickup_location_key, 'at', pickup_datetime),
            named_struct('direction', 'to', 'zone', dropoff_location_key, 'at', dropoff_datetime)
        )) AS (direction, airport_key, time)""",
    )
    airports = layers["dim_location"].filter("is_airport")
    airport_events = join_dimension(
        endpoints, "airport_key", airports, "location_key", {}
    )
    airport_events = airport_events.selectExpr(
        "*", f"{wallclock.time_key('time')} AS time_key"
    )
    airport_events = join_dimension(
        airport_events,
        "time_key",
        layers["dim_time"],
        "time_key",
        {"day_part": "day_part"},
    )
    return summarize(
        airport_events,
        [
            "airport_key",
            "direction",
            f"{wallclock.year_month('time')} AS year_month",
            "day_part",
        ],
        trips="count(*)",
        passengers="sum(passenger_count)",
        airport_fees=f"sum({if_reliable('airport_fee_amount')})",
        revenue=REVENUE,
    )


def demand_by_day_type(layers: Layers) -> DataFrame:
    """Aggregate hourly pickups for workdays, weekends and holidays, including zero-trip days."""
    hourly = materialize(
        summarize(
            layers["fct_trips"],
            [PICKUP_DATE, "hour(pickup_datetime) AS hour"],
            trips="count(*)",
            passengers="sum(passenger_count)",
            known="count(passenger_count)",
        )
    )
    hour_spine = (
        layers["dim_date"]
        .withColumn("span", date_bounds(hourly, "pickup_date"))
        .filter("full_date BETWEEN span.first AND span.last")
        .selectExpr(
            "full_date AS pickup_date",
            "if(is_holiday, 'holiday', if(is_weekend, 'weekend', 'workday')) AS day_type",
            "explode(sequence(0, 23)) AS hour",
        )
    )
    return summarize(
        hour_spine.join(hourly, ["pickup_date", "hour"], "left"),
        ["day_type", "hour"],
        days="count(*)",
        trips="coalesce(sum(trips), 0)",
        trips_per_day="coalesce(sum(trips), 0) / count(*)",
        avg_passengers=ratio("sum(passengers)", "sum(known)"),
    )


def demand_by_minute(layers: Layers) -> DataFrame:
    """Return the time dimension with pickup and dropoff counts for each of its 1,440 minutes."""
    events = layers["fct_trips"].selectExpr(
        "posexplode(array(pickup_time_key, dropoff_time_key)) AS (is_dropoff, time_key)"
    )
    counts = summarize(
        events,
        ["time_key"],
        pickups="count_if(is_dropoff = 0)",
        dropoffs="count_if(is_dropoff = 1)",
    )
    return (
        layers["dim_time"]
        .join(counts, "time_key", "left")
        .fillna(0, ["pickups", "dropoffs"])
    )


def request_source_share(layers: Layers) -> DataFrame:
    """Return each request source's monthly share of trips and the month it first appeared.

    The source is free text with unbounded cardinality, so monthly totals are joined in rather
    than computed with a window partitioned by month.
    """
    counts = materialize(
        summarize(
            layers["fct_trips"], [PICKUP_MONTH, "request_source"], trips="count(*)"
        )
    )
    monthly_totals = summarize(
        counts,
        ["year_month"],
        all_trips="sum(trips)",
        known_trips="sum(trips) FILTER (WHERE request_source IS NOT NULL)",
    )
    return counts.join(monthly_totals, "year_month").selectExpr(
        *counts.columns,
        "trips / all_trips AS share",
        "if(request_source IS NULL, NULL, trips / known_trips) AS share_of_known",
        "min(year_month) OVER (PARTITION BY request_source) AS first_month",
    )


def zone_daily_rolling(layers: Layers) -> DataFrame:
    """Return gap-filled daily rolling demand and month-to-date revenue per pickup zone."""
    zone = "pickup_location_key"
    daily = materialize(
        summarize(
            layers["fct_trips"], [zone, PICKUP_DATE], trips="count(*)", revenue=REVENUE
        )
    )
    series = fill_missing_dates(
        daily, daily.select(zone).distinct(), "pickup_date"
    ).selectExpr(
        zone,
        "pickup_date",
        "coalesce(trips, 0) AS trips",
        "coalesce(revenue, 0) AS revenue",
    )
    order_by = "ORDER BY pickup_date ROWS"
    mtd_window = f"PARTITION BY {zone}, trunc(pickup_date, 'month') {order_by} UNBOUNDED PRECEDING"
    return series.selectExpr(
        "*",
        f"sum(trips) OVER (PARTITION BY {zone} {order_by} 6 PRECEDING) AS trips_7d",
        f"sum(trips) OVER (PARTITION BY {zone} {order_by} 27 PRECEDING) AS trips_28d",
        f"cast(sum(revenue) OVER ({mtd_window}) AS decimal(20,2)) AS revenue_month_to_date",
    )


def peak_active_trips(layers: Layers) -> DataFrame:
    """Return peak concurrent trips per vendor and day, a proxy for active fleet size."""
    peaks = daily_peak_concurrency(
        layers["fct_trips"], ["vendor_key"], "pickup_datetime", "dropoff_datetime"
    )
    return peaks.withColumnsRenamed({"day": "service_date", "peak": "peak_trips"})
