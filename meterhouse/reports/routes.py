"""Trip flows and durations between zones and boroughs. A route is an ordered pair of zones."""

from pyspark.sql import DataFrame

from meterhouse.functions.numbers import mean, ratio
from meterhouse.operators.frames import summarize
from meterhouse.operators.quantiles import (
    LOWER_MEDIAN_POSITION,
    UPPER_MEDIAN_POSITION,
    order_statistics,
    percentile_position,
)
from meterhouse.plans.gold import RUSH_HOURS
from meterhouse.plans.layers import Layers
from meterhouse.plans.star import PICKUP_MONTH, REVENUE, ROUTE_KEYS, join_dimension_role
from meterhouse.sources.scratch import materialize

# A sketch has 2^16 registers: about 32 kB, for a standard error of 0.4%.
SKETCH_BITS = 16


def borough_flow_matrix(layers: Layers) -> DataFrame:
    """Aggregate monthly trips by borough pair, with share of origin trips and net flow."""
    trips = join_dimension_role(
        layers["fct_trips"], layers, "pickup_location_key", pickup_borough="borough"
    )
    trips = join_dimension_role(
        trips, layers, "dropoff_location_key", dropoff_borough="borough"
    )
    flows = summarize(
        trips,
        [PICKUP_MONTH, "pickup_borough", "dropoff_borough"],
        trips="count(*)",
        avg_minutes=mean("trip_duration_minutes"),
        revenue=REVENUE,
    )
    pair = "pickup_borough, dropoff_borough"
    bidirectional_trips = (
        f"sum(trips) OVER (PARTITION BY year_month, least({pair}), greatest({pair}))"
    )
    return flows.selectExpr(
        "*",
        "trips / sum(trips) OVER (PARTITION BY year_month, pickup_borough) AS origin_share",
        f"if(pickup_borough = dropoff_borough, 0, 2 * trips - {bidirectional_trips}) AS net_trips",
    )


def top_routes_by_month(layers: Layers, top: int = 10) -> DataFrame:
    """Return each month's top routes by trip count, breaking ties by ascending zone keys."""
    routes = summarize(
        layers["fct_trips"],
        [PICKUP_MONTH, *ROUTE_KEYS],
        trips="count(*)",
        revenue=REVENUE,
    )
    rank = f"row_number() OVER (PARTITION BY year_month ORDER BY trips DESC, {', '.join(ROUTE_KEYS)})"
    top_routes = routes.selectExpr("*", f"{rank} AS route_rank").filter(
        f"route_rank <= {top}"
    )
    top_routes = join_dimension_role(
        top_routes, layers, "pickup_location_key", pickup_zone="zone"
    )
    top_routes = join_dimension_role(
        top_routes, layers, "dropoff_location_key", dropoff_zone="zone"
    )
    return top_routes.selectExpr(
        "year_month",
        "route_rank",
        *ROUTE_KEYS,
        "pickup_zone",
        "dropoff_zone",
        "trips",
        "revenue",
    )


def rush_hour_speed(layers: Layers) -> DataFrame:
    """Compute mean, exact median and overall speed by borough, weekend and rush hour."""
    trips = layers["fct_trips"].filter("trip_duration_minutes > 0")
    trips = join_dimension_role(
        trips, layers, "pickup_location_key", pickup_borough="borough"
    )
    trips = join_dimension_role(
        trips, layers, "pickup_date_key", is_weekend="is_weekend"
    )
    trips = join_dimension_role(
        trips, layers, "pickup_time_key", is_rush_hour="is_rush_hour"
    )
    group_keys = ["pickup_borough", "is_weekend", "is_rush_hour"]
    speeds = order_statistics(
        trips,
        group_keys,
        "avg_speed_mph",
        {"lower": LOWER_MEDIAN_POSITION, "upper": UPPER_MEDIAN_POSITION},
        sums={
            "mph": "avg_speed_mph",
            "miles": "trip_distance",
            "minutes": "trip_duration_minutes",
        },
    )
    return speeds.selectExpr(
        *group_keys,
        "n AS trips",
        f"{ratio('mph', 'n')} AS mean_speed_mph",
        f"{ratio('lower + upper', '2')} AS median_speed_mph",
        f"60 * {ratio('miles', 'minutes')} AS overall_speed_mph",
    )


def route_duration_percentiles(layers: Layers) -> DataFrame:
    """Compute exact p50, p90 and p99 trip durations per route, in and out of rush hours."""
    trips = layers["fct_trips"].selectExpr(
        *ROUTE_KEYS,
        f"hour(pickup_datetime) IN {RUSH_HOURS} AS is_rush_hour",
        "trip_duration_minutes",
    )
    positions = {
        f"p{percent}_minutes": percentile_position(percent) for percent in (50, 90, 99)
    }
    group_keys = [*ROUTE_KEYS, "is_rush_hour"]
    durations = order_statistics(trips, group_keys, "trip_duration_minutes", positions)
    return durations.withColumnRenamed("n", "trips")


def approx_heavy_routes(layers: Layers, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    The zone catalog bounds route cardinality, so map-side aggregation state is already bounded
    and ``estimated_trips`` can be exact at no extra cost.
    """
    routes = materialize(
        summarize(layers["fct_trips"], ROUTE_KEYS, estimated_trips="count(*)")
    )
    total_trips = routes.selectExpr("sum(estimated_trips)").scalar()
    routes_with_total = routes.withColumn("all_trips", total_trips)
    return routes_with_total.filter(f"estimated_trips >= {min_share} * all_trips")


def route_sketches(layers: Layers) -> DataFrame:
    """Build monthly trip counts and HyperLogLog sketches of routes and route/hour-of-week pairs."""
    route_columns = ", ".join(ROUTE_KEYS)
    hour_of_week = "weekday(pickup_datetime), hour(pickup_datetime)"
    return summarize(
        layers["fct_trips"],
        [PICKUP_MONTH],
        trips="count(*)",
        routes=f"hll_sketch_agg(xxhash64({route_columns}), {SKETCH_BITS})",
        route_hours=f"hll_sketch_agg(xxhash64({route_columns}, {hour_of_week}), {SKETCH_BITS})",
    )


def distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from `route_sketches`, per month and overall (month ``all``)."""
    estimates = {
        name: f"coalesce(hll_sketch_estimate(hll_union_agg({name})), 0)"
        for name in ("routes", "route_hours")
    }
    measures = {"trips": "coalesce(sum(trips), 0)", **estimates}
    overall = summarize(sketches, [], **measures).selectExpr("'all' AS year_month", "*")
    return summarize(sketches, ["year_month"], **measures).unionByName(overall)


def approx_distinct_routes(layers: Layers) -> DataFrame:
    """Estimate distinct route counts per month and overall using materialized sketches."""
    return distinct_routes(materialize(route_sketches(layers)))
