"""DuckDB reference queries for the reports, used in tests to verify the Spark results."""

from meterhouse.plans.sql import CHARGES, WITH_LAYERS

_REVENUE = "sum(earned)::DECIMAL(20,2) AS revenue"

TRIPS_BY_BOROUGH_MONTH = f"""{WITH_LAYERS}
SELECT year_month, borough AS pickup_borough, count(*) AS trips, {_REVENUE},
    avg(earned) AS avg_ticket, avg(trip_distance) AS avg_distance_mi
FROM trips JOIN zones ON location_key = pickup_location_key
WHERE pickup_date IN (SELECT full_date FROM calendar) GROUP BY ALL"""

REVENUE_BY_BOROUGH_MONTH = f"""
SELECT year_month, pickup_borough AS borough, trips, revenue FROM ({TRIPS_BY_BOROUGH_MONTH})"""

TIPS_BY_PAYMENT_AND_DAYPART = f"""{WITH_LAYERS}
SELECT payment_type_name, day_part, count(*) AS trips,
    avg(if(fare_amount > 0, 100 * tip_amount / fare_amount, NULL)) AS avg_tip_pct
FROM fact JOIN payment_types ON payment_type_id = payment_type_key
JOIN clock ON time_key = pickup_time_key
WHERE fare_amount >= 0 GROUP BY ALL"""

_AMOUNT_SUMS = ", ".join(
    f"sum({amount}) FILTER (is_fare_reliable)::DECIMAL(20,2) AS {amount}"
    for amount in f"fare_amount, {CHARGES}, total_amount".split(",")
)

REVENUE_CUBE = f"""{WITH_LAYERS}
SELECT year_month, vendor_key, rate_code_key, payment_type_key, count(*) AS trips,
    count(earned) AS reliable_trips, {_AMOUNT_SUMS}
FROM trips GROUP BY CUBE (year_month, vendor_key, rate_code_key, payment_type_key)
HAVING count(*) > 0"""

YEAR_OVER_YEAR_GROWTH = f"""{WITH_LAYERS},
months AS (
    SELECT year_month, pickup_date_key // 100 AS month, borough, count(*) AS trips,
        count(earned) AS reliable, {_REVENUE}
    FROM trips JOIN zones ON location_key = pickup_location_key GROUP BY ALL)
SELECT now.year_month, now.borough AS pickup_borough, now.trips, past.trips AS trips_year_before,
    now.revenue, past.revenue AS revenue_year_before, now.trips / past.trips AS trip_ratio,
    now.reliable / nullif(past.reliable, 0) AS reliable_trip_ratio
FROM months now LEFT JOIN months past ON past.borough = now.borough AND past.month = now.month - 100
"""

AIRPORT_TRAFFIC = f"""{WITH_LAYERS},
ends AS (
    SELECT *, 'from' AS direction, pickup_location_key AS airport_key, pickup_datetime AS moment
    FROM trips
    UNION ALL SELECT *, 'to', dropoff_location_key, dropoff_datetime FROM trips)
SELECT airport_key, direction, strftime(moment, '%Y-%m') AS year_month, day_part, count(*) AS trips,
    sum(passenger_count)::BIGINT AS passengers,
    sum(airport_fee_amount) FILTER (is_fare_reliable)::DECIMAL(20,2) AS airport_fees, {_REVENUE}
FROM ends JOIN zones ON location_key = airport_key JOIN clock ON time_key = 100 * hour(moment)
WHERE is_airport GROUP BY ALL"""

DEMAND_BY_DAY_TYPE = f"""{WITH_LAYERS},
slots AS (
    SELECT full_date, unnest(range(24))::INT AS hour,
        CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'workday' END
            AS day_type
    FROM calendar
    WHERE full_date BETWEEN (SELECT min(pickup_date) FROM trips)
        AND (SELECT max(pickup_date) FROM trips))
SELECT day_type, hour, count(DISTINCT full_date) AS days, count(trip_id) AS trips,
    count(trip_id) / days AS trips_per_day, avg(passenger_count) AS avg_passengers
FROM slots LEFT JOIN trips ON pickup_date = full_date AND hour(pickup_datetime) = hour
GROUP BY day_type, hour"""

DEMAND_BY_MINUTE = f"""{WITH_LAYERS}
SELECT *, (SELECT count(*) FROM fact WHERE pickup_time_key = time_key) AS pickups,
    (SELECT count(*) FROM fact WHERE dropoff_time_key = time_key) AS dropoffs
FROM clock"""

REQUEST_SOURCE_SHARE = f"""{WITH_LAYERS}
SELECT year_month, request_source, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS share,
    nullif(count(request_source), 0) / sum(count(request_source)) OVER (PARTITION BY year_month)
        AS share_of_known,
    min(year_month) OVER (PARTITION BY request_source) AS first_month
FROM trips GROUP BY year_month, request_source"""

ZONE_DAILY_ROLLING = f"""{WITH_LAYERS},
slots AS (
    SELECT pickup_location_key, unnest(generate_series(
        min(min(pickup_date)) OVER (), max(max(pickup_date)) OVER (), INTERVAL 1 DAY))::DATE
            AS pickup_date
    FROM trips GROUP BY pickup_location_key),
series AS (
    SELECT pickup_location_key, pickup_date, count(trip_id) AS trips,
        ifnull(sum(earned), 0)::DECIMAL(20,2) AS revenue
    FROM slots LEFT JOIN trips USING (pickup_location_key, pickup_date) GROUP BY ALL)
SELECT *,
    sum(trips) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING)::BIGINT AS trips_7d,
    sum(trips) OVER (by_day RANGE INTERVAL 27 DAY PRECEDING)::BIGINT AS trips_28d,
    sum(revenue) OVER (by_day ROWS day(pickup_date) - 1 PRECEDING)::DECIMAL(20,2)
        AS revenue_month_to_date
FROM series WINDOW by_day AS (PARTITION BY pickup_location_key ORDER BY pickup_date)"""

PEAK_ACTIVE_TRIPS = f"""{WITH_LAYERS},
events AS (
    SELECT vendor_key, pickup_datetime AS instant, 1 AS step FROM trips
    UNION ALL SELECT vendor_key, dropoff_datetime, -1 FROM trips
    UNION ALL SELECT vendor_key, unnest([pickup_date + 1, pickup_date + 2])::TIMESTAMP, 0
    FROM trips),
levels AS (
    SELECT vendor_key, instant::DATE AS service_date,
        sum(step) OVER (PARTITION BY vendor_key ORDER BY instant)::BIGINT AS peak_trips,
        instant AS peak_at
    FROM events)
SELECT * FROM levels WHERE peak_trips > 0
QUALIFY row_number() OVER (PARTITION BY vendor_key, service_date ORDER BY -peak_trips, peak_at) = 1
"""

BOROUGH_FLOW_MATRIX = f"""{WITH_LAYERS},
flows AS (
    SELECT year_month, a.borough AS pickup_borough, b.borough AS dropoff_borough, count(*) AS trips,
        avg(trip_duration_minutes) AS avg_minutes, {_REVENUE}
    FROM trips JOIN zones a ON a.location_key = pickup_location_key
    JOIN zones b ON b.location_key = dropoff_location_key GROUP BY ALL)
SELECT there.*,
    there.trips / sum(there.trips) OVER (PARTITION BY there.year_month, there.pickup_borough)
        AS origin_share,
    there.trips - ifnull(back.trips, 0) AS net_trips
FROM flows there LEFT JOIN flows back ON back.year_month = there.year_month
    AND back.pickup_borough = there.dropoff_borough AND back.dropoff_borough = there.pickup_borough
"""

TOP_ROUTES_BY_MONTH = f"""{WITH_LAYERS},
routes AS (
    SELECT year_month, pickup_location_key, dropoff_location_key, a.zone AS pickup_zone,
        b.zone AS dropoff_zone, count(*) AS trips, {_REVENUE}
    FROM trips JOIN zones a ON a.location_key = pickup_location_key
    JOIN zones b ON b.location_key = dropoff_location_key GROUP BY ALL)
SELECT year_month, row_number() OVER (
        PARTITION BY year_month ORDER BY -trips, pickup_location_key, dropoff_location_key
    )::INT AS route_rank, * EXCLUDE (year_month)
FROM routes QUALIFY route_rank <= 10"""

RUSH_HOUR_SPEED = f"""{WITH_LAYERS}
SELECT borough AS pickup_borough, is_weekend, is_rush_hour, count(*) AS trips,
    avg(avg_speed_mph) AS mean_speed_mph, median(avg_speed_mph::DOUBLE) AS median_speed_mph,
    60 * sum(trip_distance) / sum(trip_duration_minutes) AS overall_speed_mph
FROM fact JOIN zones ON location_key = pickup_location_key
JOIN calendar ON date_key = pickup_date_key JOIN clock ON time_key = pickup_time_key
WHERE avg_speed_mph IS NOT NULL GROUP BY ALL"""

ROUTE_DURATION_PERCENTILES = f"""{WITH_LAYERS}
SELECT * EXCLUDE (sorted), sorted[ceil(50 * trips / 100)::INT] AS p50_minutes,
    sorted[ceil(90 * trips / 100)::INT] AS p90_minutes,
    sorted[ceil(99 * trips / 100)::INT] AS p99_minutes
FROM (
    SELECT pickup_location_key, dropoff_location_key, is_rush_hour, count(*) AS trips,
        list_sort(list(trip_duration_minutes)) AS sorted
    FROM fact JOIN clock ON time_key = pickup_time_key GROUP BY ALL)"""

APPROX_HEAVY_ROUTES = f"""{WITH_LAYERS}
SELECT pickup_location_key, dropoff_location_key, count(*) AS estimated_trips,
    sum(count(*)) OVER ()::BIGINT AS all_trips
FROM fact GROUP BY pickup_location_key, dropoff_location_key
QUALIFY 500 * estimated_trips >= all_trips"""

# Exact counts used to validate the approximate distinct route counts.
EXACT_DISTINCT_ROUTES = f"""{WITH_LAYERS}
SELECT ifnull(year_month, 'all') AS year_month, count(*) AS trips,
    count(DISTINCT (pickup_location_key, dropoff_location_key)) AS routes,
    count(DISTINCT (pickup_location_key, dropoff_location_key, strftime(pickup_datetime, '%a %H')))
        AS route_hours
FROM trips GROUP BY ROLLUP (trips.year_month)"""

ZONE_CATCHMENTS = f"""{WITH_LAYERS},
main AS (
    SELECT pickup_location_key AS location_key, dropoff_location_key AS main_destination
    FROM fact WHERE pickup_location_key <> dropoff_location_key
    GROUP BY pickup_location_key, dropoff_location_key
    QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY -count(*), main_destination) = 1),
neighbours(a, b) AS (FROM main UNION ALL SELECT main_destination, location_key FROM main),
reach(location_key, other) AS (
    SELECT location_key, location_key FROM zones
    UNION SELECT location_key, b FROM reach JOIN neighbours ON a = other)
SELECT location_key, main_destination, min(other) AS catchment_key, count(*) AS catchment_zones
FROM reach LEFT JOIN main USING (location_key) GROUP BY ALL"""
