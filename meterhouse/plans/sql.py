"""DuckDB SQL reference implementation of the layers, used to verify the Spark queries in tests.

The queries read a data folder's tables as views. DuckDB can't reproduce Spark's hash, so
``trip_id`` uses a different hash that only distinguishes trips and is excluded from the results.
"""

CHARGES = """extra_amount, mta_tax_amount, tip_amount, tolls_amount, improvement_surcharge_amount,
    congestion_surcharge_amount, airport_fee_amount, cbd_congestion_fee_amount"""


def build_trip_ctes(
    source_table: str,
    prefix: str = "",
    ranked_by: str = "trip_id",
    max_minutes: int = 1440,
    max_miles: int = 500,
    catalogs: str = "",
) -> str:
    """Build the CTEs that transform the raw trips in ``source_table`` into fact rows.

    ``prefix`` is prepended to each CTE name. ``catalogs`` is the prefix of the catalogs to read.
    """

    def to_decimal(column: str) -> str:
        return f"round({column}::VARCHAR::DECIMAL(38,24), 2)::DECIMAL(10,2)"

    def normalize_code(column: str) -> str:
        return f"upper(replace(trim({column}, ' '), 'ß', 'SS'))"

    coalesced_charges = ", ".join(
        f"ifnull({name}, 0) AS {name}" for name in CHARGES.replace(",", "").split()
    )
    return f"""
{prefix}bronze AS (
    SELECT * EXCLUDE (_loaded_at),
        regexp_extract_all(_source_file, '[0-9]{{4}}-[0-9]{{2}}')[1] AS _source_period, _loaded_at
    FROM {source_table}),
{prefix}standard AS (
    SELECT vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime, round(passenger_count)::INT AS passenger_count,
        {to_decimal("trip_distance")} AS trip_distance, round(ratecodeid)::BIGINT AS rate_code_id,
        {normalize_code("store_and_fwd_flag")} AS store_and_fwd_flag, pulocationid AS pickup_location_id,
        dolocationid AS dropoff_location_id, payment_type AS payment_type_id,
        {to_decimal("fare_amount")} AS fare_amount, {to_decimal("extra")} AS extra_amount,
        {to_decimal("mta_tax")} AS mta_tax_amount, {to_decimal("tip_amount")} AS tip_amount,
        {to_decimal("tolls_amount")} AS tolls_amount,
        {to_decimal("improvement_surcharge")} AS improvement_surcharge_amount,
        {to_decimal("congestion_surcharge")} AS congestion_surcharge_amount,
        {to_decimal("airport_fee")} AS airport_fee_amount,
        {to_decimal("cbd_congestion_fee")} AS cbd_congestion_fee_amount,
        {to_decimal("total_amount")} AS total_amount,
        nullif({normalize_code("request_source")}, '') AS request_source,
        _source_file, _source_period, _loaded_at
    FROM {prefix}bronze),
{prefix}keyed AS (
    SELECT md5(row(pickup_datetime, dropoff_datetime, vendor_id, rate_code_id,
        payment_type_id, pickup_location_id, dropoff_location_id, passenger_count, trip_distance,
        store_and_fwd_flag, request_source, fare_amount, total_amount, {CHARGES})::TEXT)
        AS trip_id, *
    FROM {prefix}standard),
{prefix}conformed AS (
    SELECT trip_id,
        if(vendor_id IN (SELECT vendor_id FROM {catalogs}meter_vendors), vendor_id, 99)
            AS vendor_id,
        pickup_datetime, dropoff_datetime,
        if(passenger_count >= 1, passenger_count, NULL) AS passenger_count, trip_distance,
        if(rate_code_id IN (SELECT rate_code_id FROM {catalogs}rate_codes), rate_code_id, 99)
            AS rate_code_id,
        MAP {{'Y': true, 'N': false}}[store_and_fwd_flag] AS is_store_and_forward,
        pickup_location_id, dropoff_location_id,
        if(payment_type_id IN (SELECT payment_type_id FROM {catalogs}payment_types),
            payment_type_id, 5) AS payment_type_id,
        fare_amount, {coalesced_charges}, total_amount,
        if(fare_amount >= 0, true, false) AS is_fare_reliable, request_source,
        ((floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime))) / 60)::DECIMAL(12,2)
            AS trip_duration_minutes,
        if(pickup_location_id IN (SELECT location_id FROM {catalogs}zone_lookup), true, false)
            AS is_known_pickup_location,
        if(dropoff_location_id IN (SELECT location_id FROM {catalogs}zone_lookup), true, false)
            AS is_known_dropoff_location,
        _source_file, _source_period, _loaded_at
    FROM {prefix}keyed),
{prefix}tested AS (
    SELECT *,
        [fault FOR fault IN [
            if(dropoff_datetime - pickup_datetime IS NULL, 'missing_timestamp', NULL),
            if(strftime(pickup_datetime, '%Y-%m') <> _source_period,
                'pickup_outside_file_period', NULL),
            if(pickup_datetime >= dropoff_datetime, 'non_positive_duration', NULL),
            if(trip_duration_minutes > {max_minutes}, 'duration_over_limit', NULL),
            if(trip_distance >= 0, NULL, 'invalid_distance'),
            if(trip_distance > {max_miles}, 'distance_over_limit', NULL),
            if(total_amount > 0, NULL, 'non_positive_total_amount'),
            if(fare_amount IS NULL, 'missing_fare_amount', NULL),
            if(is_known_pickup_location AND is_known_dropoff_location, NULL, 'unknown_location')
        ] IF fault IS NOT NULL] AS faults,
        row_number() OVER (PARTITION BY {ranked_by} ORDER BY _loaded_at DESC, _source_file) AS nth
    FROM {prefix}conformed),
{prefix}staged AS (
    SELECT * EXCLUDE (faults, nth),
        ifnull(faults[1], if(nth = 1, NULL, 'duplicate')) AS rejection_reason
    FROM {prefix}tested),
{prefix}valid AS (
    SELECT * EXCLUDE (is_known_pickup_location, is_known_dropoff_location, rejection_reason)
    FROM {prefix}staged WHERE rejection_reason IS NULL),
{prefix}fact AS ({build_fact_sql(f"{prefix}valid")})"""


def build_fact_sql(trips_table: str) -> str:
    """Build the query mapping conformed trips to fact rows, rounding speed with integer math."""
    scaled_miles = "(trip_distance * 100)::HUGEINT"
    scaled_minutes = "(trip_duration_minutes * 100)::HUGEINT"
    return f"""
    SELECT trip_id,
        strftime(pickup_datetime, '%Y%m%d')::INT AS pickup_date_key,
        strftime(pickup_datetime, '%H%M')::INT AS pickup_time_key,
        strftime(dropoff_datetime, '%Y%m%d')::INT AS dropoff_date_key,
        strftime(dropoff_datetime, '%H%M')::INT AS dropoff_time_key,
        pickup_location_id AS pickup_location_key, dropoff_location_id AS dropoff_location_key,
        vendor_id AS vendor_key, rate_code_id AS rate_code_key, payment_type_id AS payment_type_key,
        pickup_datetime, dropoff_datetime, is_store_and_forward, request_source, is_fare_reliable,
        passenger_count, trip_distance, trip_duration_minutes,
        if({scaled_minutes} > 0, ((12000 * {scaled_miles} + {scaled_minutes}) // (2 * {scaled_minutes}))::BIGINT * 0.01, NULL)
            ::DECIMAL(12,2) AS avg_speed_mph,
        fare_amount, {CHARGES}, total_amount, _source_period, _loaded_at
    FROM {trips_table}"""


DIMENSIONS = """
calendar AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date, year(d)::INT AS year,
        quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
        strftime(d, '%Y-%m') AS year_month, day(d)::INT AS day_of_month,
        isodow(d)::INT AS day_of_week, strftime(d, '%a') AS day_name, week(d)::INT AS week_of_year,
        isodow(d) > 5 AS is_weekend, holiday_date IS NOT NULL AS is_holiday, holiday_name
    FROM range(DATE '2025-01-01', DATE '2028-01-01', INTERVAL 1 DAY) AS days(d)
    LEFT JOIN holidays ON holiday_date = d),
clock AS (
    SELECT strftime(t, '%H%M')::INT AS time_key, hour(t)::INT AS hour, minute(t)::INT AS minute,
        strftime(t, '%H:%M') AS time_label,
        ['Madrugada', 'Mañana', 'Tarde', 'Noche'][hour(t) // 6 + 1] AS day_part,
        hour(t) IN (7, 8, 9, 16, 17, 18, 19) AS is_rush_hour
    FROM range(DATE '2000-01-01', DATE '2000-01-02', INTERVAL 1 MINUTE) AS minutes(t)),
zones AS (
    SELECT *, contains(lower(zone), 'airport') AS is_airport
    FROM (
        SELECT location_id AS location_key, labels[1] AS borough, labels[2] AS zone,
            labels[3] AS service_zone
        FROM (
            SELECT location_id, [
                if(ifnull(trim(label, ' '), '') IN ('', 'N/A'), 'Unknown', trim(label, ' '))
                FOR label IN [borough, zone_name, service_zone]] AS labels
            FROM zone_lookup)))"""

# WITH clause defining every layer. ``trips`` adds common grouping columns and revenue to the fact.
WITH_LAYERS = f"""
WITH RECURSIVE
landed AS (SELECT * REPLACE (make_timestamp(epoch_us(_loaded_at)) AS _loaded_at) FROM raw_trips),
{build_trip_ctes("landed")},
{DIMENSIONS},
trips AS (
    SELECT *, strftime(pickup_datetime, '%Y-%m') AS year_month,
        pickup_datetime::DATE AS pickup_date, if(is_fare_reliable, total_amount, NULL) AS earned
    FROM fact)"""

BRONZE_TRIPS = f"{WITH_LAYERS} SELECT * FROM bronze"
STANDARDIZE_TRIPS = f"{WITH_LAYERS} SELECT * FROM standard"
CONFORM_TRIPS = f"{WITH_LAYERS} SELECT * EXCLUDE (trip_id) FROM conformed"
MARK_DUPLICATES = f"""{WITH_LAYERS}
SELECT * EXCLUDE (trip_id),
    lag(trip_id) OVER (PARTITION BY trip_id ORDER BY _loaded_at DESC, _source_file) IS NOT NULL
        AS is_duplicate
FROM keyed"""
STAGE_TRIPS = f"{WITH_LAYERS} SELECT * EXCLUDE (trip_id) FROM staged"
VALID_TRIPS = f"{WITH_LAYERS} SELECT * EXCLUDE (trip_id) FROM valid"
REJECTED_TRIPS = f"{STAGE_TRIPS} WHERE rejection_reason IS NOT NULL"
FCT_TRIPS = f"{WITH_LAYERS} SELECT * EXCLUDE (trip_id) FROM fact"
DIM_DATE = f"WITH {DIMENSIONS} SELECT * FROM calendar"
DIM_LOCATION = f"WITH {DIMENSIONS} SELECT * FROM zones"

DIM_CODES = """
SELECT 'dim_vendor' AS dimension, vendor_id AS code_key, vendor_name AS code_name FROM meter_vendors
UNION ALL SELECT 'dim_rate_code', * FROM rate_codes
UNION ALL SELECT 'dim_payment_type', * FROM payment_types"""

STAR_JOIN = f"""{WITH_LAYERS}
SELECT pickup_datetime, dropoff_datetime,
    d1.full_date AS pickup_full_date, d1.is_holiday AS pickup_is_holiday,
    t1.day_part AS pickup_day_part, t1.is_rush_hour AS pickup_is_rush_hour,
    z1.borough AS pickup_borough, z1.zone AS pickup_zone, z1.is_airport AS pickup_is_airport,
    d2.full_date AS dropoff_full_date, d2.is_holiday AS dropoff_is_holiday,
    t2.day_part AS dropoff_day_part, t2.is_rush_hour AS dropoff_is_rush_hour,
    z2.borough AS dropoff_borough, z2.zone AS dropoff_zone, z2.is_airport AS dropoff_is_airport,
    vendor_name, rate_code_name, payment_type_name, is_fare_reliable, trip_distance, total_amount
FROM fact
JOIN calendar d1 ON d1.date_key = pickup_date_key JOIN calendar d2 ON d2.date_key = dropoff_date_key
JOIN clock t1 ON t1.time_key = pickup_time_key JOIN clock t2 ON t2.time_key = dropoff_time_key
JOIN zones z1 ON z1.location_key = pickup_location_key
JOIN zones z2 ON z2.location_key = dropoff_location_key
JOIN meter_vendors ON vendor_id = vendor_key JOIN rate_codes ON rate_code_id = rate_code_key
JOIN payment_types ON payment_type_id = payment_type_key"""

FULL_REFRESH = f"""{WITH_LAYERS},
{build_trip_ctes("landed", "strict_", max_minutes=180, max_miles=100)}
SELECT _source_period,
    count(*) FILTER (NOT is_strict AND rejection_reason IS NULL) AS trips_first,
    trips_first AS trips_after_update,
    count(*) FILTER (is_strict AND rejection_reason IS NULL) AS trips_after_refresh,
    count(*) FILTER (is_strict AND rejection_reason = 'duration_over_limit') AS over_duration,
    count(*) FILTER (is_strict AND rejection_reason = 'distance_over_limit') AS over_distance
FROM (SELECT *, false AS is_strict FROM staged UNION ALL SELECT *, true FROM strict_staged)
GROUP BY _source_period"""


_CATALOG_KEYS = {
    "zone_lookup": "location_id",
    "meter_vendors": "vendor_id",
    "rate_codes": "rate_code_id",
    "payment_types": "payment_type_id",
}
_CATALOG_CODES = " UNION ".join(
    f"SELECT '{c}' AS catalog, {k} AS code FROM {c}" for c, k in _CATALOG_KEYS.items()
)

# ``proposed`` has one row per proposal, listing each catalog's codes after the edits are applied.
_WITH_PROPOSALS = f"""{WITH_LAYERS},
decisive AS (
    FROM catalog_edits WHERE code IS NOT NULL AND action IN ('put', 'drop')
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY proposal_id, catalog, code)),
listed AS ({_CATALOG_CODES}),
proposals AS (SELECT proposal_id FROM catalog_edits WHERE proposal_id IS NOT NULL UNION SELECT 1),
codes AS (
    SELECT proposal_id, catalog, code FROM proposals, listed
    UNION SELECT proposal_id, catalog, code FROM decisive
    EXCEPT SELECT proposal_id, catalog, code FROM decisive WHERE action = 'drop'),
proposed AS (
    SELECT proposal_id,
        {", ".join(f"ifnull(list(code) FILTER (catalog = '{c}'), []) AS {c}" for c in _CATALOG_KEYS)}
    FROM proposals LEFT JOIN codes USING (proposal_id) GROUP BY proposal_id),
sent AS (SELECT DISTINCT trip_id, vendor_id, rate_code_id, payment_type_id FROM keyed),
restaged AS (
    SELECT proposal_id, _source_period,
        list_contains(zone_lookup, pickup_location_id) IS TRUE AS knows_pickup,
        list_contains(zone_lookup, dropoff_location_id) IS TRUE AS knows_dropoff,
        knows_pickup <> is_known_pickup_location OR knows_dropoff <> is_known_dropoff_location
            OR t.vendor_id <> if(list_contains(meter_vendors, s.vendor_id), s.vendor_id, 99)
            OR t.rate_code_id <> if(list_contains(rate_codes, s.rate_code_id), s.rate_code_id, 99)
            OR t.payment_type_id
                <> if(list_contains(payment_types, s.payment_type_id), s.payment_type_id, 5)
            AS differs,
        nth = 1 AND faults = [] AS was_valid,
        nth = 1 AND faults IN ([], ['unknown_location']) AND knows_pickup AND knows_dropoff
            AS is_valid
    FROM proposed, tested t JOIN sent s USING (trip_id))"""

CATALOG_CHANGE_IMPACT = f"""{_WITH_PROPOSALS}
SELECT proposal_id, _source_period, count(*) FILTER (differs) AS altered_rows,
    count(*) FILTER (is_valid AND NOT was_valid) AS newly_valid,
    count(*) FILTER (was_valid AND NOT is_valid) AS newly_rejected,
    bool_or(differs) AS needs_rebuild
FROM restaged SEMI JOIN catalog_edits USING (proposal_id) GROUP BY ALL"""

_UPDATED_CATALOG_CTES = ", ".join(
    f"adopted_{c} AS (SELECT code AS {key} FROM codes WHERE proposal_id = 1 AND catalog = '{c}')"
    for c, key in _CATALOG_KEYS.items()
)

# A row with a null period fails a bronze check, in which case nothing is restaged.
ELT_CATALOG_UPDATE = f"""{_WITH_PROPOSALS}, {_UPDATED_CATALOG_CTES},
{build_trip_ctes("landed", "adopted_", catalogs="adopted_")},
stored AS (
    FROM staged WHERE EXISTS (FROM bronze WHERE _source_period IS NULL)
    UNION ALL FROM adopted_staged WHERE NOT EXISTS (FROM bronze WHERE _source_period IS NULL))
SELECT _source_period,
    EXISTS (FROM restaged r WHERE proposal_id = 1 AND differs
        AND r._source_period IS NOT DISTINCT FROM stored._source_period) AS changed,
    count(*) - count(rejection_reason) AS valid_rows, count(rejection_reason) AS rejected_rows,
    count(*) FILTER (rejection_reason = 'unknown_location') AS unknown_location_rows,
    valid_rows AS fact_trips,
    ifnull(sum(total_amount) FILTER (rejection_reason IS NULL), 0)::DECIMAL(20,2) AS fact_total
FROM stored GROUP BY _source_period"""
