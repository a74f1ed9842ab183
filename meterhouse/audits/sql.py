"""Reference DuckDB SQL for the audits, used by the tests to verify the Spark queries."""

from meterhouse.plans.sql import CHARGES, WITH_LAYERS, build_trip_ctes
from meterhouse.sources.sql import PENDING_FILES

LOAD_AUDIT = f"""{WITH_LAYERS}
SELECT _source_file, count(*) AS rows_loaded, max(_loaded_at) AS loaded_at
FROM landed GROUP BY ALL"""

REJECTION_SUMMARY = f"""{WITH_LAYERS}
SELECT _source_period, rejection_reason, count(rejection_reason) AS rows_rejected
FROM staged GROUP BY ALL HAVING rows_rejected > 0"""

VALID_VS_REJECTED = f"""{WITH_LAYERS}
SELECT _source_period, count(*) - count(rejection_reason) AS valid,
    count(rejection_reason) AS rejected
FROM staged GROUP BY ALL"""

VENDOR_QUALITY_PROFILE = f"""{WITH_LAYERS}
SELECT _source_period, vendor_id, count(*) AS n_rows, count(*) FILTER (NOT ok) AS rejected,
    count(*) FILTER (rejection_reason = 'duplicate') AS duplicates,
    rejected / n_rows AS reject_rate,
    count(*) FILTER (ok AND passenger_count IS NULL) AS unknown_passengers,
    count(*) FILTER (ok AND rate_code_id = 99) AS unknown_rate_code,
    count(*) FILTER (ok AND trip_distance = 0) AS zero_distance,
    count(*) FILTER (ok AND fare_amount < 0) AS unreliable_fares,
    count(*) FILTER (ok AND is_store_and_forward) AS sent_later
FROM (SELECT *, rejection_reason IS NULL AS ok FROM staged) GROUP BY _source_period, vendor_id"""

RULE_OVERLAP = f"""{WITH_LAYERS}
SELECT if(len(faults) = 0, 'none', array_to_string(faults, ',')) AS broken_rules,
    len(faults)::INT AS n_rules, count(*) AS n_rows
FROM tested GROUP BY faults"""

LIMIT_SENSITIVITY = f"""{WITH_LAYERS},
{build_trip_ctes("landed", "lax_", max_minutes=10**9, max_miles=10**9)},
verdicts AS (
    SELECT *,
        ifnull(faults[1], '') IN ('missing_timestamp', 'pickup_outside_file_period',
            'non_positive_duration') AS has_bad_times,
        NOT has_bad_times AND trip_duration_minutes > max_minutes AS is_slow,
        NOT has_bad_times AND NOT is_slow AND trip_distance > max_miles AS is_far,
        len(faults) = 0 AND nth = 1 AND NOT is_slow AND NOT is_far AS ok
    FROM (SELECT *, unnest([25, 100, 500, 1000]) AS max_miles
        FROM (SELECT *, unnest([60, 180, 720, 1440, 2880]) AS max_minutes FROM lax_tested)))
SELECT max_minutes, max_miles, count(*) FILTER (ok) AS valid_trips,
    count(*) FILTER (is_slow) AS over_duration, count(*) FILTER (is_far) AS over_distance,
    sum(total_amount) FILTER (ok AND is_fare_reliable)::DECIMAL(20,2) AS revenue
FROM verdicts GROUP BY ALL"""

IDENTIFY_TRIPS = f"""{WITH_LAYERS}
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    total_amount, count(*) OVER trip AS copies, count(DISTINCT _source_file) OVER trip AS files,
    _source_file AS kept_file, _loaded_at AS kept_loaded_at
FROM keyed WINDOW trip AS (PARTITION BY trip_id)
QUALIFY row_number() OVER (trip ORDER BY _loaded_at DESC, _source_file) = 1"""

STAGE_MONTH_BY_MONTH = f"""{WITH_LAYERS},
{build_trip_ctes("landed", "monthly_", ranked_by="trip_id, _source_period")}
SELECT _source_period, count(*) - count(rejection_reason) AS valid,
    count(rejection_reason) AS rejected,
    count(*) FILTER (rejection_reason = 'duplicate') AS duplicates,
    count(*) - count(rejection_reason) - (
        SELECT count(*) FROM fact WHERE fact._source_period IS NOT DISTINCT FROM m._source_period
    ) AS rescued
FROM monthly_staged m GROUP BY _source_period"""

OUT_OF_PERIOD_ROWS = f"""{WITH_LAYERS},
strays AS (
    SELECT *, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
        trip_id IN (SELECT trip_id FROM staged
            WHERE _source_period = strftime(pickup_datetime, '%Y-%m')) AS is_at_home,
        trip_id NOT IN (SELECT trip_id FROM valid) AS is_lost
    FROM staged WHERE rejection_reason = 'pickup_outside_file_period')
SELECT _source_period, pickup_month,
    (_source_period[:4]::INT * 12 + _source_period[6:]::INT
        - year(pickup_datetime) * 12 - month(pickup_datetime))::INT AS months_late,
    count(*) AS n_rows, count(DISTINCT trip_id) AS trips,
    count(DISTINCT trip_id) FILTER (is_at_home) AS in_own_file,
    count(DISTINCT trip_id) FILTER (is_lost) AS without_valid_row
FROM strays GROUP BY ALL"""

REPUBLISHED_FILE_DIFF = f"""{WITH_LAYERS}, {PENDING_FILES},
old_and_new AS (
    SELECT * FROM landed WHERE _source_file IN (SELECT _source_file FROM waiting)
    UNION ALL BY NAME SELECT * FROM waiting),
{build_trip_ctes("old_and_new", "both_")},
numbered AS (
    SELECT *, _loaded_at IS NULL AS is_new,
        row_number() OVER (PARTITION BY _source_file, trip_id, is_new) AS nth
    FROM both_keyed),
pairs AS (
    SELECT _source_file, bool_or(is_new) AS in_new, bool_or(NOT is_new) AS in_old,
        sum(if(is_new, total_amount, -total_amount)) AS change
    FROM numbered GROUP BY _source_file, trip_id, nth)
SELECT _source_file, count(*) FILTER (in_new AND in_old) AS kept,
    count(*) FILTER (NOT in_old) AS added, count(*) FILTER (NOT in_new) AS removed,
    ifnull(sum(change), 0)::DECIMAL(20,2) AS total_change
FROM pairs GROUP BY ALL"""

UNRELIABLE_FARE_TREND = f"""{WITH_LAYERS}
SELECT year_month, vendor_key, payment_type_key, trips, count(*) AS unreliable,
    count(*) / trips AS unreliable_share, avg(fare_amount) AS avg_fare,
    avg(total_amount) AS avg_total, avg(trip_distance) AS avg_distance_mi,
    avg(trip_duration_minutes) AS avg_minutes
FROM (SELECT *, count(*) OVER (PARTITION BY year_month, vendor_key, payment_type_key) AS trips
    FROM trips)
WHERE fare_amount < 0 GROUP BY year_month, vendor_key, payment_type_key, trips"""

REVERSAL_MATCHING = f"""{WITH_LAYERS}
SELECT *, least(reversals, charges) AS matched, reversals - matched AS unmatched
FROM (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
        abs(total_amount) AS amount, count(*) FILTER (total_amount < 0) AS reversals,
        count(*) FILTER (total_amount > 0) AS charges
    FROM standard GROUP BY ALL)
WHERE reversals > 0"""

TOTAL_VS_COMPONENTS = f"""{WITH_LAYERS}
SELECT year_month, vendor_key, payment_type_key, count(*) AS trips,
    count(*) FILTER (gap > 0) AS overbilled, count(*) FILTER (gap < 0) AS underbilled,
    sum(gap)::DECIMAL(20,2) AS net_gap, max(abs(gap))::DECIMAL(20,2) AS largest_gap
FROM (SELECT *, total_amount - list_sum([fare_amount, {CHARGES}]) AS gap FROM trips)
WHERE is_fare_reliable GROUP BY ALL"""

ROUTE_FARE_OUTLIERS = f"""{WITH_LAYERS},
usual AS (
    SELECT pickup_location_key, dropoff_location_key, count(*) AS route_trips,
        list_sort(list(fare_amount))[ceil(count(*) / 4)::INT] AS q1_fare,
        list_sort(list(fare_amount))[ceil(3 * count(*) / 4)::INT] AS q3_fare
    FROM fact WHERE is_fare_reliable GROUP BY ALL)
SELECT pickup_datetime, pickup_location_key, dropoff_location_key, fare_amount, route_trips,
    q1_fare, q3_fare,
    CASE WHEN fare_amount > 4 * q3_fare - 3 * q1_fare THEN 'high'
        WHEN fare_amount < 4 * q1_fare - 3 * q3_fare THEN 'low' END AS side
FROM fact JOIN usual USING (pickup_location_key, dropoff_location_key)
WHERE is_fare_reliable AND route_trips >= 8 AND side IS NOT NULL"""

_OTHER_COLUMNS = (
    "pickup_datetime dropoff_datetime store_and_fwd_flag request_source".split()
)
_NUMERIC_COLUMNS = f"""vendor_id, passenger_count, trip_distance, rate_code_id, pickup_location_id,
    dropoff_location_id, payment_type_id, fare_amount, total_amount, {CHARGES}""".split(
    ","
)

COLUMN_PROFILE = WITH_LAYERS + " UNION ALL BY NAME ".join(
    f"""SELECT _source_period, '{column.strip()}' AS column_name, count(*) AS n_rows,
        count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values"""
    + (
        f""", count(*) FILTER ({column} = 0) AS zeros, count(*) FILTER ({column} < 0) AS negatives,
        min({column})::DECIMAL(22,2) AS min_value, max({column})::DECIMAL(22,2) AS max_value"""
        if column in _NUMERIC_COLUMNS
        else ""
    )
    + " FROM standard GROUP BY _source_period"
    for column in _NUMERIC_COLUMNS + _OTHER_COLUMNS
)

MONTHLY_CODE_DRIFT = f"""{WITH_LAYERS},
cells AS (
    SELECT date_trunc('month', pickup_date) AS month,
        unnest(['vendor_key', 'rate_code_key', 'payment_type_key', 'pickup_location_key',
            'request_source']) AS attribute,
        unnest([vendor_key::TEXT, rate_code_key::TEXT, payment_type_key::TEXT,
            pickup_location_key::TEXT, ifnull('=' || request_source, '')]) AS value
    FROM trips),
shares AS (
    SELECT attribute, month, value,
        count(*) / sum(count(*)) OVER (PARTITION BY attribute, month) AS share
    FROM cells GROUP BY attribute, month, value)
SELECT attribute, strftime(month, '%Y-%m') AS year_month,
    sum(abs(ifnull(share, 0) - ifnull(past, 0))) / 2 AS drift,
    count(*) - count(past) AS new_values, count(*) - count(share) AS gone_values
FROM shares
FULL JOIN (SELECT attribute, month + INTERVAL 1 MONTH AS month, value, share AS past FROM shares)
    USING (attribute, month, value)
GROUP BY ALL HAVING count(share) > 0 AND count(past) > 0"""
