"""Reference DuckDB SQL for the checks, used in tests to verify the Spark queries."""

from meterhouse.plans.sql import WITH_LAYERS, build_fact_sql

_REJECTION_REASONS = """('missing_timestamp', 'pickup_outside_file_period', 'non_positive_duration',
    'duration_over_limit', 'invalid_distance', 'distance_over_limit', 'non_positive_total_amount',
    'missing_fare_amount', 'unknown_location', 'duplicate')"""

# Predicates that are true when a row violates the named condition.
_FAILURE_CONDITIONS = {
    "time_order": "pickup_datetime >= dropoff_datetime",
    "amounts": "total_amount <= 0 OR trip_distance < 0 OR (fare_amount < 0 AND is_fare_reliable)",
    "fare_flag": "is_fare_reliable = (fare_amount < 0)",
    "positive_duration": "trip_duration_minutes <= 0",
    "positive_total": "total_amount <= 0",
    "date_order": "dropoff_datetime::DATE < pickup_datetime::DATE",
}


def _build_check_queries(
    relation: str,
    table: str,
    not_null: str = "",
    key: str = "",
    foreign_keys: dict[str, str] | None = None,
    conditions: str = "",
) -> list[str]:
    """Build one query per check on a relation. Column and condition names are space-separated."""
    foreign_keys = foreign_keys or {}
    check_specs = [
        *(
            ("not_null", c, f"WHERE {c} IS NULL")
            for c in [*not_null.split(), *key.split(), *foreign_keys]
        ),
        *(("unique", c, f"GROUP BY {c} HAVING count({c}) > 1") for c in key.split()),
        *(
            ("relationship", c, f"WHERE {c} NOT IN ({query})")
            for c, query in foreign_keys.items()
        ),
        *(
            ("expression", name, f"WHERE {_FAILURE_CONDITIONS[name]}")
            for name in conditions.split()
        ),
    ]
    return [
        _build_check_sql(relation, kind, subject, f"SELECT 1 FROM {table} {clause}")
        for kind, subject, clause in check_specs
    ]


def _build_check_sql(
    relation: str, kind: str, subject: str, violations_sql: str
) -> str:
    return f"""SELECT '{relation}' AS relation, '{kind}' AS kind, '{subject}' AS subject,
        count(*) AS failures, count(*) = 0 AS passed FROM ({violations_sql})"""


_ZONE_KEYS_SQL = "SELECT location_id FROM zone_lookup"
_CATALOG_KEY_QUERIES = {
    "pickup_location": _ZONE_KEYS_SQL,
    "dropoff_location": _ZONE_KEYS_SQL,
    "vendor": "SELECT vendor_id FROM meter_vendors",
    "rate_code": "SELECT rate_code_id FROM rate_codes",
    "payment_type": "SELECT payment_type_id FROM payment_types",
}


def _bronze_checks_sql(bronze: str = "bronze") -> str:
    return " UNION ALL ".join(
        _build_check_queries("raw_trips", bronze, "_source_file _loaded_at")
        + _build_check_queries(
            "bronze_trips", bronze, "_source_file _source_period _loaded_at"
        )
        + _build_check_queries("bronze_zones", "zone_lookup", key="location_id")
        + _build_check_queries("zone_lookup", "zone_lookup", key="location_id")
        + _build_check_queries("meter_vendors", "meter_vendors", key="vendor_id")
        + _build_check_queries("rate_codes", "rate_codes", key="rate_code_id")
        + _build_check_queries("payment_types", "payment_types", key="payment_type_id")
        + _build_check_queries("holidays", "holidays", key="holiday_date")
    )


def _silver_checks_sql(valid: str, staged: str = "staged") -> str:
    unknown_reasons = f"SELECT DISTINCT rejection_reason AS r FROM {staged} WHERE r NOT IN {_REJECTION_REASONS}"
    rejected = f"(FROM {staged} WHERE rejection_reason IS NOT NULL)"
    return " UNION ALL ".join(
        _build_check_queries("stage_trips", staged, "trip_id _source_period")
        + [
            _build_check_sql(
                "stage_trips", "accepted_values", "rejection_reason", unknown_reasons
            )
        ]
        + _build_check_queries("rejected_trips", rejected, "rejection_reason")
        + _build_check_queries(
            "silver_zones",
            "(SELECT *, location_key AS location_id FROM zones)",
            "borough zone",
            "location_id",
        )
        + _build_check_queries(
            "valid_trips",
            valid,
            """pickup_datetime dropoff_datetime trip_duration_minutes total_amount is_fare_reliable
            _source_file _loaded_at""",
            "trip_id",
            {f"{code}_id": query for code, query in _CATALOG_KEY_QUERIES.items()},
            "time_order amounts fare_flag",
        )
    )


def _gold_checks_sql(fact: str) -> str:
    foreign_keys = {
        f"{code}_key": query for code, query in _CATALOG_KEY_QUERIES.items()
    }
    for end in ("pickup", "dropoff"):
        foreign_keys[f"{end}_date_key"] = "SELECT date_key FROM calendar"
        foreign_keys[f"{end}_time_key"] = "SELECT time_key FROM clock"
    not_null = "trip_distance trip_duration_minutes total_amount is_fare_reliable _source_period"
    conditions = "positive_duration positive_total date_order"
    return " UNION ALL ".join(
        _build_check_queries(
            "fct_trips", fact, not_null, "trip_id", foreign_keys, conditions
        )
        + _build_check_queries("dim_date", "calendar", key="date_key")
        + _build_check_queries("dim_time", "clock", key="time_key")
        + _build_check_queries("dim_location", "zones", "borough zone", "location_key")
        + _build_check_queries(
            "dim_vendor", "meter_vendors t(vendor_key)", key="vendor_key"
        )
        + _build_check_queries(
            "dim_rate_code", "rate_codes t(rate_code_key)", key="rate_code_key"
        )
        + _build_check_queries(
            "dim_payment_type",
            "payment_types t(payment_type_key)",
            key="payment_type_key",
        )
    )


def _with_unfiltered_failures(results_sql: str, unfiltered_sql: str) -> str:
    return f"""{WITH_LAYERS}, unfiltered_fact AS ({build_fact_sql("staged")})
    SELECT a.*, b.failures AS failures_unfiltered
    FROM ({results_sql}) a JOIN ({unfiltered_sql}) b USING (relation, kind, subject)"""


def row_count_mismatches_sql(bronze: str, staged: str) -> str:
    """Build a query for periods in ``bronze`` whose row count differs in ``staged``."""
    return f"""
    SELECT _source_period, count(*) AS bronze_rows,
        (SELECT nullif(count(*), 0) FROM {staged} s WHERE s._source_period = b._source_period)
            AS silver_rows
    FROM {bronze} b GROUP BY _source_period
    HAVING count(*)
        <> (SELECT count(*) FROM {staged} s WHERE s._source_period = b._source_period)"""


def total_mismatches_sql(valid: str, fact: str) -> str:
    """Build a query for periods where ``valid`` and ``fact`` differ in row count or total."""
    return f"""
    SELECT _source_period,
        nullif(count(*) FILTER (is_silver), 0) AS silver_trips,
        nullif(count(*) FILTER (NOT is_silver), 0) AS gold_trips,
        sum(total_amount) FILTER (is_silver)::DECIMAL(20,2) AS silver_revenue,
        sum(total_amount) FILTER (NOT is_silver)::DECIMAL(20,2) AS gold_revenue
    FROM (SELECT _source_period, total_amount, true AS is_silver FROM {valid}
        UNION ALL SELECT _source_period, total_amount, false FROM {fact})
    GROUP BY _source_period, _source_period IS NULL AND is_silver
    HAVING (silver_trips = gold_trips AND silver_revenue = gold_revenue) IS NOT TRUE"""


def all_checks_sql(bronze: str, staged: str, fact: str) -> str:
    """Build a query that runs all checks using the given trip relations."""
    valid = f"(FROM {staged} WHERE rejection_reason IS NULL)"
    count_mismatches = row_count_mismatches_sql(bronze, staged)
    reconciliations = [
        _build_check_sql(
            "stage_trips", "reconciliation", "row_counts", count_mismatches
        ),
        _build_check_sql(
            "fct_trips", "reconciliation", "totals", total_mismatches_sql(valid, fact)
        ),
    ]
    layer_checks = [
        _bronze_checks_sql(bronze),
        _silver_checks_sql(valid, staged),
        _gold_checks_sql(fact),
    ]
    return " UNION ALL ".join(layer_checks + reconciliations)


CHECK_BRONZE_LAYER = f"{WITH_LAYERS} {_bronze_checks_sql()}"
CHECK_SILVER_LAYER = _with_unfiltered_failures(
    _silver_checks_sql("valid"), _silver_checks_sql("staged")
)
CHECK_GOLD_LAYER = _with_unfiltered_failures(
    _gold_checks_sql("fact"), _gold_checks_sql("unfiltered_fact")
)

RUN_ALL_CHECKS = f"{WITH_LAYERS} {all_checks_sql('bronze', 'staged', 'fact')}"

CHECK_NOT_NULL = WITH_LAYERS + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, _source_file, pickup_datetime, dropoff_datetime,
        total_amount FROM standard WHERE {column} IS NULL"""
    for column in """vendor_id pickup_datetime dropoff_datetime trip_distance rate_code_id
        pickup_location_id dropoff_location_id payment_type_id total_amount""".split()
)

CHECK_UNIQUE = f"""{WITH_LAYERS}
SELECT * FROM (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
        count(*) AS n_records, count(DISTINCT trip_id) AS n_trips
    FROM keyed GROUP BY ALL HAVING n_records > 1)
WHERE COLUMNS(*) IS NOT NULL"""

_FOREIGN_KEYS = [
    *(
        (f"{code}_id", f"{code}_id", query)
        for code, query in _CATALOG_KEY_QUERIES.items()
    ),
    *(
        (
            f"{end}_date_key",
            f"strftime({end}_datetime, '%Y%m%d')",
            "SELECT date_key FROM calendar",
        )
        for end in ("pickup", "dropoff")
    ),
]

CHECK_RELATIONSHIPS = WITH_LAYERS + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {expr}::BIGINT AS orphan_value, count(*) AS n_records,
        count(DISTINCT _source_file) AS files
    FROM standard WHERE {expr}::BIGINT NOT IN ({query}) GROUP BY ALL"""
    for column, expr, query in _FOREIGN_KEYS
)

CHECK_ACCEPTED_VALUES = WITH_LAYERS + " UNION ALL ".join(
    f"""SELECT '{relation}' AS relation, '{column}' AS column_name, {column} AS found_value,
        count(*) AS n_records
    FROM {table} WHERE {column} NOT IN {accepted} GROUP BY ALL"""
    for relation, table, column, accepted in (
        ("raw_trips", "raw_trips", "store_and_fwd_flag", "('Y', 'N')"),
        ("standardize_trips", "standard", "store_and_fwd_flag", "('Y', 'N')"),
        ("stage_trips", "staged", "rejection_reason", _REJECTION_REASONS),
    )
)

CHECK_EXPRESSIONS = WITH_LAYERS + " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, _source_period, pickup_datetime, dropoff_datetime,
        trip_distance, total_amount, rejection_reason FROM staged WHERE {condition}"""
    for name, condition in _FAILURE_CONDITIONS.items()
)
