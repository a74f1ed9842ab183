"""The warehouse's 91 data quality checks: 17 bronze, 30 silver, 42 gold and 2 reconciliations."""

from meterhouse.plans.silver import CODES, REJECTION_REASONS
from meterhouse.plans.star import DIMENSION_ROLES
from meterhouse.quality.checks import (
    AcceptedValues,
    Check,
    Expression,
    NotNull,
    Reconciliation,
    Relationship,
    Unique,
)
from meterhouse.quality.reconcile import (
    count_differing,
    count_unaccounted,
    reconcile_row_counts,
    reconcile_totals,
)
from meterhouse.schemas import (
    CATALOG_COLUMNS,
    LOADED_AT,
    PERIOD,
    SOURCE_FILE,
    catalog_key,
)

# Row-level constraints for valid trips and fact rows.
VALID_TRIP_CONDITIONS = {
    "time_order": "dropoff_datetime > pickup_datetime",
    "amounts": (
        "total_amount > 0 AND trip_distance >= 0 AND (fare_amount >= 0 OR NOT is_fare_reliable)"
    ),
    "fare_flag": "is_fare_reliable = (fare_amount >= 0)",
}
FACT_CONDITIONS = {
    "positive_duration": "trip_duration_minutes > 0",
    "positive_total": "total_amount > 0",
    "date_order": "dropoff_date_key >= pickup_date_key",
}


def _not_null_checks(relation: str, *columns: str) -> list[Check]:
    return [NotNull(relation, column) for column in columns]


def _primary_key_checks(relation: str, column: str) -> list[Check]:
    return [NotNull(relation, column), Unique(relation, column)]


def _foreign_key_checks(
    relation: str, column: str, parent: str, parent_key: str
) -> list[Check]:
    return [
        NotNull(relation, column),
        Relationship(relation, column, parent, parent_key),
    ]


def _catalog_checks() -> list[Check]:
    return [
        check
        for name in CATALOG_COLUMNS
        for check in _primary_key_checks(name, catalog_key(name))
    ]


def _bronze_checks() -> list[Check]:
    return [
        *_not_null_checks("raw_trips", SOURCE_FILE, LOADED_AT),
        *_catalog_checks(),
        *_not_null_checks("bronze_trips", SOURCE_FILE, PERIOD, LOADED_AT),
        *_primary_key_checks("bronze_zones", "location_id"),
    ]


def _silver_checks() -> list[Check]:
    valid = "valid_trips"
    checks = [
        *_not_null_checks("stage_trips", "trip_id", PERIOD),
        AcceptedValues("stage_trips", "rejection_reason", REJECTION_REASONS),
        *_not_null_checks("rejected_trips", "rejection_reason"),
        *_primary_key_checks("silver_zones", "location_id"),
        *_not_null_checks("silver_zones", "borough", "zone"),
        *_primary_key_checks(valid, "trip_id"),
        *_not_null_checks(
            valid, "pickup_datetime", "dropoff_datetime", "trip_duration_minutes"
        ),
        *_not_null_checks(
            valid, "total_amount", "is_fare_reliable", SOURCE_FILE, LOADED_AT
        ),
        *_foreign_key_checks(
            valid, "pickup_location_id", "silver_zones", "location_id"
        ),
        *_foreign_key_checks(
            valid, "dropoff_location_id", "silver_zones", "location_id"
        ),
        *(Expression(valid, name, sql) for name, sql in VALID_TRIP_CONDITIONS.items()),
    ]
    for code, catalog, _ in CODES:
        checks += _foreign_key_checks(valid, code, catalog, catalog_key(catalog))
    return checks


def _gold_checks() -> list[Check]:
    fact = "fct_trips"
    checks = [
        *_primary_key_checks(fact, "trip_id"),
        *_not_null_checks(
            fact, "trip_distance", "trip_duration_minutes", "total_amount"
        ),
        *_not_null_checks(fact, "is_fare_reliable", PERIOD),
        *(Expression(fact, name, sql) for name, sql in FACT_CONDITIONS.items()),
        *_not_null_checks("dim_location", "borough", "zone"),
    ]
    for foreign_key, (dimension, primary_key) in DIMENSION_ROLES.items():
        checks += _foreign_key_checks(fact, foreign_key, dimension, primary_key)
    for dimension, primary_key in dict(DIMENSION_ROLES.values()).items():
        checks += _primary_key_checks(dimension, primary_key)
    return checks


CATALOG_CHECKS = tuple(_catalog_checks())

LAYER_CHECKS = {
    "bronze": tuple(_bronze_checks()),
    "silver": tuple(_silver_checks()),
    "gold": tuple(_gold_checks()),
}

RECONCILIATIONS = (
    Reconciliation(
        "stage_trips",
        "row_counts",
        "bronze_trips",
        reconcile_row_counts,
        count_unaccounted,
    ),
    Reconciliation(
        "fct_trips", "totals", "valid_trips", reconcile_totals, count_differing
    ),
)

ALL_CHECKS = (
    *(check for checks in LAYER_CHECKS.values() for check in checks),
    *RECONCILIATIONS,
)
