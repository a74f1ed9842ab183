"""Schemas of all warehouse inputs, declared as ``name: SQL type`` mappings."""

from collections.abc import Mapping

SOURCE_FILE = "_source_file"
PERIOD = "_source_period"
LOADED_AT = "_loaded_at"

# Columns of a published trip file. The types are wide enough for every known schema version.
FILE_COLUMNS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
    "request_source": "string",
}

LANDING_COLUMNS = {**FILE_COLUMNS, SOURCE_FILE: "string", LOADED_AT: "timestamp"}

# The first column of each catalog is its primary key.
CATALOG_COLUMNS = {
    "zone_lookup": {
        "location_id": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
    "meter_vendors": {"vendor_id": "bigint", "vendor_name": "string"},
    "rate_codes": {"rate_code_id": "bigint", "rate_code_name": "string"},
    "payment_types": {"payment_type_id": "bigint", "payment_type_name": "string"},
    "holidays": {"holiday_date": "date", "holiday_name": "string"},
}


def catalog_key(catalog: str) -> str:
    """Return the name of a catalog's primary key column."""
    return next(iter(CATALOG_COLUMNS[catalog]))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
