"""Synthetic city data for tests: lookup tables and trip records that are valid by default."""

import csv
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterhouse.schemas import CATALOG_COLUMNS, FILE_COLUMNS, LANDING_COLUMNS, to_ddl
from meterhouse.sources.monthly_files import file_name, source_file

FIRST_LOAD = datetime(2026, 7, 1, tzinfo=UTC)
LATER_LOAD = datetime(2026, 8, 1, tzinfo=UTC)

CATALOGS = {
    "zone_lookup": [
        (1, "North", "Market Square", "Inner"),
        (2, " North ", "Old Harbour", "Inner"),
        (3, "South", "Lakeside AIRPORT", "Outer"),
        (4, "South", "Mill Lane", "Airports"),
        (5, "N/A", "", None),
    ],
    "meter_vendors": [(1, "Brass Meters"), (2, "Tin Meters"), (99, "Unlisted")],
    "rate_codes": [(1, "Metered"), (2, "Flat"), (99, "Unlisted")],
    "payment_types": [(0, "Quote"), (1, "Card"), (2, "Cash"), (5, "Not stated")],
    "holidays": [(date(2025, 1, 1), "New Year"), (date(2025, 1, 18), None)],
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_trip(
    pickup: str | datetime = "2025-01-15 08:00",
    seconds: float = 900,
    period: str | None = None,
    **overrides: object,
) -> dict:
    """Build a landing row. Defaults to three miles from zone 1 to 2 in the pickup month's file."""
    pickup_time = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    row = {
        name: 0.0 for name, sql_type in FILE_COLUMNS.items() if sql_type == "double"
    } | {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time + timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 3.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 15.0,
        "tip_amount": 3.0,
        "total_amount": 18.0,
        "request_source": None,
        "_source_file": source_file(period or f"{pickup_time:%Y-%m}"),
        "_loaded_at": FIRST_LOAD,
    }
    assert overrides.keys() <= row.keys()
    return row | overrides


def make_arrow_table(
    rows: list[dict], columns: dict[str, str] = LANDING_COLUMNS
) -> pa.Table:
    """Build an Arrow table with exactly the given columns and types."""
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_landing_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the landing schema."""
    return spark.createDataFrame(make_arrow_table(rows), to_ddl(LANDING_COLUMNS))


def make_catalog_df(spark: SparkSession, catalog: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named lookup table."""
    columns = CATALOG_COLUMNS[catalog]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(records, columns), to_ddl(columns))


def write_month(directory: str, period: str, rows: list[dict] | pa.Table) -> Path:
    """Write a month of source data as a single Parquet file and return its path."""
    path = Path(directory) / file_name(period)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(rows, FILE_COLUMNS),
        path,
    )
    return path


def write_catalogs(directory: str | Path, **overrides: list[tuple]) -> None:
    """Write the lookup tables as CSV files."""
    for catalog, rows in (CATALOGS | overrides).items():
        with open(
            Path(directory) / f"{catalog}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file).writerows([CATALOG_COLUMNS[catalog], *rows])


def values(df: DataFrame, *expressions: str) -> list:
    """Collect the values of one SQL expression, or tuples for several, sorted with nulls last."""
    rows = [tuple(row) for row in df.selectExpr(*expressions or "*").collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def list_data_files(directory: str) -> set[str]:
    """Return the Parquet part files under a directory. A rewritten file gets a new name."""
    return {str(path) for path in Path(directory).rglob("part-*.parquet")}
