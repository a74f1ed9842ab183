"""Helpers for comparing Spark results with DuckDB results on the same data."""

import math
import os
from collections.abc import Collection
from datetime import datetime
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def list_queries_with_sql(
    query_module: ModuleType, sql_module: ModuleType
) -> list[str]:
    """Return the names of queries that have a matching statement in the SQL module."""
    return [
        name
        for name in vars(query_module)
        if name.islower() and hasattr(sql_module, name.upper())
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    df: DataFrame,
    sql: str,
    data_dir: str,
    ignore_columns: Collection[str] = ("trip_id",),
) -> None:
    """Assert that columns and rows match the SQL result, ignoring row order and float rounding."""
    actual = df.drop(*ignore_columns).toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize_timestamp(value: object) -> object:
        if isinstance(value, datetime) and value.tzinfo:
            return value.replace(tzinfo=None) - value.utcoffset()
        return value

    rows = zip(
        *(
            [normalize_timestamp(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
