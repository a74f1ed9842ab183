"""Compare every query that has a SQL equivalent with DuckDB, on the test tables and edge cases."""

import random
from datetime import datetime, timedelta
from importlib import import_module

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterhouse.plans.queries import build_warehouse
from meterhouse.plans.sql import WITH_LAYERS
from tests import city
from tests.comparison import (
    assert_matches_sql,
    get_data_dir,
    list_queries_with_sql,
    run_sql,
)


def _build_test_cases() -> list:
    cases = []
    for package in ("sources", "plans", "quality", "audits", "reports"):
        queries = import_module(f"meterhouse.{package}.queries")
        sql = import_module(f"meterhouse.{package}.sql")
        for name in list_queries_with_sql(queries, sql):
            cases.append(
                pytest.param(
                    getattr(queries, name), getattr(sql, name.upper()), id=name
                )
            )
    return cases


@pytest.mark.parametrize(("query", "sql"), _build_test_cases())
def test_query_matches_sql(spark, query, sql):
    data_dir = get_data_dir("sf0.001")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory, catalogs) -> str:
    """Write an edge-case dataset and return its directory.

    The random trips include nulls, invalid values and duplicates, and have source file names
    with and without a period.
    """
    choice = random.Random(7).choice
    source_files = [
        f"yellow/yellow_tripdata_{name}.parquet"
        for name in ("2025-01 (1)", "2025-13", "x")
    ]
    edge_values = {
        "vendorid": 2**63 - 1,
        "tpep_pickup_datetime": datetime(1500, 2, 3, 4, 5, 6, 7),
        "passenger_count": -0.5,
        "trip_distance": 500.005,
        "ratecodeid": 1.5,
        "store_and_fwd_flag": " y",
        "pulocationid": -1,
        "payment_type": 0,
        "fare_amount": -4.0,
        "tip_amount": 99_999_999.99,
        "total_amount": -18.0,
        "request_source": "é" * 3000,
    }
    rows = []
    for _ in range(400):
        pickup = datetime(2024, 12, 31, 23) + timedelta(
            days=choice([0, 1, 31, 67, 366, 396, 1095])
        )
        row = city.make_trip(
            pickup,
            choice([0, 0.5, 3600, 86_400, 86_401]),
            dolocationid=choice(range(6)),
        )
        row |= {
            name: choice([value, None, *[row[name]] * 12])
            for name, value in edge_values.items()
        }
        for _ in range(choice([1, 1, 3])):
            source_file = choice([*source_files, *[row["_source_file"]] * 6])
            loaded_at = choice([city.FIRST_LOAD, city.LATER_LOAD])
            rows.append(row | {"_source_file": source_file, "_loaded_at": loaded_at})

    data_dir = tmp_path_factory.mktemp("odd")
    pq.write_table(city.make_arrow_table(rows), data_dir / "raw_trips.parquet")
    for name, catalog_df in catalogs.items():
        pq.write_table(catalog_df.toArrow(), data_dir / f"{name}.parquet")
    edits = [
        *[(1, "zone_lookup", "put", 0), (1, "zone_lookup", "drop", 3)],
        (1, "rate_codes", "drop", 2),
        *[(2, "meter_vendors", "drop", 1), (2, "meter_vendors", "put", 1)],
        *[
            (2, "payment_types", "drop", 5),
            (2, "zone_lookup", "DROP", 1),
            (2, None, "drop", 1),
        ],
        *[(3, "zone_lookup", "put", None), (None, "zone_lookup", "drop", 1)],
        (4, "meter_vendors", "put", 2**63 - 1),
    ]
    columns = dict(zip(["proposal_id", "catalog", "action", "code"], zip(*edits)))
    edits_with_ids = {
        "edit_id": range(len(edits)),
        **columns,
        "new_name": ["New"] * len(edits),
    }
    pq.write_table(pa.table(edits_with_ids), data_dir / "catalog_edits.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [case for case in _build_test_cases() if "trip_files" not in case.values[1]],
)
def test_query_matches_sql_on_edge_cases(spark, odd_folder, query, sql):
    assert_matches_sql(query(spark, odd_folder), sql, odd_folder)


def test_warehouse_row_counts_match_sql(spark):
    data_dir = get_data_dir("sf0.001")
    count_sql = f"{WITH_LAYERS} SELECT count(*) AS n, count(rejection_reason) AS rejected FROM staged"
    (expected,) = run_sql(count_sql, data_dir).to_pylist()
    row_counts = {
        row.relation: row.row_count
        for row in build_warehouse(spark, data_dir).collect()
    }
    assert len(row_counts) == 13
    assert row_counts["bronze_trips"] == row_counts["stage_trips"] == expected["n"]
    assert row_counts["rejected_trips"] == expected["rejected"]
    assert (
        row_counts["valid_trips"]
        == row_counts["fct_trips"]
        == expected["n"] - expected["rejected"]
    )
    assert (row_counts["dim_date"], row_counts["dim_time"]) == (1095, 1440)
