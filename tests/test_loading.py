"""Tests for loading monthly files, catalogs and the landing table, using files on disk."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterhouse.schemas import FILE_COLUMNS, LANDING_COLUMNS
from meterhouse.sources import landing, monthly_files
from meterhouse.sources.catalogs import PUBLISHED_NAMES, read_catalog
from meterhouse.sources.errors import SPARK_ERRORS
from tests import city
from tests.city import (
    FIRST_LOAD,
    LATER_LOAD,
    list_data_files,
    make_trip,
    values,
    write_month,
)


def make_source_table(**columns: pa.Array) -> pa.Table:
    """Build a one-row source table, adding or replacing the given columns (case-insensitive)."""
    table = city.make_arrow_table([make_trip()], FILE_COLUMNS)
    table = table.drop_columns(
        [name.lower() for name in columns if name.lower() in FILE_COLUMNS]
    )
    for name, column in columns.items():
        table = table.add_column(0, name, column)
    return table


def statuses(loads):
    return [(load.period, load.status, load.rows_loaded) for load in loads]


def test_init_landing_creates_empty_table_with_schema(warehouse):
    landing.init_landing(warehouse.landing)
    assert warehouse.landing.read().dtypes == list(LANDING_COLUMNS.items())
    assert warehouse.landing.read().count() == 0


def test_scan_handles_schema_drift(spark, source_dir):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    legacy_table = make_source_table(
        VendorID=pa.array([2], pa.int32()), passenger_count=pa.array([3])
    )
    write_month(source_dir, "2025-01", legacy_table.drop_columns("request_source"))
    write_month(
        source_dir,
        "2025-02",
        make_source_table(passenger_count=pa.array(["-4.0"]), note=[["x"]]),
    )
    utc_pickups = pa.array([dst_gap_time], pa.timestamp("us", "UTC"))
    path = write_month(
        source_dir,
        "2025-03",
        make_source_table(tpep_pickup_datetime=utc_pickups, vendorid=[[4.0]]),
    )
    Path(f"{path}.tmp").write_bytes(path.read_bytes())

    scan = monthly_files.scan_aligned(spark, source_dir, FIRST_LOAD)
    assert scan.given_up == {}
    assert scan.rows.dtypes == list(LANDING_COLUMNS.items())
    default_pickup = make_trip()["tpep_pickup_datetime"]
    columns = ["_source_file", "vendorid", "passenger_count", "tpep_pickup_datetime"]
    assert values(scan.rows, *columns) == [
        ("yellow/yellow_tripdata_2025-01.parquet", 2, 3.0, default_pickup),
        ("yellow/yellow_tripdata_2025-02.parquet", 1, -4.0, default_pickup),
        ("yellow/yellow_tripdata_2025-03.parquet", 4, 1.0, dst_gap_time),
    ]


def test_part_files_with_different_schemas_preserve_values(spark, source_dir):
    without_source = make_source_table().drop_columns("request_source")
    with_source = make_source_table(Request_Source=[["app"]])
    parts_by_period = {
        "2025-01": [without_source, with_source],
        "2025-02": [
            without_source,
            make_source_table(passenger_count=pa.array([3]), request_source=[["call"]]),
        ],
        "2025-03": [without_source, make_source_table(passenger_count=[["two"]])],
    }
    for period, parts in parts_by_period.items():
        period_dir = Path(source_dir) / monthly_files.file_name(period)
        period_dir.mkdir()
        for index, part in enumerate(parts):
            pq.write_table(part, period_dir / f"part-{index}.parquet")
    scan = monthly_files.scan_aligned(spark, source_dir, FIRST_LOAD)
    assert list(scan.given_up) == [monthly_files.file_name("2025-03")]
    actual = values(scan.rows, "passenger_count", "request_source")
    assert actual == [(1, "app"), (1, None), (1, None), (3, "call")]


def test_file_with_invalid_value_is_skipped_and_reported(spark, source_dir):
    raw_values = ["n/a", "1,0", "1e3", " 1", "1\n", "1.", "", "NaN", "١", "99", None]
    for month, raw_value in enumerate(raw_values, start=1):
        table = make_source_table(ratecodeid=pa.array([raw_value], pa.string()))
        write_month(source_dir, f"2025-{month:02d}", table)
    scan = monthly_files.scan_aligned(spark, source_dir, FIRST_LOAD)
    assert sorted(scan.given_up) == [
        f"yellow_tripdata_2025-0{n}.parquet" for n in range(1, 10)
    ]
    assert values(scan.rows, "ratecodeid") == [99.0, None]


def test_reload_overwrites_only_the_target_period(warehouse, source_dir):
    write_month(source_dir, "2025-01", [make_trip(), make_trip()])
    write_month(source_dir, "2025-02", [make_trip()])
    landing.backfill(warehouse.landing, source_dir, ["2025-01", "2025-02"], FIRST_LOAD)
    february_files = {
        path for path in list_data_files(warehouse.landing.path) if "2025-02" in path
    }

    load = landing.ingest_period(warehouse.landing, source_dir, "2025-01", LATER_LOAD)
    assert statuses([load]) == [("2025-01", "loaded", 2)]
    load_times = [
        FIRST_LOAD.timestamp(),
        LATER_LOAD.timestamp(),
        LATER_LOAD.timestamp(),
    ]
    assert values(warehouse.landing.read(), "unix_seconds(_loaded_at)") == load_times
    assert february_files and february_files <= list_data_files(warehouse.landing.path)

    write_month(source_dir, "2025-01", [])
    load = landing.ingest_period(warehouse.landing, source_dir, "2025-01")
    assert statuses([load]) == [("2025-01", "loaded", 0)]
    assert warehouse.landing.read().count() == 1


def test_failed_periods_keep_existing_rows_and_do_not_block_backfill(
    warehouse, source_dir
):
    periods = landing.period_range("2025-01", "2025-04")
    paths = [write_month(source_dir, period, [make_trip()]) for period in periods]
    landing.backfill(warehouse.landing, source_dir, periods, FIRST_LOAD)

    # Simulate corruption: a non-Parquet file, and a file with corrupt pages but a valid footer.
    paths[0].write_bytes(b"not Parquet")
    valid_bytes = paths[1].read_bytes()
    paths[1].write_bytes(valid_bytes[:4] + b"\xff" * 200 + valid_bytes[204:])
    write_month(
        source_dir, "2025-03", make_source_table(passenger_count=pa.array(["two"]))
    )
    write_month(source_dir, "2025-04", [make_trip()] * 3)

    loads = landing.backfill(
        warehouse.landing, source_dir, [*periods, "2025-05", "2025-13"]
    )
    assert statuses(loads) == [
        *((period, "failed", 0) for period in periods[:3]),
        ("2025-04", "loaded", 3),
        ("2025-05", "missing", 0),
        ("2025-13", "refused", 0),
    ]
    assert warehouse.landing.read().count() == 6
    assert list(landing.rows_loaded(warehouse.landing, periods).values()) == [
        1,
        1,
        1,
        3,
    ]


@pytest.mark.parametrize(
    "period", ["2025-13", "2025-1", "1999-01", "2025-01\n", "../2025-01"]
)
def test_malformed_period_is_rejected_before_any_write(warehouse, period):
    with pytest.raises(ValueError):
        landing.ingest_period(warehouse.landing, "nowhere", period)
    assert not Path(warehouse.root).exists()


def test_period_range_crosses_years():
    assert landing.period_range("2025-11", "2026-01") == [
        "2025-11",
        "2025-12",
        "2026-01",
    ]


def test_default_periods_include_expected_and_published_periods(spark, source_dir):
    for period in ("2024-12", "2025-03", "2027-13"):
        write_month(source_dir, period, [])
    assert landing.get_default_periods(spark, source_dir) == landing.period_range(
        "2024-12", "2026-08"
    )


def test_catalogs_support_alternate_file_names_and_headers(spark, tmp_path):
    csv_text = "location_id,borough,zone,service_zone\n7,North,Quay,Inner\n"
    (tmp_path / "taxi_zone_lookup.csv").write_text(csv_text)
    zones = read_catalog(spark, str(tmp_path), "zone_lookup", PUBLISHED_NAMES)
    assert values(zones, "location_id", "zone_name") == [(7, "Quay")]


def test_catalog_strings_round_trip(spark, source_dir):
    names = [
        " padded ",
        "a, b",
        'say "hi"',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "Zürich 配車",
        "N/A",
    ]
    city.write_catalogs(
        source_dir, meter_vendors=list(enumerate([*names, "#1", "", None]))
    )
    actual = values(read_catalog(spark, source_dir, "meter_vendors"))
    assert actual == list(enumerate([*names, "#1", None, None]))


def test_catalog_type_mismatch_raises(spark, source_dir):
    city.write_catalogs(source_dir, rate_codes=[("one", "Metered")])
    with pytest.raises(SPARK_ERRORS):
        read_catalog(spark, source_dir, "rate_codes")
