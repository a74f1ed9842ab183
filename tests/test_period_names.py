"""Tests for parsing the period from a source file name. All trips and names are synthetic."""

from meterhouse.plans import bronze
from tests import city
from tests.city import make_trip, values

FILE_NAMES = [
    "yellow/yellow_tripdata_2025-01.parquet",
    "yellow/yellow_tripdata_12025-134.parquet",
    "yellow/yellow_tripdata_für 2025-02 und 2025-03",
    "yellow/yellow_tripdata_2025-1.parquet",
    "yellow/yellow_tripdata_",
    "2024-12/yellow/yellow_tripdata_2025-01.parquet",
    "green/2025-04.parquet",
    "",
    None,
]


def test_source_period_is_first_match_in_file_name(spark):
    landing_df = city.make_landing_df(
        spark, [make_trip(_source_file=name) for name in FILE_NAMES]
    )
    actual = values(bronze.bronze_trips(landing_df), "_source_file", "_source_period")
    assert dict(actual) == {name: bronze.parse_period(name) for name in FILE_NAMES}


def test_period_regex_skips_standard_file_prefix(spark, monkeypatch):
    monkeypatch.setattr(bronze, "PERIOD_IN_NAME", ".+")
    bronze_df = bronze.bronze_trips(
        city.make_landing_df(spark, [make_trip(_source_file=FILE_NAMES[0])])
    )
    assert values(bronze_df, "_source_period") == ["2025-01.parquet"]
