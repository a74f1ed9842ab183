"""Each task processes at most one input split, regardless of trip count. All trips are synthetic."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from meterhouse.plans import queries
from meterhouse.session import copy_session
from meterhouse.sources import splits
from meterhouse.sources.dataset import read_table
from meterhouse.sources.monthly_files import file_name, scan_aligned, source_file
from meterhouse.streaming.job import read_landing_stream
from tests import city
from tests.city import FIRST_LOAD, list_data_files, make_trip

NUM_TRIPS = 4000
MAX_TRIPS_PER_SPLIT = 800


@pytest.fixture
def write_trips(monkeypatch):
    """Return a function that writes a Parquet file spanning many input splits."""
    monkeypatch.setattr(splits, "SPLIT_BYTES", 16 * 1024)
    pickups = (
        datetime(2025, 1, 1) + timedelta(seconds=n**1.7) for n in range(NUM_TRIPS)
    )
    arrow_table = city.make_arrow_table([make_trip(pickup) for pickup in pickups])

    def write(path) -> None:
        path.parent.mkdir(exist_ok=True)
        pq.write_table(arrow_table, path, row_group_size=200)

    return write


def get_partition_sizes(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def assert_partition_sizes_bounded(sizes: list[int]) -> None:
    assert sum(sizes) == NUM_TRIPS and max(sizes) <= MAX_TRIPS_PER_SPLIT


def test_large_micro_batch_is_split(spark, write_trips, tmp_path):
    write_trips(tmp_path / "arrivals" / "1.parquet")
    sizes = []
    writer = read_landing_stream(spark, str(tmp_path / "arrivals")).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: sizes.extend(get_partition_sizes(batch_df))
    )
    writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert_partition_sizes_bounded(sizes)


def test_copy_session_preserves_filesystem_options(spark):
    source_session = spark.newSession()
    source_session.conf.set("fs.example.region", "north")
    assert copy_session(source_session, {}).conf.get("fs.example.region") == "north"


def test_landing_append_sorts_each_split_separately(
    spark, write_trips, warehouse, tmp_path
):
    write_trips(tmp_path / "raw_trips.parquet")
    original_conf = spark.conf.getAll
    raw_df = read_table(spark, str(tmp_path), "raw_trips")
    warehouse.landing.append(raw_df)
    assert_partition_sizes_bounded(
        [pq.read_metadata(path).num_rows for path in list_data_files(warehouse.root)]
    )
    assert raw_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_pending_files_are_split(spark, write_trips, tmp_path):
    write_trips(tmp_path / "trip_files_new.parquet")
    assert_partition_sizes_bounded(
        get_partition_sizes(read_table(spark, str(tmp_path), "trip_files_new"))
    )


def test_derived_layers_read_bounded_splits(spark, write_trips, tmp_path):
    write_trips(tmp_path / "raw_trips.parquet")
    assert_partition_sizes_bounded(
        get_partition_sizes(queries.bronze_trips(spark, str(tmp_path)))
    )


@pytest.mark.parametrize("partitions", [None, [source_file("2025-01")]])
def test_single_task_output_is_read_in_parallel(
    spark, write_trips, warehouse, tmp_path, partitions
):
    write_trips(tmp_path / "trips.parquet")
    warehouse.landing.append(
        spark.read.parquet(str(tmp_path / "trips.parquet")).coalesce(1)
    )
    sizes = get_partition_sizes(warehouse.landing.read(partitions))
    assert sum(sizes) == NUM_TRIPS and max(sizes) < NUM_TRIPS / 2


def test_large_monthly_file_is_split(spark, write_trips, tmp_path):
    write_trips(tmp_path / file_name("2025-01"))
    assert_partition_sizes_bounded(
        get_partition_sizes(scan_aligned(spark, str(tmp_path), FIRST_LOAD).rows)
    )
