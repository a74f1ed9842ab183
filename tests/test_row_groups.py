"""Row groups are not splittable, so scan tasks must not buffer them. All trips are synthetic."""

import pyarrow.parquet as pq
import pytest

from meterhouse.audits.amounts import total_vs_components
from meterhouse.operators import duplicates
from meterhouse.plans.layers import Layers
from meterhouse.session import copy_session
from meterhouse.sources import splits
from tests import city
from tests.city import make_trip, values
from tests.metrics import (
    measure_shuffle_stage_memory,
    count_rows_written_per_task,
    collect_stage_metrics,
)

NUM_TRIPS = 20_000
NUM_COPIES = 100
NUM_MIXED_TRIPS = 1200


@pytest.fixture(scope="module")
def one_row_group(catalogs, tmp_path_factory):
    """Create a data directory with all trips, including a few duplicates, in one row group."""
    directory = tmp_path_factory.mktemp("row_group")
    trips = [make_trip(seconds=1 + n) for n in range(NUM_TRIPS)]
    pq.write_table(
        city.make_arrow_table(trips + trips[:NUM_COPIES]),
        directory / "raw_trips.parquet",
    )
    for name, df in catalogs.items():
        df.write.parquet(str(directory / f"{name}.parquet"))
    return directory


@pytest.fixture
def data_dir(one_row_group, monkeypatch) -> str:
    """Return the `one_row_group` path, with the split size set to an eighth of the row group."""
    size = (one_row_group / "raw_trips.parquet").stat().st_size
    monkeypatch.setattr(splits, "SPLIT_BYTES", size // 8)
    return str(one_row_group)


@pytest.fixture
def mixed_months(spark, one_row_group, tmp_path, monkeypatch):
    """Return a factory for layers over one row group of interleaved months, too large to sort."""
    session = copy_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    monkeypatch.setattr(splits, "MAX_SORTED_ROWS", NUM_MIXED_TRIPS // 2)

    def make_layers(num_months: int) -> Layers:
        days = [f"{2020 + n // 12}-{1 + n % 12:02d}-15" for n in range(num_months)]
        trips = [
            make_trip(days[n % num_months], seconds=1 + n)
            for n in range(NUM_MIXED_TRIPS - 1)
        ]
        path = tmp_path / "mixed.parquet"
        pq.write_table(city.make_arrow_table(trips + trips[:1]), path)
        monkeypatch.setattr(splits, "SPLIT_BYTES", path.stat().st_size // 2)
        landing_df = session.read.parquet(str(path))
        return Layers.of_folder(session, str(one_row_group)).using(raw_trips=landing_df)

    return make_layers


def test_valid_trips_are_not_sorted_in_scan_stage(spark, data_dir):
    valid_df = Layers.of_folder(spark, data_dir)["valid_trips"]
    assert measure_shuffle_stage_memory(spark, valid_df.count, NUM_TRIPS) == 0
    assert valid_df.count() == NUM_TRIPS


def test_row_group_with_many_months_is_written_by_multiple_tasks(
    mixed_months, warehouse
):
    landing_df = mixed_months(splits.MAX_OPEN_FILES)["raw_trips"]
    warehouse.landing.append(landing_df)
    assert max(count_rows_written_per_task(warehouse.root)) <= NUM_MIXED_TRIPS // 2
    assert values(warehouse.landing.read()) == values(landing_df)


def test_row_group_below_open_file_limit_is_written_by_scan_task(
    mixed_months, warehouse
):
    warehouse.landing.append(mixed_months(splits.MAX_OPEN_FILES - 1)["raw_trips"])
    assert count_rows_written_per_task(warehouse.root) == [NUM_MIXED_TRIPS]


def test_valid_trips_are_not_buffered_with_hundreds_of_tasks(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(duplicates, "ROWS_PER_TASK", NUM_TRIPS // 400)
    valid_df = Layers.of_folder(spark, data_dir)["valid_trips"]
    counts = []
    assert (
        measure_shuffle_stage_memory(
            spark, lambda: counts.append(valid_df.count()), NUM_TRIPS
        )
        == 0
    )
    assert counts == [NUM_TRIPS]


def test_audit_does_not_buffer_trips_with_many_shuffle_partitions(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(duplicates, "ROWS_PER_TASK", NUM_TRIPS // 10)
    session = copy_session(spark, {"spark.sql.shuffle.partitions": "400"})
    audit = total_vs_components(Layers.of_folder(session, data_dir))
    rows = []
    assert (
        measure_shuffle_stage_memory(
            spark, lambda: rows.extend(audit.collect()), NUM_TRIPS
        )
        == 0
    )
    assert [(row.trips, row.net_gap) for row in rows] == [(NUM_TRIPS, 0)]


def test_staging_does_not_aggregate_hashes_in_scan_stage(spark, data_dir):
    layers = Layers.of_folder(spark, data_dir)
    staged = []
    assert (
        measure_shuffle_stage_memory(
            spark, lambda: staged.append(layers.stage_for_write()), NUM_TRIPS
        )
        == 0
    )
    reason_counts = staged[0].groupBy("rejection_reason").count()
    assert dict(reason_counts.collect()) == {None: NUM_TRIPS, "duplicate": NUM_COPIES}


@pytest.mark.parametrize("max_listed", [0, 10])
def test_hot_hash_duplicates_are_not_shuffled_to_one_task(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(splits, "SPLIT_BYTES", 400_000)
    monkeypatch.setattr(duplicates, "MAX_LISTED_HOT_KEYS", max_listed)
    df = spark.range(200_000).selectExpr("if(id < 1000, id % 990, NULL) AS key")
    results = []
    stages = collect_stage_metrics(
        spark,
        lambda: results.append(duplicates.split_duplicate_candidates(df, ["key"])),
    )
    (candidate_split,) = results
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 1000
    assert (candidate_split.single.count(), candidate_split.repeated.count()) == (
        980,
        199_020,
    )
    assert candidate_split.may_be_hot


def test_row_group_with_many_months_is_staged_by_multiple_tasks(
    mixed_months, warehouse
):
    layers = mixed_months(splits.MAX_OPEN_FILES)
    warehouse.update_staged(layers)
    assert max(count_rows_written_per_task(warehouse.root)) <= NUM_MIXED_TRIPS // 2
    assert values(warehouse.layers()["stage_trips"]) == values(
        layers.stage(find_hot_trips=False)
    )


def test_hashes_are_not_buffered_with_hundreds_of_splits(spark, data_dir, monkeypatch):
    layers = Layers.of_folder(spark, data_dir)
    layers = layers.using(raw_trips=layers["raw_trips"])
    monkeypatch.setattr(splits, "SPLIT_BYTES", splits.SPLIT_BYTES // 40)
    assert measure_shuffle_stage_memory(spark, layers.stage_for_write, NUM_TRIPS) == 0
