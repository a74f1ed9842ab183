"""Tests for streaming jobs with late data, cross-batch duplicates, restarts and batch replays."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterhouse.operators import lookups
from meterhouse.session import with_isolated_session
from meterhouse.streaming import deliveries, ingest, reversals, trips, validation
from meterhouse.streaming.job import PickupPartitionedTable, read_landing_stream
from tests import city
from tests.city import (
    FIRST_LOAD,
    LATER_LOAD,
    list_data_files,
    make_trip,
    values,
    write_month,
)


class SimulatedCrash(Exception):
    """Raised to fail a query after a batch is written but before Spark commits it."""


def run_with_replay(job, stream_df) -> None:
    """Run a job over all available input, forcing Spark to apply its next batch twice."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(job, "apply", apply_and_crash)
        job.start(stream_df).awaitTermination()
    job.start(stream_df).awaitTermination()


@pytest.fixture
def feed(spark, catalogs, tmp_path):
    """Return a function that feeds landing batches to a job, restarting after each and replaying the last."""
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def run_batches(job, *batches: list[dict], validated: bool = True):
        stream_df = read_landing_stream(spark, str(input_dir))
        stream_df = validation.validate(stream_df, catalogs) if validated else stream_df
        for batch_number, rows in enumerate(batches, start=1):
            pq.write_table(
                city.make_arrow_table(rows), input_dir / f"{batch_number}.parquet"
            )
            if batch_number < len(batches):
                job.start(stream_df).awaitTermination()
        run_with_replay(job, stream_df)
        return job

    return run_batches


def test_each_row_is_routed_to_exactly_one_sink(spark, feed, tmp_path):
    job = validation.TripRouter(spark, str(tmp_path))
    feed(
        job,
        [make_trip(), make_trip()],
        [make_trip(), make_trip(total_amount=None), make_trip(_source_file="by hand")],
    )
    assert values(job.outcomes()) == [
        ("2025-01", "accepted", 3, 54),
        ("2025-01", "non_positive_total_amount", 1, None),
        (None, "accepted", 1, 18),
    ]


def test_late_rows_can_trigger_alert(spark, feed, tmp_path):
    job = validation.RejectAlerts(spark, str(tmp_path), window_days=2, min_rows=10)
    first_batch = [
        *[make_trip("2025-03-09 02:30")] * 9,
        make_trip("2025-03-09", 0),
        make_trip("2025-06-01"),
    ]
    feed(
        job,
        first_batch,
        [make_trip("2025-03-10", 0), make_trip(tpep_pickup_datetime=None)],
    )
    assert values(job.windows.read().filter("month(window_start) = 3")) == [
        (datetime(2025, 3, 8), 1, 10, 1, False),
        (datetime(2025, 3, 9), 1, 11, 2, True),
        (datetime(2025, 3, 10), 1, 1, 1, False),
    ]


def test_trip_is_stored_once_and_not_displaced_by_out_of_period_duplicate(
    spark, feed, tmp_path
):
    out_of_period = make_trip(period="2025-02", _loaded_at=LATER_LOAD)
    batches = [
        [out_of_period],
        [make_trip(), make_trip(), make_trip("2026-06-01")],
        [make_trip(), make_trip("2025-01-02")],
    ]
    job = feed(trips.FactAppendJob(spark, str(tmp_path)), *batches)
    assert values(job.read(), "pickup_date_key") == [20250102, 20250115, 20260601]


def test_late_trip_updates_hourly_aggregate(spark, feed, tmp_path):
    dst_gap_trip = make_trip("2025-03-09 02:00")
    first_batch = [
        dst_gap_trip,
        make_trip("2025-03-09 03:00", fare_amount=-4.0),
        make_trip("2026-01-01"),
    ]
    late_batch = [dst_gap_trip, make_trip("2025-03-09 02:59:59.999999")]
    job = feed(trips.ZoneHourlyDemand(spark, str(tmp_path)), first_batch, late_batch)
    expected = [
        (datetime(2025, 3, 9, 2), 1, 2, 36),
        (datetime(2025, 3, 9, 3), 1, 1, None),
        (datetime(2026, 1, 1), 1, 1, 18),
    ]
    assert values(job.read()) == expected
    job.compact(["2025-03-09"])
    assert values(job.read()) == expected and job.summary.read().count() == 3


@pytest.mark.parametrize("kind", [trips.ZoneHourlyDemand, reversals.ReversalMatcher])
def test_late_trip_does_not_read_or_rewrite_other_date_partitions(
    spark, catalogs, tmp_path, kind
):
    job = kind(spark, str(tmp_path))

    def apply_batch(batch_id: int, rows: list[dict]) -> None:
        landing_df = city.make_landing_df(spark, rows)
        is_matcher = kind is reversals.ReversalMatcher
        batch_df = (
            landing_df if is_matcher else validation.validate(landing_df, catalogs)
        )
        job.apply(job.prepare(batch_df), batch_id)

    apply_batch(
        0,
        [
            make_trip(f"2025-01-{day} {hour}:00")
            for day in (14, 15)
            for hour in (10, 11, 12)
        ],
    )
    files_before = list_data_files(job.folder)
    # Corrupt the other day's files so that any read of that partition fails.
    for path in files_before:
        if "2025-01-14" in path:
            Path(path).write_bytes(b"spoiled for the test")
    apply_batch(1, [make_trip("2025-01-15 10:30")])
    assert files_before < list_data_files(job.folder)
    for path in list_data_files(job.folder) - files_before:
        assert "2025-01-15" in path and pq.read_metadata(path).num_rows == 1


def test_stream_supports_isolated_session_config(spark, tmp_path):
    stream_df = read_landing_stream(spark, str(tmp_path))
    isolated_df = with_isolated_session(
        stream_df, {"spark.sql.shuffle.partitions": "1"}
    )
    assert (
        isolated_df.isStreaming
        and isolated_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "1"
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


@pytest.mark.parametrize("by_day", [False, True])
def test_late_trip_merges_activity_sessions_across_partitions(
    spark, feed, tmp_path, by_day
):
    pickups = ["2025-01-31 23:40", "2025-02-01 00:10", "2025-02-01 00:25:00.000001"]
    job = trips.ZoneActivitySessions(spark, str(tmp_path), by_day)
    feed(
        job,
        [make_trip(pickup) for pickup in pickups],
        [make_trip("2025-01-31 23:55"), make_trip(pickups[0])],
    )
    start, end, next_start = map(datetime.fromisoformat, pickups)
    assert values(job.read()) == [(1, start, end, 3), (1, next_start, next_start, 1)]


def test_reversal_is_reported_once_regardless_of_arrival_order(spark, feed, tmp_path):
    def make_charges(*totals: float, **overrides) -> list[dict]:
        return [make_trip(total_amount=total, **overrides) for total in totals]

    null_keys = {"tpep_pickup_datetime": None, "vendorid": None}
    batches = [
        make_charges(1.0, -2.0, 3.0, -3.0, 0.0, 8.0) + make_charges(4.0, **null_keys),
        make_charges(-1.0, -3.0, -9.0),
        make_charges(2.0, 1.0, -0.0) + make_charges(-4.0, **null_keys),
    ]
    job = feed(
        reversals.ReversalMatcher(spark, str(tmp_path)), *batches, validated=False
    )
    assert values(job.read(), "amount") == [1, 2, 3, 4]


def test_watched_files_are_ingested_once(warehouse, source_dir, tmp_path):
    def ingest_available_files():
        query = ingest.watch_folder(
            warehouse.landing, source_dir, str(tmp_path / "progress")
        )
        query.awaitTermination()

    legacy_table = city.make_arrow_table([make_trip(), make_trip()]).select(
        ["vendorid", "total_amount"]
    )
    path = write_month(
        source_dir, "2025-01", legacy_table.rename_columns(["VendorID", "total_amount"])
    )
    Path(f"{path}.tmp").write_bytes(path.read_bytes())
    ingest_available_files()
    backdated_path = write_month(
        source_dir, "2026-01", [make_trip(request_source="app")]
    )
    os.utime(backdated_path, (1e9, 1e9))
    ingest_available_files()
    ingest_available_files()
    select_exprs = [
        "_source_file",
        "vendorid",
        "request_source",
        "_loaded_at IS NOT NULL",
    ]
    assert values(warehouse.landing.read(), *select_exprs) == [
        *[("yellow/yellow_tripdata_2025-01.parquet", 1, None, True)] * 2,
        ("yellow/yellow_tripdata_2026-01.parquet", 1, "app", True),
    ]


def test_ingest_handles_schema_drift_and_continues_past_bad_files(
    spark, warehouse, source_dir, tmp_path
):
    def write_source_file(period: str, passenger_count: object) -> Path:
        return write_month(
            source_dir, period, pa.table({"passenger_count": [passenger_count]})
        )

    job = ingest.FolderIngestJob(warehouse.landing, source_dir, str(tmp_path / "job"))
    arrivals_df = ingest.read_file_arrival_stream(spark, source_dir, files_per_batch=2)
    write_source_file("2025-01", 1)
    write_source_file("2025-02", "two")
    # Simulate a corrupt file.
    write_source_file("2025-03", 3).write_bytes(b"not Parquet")
    job.start(arrivals_df).awaitTermination()
    write_source_file("2025-04", 4.0)
    write_source_file("2025-05", "5.0")
    run_with_replay(job, arrivals_df)
    assert values(warehouse.landing.read(), "passenger_count") == [1, 4, 5]
    statuses = [status for _, status in values(job.loads.read(), "period", "status")]
    assert statuses == ["loaded", "failed", "failed", "loaded", "loaded"]


def test_highest_sequence_delivery_is_kept_per_file(spark, catalogs, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def publish_delivery(sequence: int, rows: list[dict]) -> None:
        path = str(tmp_path / f"delivery-{sequence}.parquet")
        pq.write_table(city.make_arrow_table(rows), path)
        notification = deliveries.DeliveryNotification(
            sequence, rows[0]["_source_file"], path
        )
        deliveries.publish_notification(spark, str(inbox), notification)

    job = deliveries.DeliveryIngestJob(spark, str(tmp_path), catalogs)
    notifications_df = deliveries.read_notification_stream(spark, str(inbox))
    publish_delivery(2, [make_trip(), make_trip()])
    publish_delivery(
        3, [make_trip("2025-02-01", _loaded_at=LATER_LOAD), make_trip(period="2025-02")]
    )
    publish_delivery(4, [make_trip(period="2025-03", _loaded_at=LATER_LOAD)])
    job.start(notifications_df).awaitTermination()
    publish_delivery(
        5, [make_trip("2025-02-01", total_amount=-18.0, _loaded_at=FIRST_LOAD)]
    )
    publish_delivery(1, [make_trip(total_amount=99.0)])
    run_with_replay(job, notifications_df)
    assert [row[1:] for row in values(job.status())] == [
        (2, 1, 1, 18),
        (2, 0, 1, None),
        (1, 0, 1, None),
    ]


def test_large_batch_uses_semi_join_only_for_window_aggregation(
    spark, catalogs, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "broadcast_if_small", lambda df: df)
    plans = []
    original_add = PickupPartitionedTable.add

    def capture_plan_and_add(table, df):
        df.explain()
        plans.append(capsys.readouterr().out)
        original_add(table, df)

    monkeypatch.setattr(PickupPartitionedTable, "add", capture_plan_and_add)
    landing_df = city.make_landing_df(
        spark, [make_trip(), make_trip(), make_trip("2025-01-15 08:30")]
    )
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    batch_df = with_isolated_session(
        validation.validate(landing_df, catalogs), no_broadcast_conf
    )
    job = trips.ZoneHourlyDemand(batch_df.sparkSession, str(tmp_path))
    job.apply(job.prepare(batch_df), 0)
    trips_plan, windows_plan = plans
    assert "LeftSemi" not in trips_plan
    assert windows_plan.index("LeftSemi") < windows_plan.index("HashAggregate")
    assert values(job.read()) == [(datetime(2025, 1, 15, 8), 1, 2, 36)]
