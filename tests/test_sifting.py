"""Tests that staging for a write ranks only duplicate candidates. All trips are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from meterhouse.operators import duplicates
from meterhouse.plans import silver
from meterhouse.settings import Settings
from meterhouse.streaming import deliveries
from tests import city
from tests.city import LATER_LOAD, list_data_files, make_trip, values

UNIQUE_TRIPS = [
    *(make_trip(f"2025-03-{day}") for day in range(10, 20)),
    make_trip(total_amount=-18.0),
]
SIMILAR_TRIPS = [
    make_trip(),
    make_trip(total_amount=18.004, store_and_fwd_flag=" n"),
    make_trip(extra=None),
    make_trip("2025-02-01"),
    make_trip("2025-02-01", period="2025-03", _loaded_at=LATER_LOAD),
    *[make_trip(vendorid=None, _source_file="by hand")] * 3,
    *[make_trip(tpep_pickup_datetime=None, total_amount=None)] * 2,
]


@pytest.fixture
def ranked_rows(monkeypatch) -> list[int]:
    """Record the input row count of each `silver.mark_copies` call."""
    counts = []
    original_mark_copies = silver.mark_copies

    def mark_copies_spy(bronze, *args, **kwargs):
        counts.append(bronze.count())
        return original_mark_copies(bronze, *args, **kwargs)

    monkeypatch.setattr(silver, "mark_copies", mark_copies_spy)
    return counts


def test_full_refresh_ranks_only_duplicate_candidates(
    layers_of, warehouse, ranked_rows
):
    warehouse.update_trips(layers_of(UNIQUE_TRIPS + SIMILAR_TRIPS), full_refresh=True)
    assert ranked_rows == [len(SIMILAR_TRIPS)]
    assert warehouse.layers()["stage_trips"].count() == len(
        UNIQUE_TRIPS + SIMILAR_TRIPS
    )
    assert warehouse.layers()["fct_trips"].count() == 13


@pytest.mark.parametrize(
    ("within_period", "exceeded"),
    [
        (False, None),
        (True, None),
        (False, "MAX_SIFTED_HASHES"),
        (False, "MAX_PLAIN_COPIES"),
    ],
)
def test_prefiltering_does_not_change_staged_rows(
    layers_of, monkeypatch, within_period, exceeded
):
    if exceeded:
        monkeypatch.setattr(duplicates, exceeded, 1)
    layers = layers_of(
        UNIQUE_TRIPS + SIMILAR_TRIPS, Settings(rank_within_period=within_period)
    )
    assert values(layers.stage_for_write()) == values(
        layers.stage(find_hot_trips=False)
    )


def test_delivery_is_prefiltered_and_written_with_zstd(
    spark, catalogs, tmp_path, ranked_rows
):
    rows = [make_trip(), make_trip(), make_trip("2025-01-16")]
    path = str(tmp_path / "delivery.parquet")
    pq.write_table(city.make_arrow_table(rows), path)
    inbox = str(tmp_path / "inbox")
    deliveries.publish_notification(
        spark, inbox, deliveries.DeliveryNotification(1, rows[0]["_source_file"], path)
    )
    job = deliveries.DeliveryIngestJob(spark, str(tmp_path), catalogs)
    job.start(deliveries.read_notification_stream(spark, inbox)).awaitTermination()
    assert ranked_rows == [2]
    assert values(job.status(), "valid", "rejected") == [(2, 1)]
    footers = map(pq.read_metadata, list_data_files(job.fact.path))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_restaging_ranks_cross_period_duplicate_candidates(
    layers_of, warehouse, ranked_rows
):
    layers = layers_of([*SIMILAR_TRIPS, make_trip("2025-02-02")])
    warehouse.update_staged(layers)
    warehouse.update_staged(layers, restage=["2025-02"])
    assert ranked_rows == [len(SIMILAR_TRIPS), 2]
    restaged = warehouse.tables["stage_trips"].read(["2025-02"])
    assert values(restaged, "rejection_reason") == ["duplicate", None]


def test_marking_duplicate_candidates_does_not_rescan_source(spark):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads = udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    df = spark.range(100).filter(count_reads("id")).selectExpr("greatest(id, 2) AS key")
    candidates = duplicates.split_duplicate_candidates(df, ["key"]).repeated
    rows_read.value = 0
    marked = duplicates.mark_duplicates(candidates, ["key"], ["key"])
    assert values(marked, "is_duplicate") == [False, True, True]
    assert rows_read.value == 0
