"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter
from pathlib import Path

import pytest

from meterhouse.audits import copies, profiles
from meterhouse.operators import duplicates
from meterhouse.plans import silver
from meterhouse.plans.incremental import incremental_slice
from meterhouse.plans.layers import Layers
from meterhouse.plans.star import star_join
from meterhouse.reports import revenue
from tests import city
from tests.city import list_data_files, make_trip
from tests.comparison import get_data_dir


@pytest.fixture
def layers(spark):
    return Layers.of_folder(spark, get_data_dir("sf0.001"))


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_staging_shuffles_once_and_broadcasts_the_catalogs(layers, explain):
    plan = explain(layers["stage_trips"])
    assert count_shuffles(plan) == 1
    assert plan.count("BroadcastHashJoin") == 5
    assert not re.search("Python|SortMergeJoin|NestedLoop|Cartesian", plan)


def test_clustered_staging_reshuffles_only_out_of_period_rows(layers, explain):
    assert count_shuffles(explain(layers.stage(cluster_by=silver.MONTH_OF_PICKUP))) == 1
    plan = explain(layers.stage(cluster_by="_source_period"))
    assert count_shuffles(plan) == 2
    assert re.search(
        r"Filter .*NOT \(substring", plan.partition("REBALANCE_PARTITIONS")[2]
    )


def test_period_is_written_as_one_file_plus_one_for_out_of_period_rows(
    layers, warehouse
):
    warehouse.update_staged(layers)
    files_per_partition = Counter(
        Path(path).parent for path in list_data_files(warehouse.root)
    )
    assert max(files_per_partition.values()) == 2


def test_large_cluster_is_ranked_in_multiple_buckets(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "ROWS_PER_BUCKET", 2000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(60_000).selectExpr("id DIV 2 AS key", "id < 100 AS is_small")
    marked = duplicates.mark_duplicates(df, ["key"], ["key"], cluster_by="is_small")
    rows = marked.selectExpr(
        "is_small", "spark_partition_id() AS task", "is_duplicate"
    ).collect()
    assert sum(row.is_duplicate for row in rows) == 30_000
    assert Counter(is_small for is_small, _ in {row[:2] for row in rows}) == {
        True: 1,
        False: 4,
    }


def test_out_of_period_audit_filters_trips_before_shuffling(layers, explain):
    _, _, before_shuffles = explain(copies.out_of_period_rows(layers)).rpartition(
        " Exchange "
    )
    assert re.search("BroadcastHashJoin .*LeftSemi", before_shuffles)


def test_audit_sample_shuffles_trips_once_without_checkpointing(spark, layers, explain):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    sample = profiles.stratified_audit_sample(layers)
    sampled_rows = sample.collect()
    final_plan = explain(sample).partition("Initial Plan")[0]
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\([^)]*(?:trip_id|_high)", final_plan
            )
        )
        == 1
    )
    assert list_data_files(checkpoint_dir) == files_before
    stored = layers.using(stage_trips=layers["stage_trips"])
    assert set(profiles.stratified_audit_sample(stored).collect()) == set(sampled_rows)


def test_valid_trips_are_partially_deduplicated_before_shuffle(layers, explain):
    _, _, before_shuffle = explain(layers["valid_trips"]).partition(
        "Exchange hashpartitioning"
    )
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_star_join_adds_no_shuffle_with_auto_broadcast_disabled(spark, layers, explain):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert count_shuffles(explain(star_join(layers))) == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_codegen_methods_stay_below_jit_size_limit(spark, layers, explain):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (
            layers.conformed_trips(),
            layers["stage_trips"],
            layers["fct_trips"],
        ):
            sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
            assert 0 < max(map(int, sizes)) < 8000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_stored_table_scans_prune_partitions_and_columns(
    spark, warehouse, layers_of, explain
):
    warehouse.landing.append(
        city.make_landing_df(spark, [make_trip(), make_trip("2025-02-01")])
    )
    sources = layers_of([]).using(raw_trips=warehouse.landing.read())
    warehouse.update_trips(sources)
    stored = warehouse.layers()

    for relation in ("bronze_trips", "valid_trips", "fct_trips"):
        plan = explain(incremental_slice(stored[relation], ["2025-02"]), "formatted")
        assert re.search(r"PartitionFilters: \[.*2025-02", plan)
    assert count_shuffles(explain(stored.derive("fct_trips"))) == 0

    report = revenue.revenue_by_borough_month(
        sources.using(fct_trips=stored["fct_trips"])
    )
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(pickup.*)>", explain(report, "formatted")
    )
    expected_columns = [
        "pickup_date_key",
        "pickup_location_key",
        "is_fare_reliable",
        "total_amount",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected_columns
    assert stored.reusable(stored["fct_trips"]) is stored["fct_trips"]
