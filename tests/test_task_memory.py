"""Per-task memory usage does not grow with table size. All trips are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from meterhouse.audits.amounts import total_vs_components
from meterhouse.operators import duplicates
from meterhouse.plans import silver
from meterhouse.sources import splits
from tests import city
from tests.city import make_trip, values
from tests.metrics import measure_execution_memory
from tests.test_sifting import SIMILAR_TRIPS, UNIQUE_TRIPS
from tests.test_splits import get_partition_sizes


@pytest.fixture
def large(spark, layers_of, tmp_path, monkeypatch):
    """Return layers backed by a Parquet file spanning several input splits."""
    path = tmp_path / "trips.parquet"
    pq.write_table(city.make_arrow_table(UNIQUE_TRIPS + SIMILAR_TRIPS), path)
    monkeypatch.setattr(splits, "SPLIT_BYTES", path.stat().st_size // 8)
    return layers_of([]).using(raw_trips=spark.read.parquet(str(path)))


def test_large_landing_append_does_not_sort(spark, large, warehouse):
    raw_df = large["raw_trips"]
    original_conf = spark.conf.getAll
    assert (
        measure_execution_memory(spark, lambda: warehouse.landing.append(raw_df)) == 0
    )
    assert values(warehouse.landing.read()) == values(raw_df)
    assert spark.conf.getAll == original_conf


def test_write_preserves_rows_when_partitions_exceed_open_file_limit(
    large, warehouse, monkeypatch
):
    monkeypatch.setattr(splits, "MAX_OPEN_FILES", 2)
    assert values(warehouse.landing.replace_all(large["raw_trips"])) == values(
        large["raw_trips"]
    )


def test_append_keeps_input_cached(large, warehouse):
    raw_df = large["raw_trips"].cache()
    warehouse.landing.append(raw_df)
    assert raw_df.storageLevel.useMemory
    raw_df.unpersist()


def test_valid_trips_match_filtered_staging_on_large_table(large):
    expected_df = silver.valid_trips(large.stage(find_hot_trips=False))
    assert values(large["valid_trips"]) == values(expected_df)


def test_ranking_parallelism_scales_with_valid_trip_count(
    spark, large, tmp_path, monkeypatch
):
    monkeypatch.setattr(duplicates, "ROWS_PER_TASK", 1000)
    path = str(tmp_path / "more.parquet")
    pq.write_table(
        city.make_arrow_table([make_trip(seconds=1 + n) for n in range(20_000)]), path
    )
    sizes = get_partition_sizes(
        large.using(raw_trips=spark.read.parquet(path))["valid_trips"]
    )
    assert sum(sizes) == 20_000 and max(sizes) < 2000


def test_hot_key_exceeding_task_size_is_split_despite_small_share(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "SAMPLE_FRACTION", 0.1)
    monkeypatch.setattr(duplicates, "ROWS_PER_TASK", 2000)
    skewed_df = spark.range(60_000).selectExpr("if(id < 3000, 0, id) AS key")
    marked_df = duplicates.mark_duplicates(skewed_df, ["key"], ["key"])
    sizes = get_partition_sizes(marked_df.filter("is_duplicate"))
    assert sum(sizes) == 2999 and max(sizes) < 2000


def test_totals_audit_codegen_stays_within_jit_limit_on_large_table(
    spark, large, capsys
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        total_vs_components(large).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_ranking_parallelism_scales_with_bucket_count(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "ROWS_PER_TASK", 5000)
    monkeypatch.setattr(duplicates, "ROWS_PER_BUCKET", 5000)
    df = spark.range(200_000).selectExpr("id DIV 2 AS key", "id < 100 AS is_small")
    marked_df = duplicates.mark_duplicates(df, ["key"], ["key"], cluster_by="is_small")
    sizes = get_partition_sizes(marked_df.filter("is_duplicate"))
    assert sum(sizes) == 100_000 and max(sizes) < 20_000


def test_ranking_parallelism_scales_with_duplicate_count(
    layers_of, monkeypatch, capsys
):
    monkeypatch.setattr(duplicates, "ROWS_PER_TASK", 1000)
    bronze_df = layers_of([make_trip()])["bronze_trips"]
    replicated_df = bronze_df.crossJoin(bronze_df.sparkSession.range(20_000))
    dropoff = expr("tpep_dropoff_datetime + (id DIV 2) * INTERVAL 1 SECOND")
    duplicate_pairs_df = replicated_df.withColumn(
        "tpep_dropoff_datetime", dropoff
    ).drop("id")
    staged_df = layers_of([]).using(bronze_trips=duplicate_pairs_df).stage_for_write()
    staged_df.explain()
    (num_partitions,) = re.findall(
        r"hashpartitioning\(_trip_high.*, (\d+)\)", capsys.readouterr().out
    )
    assert int(num_partitions) >= 10
    assert staged_df.filter("rejection_reason = 'duplicate'").count() == 10_000


def test_hash_counting_parallelism_scales_with_split_count(
    spark, large, monkeypatch, capsys
):
    original_materialize = duplicates.materialize
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        duplicates, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    staged_df = large.stage_for_write()
    (num_partitions,) = re.findall(
        r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
    )
    assert int(num_partitions) >= 8
    assert staged_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert values(staged_df) == values(large.stage(find_hot_trips=False))
