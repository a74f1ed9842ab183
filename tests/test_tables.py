"""Tests for partitioned tables, incremental updates by period and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from meterhouse.operators.frames import create_literal_df
from meterhouse.plans.incremental import find_changed_periods, update_periods
from meterhouse.sources import filesystem, scratch
from meterhouse.sources.errors import SPARK_ERRORS
from meterhouse.sources.tables import PartitionedTable, Table, IncompleteWriteError
from tests.city import list_data_files, values

COLUMNS = {"_source_period": "string", "_loaded_at": "int", "value": "int"}


def unchanged(rows):
    return rows


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "table"), "_source_period")


@pytest.fixture
def source(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "source"), "_source_period")


@pytest.fixture
def rows(spark):
    return lambda *rows: create_literal_df(spark, COLUMNS, rows)


def test_specified_partitions_are_overwritten_or_cleared(table, rows):
    special_chars = "a/b c%2F=d\t\"#'*:?\\^é&+,;<>|~"
    table.replace_all(
        rows(("kept", 1, 1), ("new", 1, 2), (special_chars, 1, 3), (None, 1, 4))
    )
    table.replace_partitions(
        rows(("new", 2, 5)), ["new", special_chars, None, "absent"]
    )
    assert values(table.read()) == [("kept", 1, 1), ("new", 2, 5)]
    assert values(table.replace_all(rows((special_chars, 3, 6)))) == [
        (special_chars, 3, 6)
    ]


def test_read_returns_only_requested_partitions(table, rows):
    table.replace_all(rows(("a/b", 1, 1), ("c", 1, 2), (None, 1, 3)))
    assert values(table.read(["a/b", None, "absent"])) == [("a/b", 1, 1), (None, 1, 3)]
    assert values(table.read([])) == []


def test_overwrite_rejects_directory_with_unrelated_files(spark, table, rows):
    unrelated_file = Path(table.path) / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not a table")
    for target_table in (table, Table(spark, table.path)):
        with pytest.raises(FileExistsError):
            target_table.replace_all(rows(("a", 1, 1)))
    assert list(unrelated_file.parent.iterdir()) == [unrelated_file]


def test_append_does_not_commit_temporary_files_from_killed_write(table, rows):
    table.append(rows(("a", 1, 1)))
    orphaned_task_dir = f"{table.path}/_temporary/0/task_202501010000_0001_m_000000"
    rows(("a", 1, 2)).write.partitionBy("_source_period").parquet(orphaned_task_dir)
    table.append(rows(("a", 1, 2)))
    assert values(table.read(), "value") == [1, 2]


def test_failed_overwrite_preserves_existing_rows(table, rows):
    table.replace_all(rows(("a", 1, 1)))
    failing_df = rows(("a", 2, 2), ("a", 2, 0)).filter(
        "if(value = 0, raise_error('no'), true)"
    )
    with pytest.raises(SPARK_ERRORS):
        table.replace_partitions(failing_df, ["a"])
    assert values(table.read()) == [("a", 1, 1)]


def test_schema_evolution_adds_but_never_drops_columns(table, rows):
    table.replace_all(rows(("a", 1, 1)))
    files_before = list_data_files(table.path)
    table.replace_partitions(
        rows(("b", 1, 2)).withColumnRenamed("value", "speed"), ["b"]
    )
    assert table.read().columns == [*COLUMNS, "speed"]
    assert values(table.read()) == [("a", 1, 1, None), ("b", 1, None, 2)]
    assert files_before < list_data_files(table.path)


def test_column_type_change_is_rejected(table, rows):
    table.replace_all(rows(("a", 1, 1)))
    retyped_df = rows(("b", 1, 2)).selectExpr(
        "_source_period", "string(value) AS value"
    )
    with pytest.raises(ValueError, match="full refresh"):
        table.replace_partitions(retyped_df, ["b"])


def test_only_missing_and_strictly_newer_periods_count_as_changed(rows):
    source_df = rows(
        *[("newer", 1, 0), ("newer", 3, 0), ("same", 2, 9), ("older", 1, 0)],
        *[("absent", 1, 0), (None, 9, 0)],
    )
    target_df = rows(("newer", 2, 0), ("same", 2, 0), ("older", 2, 0), ("gone", 2, 0))
    assert values(find_changed_periods(source_df, target_df)) == [
        ("absent", 1, None, 1),
        ("newer", 3, 2, 2),
    ]


def test_incremental_update_writes_only_partitions_replaced_in_source(
    table, source, rows
):
    source.replace_all(rows(("a", 1, 1), ("b", 1, 2), ("c", 1, 3)))
    assert update_periods(table, source, unchanged) is None
    unchanged_files = {path for path in list_data_files(table.path) if "=a" in path}

    def negate_values(rows):
        return rows.withColumn("value", -rows.value)

    source.replace_partitions(rows(("b", 0, 8), ("d", 1, 9)), ["b", "c", "d"])
    assert update_periods(table, source, negate_values) == ["b", "c", "d"]
    assert values(table.read(), "value") == [-9, -8, 1]
    assert unchanged_files < list_data_files(table.path)

    paths_before = set(Path(table.path).rglob("*"))
    assert update_periods(table, source, negate_values) == []
    assert set(Path(table.path).rglob("*")) == paths_before

    table.request_rebuild()
    assert values(table.read(), "value") == [-9, -8, 1]
    assert update_periods(table, source, negate_values) is None
    assert values(table.read(), "value") == [-9, -8, -1]


@pytest.mark.parametrize("is_first_build", [True, False])
def test_partially_written_period_fails_reads_until_rewritten(
    table, source, rows, monkeypatch, is_first_build
):
    if not is_first_build:
        source.replace_all(rows(("a", 1, 0)))
        update_periods(table, source, unchanged)
    source.replace_all(rows(("a", 2, 1), ("a", 2, 2)))

    def write_partial_and_interrupt(rows):
        PartitionedTable.write_files(table, rows.filter("value = 1"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "write_files", write_partial_and_interrupt)
        update_periods(table, source, unchanged)
    assert find_changed_periods(source.read(), table.read_as_is()).isEmpty()
    with pytest.raises(IncompleteWriteError):
        table.read()

    update_periods(table, source, unchanged)
    assert values(table.read(), "value") == [1, 2]
    assert update_periods(table, source, unchanged) == []


def test_sequential_files_are_counted_without_directory_listing(spark, tmp_path):
    for count in range(20):
        assert (
            filesystem.count_sequential_files(spark, str(tmp_path), "{:03d}.json")
            == count
        )
        (tmp_path / f"{count:03d}.json").touch()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert values(materialized_df) == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_materialized_steps_delete_unused_intermediate_results(spark):
    step_inputs = []

    def double_ids(rows):
        step_inputs.append(scratch.materialize(rows))
        return step_inputs[-1].selectExpr("2 * id AS id")

    initial_df = scratch.materialize(spark.range(3))
    assert values(scratch.apply_materialized_steps(initial_df, [double_ids] * 3)) == [
        0,
        8,
        16,
    ]
    files_exist = [
        filesystem.exists(spark, df.inputFiles()[0])
        for df in (initial_df, *step_inputs)
    ]
    assert files_exist == [True, False, False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
