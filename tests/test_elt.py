"""End-to-end tests of the ELT job, from source files to the star schema, across multiple runs."""

from pathlib import Path

import pytest

from meterhouse import cli
from meterhouse.operators.frames import create_literal_df
from meterhouse.plans import daily_summary
from meterhouse.plans.build import (
    run_audit,
    build,
    validate_and_load_catalogs,
    read_run_results,
)
from meterhouse.plans.catalog_changes import update_catalogs, apply_edits
from meterhouse.plans.elt import closing_report, run_elt
from meterhouse.plans.status import period_status
from meterhouse.plans.warehouse import Warehouse
from meterhouse.quality.findings import check_history
from meterhouse.settings import Limits, Settings
from meterhouse.sources.tables import PartitionedTable, IncompleteWriteError
from tests import city
from tests.city import LATER_LOAD, list_data_files, make_trip, values, write_month

PERIODS = ["2025-01", "2025-02", "2025-03"]


@pytest.fixture
def published(source_dir):
    """Return a source directory with January and February data; March is not yet published."""
    write_month(
        source_dir,
        "2025-01",
        [make_trip(), make_trip(), make_trip(trip_distance=200.0)],
    )
    write_month(
        source_dir, "2025-02", [make_trip("2025-02-03", pulocationid=3), make_trip()]
    )
    return source_dir


def get_names_with_status(report, status: str) -> set[str]:
    return {
        name
        for name, actual_status in report.statuses.items()
        if actual_status == status
    }


def stop(*_):
    raise KeyboardInterrupt


def test_initial_load_then_incremental_update(spark, warehouse, published):
    first_run = run_elt(published, warehouse, PERIODS)
    assert [load.status for load in first_run.loads] == ["loaded", "loaded", "missing"]
    assert first_run.build.passed
    assert values(closing_report(warehouse)) == [
        ("2025-01", "North", 2, 36),
        ("2025-02", "South", 1, 18),
    ]
    january_files = {
        path for path in list_data_files(warehouse.root) if "2025-01" in path
    }

    write_month(published, "2025-02", [make_trip("2025-02-03", total_amount=-18.0)])
    write_month(published, "2025-03", [make_trip("2025-03-03")])
    second_build = run_elt(published, warehouse, PERIODS[1:]).build
    assert second_build.passed
    assert second_build.replaced_periods == {
        "stage_trips": PERIODS[1:],
        "fct_trips": PERIODS[1:],
    }
    assert len(january_files) >= 3 and january_files <= list_data_files(warehouse.root)
    assert values(period_status(warehouse.layers())) == [
        ("2025-01", 3, 2, 1, 2, 36),
        ("2025-02", 1, 0, 1, 0, 0),
        ("2025-03", 1, 1, 0, 1, 18),
    ]
    assert values(spark.sql("SELECT count(*) FROM rejected_trips")) == [2]
    for report in (first_run.build, second_build):
        assert (
            read_run_results(warehouse, "check_results", report.run_id)
            .filter("passed")
            .count()
            == 91
        )


def test_invalid_catalog_skips_downstream_relations(warehouse, published):
    run_elt(published, warehouse, PERIODS)
    skipped = {
        "stage_trips",
        "valid_trips",
        "rejected_trips",
        "fct_trips",
        "dim_vendor",
    }
    table_paths = [
        warehouse.tables[name].path for name in skipped & warehouse.tables.keys()
    ]
    files_before = [list_data_files(path) for path in table_paths]

    rate_codes = [*city.CATALOGS["rate_codes"], (3, "Pooled")]
    city.write_catalogs(
        published, meter_vendors=[(1, "Brass"), (1, "Copy")], rate_codes=rate_codes
    )
    report = run_elt(published, warehouse, PERIODS).build
    assert not report.passed
    assert get_names_with_status(report, "failed") == {"meter_vendors"}
    assert get_names_with_status(report, "skipped") == skipped
    assert [list_data_files(path) for path in table_paths] == files_before
    assert report.row_counts["dim_rate_code"] == 4


def test_invalid_zone_catalog_preserves_published_zones(spark, warehouse, published):
    run_elt(published, warehouse, PERIODS)
    city.write_catalogs(
        published, zone_lookup=[*city.CATALOGS["zone_lookup"], (1, "a", "b", "c")]
    )
    assert run_elt(published, warehouse, []).build.statuses["bronze_zones"] == "skipped"
    for zones_df in (spark.table("bronze_zones"), warehouse.layers()["bronze_zones"]):
        assert values(zones_df, "location_id") == [1, 2, 3, 4, 5]


def test_archived_period_is_retained_but_empty_file_clears_its_period(
    warehouse, published, tmp_path
):
    run_elt(published, warehouse, PERIODS)
    (january_partition,) = Path(warehouse.landing.path).glob("*2025-01*")
    january_partition.rename(tmp_path / "archive")
    write_month(published, "2025-02", [])
    assert run_elt(published, warehouse, ["2025-02"]).build.passed
    assert values(warehouse.layers()["fct_trips"], "_source_period") == ["2025-01"] * 2

    write_month(published, "2025-01", [])
    row_counts = run_elt(published, warehouse, ["2025-01"]).build.row_counts
    assert row_counts["stage_trips"] == row_counts["fct_trips"] == 0


def test_fact_table_is_updated_when_reload_has_no_valid_rows(warehouse, layers_of):
    other_file_trip = make_trip(
        seconds=60, _source_file="yellow/2025-01 (late).parquet"
    )
    warehouse.update_trips(layers_of([make_trip(), other_file_trip]))
    warehouse.update_trips(
        layers_of([make_trip(seconds=0, _loaded_at=LATER_LOAD), other_file_trip])
    )
    assert values(warehouse.layers()["fct_trips"], "trip_duration_minutes") == [1]


def test_file_without_period_skips_downstream_trip_layers(spark, warehouse, catalogs):
    landing_df = city.make_landing_df(
        spark, [make_trip(_source_file="yellow/by_hand.parquet")]
    )
    report = build(warehouse, landing_df, catalogs)
    assert get_names_with_status(report, "failed") == {"bronze_trips"}
    results_df = read_run_results(warehouse, "build_results", report.run_id)
    skipped = values(
        results_df.filter("row_count IS NULL AND status = 'skipped'"), "relation"
    )
    assert skipped == ["fct_trips", "rejected_trips", "stage_trips", "valid_trips"]
    assert closing_report(warehouse).isEmpty()


def test_next_incremental_run_completes_interrupted_full_refresh(
    warehouse, published, monkeypatch
):
    run_elt(published, warehouse, PERIODS)
    strict_settings = Settings(Limits(max_miles=100))
    failing_warehouse = Warehouse(warehouse.spark, warehouse.root)
    monkeypatch.setattr(failing_warehouse.tables["fct_trips"], "replace_all", stop)
    with pytest.raises(KeyboardInterrupt):
        run_elt(
            published,
            failing_warehouse,
            [],
            full_refresh=True,
            settings=strict_settings,
        )
    assert warehouse.layers()["fct_trips"].count() == 3

    report = run_elt(published, warehouse, [], settings=strict_settings).build
    assert report.passed
    assert report.replaced_periods == {"stage_trips": [], "fct_trips": None}
    assert report.row_counts["fct_trips"] == 2


def test_incremental_run_reports_failures_in_unchanged_periods_without_reading_them(
    warehouse, published
):
    write_month(published, "2025-01", [make_trip(), make_trip(seconds=0.5)])
    run_elt(published, warehouse, PERIODS)

    def run_with_corrupt_files(path_substring: str, periods: list[str]):
        """Run the job with matching data files temporarily corrupted, so reading any of them fails."""
        backups = {
            Path(p): Path(p).read_bytes()
            for p in list_data_files(warehouse.root)
            if path_substring in p
        }
        assert len(backups) >= 3
        for path, content in backups.items():
            path.write_bytes(b"?" * len(content))
        report = run_elt(published, warehouse, periods).build
        for path, content in backups.items():
            path.write_bytes(content)
        assert report.results == run_audit(warehouse).results
        return {
            result.check.subject: result.failures
            for result in report.results
            if result.failures
        }

    assert run_with_corrupt_files("2025-0", []) == {"positive_duration": 1}
    write_month(published, "2025-02", [make_trip("2025-02-03", 0.5)])
    assert run_with_corrupt_files("2025-01", ["2025-02"]) == {"positive_duration": 2}


def test_existing_periods_are_revalidated_when_catalog_code_is_removed(
    warehouse, published
):
    default_types = city.CATALOGS["payment_types"]
    for payment_types in (
        default_types,
        [(5, "Not stated")],
        [(2, "Cash")],
        default_types,
    ):
        city.write_catalogs(published, payment_types=payment_types)
        run_elt(published, warehouse, [] if warehouse.has("raw_trips") else PERIODS)
    history_df = check_history(warehouse.tables["check_results"].read())
    orphan_history_df = history_df.filter(
        "kind = 'relationship' AND subject = 'payment_type_id'"
    )
    assert values(
        orphan_history_df,
        "run_number",
        "failures",
        "failures_change",
        "failing_since_run",
    ) == [
        (1, 0, None, None),
        (2, 3, 3, 2),
        (3, 3, 0, 2),
        (4, 0, -3, None),
    ]


def test_catalog_update_rebuilds_affected_periods_and_matches_full_build(
    spark, warehouse, catalogs, layers_of
):
    superseded_trip = make_trip(dolocationid=9)
    february_duplicate = make_trip(
        dolocationid=9, period="2025-02", _loaded_at=LATER_LOAD
    )
    march_duplicate = make_trip(seconds=30, period="2025-03", _loaded_at=LATER_LOAD)
    rows = [
        superseded_trip,
        february_duplicate,
        make_trip(seconds=60, dolocationid=9),
        make_trip(seconds=30),
        march_duplicate,
    ]
    warehouse.landing.append(city.make_landing_df(spark, rows))
    build(warehouse, None, catalogs)
    march_files = {
        path for path in list_data_files(warehouse.root) if "2025-03" in path
    }

    schema = {
        "edit_id": "int",
        "catalog": "string",
        "action": "string",
        "code": "bigint",
    }
    new_zone = (1, "zone_lookup", "put", 9, "Quay")
    edits_df = create_literal_df(spark, schema | {"new_name": "string"}, [new_zone])

    def run_catalog_update():
        stored_catalogs = {name: warehouse.tables[name].read() for name in catalogs}
        return update_catalogs(warehouse, apply_edits(stored_catalogs, edits_df))

    first_update = run_catalog_update()
    assert first_update.altered == {"2025-01", "2025-02"} and first_update.build.passed
    assert march_files and march_files <= list_data_files(warehouse.root)
    expected_layers = layers_of(rows).using(**apply_edits(catalogs, edits_df))
    for relation in ("stage_trips", "fct_trips", "dim_location"):
        assert values(warehouse.layers()[relation]) == values(expected_layers[relation])
    assert run_catalog_update().build.replaced_periods == {
        "stage_trips": [],
        "fct_trips": [],
    }


def test_partially_written_fact_table_is_unreadable_until_rerun(
    warehouse, published, monkeypatch
):
    run_elt(published, warehouse, PERIODS)
    daily_summary.update_daily_summary(warehouse)
    write_month(
        published, "2025-01", [make_trip(f"2025-01-0{day}") for day in (1, 2, 3)]
    )
    fact_table = warehouse.tables["fct_trips"]

    def write_one_trip_and_interrupt(df):
        PartitionedTable.write_files(fact_table, df.limit(1))
        stop()

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(fact_table, "write_files", write_one_trip_and_interrupt)
        run_elt(published, warehouse, ["2025-01"])
    for reader in (
        closing_report,
        daily_summary.update_daily_summary,
        Warehouse.publish_views,
    ):
        with pytest.raises(IncompleteWriteError, match="2025-01"):
            reader(warehouse)

    assert run_elt(published, warehouse, []).build.replaced_periods[
        "daily_summary"
    ] == ["2025-01"]
    assert values(daily_summary.read_daily_summary(warehouse), "trips") == [1, 1, 1, 1]


def test_interrupted_load_blocks_build_until_reloaded(
    warehouse, published, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse.landing, "write_files", stop)
        run_elt(published, warehouse, PERIODS)
    with pytest.raises(IncompleteWriteError, match="2025-02"):
        run_elt(published, warehouse, [])
    assert run_elt(published, warehouse, PERIODS).build.row_counts["bronze_trips"] == 5


def test_standalone_catalog_load_rejects_invalid_catalogs(spark, warehouse, catalogs):
    validate_and_load_catalogs(warehouse, catalogs)
    null_key_df = city.make_catalog_df(spark, "holidays", [(None, "Some day")])
    with pytest.raises(ValueError, match="holidays"):
        validate_and_load_catalogs(warehouse, catalogs | {"holidays": null_key_df})
    assert warehouse.layers()["holidays"].count() == 2


def test_daily_summary_refreshes_changed_fact_periods(warehouse, layers_of):
    unchanged_trip = make_trip("2025-03-01", fare_amount=-4.0)
    warehouse.update_trips(
        layers_of(
            [
                make_trip(),
                make_trip("2025-01-16"),
                make_trip("2025-02-01"),
                unchanged_trip,
            ]
        )
    )
    daily_summary.update_daily_summary(warehouse)

    corrected_trips = [
        make_trip(seconds=seconds, _loaded_at=LATER_LOAD) for seconds in (60, 90)
    ]
    rejected_trip = make_trip("2025-02-01", total_amount=-18.0, _loaded_at=LATER_LOAD)
    warehouse.update_trips(layers_of([*corrected_trips, rejected_trip, unchanged_trip]))
    assert daily_summary.update_daily_summary(warehouse) == ["2025-01", "2025-02"]
    assert daily_summary.update_daily_summary(warehouse) == []
    summary_df = daily_summary.read_daily_summary(warehouse)
    assert values(
        summary_df, "string(pickup_date)", "trips", "distance_mi", "revenue"
    ) == [
        ("2025-01-15", 2, 6, 36),
        ("2025-03-01", 1, 3, None),
    ]


def test_cli_end_to_end(spark, warehouse, published, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.root]
    # A valid trip that starts and ends in the same second has zero duration and fails a fact check.
    write_month(published, "2025-03", [make_trip("2025-03-03 08:00:00.1", 0.5)])
    assert cli.main(["load", *warehouse_args, "--source", published]) == 0
    assert (
        cli.main(
            [
                "load",
                *warehouse_args,
                "--source",
                published,
                "--periods",
                "2025-03..2025-04",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            ["build", *warehouse_args, "--catalogs", published, "--max-miles", "100"]
        )
        == 1
    )
    assert cli.main(["check", *warehouse_args]) == 1
    stdout = capsys.readouterr().out
    assert "2025-04  missing" in stdout and "positive_duration" in stdout
    assert stdout.count("90 of 91 checks passed") == 2
    assert (
        cli.main(
            ["offenders", "fct_trips.expression.positive_duration", *warehouse_args]
        )
        == 0
    )
    assert "2025-03-03 08:00:00.1" in capsys.readouterr().out
    assert cli.main(["history", *warehouse_args, "--show", "3"]) == 0
    assert capsys.readouterr().out.count("positive_duration") == 2

    assert (
        cli.main(
            [
                "report",
                "valid_vs_rejected",
                *warehouse_args,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "valid") == [1, 1, 1]
    assert (
        cli.main(["sql", *warehouse_args, "SELECT sum(total_amount) FROM fct_trips"])
        == 0
    )
    assert "54.00" in capsys.readouterr().out
