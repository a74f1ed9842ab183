"""Incremental updates avoid unnecessary per-row computation. All trips are synthetic."""

from itertools import product

from pyspark.sql.functions import udf

from meterhouse.functions import numbers, wallclock
from meterhouse.plans import catalog_changes, gold, incremental, silver
from meterhouse.quality import checks
from tests import city
from tests.city import make_trip, values


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toJSON()


def test_affected_periods_are_found_without_grouping_by_route(
    spark, layers_of, monkeypatch
):
    group_counts = []
    original_summarize = catalog_changes.summarize

    def summarize_and_count_groups(*args, **kwargs):
        summary_df = original_summarize(*args, **kwargs)
        group_counts.append(summary_df.count())
        return summary_df

    monkeypatch.setattr(catalog_changes, "summarize", summarize_and_count_groups)
    rows = [
        make_trip(pulocationid=a, dolocationid=b)
        for a, b in product(range(1, 5), repeat=2)
    ]
    rows += [make_trip("2025-02-01", dolocationid=zone) for zone in (5, 6)]
    updated_zones = [
        *city.CATALOGS["zone_lookup"][:4],
        (6, "South", "New Quay", "Outer"),
    ]
    updated_catalogs = {
        "zone_lookup": city.make_catalog_df(spark, "zone_lookup", updated_zones)
    }
    assert catalog_changes.find_affected_periods(layers_of(rows), updated_catalogs) == {
        "2025-02"
    }
    assert max(group_counts) == 4


def test_duplicate_candidates_are_found_without_formatting_dates(layers_of):
    rows = [
        make_trip(),
        make_trip("2025-02-01", period="2025-03"),
        make_trip("2025-03-01", period="2025-02"),
    ]
    candidates_df = silver.select_with_duplicate_candidates(
        layers_of(rows)["bronze_trips"].localCheckpoint(), ["2025-02"]
    )
    assert values(candidates_df, "_source_period") == ["2025-02", "2025-03"]
    assert "Substring" not in get_optimized_plan(candidates_df)


def test_amounts_are_cast_without_decimal_arithmetic(layers_of):
    bronze_df = layers_of([make_trip()])["bronze_trips"].localCheckpoint()
    assert "decimal(10,0)" not in get_optimized_plan(silver.standardize(bronze_df))


def test_to_decimal_strict_matches_to_decimal_up_to_max_amount(spark):
    cents_expr = (
        "explode(array(id, -id, 9999999999 - id * 499979, id - 9999999999)) AS cents"
    )
    amounts_df = (
        spark.range(20_000).selectExpr(cents_expr).selectExpr("cents / 100D AS amount")
    )
    conversions_match = (
        f"{numbers.to_decimal_strict('amount')} <=> {numbers.to_decimal('amount')}"
    )
    assert amounts_df.filter(conversions_match).count() == 80_000


def test_stale_period_detection_scans_each_table_once(spark, layers_of):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads = udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    target_rows = [make_trip(), make_trip("2025-02-01"), make_trip("2025-03-01")]
    source_rows = [make_trip(), make_trip("2025-02-01", _loaded_at=city.LATER_LOAD)]
    dfs = [
        layers_of(rows)["bronze_trips"].filter(count_reads("extra"))
        for rows in (source_rows, target_rows)
    ]
    files = [row["_source_file"] for row in target_rows]
    assert incremental.find_stale_periods(*dfs, files) == {"2025-02", "2025-03"}
    assert rows_read.value == len(source_rows + target_rows)


def test_row_check_predicates_are_pushed_down_to_scan(
    spark, layers_of, warehouse, capsys
):
    warehouse.landing.append(
        city.make_landing_df(
            spark, [make_trip(), make_trip(extra=None), make_trip(extra=-1.0)]
        )
    )
    layers = layers_of([]).using(raw_trips=warehouse.landing.read())
    not_null_check = checks.NotNull("raw_trips", "extra")
    sign_check = checks.Expression("raw_trips", "sign", "extra >= 0")
    assert [
        result.failures
        for result in checks.run_checks(layers, [not_null_check, sign_check])
    ] == [1, 1]
    checks._explode_check_keys(
        layers, "raw_trips", {0: not_null_check, 1: sign_check}, False
    ).explain("formatted")
    assert (
        "PushedFilters: [Or(IsNull(extra),LessThan(extra,0.0))]"
        in capsys.readouterr().out
    )


def test_numeric_out_of_period_check_matches_string_comparison(spark):
    timestamps = (
        "'2025-01-31 23:59:59', '2026-01-01', '0025-01-01', '+12025-01-01', NULL"
    )
    periods = "'2025-01', '2025-13', '0025-01', '2026-01', 'other', NULL"
    df = (
        spark.range(1)
        .selectExpr(f"explode(array({timestamps})) AS time")
        .selectExpr(
            "cast(time AS timestamp_ntz) AS pickup_datetime",
            f"explode(array({periods})) AS _source_period",
        )
    )
    string_predicate = f"({wallclock.year_month('pickup_datetime')} != _source_period)"
    assert values(df, f"({silver.IS_STRAY}) <=> {string_predicate}") == [True] * 30
    assert "expressions.Month" in get_optimized_plan(df.filter(silver.IS_STRAY))


def test_average_speed_matches_reference_without_decimal_division(spark):
    miles_expr = "explode(array(id, -id, 99999999 - id * 7919)) AS m"
    minutes_expr = "explode(array(id - 1, id * 160, 999999999999 - id, NULL)) AS t"
    pairs_df = (
        spark.range(150)
        .selectExpr(miles_expr)
        .crossJoin(spark.range(150).selectExpr(minutes_expr))
    )
    df = pairs_df.selectExpr(
        "cast(m * 0.01 AS decimal(10,2)) AS miles",
        "cast(t * 0.01 AS decimal(12,2)) AS minutes",
    )
    speed_expr = gold.average_speed("miles", "minutes")
    reference_expr = (
        "if(minutes > 0, cast(miles * 60 / minutes AS decimal(12,2)), NULL)"
    )
    assert df.filter(f"{speed_expr} <=> {reference_expr}").count() == 450 * 600
    assert "expressions.Rint" in get_optimized_plan(df.selectExpr(speed_expr))
