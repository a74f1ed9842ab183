"""The command line. A command exits with 1 if a check fails, so that a scheduler notices."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from meterhouse.audits import amounts, copies, profiles, rejections
from meterhouse.models import anomalies, trips, zones
from meterhouse.plans import catalog_changes, daily_summary, elt, star, status
from meterhouse.plans.build import BuildReport, run_audit, build
from meterhouse.plans.layers import RELATIONS, Layers
from meterhouse.plans.warehouse import Warehouse
from meterhouse.quality import findings
from meterhouse.quality.suite import ALL_CHECKS
from meterhouse.reports import demand, network, revenue, routes
from meterhouse.session import start_session
from meterhouse.settings import Limits, Settings
from meterhouse.sources import landing
from meterhouse.sources.catalogs import PUBLISHED_NAMES, CatalogNames, read_catalogs

REPORTS: dict[str, Callable[[Layers], DataFrame]] = {
    report.__name__: report
    for report in (
        status.load_audit,
        status.period_status,
        findings.check_offenders,
        star.star_join,
        revenue.trips_by_borough_month,
        revenue.revenue_by_borough_month,
        revenue.tips_by_payment_and_daypart,
        revenue.revenue_cube,
        revenue.year_over_year_growth,
        demand.airport_traffic,
        demand.demand_by_day_type,
        demand.demand_by_minute,
        demand.request_source_share,
        demand.zone_daily_rolling,
        demand.peak_active_trips,
        routes.borough_flow_matrix,
        routes.top_routes_by_month,
        routes.rush_hour_speed,
        routes.route_duration_percentiles,
        routes.approx_heavy_routes,
        routes.approx_distinct_routes,
        network.zone_flow_rank,
        network.zone_fastest_paths,
        network.zone_catchments,
        rejections.rejection_summary,
        rejections.valid_vs_rejected,
        rejections.vendor_quality_profile,
        rejections.rule_overlap,
        rejections.limit_sensitivity,
        copies.identify_trips,
        copies.stage_month_by_month,
        copies.out_of_period_rows,
        amounts.unreliable_fare_trend,
        amounts.reversal_matching,
        amounts.total_vs_components,
        amounts.route_fare_outliers,
        profiles.column_profile,
        profiles.approx_measure_percentiles,
        profiles.monthly_code_drift,
        profiles.stratified_audit_sample,
        trips.predict_trip_duration,
        trips.estimate_unreliable_fares,
        trips.predict_generous_tip,
        zones.forecast_zone_demand,
        zones.cluster_zone_profiles,
        anomalies.score_trip_anomalies,
    )
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterhouse").setLevel(logging.INFO)
    return options.command(
        Warehouse(start_session(options.master), options.warehouse), options
    )


def _run(warehouse: Warehouse, options: argparse.Namespace) -> int:
    report = elt.run_elt(
        options.source,
        warehouse,
        _get_requested_periods(warehouse, options),
        options.full_refresh,
        catalog_dir=options.catalogs,
        catalog_names=_build_catalog_names(options),
        settings=_build_settings(options),
    )
    _print_loads(report.loads)
    return _print_build(report.build)


def _load(warehouse: Warehouse, options: argparse.Namespace) -> int:
    requested = _get_requested_periods(warehouse, options)
    _print_loads(landing.backfill(warehouse.landing, options.source, requested))
    return 0


def _build(warehouse: Warehouse, options: argparse.Namespace) -> int:
    catalogs = read_catalogs(
        warehouse.spark, options.catalogs, _build_catalog_names(options)
    )
    return _print_build(
        build(warehouse, None, catalogs, _build_settings(options), options.full_refresh)
    )


def _adopt(warehouse: Warehouse, options: argparse.Namespace) -> int:
    catalogs = read_catalogs(
        warehouse.spark, options.catalogs, _build_catalog_names(options)
    )
    adoption = catalog_changes.update_catalogs(
        warehouse, catalogs, _build_settings(options)
    )
    print(f"altered periods: {', '.join(sorted(map(str, adoption.altered))) or 'none'}")
    return _print_build(adoption.build)


def _summarize(warehouse: Warehouse, options: argparse.Namespace) -> int:
    daily_summary.update_daily_summary(warehouse)
    return _output_result(daily_summary.read_daily_summary(warehouse), options)


def _check(warehouse: Warehouse, options: argparse.Namespace) -> int:
    return _print_build(run_audit(warehouse))


def _offenders(warehouse: Warehouse, options: argparse.Namespace) -> int:
    return _output_result(
        findings.find_violations(warehouse.layers(), options.check), options
    )


def _history(warehouse: Warehouse, options: argparse.Namespace) -> int:
    history = findings.check_history(warehouse.tables["check_results"].read())
    return _output_result(
        history.orderBy("passed", "relation", "kind", "subject", "run_number"), options
    )


def _report(warehouse: Warehouse, options: argparse.Namespace) -> int:
    return _output_result(
        REPORTS[options.name](warehouse.layers(_build_settings(options))), options
    )


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> int:
    warehouse.publish_views()
    return _output_result(warehouse.spark.sql(options.statement), options)


def _get_requested_periods(
    warehouse: Warehouse, options: argparse.Namespace
) -> list[str]:
    if options.periods is None:
        return landing.get_default_periods(warehouse.spark, options.source)
    return [period for group in options.periods for period in group]


def _build_catalog_names(options: argparse.Namespace) -> CatalogNames:
    usual = PUBLISHED_NAMES if options.published_names else CatalogNames()
    return CatalogNames(
        {**usual.files, **dict(options.catalog_file)},
        {**usual.headers, **dict(options.catalog_header)},
    )


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        Limits(options.max_minutes, options.max_miles),
        options.first_day,
        options.last_day,
        options.rank_within_period,
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
    return 0


def _print_loads(loads: Sequence[landing.MonthLoad]) -> None:
    for load in loads:
        print(
            f"{load.period}  {load.status:8} {load.reason or f'{load.rows_loaded} rows'}"
        )


def _print_build(report: BuildReport) -> int:
    for name, outcome in report.statuses.items():
        if name in RELATIONS:
            print(f"{name:17} {outcome:8} {report.row_counts.get(name, '')}")
    failed = [result for result in report.results if not result.passed]
    for result in failed:
        print(f"failed: {result.check} ({result.failures} failures)")
    print(f"{len(report.results) - len(failed)} of {len(report.results)} checks passed")
    return 0 if report.passed else 1


def periods(text: str) -> list[str]:
    """The periods of an argument such as ``2025-03`` or ``2025-01..2026-08``."""
    first, is_range, last = text.partition("..")
    return landing.period_range(first, last if is_range else first)


def assignment(text: str) -> tuple[str, str]:
    """The two sides of an argument such as ``zone_name=zone``."""
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")

    loading = argparse.ArgumentParser(add_help=False)
    loading.add_argument("--source", required=True, help="folder of the monthly files")
    loading.add_argument(
        "--periods",
        nargs="+",
        type=periods,
        help="YYYY-MM or YYYY-MM..YYYY-MM; by default all",
    )

    catalogs = argparse.ArgumentParser(add_help=False)
    catalogs.add_argument(
        "--catalogs", required=True, help="folder of the five CSV catalogs"
    )
    catalogs.add_argument(
        "--published-names",
        action="store_true",
        help="they have the city's file names and headers",
    )
    repeatable = {"type": assignment, "action": "append", "default": []}
    catalogs.add_argument("--catalog-file", metavar="CATALOG=FILE", **repeatable)
    catalogs.add_argument("--catalog-header", metavar="COLUMN=HEADER", **repeatable)

    building = argparse.ArgumentParser(add_help=False, parents=[catalogs])
    building.add_argument(
        "--full-refresh", action="store_true", help="rebuild every period"
    )

    usual = Settings()
    settings = argparse.ArgumentParser(add_help=False)
    settings.add_argument("--max-minutes", type=float, default=usual.limits.max_minutes)
    settings.add_argument("--max-miles", type=float, default=usual.limits.max_miles)
    settings.add_argument(
        "--first-day", type=date.fromisoformat, default=usual.first_day
    )
    settings.add_argument("--last-day", type=date.fromisoformat, default=usual.last_day)
    settings.add_argument(
        "--rank-within-period",
        action="store_true",
        help="look for copies inside a period only",
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--show", type=int, default=50, help="or else print this many rows"
    )

    parser = argparse.ArgumentParser(
        prog="meterhouse", description="A warehouse for taxi trips."
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, purpose: str, *parents: argparse.ArgumentParser):
        name = command.__name__.removeprefix("_")
        subparser = commands.add_parser(name, help=purpose, parents=[common, *parents])
        subparser.set_defaults(command=command)
        return subparser

    add(
        _run,
        "load months, then build and check all layers",
        loading,
        building,
        settings,
    )
    add(_load, "load months into the landing table", loading)
    add(_build, "build and check all layers from the landing table", building, settings)
    add(
        _adopt,
        "build with changed catalogs, redoing the periods they alter",
        catalogs,
        settings,
    )
    add(
        _summarize,
        "store a daily summary, which every later build keeps current",
        output,
    )
    add(_check, "run all checks on the stored layers")
    offenders = add(
        _offenders, "list the rows, values or periods that fail a check", output
    )
    names = [check.name for check in ALL_CHECKS]
    offenders.add_argument(
        "check", choices=names, metavar="check", help="relation.kind.subject"
    )
    add(_history, "follow each check over all stored runs, failures first", output)
    report = add(_report, "answer a report, audit or model", settings, output)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    add(_sql, "run Spark SQL over the relations", output).add_argument("statement")
    return parser
