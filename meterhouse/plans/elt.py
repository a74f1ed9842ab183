"""End-to-end ELT pipeline from monthly files to a validated star schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from meterhouse.operators.frames import create_literal_df
from meterhouse.plans.build import BuildReport, build
from meterhouse.plans.status import summarize_layers_by_period
from meterhouse.plans.warehouse import Warehouse
from meterhouse.reports.revenue import revenue_by_borough_month
from meterhouse.schemas import PERIOD
from meterhouse.settings import Settings
from meterhouse.sources.catalogs import CatalogNames, read_catalogs
from meterhouse.sources.landing import MonthLoad, backfill, get_default_periods


@dataclass(frozen=True)
class RunReport:
    """Load results for each requested month, and the build report."""

    loads: list[MonthLoad]
    build: BuildReport


def run_elt(
    source_dir: str,
    warehouse: Warehouse,
    periods: Sequence[str] | None = None,
    full_refresh: bool = False,
    *,
    catalog_dir: str | None = None,
    catalog_names: CatalogNames = CatalogNames(),
    settings: Settings = Settings(),
    loaded_at: datetime | None = None,
) -> RunReport:
    """Load the periods' files into the landing table, then build and validate every layer.

    The same call handles initial loads, monthly updates and restarts after an interruption by
    determining the remaining work from the stored tables. A missing or unreadable month produces
    a warning, and the build continues with the available data.

    Args:
        source_dir: Directory containing the monthly files.
        warehouse: Target warehouse.
        periods: Months to load, as YYYY-MM. Each is reloaded even if unchanged. Defaults to the
            expected months plus any other month that has a file.
        full_refresh: Rebuild the staging and fact tables from all landed rows.
        catalog_dir: Directory containing the five CSV catalogs. Defaults to ``source_dir``.
        catalog_names: Catalog file names and headers that differ from the warehouse defaults.
        settings: Validation limits, calendar and deduplication scope.
        loaded_at: Load timestamp to record. Defaults to the current time.
    """
    catalogs = read_catalogs(warehouse.spark, catalog_dir or source_dir, catalog_names)
    if periods is None:
        periods = get_default_periods(warehouse.spark, source_dir)
    load_results = backfill(warehouse.landing, source_dir, periods, loaded_at)
    return RunReport(
        load_results, build(warehouse, None, catalogs, settings, full_refresh)
    )


def summarize_run(warehouse: Warehouse, report: RunReport) -> DataFrame:
    """Return the load status and current per-layer counts for each period requested by a run."""
    loads = [(load.period, load.status) for load in report.loads]
    status_df = create_literal_df(
        warehouse.spark, {"period": "string", "status": "string"}, loads
    )
    counts_df = summarize_layers_by_period(warehouse.layers(), with_airports=True).drop(
        "unknown_location_rows"
    )
    summary_df = status_df.join(
        counts_df.withColumnRenamed(PERIOD, "period"), "period", "left"
    )
    return summary_df.fillna(0).orderBy("period")


def closing_report(warehouse: Warehouse) -> DataFrame:
    """Return trips and revenue by month and pickup borough; empty if the star schema is missing."""
    if all(map(warehouse.has, ("fct_trips", "dim_date", "dim_location"))):
        return revenue_by_borough_month(warehouse.layers())
    schema = {
        "year_month": "string",
        "borough": "string",
        "trips": "bigint",
        "revenue": "decimal(20,2)",
    }
    return create_literal_df(warehouse.spark, schema, [])
