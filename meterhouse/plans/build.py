"""Build the bronze, silver and gold layers from the landing table.

Each layer is written and validated before the next one starts. Relations downstream of a failed
check are skipped and keep their existing data, so an invalid catalog never affects the published
tables.
"""

import logging
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from meterhouse.operators.frames import create_literal_df, union_all
from meterhouse.plans.daily_summary import update_daily_summary
from meterhouse.plans.incremental import Periods, versions_by_period
from meterhouse.plans.layers import RELATIONS, SOURCES, Layers, Materialization
from meterhouse.plans.warehouse import Warehouse
from meterhouse.quality.by_period import PeriodMetricsCache
from meterhouse.quality.checks import Check, CheckResult, results_to_df, run_checks
from meterhouse.quality.suite import (
    ALL_CHECKS,
    CATALOG_CHECKS,
    LAYER_CHECKS,
    RECONCILIATIONS,
)
from meterhouse.session import run_concurrently
from meterhouse.settings import Settings
from meterhouse.sources.tables import PartitionVersions

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"
RELATION_COLUMNS = {
    "relation": "string",
    "layer": "string",
    "status": "string",
    "row_count": "bigint",
}


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"


@dataclass
class BuildReport:
    """Results of a build.

    Attributes:
        run_id: The run's partition in the warehouse's ``check_results`` and ``build_results``.
        statuses: Status of each source and relation: ``skipped`` if an upstream dependency
            failed a check, otherwise ``failed`` or ``passed`` based on its own checks.
        row_counts: Published row count of each relation that wasn't skipped.
        replaced_periods: The overwritten periods of each period-partitioned table, or None if
            the table was fully rebuilt.
        results: Results of the checks that ran.
    """

    run_id: str = field(default_factory=new_run_id)
    statuses: dict[str, str] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)
    replaced_periods: dict[str, Periods] = field(default_factory=dict)
    results: list[CheckResult] = field(default_factory=list)

    @property
    def passed(self) -> bool:
        """Whether every check passed, which also means nothing was skipped."""
        return all(result.passed for result in self.results)


def build(
    warehouse: Warehouse,
    raw_df: DataFrame | None,
    catalogs: Mapping[str, DataFrame],
    settings: Settings = Settings(),
    full_refresh: bool = False,
    restage: Collection[str] = (),
) -> BuildReport:
    """Update and validate all layers, publish them as views, and persist the run results.

    Valid catalogs and other small tables are overwritten on every run. The staging table, the fact
    table and the daily summary, if present, overwrite only their changed periods. Checks cover all
    periods but scan only the changed ones. Builds are idempotent: rerunning one, even after an
    interruption, never loses or duplicates data.

    Args:
        warehouse: Target warehouse.
        raw_df: All landed rows, or None to use the warehouse's landing table. Passing a DataFrame
            requires a full scan to detect changes.
        catalogs: The five catalogs, keyed by name.
        settings: Validation limits, calendar and deduplication scope.
        full_refresh: Rebuild every table from only the currently landed rows.
        restage: Periods to restage even though they weren't reloaded.
    """
    if full_refresh:
        warehouse.request_full_refresh()
    sources = dict(catalogs) if raw_df is None else {"raw_trips": raw_df, **catalogs}
    run = _BuildRun(
        warehouse, warehouse.layers(settings).using(**sources), raw_df is None, restage
    )
    run.check_layer("bronze")
    run.store_catalogs(catalogs)
    run.publish_layer("bronze")
    for layer in ("silver", "gold"):
        run.store_layer(layer)
        run.check_layer(layer)
        run.publish_layer(layer)
    run.finish()
    return run.report


def run_audit(warehouse: Warehouse, layers: Layers | None = None) -> BuildReport:
    """Run all 91 checks unconditionally and persist the results, without building anything.

    Checks run against ``layers``, which defaults to the warehouse's stored tables.
    """
    report = BuildReport(results=run_checks(layers or warehouse.layers(), ALL_CHECKS))
    results_df = results_to_df(warehouse.spark, report.results)
    store_results(warehouse, "check_results", report.run_id, results_df)
    return report


def validate_and_load_catalogs(
    warehouse: Warehouse, catalogs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Validate and overwrite only the catalogs, and return them as read back from storage.

    Raises ValueError on null or duplicate keys, leaving the stored catalogs unchanged.
    """
    results = run_checks(Layers(warehouse.spark, catalogs.get), CATALOG_CHECKS)
    if invalid_names := sorted(
        {result.check.relation for result in results if not result.passed}
    ):
        raise ValueError(f"keys are null or repeated in {', '.join(invalid_names)}")
    return warehouse.store_catalogs(catalogs)


def store_results(
    warehouse: Warehouse, table: str, run_id: str, rows: DataFrame
) -> None:
    """Append rows to a warehouse results table, tagged with the run ID."""
    warehouse.tables[table].append(rows.withColumn("run_id", lit(run_id)))


def read_run_results(warehouse: Warehouse, table: str, run_id: str) -> DataFrame:
    """Read one run's rows from a warehouse results table."""
    return warehouse.tables[table].read([run_id]).drop("run_id")


def count_rows(layers: Layers, names: Sequence[str]) -> dict[str, int]:
    """Count the rows of several relations in a single query."""
    combined_df = union_all(
        layers[name].selectExpr(f"'{name}' AS relation") for name in names
    )
    return dict.fromkeys(names, 0) | dict(
        combined_df.groupBy("relation").count().collect()
    )


def _get_layer_relations(layer: str) -> list[str]:
    return [name for name, relation in RELATIONS.items() if relation.layer == layer]


def _read_latest_metrics(warehouse: Warehouse) -> DataFrame | None:
    runs = warehouse.tables["period_figures"].editions()
    return read_run_results(warehouse, "period_figures", max(runs)) if runs else None


class _BuildRun:
    """State of a single build."""

    def __init__(
        self,
        warehouse: Warehouse,
        layers: Layers,
        from_landing: bool,
        restage: Collection[str],
    ):
        self.warehouse = warehouse
        self.layers = layers
        self.from_landing = from_landing
        self.restage = restage
        self.ledger = PeriodMetricsCache(_read_latest_metrics(warehouse))
        self.report = BuildReport(
            statuses=dict.fromkeys([*SOURCES, *RELATIONS], PASSED)
        )

    def store_catalogs(self, catalogs: Mapping[str, DataFrame]) -> None:
        """Overwrite each stored catalog whose new version passed its checks."""
        valid = {
            name: catalogs[name]
            for name in catalogs
            if self.report.statuses[name] == PASSED
        }
        self.layers = self.layers.using(**self.warehouse.store_catalogs(valid))

    def store_layer(self, layer: str) -> None:
        """Write the layer's tables concurrently."""
        names = self._active(_get_layer_relations(layer))
        tables = [
            name
            for name in names
            if RELATIONS[name].storage is not Materialization.VIEW
        ]
        stored = run_concurrently(
            self.layers.spark, [partial(self._store, name) for name in tables]
        )
        self.layers = self.layers.using(**dict(zip(tables, stored, strict=True)))

    def check_layer(self, layer: str) -> None:
        """Run the layer's checks and skip all relations downstream of a failure."""
        names = self._active(_get_layer_relations(layer))
        checks = self._applicable(LAYER_CHECKS[layer])
        results = self.ledger.check_layer(
            self.layers, layer, names, checks, self._editions(names)
        )
        self._settle({result.check.relation for result in results if not result.passed})
        self.report.results += [
            result for result in results if self._applicable([result.check])
        ]

    def publish_layer(self, layer: str) -> None:
        """Register the layer's relations as temporary views for this session's ``spark.sql``."""
        for name in self._active(_get_layer_relations(layer)):
            self.layers[name].createOrReplaceTempView(name)

    def finish(self) -> None:
        """Update the daily summary, reconcile the layers, and persist the run results."""
        spark, report = self.layers.spark, self.report
        if self._active(["fct_trips"]) and self.warehouse.has("daily_summary"):
            report.replaced_periods["daily_summary"] = update_daily_summary(
                self.warehouse
            )
            self.warehouse.tables["daily_summary"].read().createOrReplaceTempView(
                "daily_summary"
            )
        report.results += self.ledger.reconcile(self._applicable(RECONCILIATIONS))
        report.row_counts = {
            name: self.ledger.row_counts[name] for name in self._active(RELATIONS)
        }
        relation_rows = [
            (name, relation.layer, report.statuses[name], report.row_counts.get(name))
            for name, relation in RELATIONS.items()
        ]
        outputs = {
            "check_results": results_to_df(spark, report.results),
            "build_results": create_literal_df(spark, RELATION_COLUMNS, relation_rows),
            "period_figures": self.ledger.frame(spark),
        }
        store = partial(store_results, self.warehouse)
        run_concurrently(
            spark, [partial(store, t, report.run_id, df) for t, df in outputs.items()]
        )

    def _active(self, names: Iterable[str]) -> list[str]:
        return [name for name in names if self.report.statuses[name] != SKIPPED]

    def _applicable(self, checks: Iterable[Check]) -> list[Check]:
        return [
            check for check in checks if self._active(check.reads) == list(check.reads)
        ]

    def _store(self, name: str) -> DataFrame:
        warehouse = self.warehouse
        match name:
            case "stage_trips":
                periods = warehouse.update_staged(
                    self.layers, self.from_landing, self.restage
                )
            case "fct_trips":
                periods = warehouse.update_fact()
            case _:
                return warehouse.store(name, self.layers)
        self.report.replaced_periods[name] = periods
        return warehouse.tables[name].read()

    def _editions(self, names: Sequence[str]) -> PartitionVersions | None:
        """Return the per-period versions of the trip table underlying a layer's relations."""
        if "bronze_trips" in names and self.from_landing:
            return versions_by_period(self.warehouse.landing.editions())
        tables = [
            name
            for name in names
            if RELATIONS[name].storage is Materialization.BY_PERIOD
        ]
        return self.warehouse.tables[tables[0]].editions() if tables else None

    def _settle(self, failed_relations: set[str]) -> None:
        """Mark the given relations as failed and all downstream relations as skipped."""
        statuses = self.report.statuses
        statuses.update(dict.fromkeys(failed_relations, FAILED))
        for name, relation in RELATIONS.items():
            if statuses[name] != SKIPPED and any(
                statuses[i] != PASSED for i in relation.inputs
            ):
                log.warning(
                    "skipping %s: something that it is made from failed a check", name
                )
                statuses[name] = SKIPPED
