"""Incremental checks that validate entire trip tables while scanning only changed periods.

Failure counts, row counts and totals are cached per period, under a version derived from the
period's files, the keys of the referenced tables, and the check definitions. Each run recomputes
the periods whose version changed and aggregates across all periods.

Uniqueness failures are also additive: a trip ID incorporates the pickup time, and a valid trip
belongs to its pickup period, so an ID can't appear in two periods. This doesn't hold for rows with
a null period, so a table containing any is checked with a full scan.
"""

import hashlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.frames import create_literal_df, summarize, union_all
from meterhouse.plans.incremental import incremental_slice
from meterhouse.plans.layers import TRIP_RELATIONS, Layers
from meterhouse.quality.checks import (
    AcceptedValues,
    Check,
    CheckResult,
    Reconciliation,
    Relationship,
    count_failures,
    build_check_results,
)
from meterhouse.quality.reconcile import Totals
from meterhouse.schemas import PERIOD
from meterhouse.session import run_concurrently
from meterhouse.sources.tables import PartitionVersions

METRIC_COLUMNS = {
    "layer": "string",
    "period": "string",
    "version": "string",
    "failures": "map<string, bigint>",
    "rows": "map<string, bigint>",
    "cents": "map<string, bigint>",
}

_BILLED_RELATIONS = ("valid_trips", "fct_trips")


@dataclass
class PeriodMetrics:
    """Failures per check, and row counts and billed cents per relation, for a layer and period."""

    layer: str
    period: str | None
    version: str | None
    failures: dict[str, int] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    cents: dict[str, int | None] = field(default_factory=dict)


class PeriodMetricsCache:
    """Cache of per-period metrics, reused across builds."""

    def __init__(self, metrics_df: DataFrame | None = None):
        self._figures = (
            []
            if metrics_df is None
            else [PeriodMetrics(*row) for row in metrics_df.collect()]
        )
        self.row_counts: dict[str, int] = {}

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the metrics as a DataFrame that can initialize the next build's cache."""
        return create_literal_df(spark, METRIC_COLUMNS, map(astuple, self._figures))

    def check_layer(
        self,
        layers: Layers,
        layer: str,
        relations: Sequence[str],
        checks: Sequence[Check],
        partition_versions: PartitionVersions | None,
    ) -> list[CheckResult]:
        """Return the same results as `run_checks` using cached metrics, and update ``row_counts``.

        Args:
            layers: The layers to read the relations from.
            layer: The layer name to cache the metrics under.
            relations: The layer's relations, including small tables.
            checks: The layer's checks.
            partition_versions: The version of each period of the layer's trips, or None if unknown.
        """
        trip_relations = [name for name in relations if name in TRIP_RELATIONS]
        by_period = partition_versions is not None and None not in partition_versions
        cached_metrics, stale_versions, scoped_layers = [], {}, layers
        if by_period:
            fingerprint = _fingerprint_checks(layers, checks)
            versions = {
                period: f"{version}/{fingerprint}"
                for period, version in partition_versions.items()
            }
            cached_metrics = [
                m for m in self._of(layer) if (m.period, m.version) in versions.items()
            ]
            stale_versions = {
                p: versions[p]
                for p in versions.keys() - {m.period for m in cached_metrics}
            }
            scoped_layers = _filter_to_periods(layers, trip_relations, stale_versions)
        metrics = cached_metrics + _compute_metrics(
            scoped_layers, layer, relations, checks, stale_versions, by_period
        )
        if trip_relations:
            self._figures = [m for m in self._figures if m.layer != layer] + metrics
        self.row_counts |= {
            name: sum(m.rows.get(name, 0) for m in metrics) for name in relations
        }

        def count_total_failures(check: Check) -> int:
            failures_by_period = {
                m.period: n for m in metrics if (n := m.failures.get(check.name))
            }
            if by_period and failures_by_period and isinstance(check, AcceptedValues):
                return check.offenders(
                    _filter_to_periods(
                        layers, trip_relations, failures_by_period.keys() - {None}
                    )
                ).count()
            return sum(failures_by_period.values())

        return build_check_results(checks, map(count_total_failures, checks))

    def reconcile(self, checks: Sequence[Reconciliation]) -> list[CheckResult]:
        """Run reconciliations from cached totals. Both layers must already have been checked."""
        failure_counts = (
            c.count(self._totals(c.upstream), self._totals(c.relation)) for c in checks
        )
        return build_check_results(checks, failure_counts)

    def _of(self, layer: str) -> list[PeriodMetrics]:
        return [metrics for metrics in self._figures if metrics.layer == layer]

    def _totals(self, relation: str) -> Totals:
        relation_metrics = (
            metrics for metrics in self._figures if relation in metrics.rows
        )
        return {
            m.period: (m.rows[relation], m.cents[relation]) for m in relation_metrics
        }


def _filter_to_periods(
    layers: Layers, trip_relations: Sequence[str], periods: Collection[str]
) -> Layers:
    """Return the layers with the trip relations filtered to ``periods``."""
    filtered_dfs = {
        name: incremental_slice(layers[name], periods) for name in trip_relations
    }
    if "bronze_trips" in filtered_dfs:
        filtered_dfs["raw_trips"] = filtered_dfs["bronze_trips"]
    return layers.using(**filtered_dfs)


def _fingerprint_checks(layers: Layers, checks: Sequence[Check]) -> str:
    """Hash the check definitions and the parent keys referenced by relationship checks."""
    parent_keys = sorted(
        {(c.parent, c.key) for c in checks if isinstance(c, Relationship)}
    )
    key_checksum = None
    if parent_keys:
        hashes_df = union_all(
            layers[p].selectExpr(f"xxhash64('{p}', {k}) AS h") for p, k in parent_keys
        )
        (key_checksum,) = hashes_df.selectExpr(
            "sum(cast(h AS decimal(38,0)))"
        ).collect()[0]
    definitions = [sorted(vars(check).items()) for check in checks]
    return hashlib.sha256(f"{definitions} {key_checksum}".encode()).hexdigest()[:16]


def _compute_metrics(
    layers: Layers,
    layer: str,
    relations: Sequence[str],
    checks: Sequence[Check],
    versions: Mapping[str, str],
    by_period: bool,
) -> list[PeriodMetrics]:
    """Compute metrics for the periods in ``versions``, and unversioned metrics for other rows."""
    metrics = {
        period: PeriodMetrics(layer, period, versions[period]) for period in versions
    }

    def get_or_create(period: str | None) -> PeriodMetrics:
        return metrics.setdefault(period, PeriodMetrics(layer, period, None))

    queries = [
        partial(_count_period_failures, layers, checks, by_period),
        partial(_compute_period_totals, layers, relations),
    ]
    failures, totals = run_concurrently(layers.spark, queries)
    for index, period, count in failures:
        get_or_create(period).failures[checks[index].name] = count
    for relation, period, row_count, cents in totals:
        get_or_create(period).rows[relation], get_or_create(period).cents[relation] = (
            row_count,
            cents,
        )
    return list(metrics.values())


def _count_period_failures(
    layers: Layers, checks: Sequence[Check], by_period: bool
) -> list[tuple]:
    """Return (check index, period, failure count) rows.

    Distinct counts aren't additive, so with ``by_period``, `AcceptedValues` counts failing rows.
    """
    if by_period:
        checks = [c.by_row() if isinstance(c, AcceptedValues) else c for c in checks]
    return count_failures(layers, checks, by_period) if checks else []


def _compute_period_totals(layers: Layers, relations: Sequence[str]) -> list[tuple]:
    """Return (relation, period, row count, billed cents) rows."""
    if not relations:
        return []
    combined_df = union_all(
        layers[name].selectExpr(
            f"'{name}' AS relation",
            f"{PERIOD if name in TRIP_RELATIONS else 'string(NULL)'} AS period",
            f"{'total_amount' if name in _BILLED_RELATIONS else 'NULL'} AS billed",
        )
        for name in relations
    )
    cents_expr = "cast(sum(billed) * 100 AS bigint)"
    return summarize(
        combined_df, ["relation", "period"], rows="count(*)", cents=cents_expr
    ).collect()
