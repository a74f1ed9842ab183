"""Declarative data quality checks and a runner that batches them into a single Spark query."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, expr, when

from meterhouse.operators.frames import create_literal_df, summarize, union_all
from meterhouse.plans.layers import TRIP_RELATIONS, Layers
from meterhouse.quality import offenders
from meterhouse.quality.reconcile import Totals
from meterhouse.schemas import PERIOD

log = logging.getLogger(__name__)

RESULT_COLUMNS = {
    "relation": "string",
    "kind": "string",
    "subject": "string",
    "failures": "bigint",
    "passed": "boolean",
}


@dataclass(frozen=True)
class Check:
    """An assertion about a relation. ``subject`` is the checked column or a descriptive label."""

    kind: ClassVar[str]
    relation: str
    subject: str

    @property
    def name(self) -> str:
        """The identifier used in reports and to look up the check's failing records."""
        return f"{self.relation}.{self.kind}.{self.subject}"

    @property
    def reads(self) -> tuple[str, ...]:
        """The relations the check depends on."""
        return (self.relation,)

    def offenders(self, layers: Layers) -> DataFrame:
        """Return one row per failure."""
        raise NotImplementedError


class RowCheck(Check):
    """A check evaluated independently on each row. Each failing row counts as one failure."""

    def fails(self, layers: Layers) -> Column:
        """Return a condition that is true for rows that fail the check."""
        raise NotImplementedError

    def offenders(self, layers: Layers) -> DataFrame:
        return layers[self.relation].filter(self.fails(layers))


class SetCheck(Check):
    """A check that requires a dedicated query to count its failures."""


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    kind = "not_null"

    def fails(self, layers: Layers) -> Column:
        return expr(f"{self.subject} IS NULL")


@dataclass(frozen=True)
class Expression(RowCheck):
    """Check that a SQL condition is never false. A null result passes."""

    kind = "expression"
    condition: str

    def fails(self, layers: Layers) -> Column:
        return expr(f"NOT ({self.condition})")


@dataclass(frozen=True)
class Relationship(RowCheck):
    """Check referential integrity: every non-null value must match a ``key`` in ``parent``."""

    kind = "relationship"
    parent: str
    key: str

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.relation, self.parent)

    def fails(self, layers: Layers) -> Column:
        return offenders.is_orphan(self.subject, layers[self.parent], self.key)


@dataclass(frozen=True)
class Unique(Check):
    """Check that non-null values are unique. Each duplicated value counts as one failure."""

    kind = "unique"

    def offenders(self, layers: Layers) -> DataFrame:
        return offenders.find_duplicate_keys(layers[self.relation], [self.subject])


@dataclass(frozen=True)
class _RowAcceptedValues(RowCheck):
    """A variant of `AcceptedValues` that counts failing rows instead of distinct values."""

    kind = "accepted_values"
    values: tuple[object, ...]

    def fails(self, layers: Layers) -> Column:
        return ~col(self.subject).isin(*self.values)


@dataclass(frozen=True)
class AcceptedValues(SetCheck):
    """Check that non-null values are in ``values``. Each distinct invalid value is one failure."""

    kind = "accepted_values"
    values: tuple[object, ...]

    def offenders(self, layers: Layers) -> DataFrame:
        return offenders.find_unaccepted_values(
            layers[self.relation], self.subject, self.values
        )

    def by_row(self) -> RowCheck:
        """Return the row-level variant of this check."""
        return _RowAcceptedValues(self.relation, self.subject, self.values)


@dataclass(frozen=True)
class Reconciliation(SetCheck):
    """Check that ``compare(upstream, relation)`` finds no mismatches.

    Each mismatch row starts with the period and the row counts of both sides. ``count`` computes
    the number of mismatches from the totals of both relations.
    """

    kind = "reconciliation"
    upstream: str
    compare: Callable[[DataFrame, DataFrame], DataFrame]
    count: Callable[[Totals, Totals], int]

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.relation, self.upstream)

    def offenders(self, layers: Layers) -> DataFrame:
        return self.compare(layers[self.upstream], layers[self.relation])


@dataclass(frozen=True)
class CheckResult:
    """A check and its failure count."""

    check: Check
    failures: int

    @property
    def passed(self) -> bool:
        """Whether the check had no failures."""
        return self.failures == 0

    def as_row(self) -> tuple[str, str, str, int, bool]:
        """Return the result as a tuple in `RESULT_COLUMNS` order."""
        return (
            self.check.relation,
            self.check.kind,
            self.check.subject,
            self.failures,
            self.passed,
        )


def build_check_results(
    checks: Sequence[Check], failures: Iterable[int]
) -> list[CheckResult]:
    """Pair checks with their failure counts and log a warning for each failed check."""
    results = [CheckResult(*pair) for pair in zip(checks, failures, strict=True)]
    for result in results:
        if not result.passed:
            log.warning("%s has %d failures", result.check.name, result.failures)
    return results


def run_checks(layers: Layers, checks: Sequence[Check]) -> list[CheckResult]:
    """Run the checks, log a warning for each that fails, and return the results in input order."""
    if not checks:
        return []
    failures = {row.number: row.failures for row in count_failures(layers, checks)}
    return build_check_results(
        checks, (failures.get(index, 0) for index in range(len(checks)))
    )


def count_failures(
    layers: Layers, checks: Sequence[Check], by_period: bool = False
) -> list[Row]:
    """Return rows of ``number`` (check index), ``period`` and ``failures`` for failed checks.

    Row-level and uniqueness checks share one column-pruned scan per relation and one aggregation
    across all relations. With ``by_period``, these checks are evaluated per period on trip
    relations. In all other cases, ``period`` is null.

    For trip relations, only key hashes are shuffled, since distinct hashes imply distinct keys.
    A check that finds a duplicate hash is rerun on the actual keys to rule out collisions.
    """
    hashed_checks = {
        index: check
        for index, check in enumerate(checks)
        if isinstance(check, Unique) and check.relation in TRIP_RELATIONS
    }
    exact_checks = {
        index: check for index, check in enumerate(checks) if index not in hashed_checks
    }
    queries = [
        _repeated_hashes(layers, index, check) for index, check in hashed_checks.items()
    ]
    if exact_checks:
        queries.append(_exact_failures(layers, exact_checks, by_period))
    result_rows = union_all(queries).collect()
    failures = [row for row in result_rows if row.number in exact_checks]
    checks_to_rerun = {
        i: hashed_checks[i]
        for i, _, duplicate_count in result_rows
        if i in hashed_checks and duplicate_count
    }
    if checks_to_rerun:
        failures += _exact_failures(layers, checks_to_rerun, by_period).collect()
    return failures


def _repeated_hashes(layers: Layers, index: int, check: Unique) -> DataFrame:
    """Return one row whose ``failures`` is the number of key hashes that occur more than once."""
    non_null_df = layers[check.relation].filter(f"{check.subject} IS NOT NULL")
    counts_df = summarize(non_null_df, [f"xxhash64({check.subject})"], n="count(*)")
    return counts_df.selectExpr(
        f"{index} AS number", "string(NULL) AS period", "count_if(n > 1) AS failures"
    )


def _exact_failures(
    layers: Layers, numbered: Mapping[int, Check], by_period: bool
) -> DataFrame:
    checks_by_relation: dict[str, dict[int, Check]] = defaultdict(dict)
    failure_dfs = []
    for index, check in numbered.items():
        if isinstance(check, SetCheck):
            select_exprs = f"{index} AS number", "string(NULL) AS period", "1L AS n"
            failure_dfs.append(check.offenders(layers).selectExpr(*select_exprs))
        else:
            checks_by_relation[check.relation][index] = check
    if checks_by_relation:
        keys_df = union_all(
            _explode_check_keys(layers, name, checks_by_relation[name], by_period)
            for name in checks_by_relation
        )
        counts_df = summarize(keys_df, ["number", "period", "key"], n="count(*)")
        select_exprs = "number", "period", "if(key IS NULL, n, 1) AS n"
        failure_dfs.append(
            counts_df.filter("key IS NULL OR n > 1").selectExpr(*select_exprs)
        )
    return summarize(union_all(failure_dfs), ["number", "period"], failures="sum(n)")


def _explode_check_keys(
    layers: Layers, relation: str, numbered: dict[int, Check], by_period: bool
) -> DataFrame:
    """Explode each row into a ``key`` per uniqueness check and a null key per failed row check."""
    period_expr = PERIOD if by_period and relation in TRIP_RELATIONS else "string(NULL)"
    key_columns = {
        i: check.subject for i, check in numbered.items() if isinstance(check, Unique)
    }
    failure_conditions = {
        i: check.fails(layers) for i, check in numbered.items() if i not in key_columns
    }
    df = (
        layers[relation]
        if key_columns
        else layers[relation].filter(reduce(or_, failure_conditions.values()))
    )

    # Pack the failure conditions into one array column. With a column each, Spark would infer a
    # filter constraint for every subset of them, doubling planning time with each added check.
    check_values = array(
        *(expr(column).cast("string") for column in key_columns.values()),
        *(when(condition, "") for condition in failure_conditions.values()),
    )
    return (
        df.select(expr(period_expr).alias("period"), check_values.alias("findings"))
        .selectExpr("period", "posexplode_outer(findings) AS (position, found)")
        .filter("found IS NOT NULL")
        .selectExpr(
            f"array({', '.join(map(str, [*key_columns, *failure_conditions]))})[position] AS number",
            "period",
            f"if(position < {len(key_columns)}, found, NULL) AS key",
        )
    )


def results_to_df(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    """Convert check results to a DataFrame with the `RESULT_COLUMNS` schema."""
    return create_literal_df(
        spark, RESULT_COLUMNS, [result.as_row() for result in results]
    )
