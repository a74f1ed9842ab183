"""Diagnostics for failed checks: current violations and failure history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array

from meterhouse.functions import numbers
from meterhouse.operators.frames import create_literal_df, union_all
from meterhouse.plans.layers import Layers
from meterhouse.quality.checks import (
    Check,
    Reconciliation,
    Relationship,
    RowCheck,
    run_checks,
)
from meterhouse.quality.suite import ALL_CHECKS
from meterhouse.schemas import PERIOD

ROW_COLUMNS = {
    "trip_id": "string",
    PERIOD: "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "total_amount": "decimal(10,2)",
}
VIOLATION_COLUMNS = {
    "relation": "string",
    "kind": "string",
    "subject": "string",
    "found_value": "string",
    "n_records": "bigint",
    "expected_records": "bigint",
    **ROW_COLUMNS,
}


def find_violations(layers: Layers, check_name: str) -> DataFrame:
    """Return one row per violation of the check named ``relation.kind.subject``.

    Row checks return the full failing rows, value checks return each value with its ``n_records``,
    and reconciliations return each mismatched period with the aggregates from both sides.
    """
    checks_by_name = {check.name: check for check in ALL_CHECKS}
    if check_name not in checks_by_name:
        raise KeyError(
            f"{check_name} is no check; names are like {ALL_CHECKS[-1].name}"
        )
    return checks_by_name[check_name].offenders(layers)


def check_offenders(layers: Layers, checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
    """Return one row per violation of any check, in the common `VIOLATION_COLUMNS` schema.

    Only relations with a failed check are rescanned. A relation's row checks share a single scan.
    """
    failed_checks = [
        result.check for result in run_checks(layers, checks) if not result.passed
    ]
    dfs = [create_literal_df(layers.spark, VIOLATION_COLUMNS, [])]
    row_checks = {}
    for check in failed_checks:
        if isinstance(check, RowCheck):
            row_checks.setdefault(check.relation, []).append(check)
        else:
            dfs.append(_find_group_violations(layers, check))
    dfs += [
        _find_row_violations(layers, relation, group)
        for relation, group in row_checks.items()
    ]
    return union_all(dfs)


def _align_to_violation_schema(rows: DataFrame, **exprs: str) -> DataFrame:
    columns = VIOLATION_COLUMNS.items()
    return rows.selectExpr(
        *(f"cast({exprs.get(c, 'NULL')} AS {t}) AS {c}" for c, t in columns)
    )


def _find_row_violations(
    layers: Layers, relation: str, checks: Sequence[RowCheck]
) -> DataFrame:
    df = layers[relation]
    column_exprs = {name: name for name in ROW_COLUMNS if name in df.columns}
    if ("total_amount", "double") in df.dtypes:
        column_exprs["total_amount"] = numbers.to_decimal(
            numbers.round_to_cents("total_amount")
        )
    violation_exprs = []
    for index, check in enumerate(checks):
        value_expr = check.subject if isinstance(check, Relationship) else "NULL"
        violation_expr = (
            f"array('{check.kind}', '{check.subject}', string({value_expr}))"
        )
        violation_exprs.append(f"if(_fails_{index}, {violation_expr}, NULL)")
    flagged = df.withColumns(
        {f"_fails_{i}": c.fails(layers) for i, c in enumerate(checks)}
    )
    exploded = flagged.selectExpr(
        "*", f"explode(array({', '.join(violation_exprs)})) AS _found"
    )
    return _align_to_violation_schema(
        exploded.filter("_found IS NOT NULL"),
        relation=f"'{relation}'",
        kind="_found[0]",
        subject="_found[1]",
        found_value="_found[2]",
        **column_exprs,
    )


def _find_group_violations(layers: Layers, check: Check) -> DataFrame:
    violations = check.offenders(layers)
    if isinstance(check, Reconciliation):
        column_exprs = dict(
            zip([PERIOD, "expected_records", "n_records"], violations.columns)
        )
    else:
        value_column = "trip_id" if check.subject == "trip_id" else "found_value"
        column_exprs = {value_column: violations.columns[0], "n_records": "n_records"}
    check_labels = {
        attr: f"'{getattr(check, attr)}'" for attr in ("relation", "kind", "subject")
    }
    return _align_to_violation_schema(violations, **check_labels, **column_exprs)


def check_history(results: DataFrame) -> DataFrame:
    """Return one row per check and run, using only the warehouse's stored ``check_results``.

    ``failures_change`` is the difference from the check's previous run, and ``failing_since_run``
    is the first run after it last passed. A build that skipped a check has no row for it.
    """
    runs = results.agg(sort_array(collect_set("run_id")).alias("runs"))
    run_indexes = runs.selectExpr("posexplode(runs) AS (earlier_runs, run_id)")
    check_window = "OVER (PARTITION BY relation, kind, subject ORDER BY run_number)"
    numbered_results = results.join(run_indexes, "run_id").selectExpr(
        "earlier_runs + 1 AS run_number",
        "relation",
        "kind",
        "subject",
        "failures",
        "passed",
    )
    history = numbered_results.selectExpr(
        "*",
        f"failures - lag(failures) {check_window} AS failures_change",
        f"if(lag(passed, 1, true) {check_window}, run_number, NULL) AS _after_pass",
    )
    failing_since_expr = (
        f"if(passed, NULL, max(_after_pass) {check_window}) AS failing_since_run"
    )
    return history.selectExpr("*", failing_since_expr).drop("_after_pass")
