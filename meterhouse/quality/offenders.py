"""Individual checks that return their violations. An empty result means that the check passes.

Only `find_null_rows` treats nulls as violations; all other checks ignore them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from meterhouse.operators.frames import summarize
from meterhouse.operators.lookups import exists_in_catalog
from meterhouse.operators.rules import all_failed_rules


def is_orphan(column: str, parent: DataFrame, parent_key: str) -> Column:
    """Return a predicate that is true for non-null values with no matching parent key."""
    return expr(f"{column} IS NOT NULL") & ~exists_in_catalog(
        column, parent, parent_key
    )


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, labeled with ``column_name``."""
    return _explode_violations(
        df, {column: f"{column} IS NULL" for column in columns}, "column_name"
    )


def find_failing_rows(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Return each row once per SQL condition that is false, labeled with ``check_name``."""
    failure_conditions = {
        name: f"NOT ({condition})" for name, condition in conditions.items()
    }
    return _explode_violations(df, failure_conditions, "check_name")


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return each duplicate key with ``n_records`` and any additional aggregates."""
    non_null_rows = df.filter(" AND ".join(f"{column} IS NOT NULL" for column in key))
    return summarize(non_null_rows, key, n_records="count(*)", **aggregates).filter(
        "n_records > 1"
    )


def find_orphan_rows(
    df: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return rows whose ``column`` has no matching parent key."""
    return df.filter(is_orphan(column, parent, parent_key))


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[object]
) -> DataFrame:
    """Return each value not in ``accepted`` as ``found_value``, with its ``n_records``."""
    counts = summarize(df, [f"{column} AS found_value"], n_records="count(*)")
    return counts.filter(~col("found_value").isin(list(accepted)))


def _explode_violations(
    df: DataFrame, rules: Mapping[str, str], label_column: str
) -> DataFrame:
    failing_rows = df.filter(
        " OR ".join(f"({condition})" for condition in rules.values())
    )
    return failing_rows.selectExpr(
        f"explode({all_failed_rules(rules)}) AS {label_column}", "*"
    )
