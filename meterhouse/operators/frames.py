"""Helpers for building DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit

from meterhouse.schemas import to_ddl


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``name: SQL`` pairs to aliased expressions for ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def summarize(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute named aggregates; both are SQL, and keys may have aliases."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, to_select_exprs(measures)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file or cache statistics. Runs no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_for_write(rows: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance rows so that a partitioned write produces few, evenly sized files.

    After a shuffle on another key, every task holds rows of every partition and would write a small
    file to each. A rebalance groups rows by partition and splits large partitions across tasks.
    """
    return rows.hint("rebalance", partition_column)


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame, such as parameters or statuses, from a literal in the query plan.

    Unlike ``createDataFrame``, reading it starts no Python workers.
    """
    records = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    parsed = from_json(lit(records), f"array<struct<{to_ddl(columns)}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def date_spine(
    spark: SparkSession, start_date: date, end_date: date, column: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days.selectExpr(
        f"date_add(DATE '{start_date}', cast(id AS int)) AS {column}"
    )


def minute_spine(spark: SparkSession) -> DataFrame:
    """Return one row per minute of the day, with ``hour`` and ``minute`` columns."""
    minutes = spark.range(24 * 60, numPartitions=1)
    return minutes.selectExpr(
        "cast(id DIV 60 AS int) AS hour", "cast(id % 60 AS int) AS minute"
    )
