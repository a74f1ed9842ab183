"""Joins of a large table with catalogs and dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit, when

from meterhouse.operators.frames import estimated_bytes

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Mark a table for broadcast if its size, known from its files, is within ``max_bytes``.

    A larger one is left to a shuffled join, whose hot keys adaptive execution splits. The check
    runs no job.
    """
    return broadcast(table) if estimated_bytes(table) <= max_bytes else table


def exists_in_catalog(column: str, catalog: DataFrame, key: str) -> Column:
    """Whether the column's value is a key of the catalog; false for null.

    This is an existence join: a key that the catalog repeats can't multiply rows, and the join
    disappears from plans that don't use the answer.
    """
    keys = broadcast_if_small(catalog.selectExpr(key))
    return coalesce(expr(column).isin(keys), lit(False))


def semi_join(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows whose key also occurs in ``others``; nulls equal each other.

    If the others are few, the rows are filtered where they lie.
    """
    wanted = others.selectExpr(
        *(f"{column} AS _wanted_{n}" for n, column in enumerate(key))
    )
    is_wanted = " AND ".join(
        f"{column} <=> _wanted_{n}" for n, column in enumerate(key)
    )
    return rows.join(broadcast_if_small(wanted), expr(is_wanted), "left_semi")


def prefilter_by_keys(
    rows: DataFrame, others: DataFrame, key: Sequence[str]
) -> DataFrame:
    """`with_keys_of` if that takes no shuffle, else all rows. It lightens a join that follows."""
    are_few = estimated_bytes(others.selectExpr(*key)) <= MAX_BROADCAST_BYTES
    return semi_join(rows, others, key) if are_few else rows


def conform_code(column: str, catalog: DataFrame, key: str, unknown: int) -> Column:
    """The column's code if the catalog lists it, else the catalog's member for unknown codes."""
    return when(exists_in_catalog(column, catalog, key), expr(column)).otherwise(
        unknown
    )


def join_dimension(
    rows: DataFrame,
    column: str,
    dimension: DataFrame,
    key: str,
    attributes: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Add dimension columns, given as ``new name: dimension column``, where ``column = key``."""
    renamed = [f"{attribute} AS {name}" for name, attribute in attributes.items()]
    wanted = dimension.selectExpr(f"{key} AS {column}", *renamed)
    return rows.join(broadcast_if_small(wanted), column, how)
