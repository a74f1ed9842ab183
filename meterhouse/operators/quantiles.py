"""Exact order statistics per group, without shuffling all of a group's rows to one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOWER_MEDIAN_POSITION = "(n + 1) DIV 2"
UPPER_MEDIAN_POSITION = "n DIV 2 + 1"


def percentile_position(percent: int) -> str:
    """Return SQL for a percentile's nearest rank among ``n`` values: ``ceil(percent * n / 100)``."""
    return f"({percent} * n + 99) DIV 100"


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, str],
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per group with its row count ``n`` and the values at the given ranks.

    Rows are first counted per distinct value using map-side aggregation. Only this histogram is
    sorted per group, and its size is bounded by the value's range and precision (e.g. cents)
    rather than by the row count.

    Args:
        df: Input DataFrame. Rows with a null value are ignored.
        keys: Grouping columns.
        value_col: Column to sort by, ascending.
        positions: Maps each output column to its 1-based position, as SQL in terms of ``n``.
        sums: Maps each output column to an expression to sum per group in the same pass.
    """
    sums = sums or {}
    histogram_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(
            F.expr("count(*) AS _rows"),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()),
        )
    )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {value_col} ROWS BETWEEN UNBOUNDED PRECEDING"
    cumulative_df = histogram_df.selectExpr(
        "*",
        f"sum(_rows) OVER ({window} AND CURRENT ROW) AS _last_position",
        f"sum(_rows) OVER ({window} AND UNBOUNDED FOLLOWING) AS n",
    )
    return cumulative_df.groupBy(*keys, "n").agg(
        *(
            F.expr(
                f"min({value_col}) FILTER (WHERE _last_position >= {position}) AS {name}"
            )
            for name, position in positions.items()
        ),
        *(F.expr(f"sum({name}) AS {name}") for name in sums),
    )
