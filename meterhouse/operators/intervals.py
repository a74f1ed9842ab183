"""Wall-clock time operators: interval concurrency, sessionization and daily gap filling.

None of these sorts all rows for a key in a single task. Rows are pre-aggregated into short time
buckets in parallel, and only those aggregates, whose count is bounded by the time range, are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from meterhouse.functions.wallclock import wall_clock_seconds, day_of, time_key
from meterhouse.operators.frames import summarize


def _running_sum(column: str, keys: Sequence[str], order_by: str) -> str:
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    return f"sum({column}) OVER ({window_spec})"


def daily_peak_concurrency(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return ``peak`` concurrency and its earliest time, ``peak_at``, per key and ``day``.

    Intervals are half-open, ``[start, end)``. Those that cross midnight are split there, so each
    day can be processed independently.
    """
    daily_intervals_df = df.selectExpr(
        *keys,
        start,
        end,
        f"explode(sequence(0, datediff({day_of(end)}, {day_of(start)}))) AS _nth",
    ).selectExpr("*", f"date_add({day_of(start)}, _nth) AS day")
    start_expr = f"greatest({start}, cast(day AS timestamp_ntz))"
    end_expr = f"if({day_of(end)} = day, {end}, NULL)"
    events_df = daily_intervals_df.selectExpr(
        *keys,
        "day",
        f"posexplode(array({start_expr}, {end_expr})) AS (closing, instant)",
    ).filter("instant IS NOT NULL")
    deltas_df = summarize(
        events_df, [*keys, "day", "instant"], step="sum(1 - 2 * closing)"
    )

    minute_keys = [*keys, "day", "minute"]
    within_minute_df = deltas_df.selectExpr(
        "*", f"{time_key('instant')} AS minute"
    ).selectExpr("*", f"{_running_sum('step', minute_keys, 'instant')} AS level")
    minutes_df = summarize(
        within_minute_df,
        minute_keys,
        net="sum(step)",
        top="min(struct(-level AS depth, instant))",
    )
    offset = f"{_running_sum('net', [*keys, 'day'], 'minute')} - net"
    peaks_df = minutes_df.selectExpr(
        *keys, "day", f"{offset} - top.depth AS level", "top.instant"
    )
    return (
        summarize(peaks_df, [*keys, "day"], top="min(struct(-level AS depth, instant))")
        .selectExpr(*keys, "day", "-top.depth AS peak", "top.instant AS peak_at")
        .filter("peak > 0")
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], ts_col: str, max_gap_seconds: int
) -> DataFrame:
    """Group each key's events into sessions with ``first_at``, ``last_at`` and ``events``.

    Consecutive events at most ``max_gap_seconds`` apart share a session. This always holds within
    a time bucket of that width, so events are pre-aggregated by bucket.
    """
    buckets_df = summarize(
        df,
        [*keys, f"{wall_clock_seconds(ts_col)} DIV {max_gap_seconds} AS slot"],
        first_at=f"min({ts_col})",
        last_at=f"max({ts_col})",
        events="count(*)",
    )
    return merge_sessions(buckets_df, keys, max_gap_seconds)


def merge_sessions(
    sessions_df: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Merge sessions at most ``max_gap_seconds`` apart. Input sessions must not overlap."""
    previous_end = (
        f"lag(last_at) OVER (PARTITION BY {', '.join(keys)} ORDER BY first_at)"
    )
    is_within_gap = f"first_at - {previous_end} <= INTERVAL {max_gap_seconds} SECOND"
    numbered_df = sessions_df.selectExpr(
        "*", f"if({is_within_gap}, 0, 1) AS _starts"
    ).selectExpr("*", f"{_running_sum('_starts', keys, 'first_at')} AS _spell")
    return summarize(
        numbered_df,
        [*keys, "_spell"],
        first_at="min(first_at)",
        last_at="max(last_at)",
        events="sum(events)",
    ).drop("_spell")


def date_bounds(df: DataFrame, date_col: str) -> Column:
    """Return a scalar subquery for a struct of a column's ``first`` and ``last`` dates."""
    return df.selectExpr(
        f"struct(min({date_col}) AS first, max({date_col}) AS last)"
    ).scalar()


def fill_missing_dates(
    df: DataFrame, keys_df: DataFrame, date_col: str, min_days: int = 1
) -> DataFrame:
    """Return a row for each key and each day in the date range of ``df``, filling gaps with nulls.

    A range shorter than ``min_days`` is extended backwards. ``df`` is read twice, so it should be
    materialized.
    """
    start_date = f"least(_span.first, date_sub(_span.last, {min_days - 1}))"
    date_spine_df = keys_df.withColumn("_span", date_bounds(df, date_col)).select(
        *keys_df.columns,
        expr(f"explode(sequence({start_date}, _span.last)) AS {date_col}"),
    )
    return date_spine_df.join(df, [*keys_df.columns, date_col], "left")
