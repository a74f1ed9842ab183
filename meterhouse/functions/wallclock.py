"""Arithmetic on wall-clock times (``timestamp_ntz``) that ignores the session time zone.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert these values through the session time
zone, which shifts timestamps that fall in a daylight saving gap. Field extraction, subtraction and
casts to ``date`` don't, so only those are used here.
"""

import re
from collections.abc import Iterable

from meterhouse.functions.numbers import to_decimal

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def wall_clock_seconds(ts: str) -> str:
    """Return the seconds since 0001-01-01, which predates any trip, truncating any fraction."""
    return f"cast({ts} - {_ORIGIN} AS bigint)"


def duration_minutes(start: str, end: str) -> str:
    """Return the minutes between two timestamps, truncated to seconds, as ``decimal(12,2)``."""
    seconds = f"({wall_clock_seconds(end)} - {wall_clock_seconds(start)})"
    # A second is 5/3 hundredths of a minute: no value is near a rounding tie, so doubles are safe.
    return to_decimal(f"{seconds} / 60D", precision=12)


def day_of(ts: str) -> str:
    """Return the calendar date of a timestamp."""
    return f"cast({ts} AS date)"


def hour_start(ts: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"cast({day_of(ts)} AS timestamp_ntz) + hour({ts}) * INTERVAL 1 HOUR"


def month_key(ts: str) -> str:
    """Return the month as a YYYYMM integer, which is much cheaper than formatting a string."""
    return f"(year({ts}) * 100 + month({ts}))"


def date_key(ts: str) -> str:
    """Return the date as a YYYYMMDD integer."""
    return f"(year({ts}) * 10000 + month({ts}) * 100 + day({ts}))"


def time_key(ts: str) -> str:
    """Return the time of day as an HHMM integer."""
    return f"(hour({ts}) * 100 + minute({ts}))"


def year_month(ts: str) -> str:
    """Return the month as a YYYY-MM string."""
    return f"substring(cast({day_of(ts)} AS string), 1, 7)"


def is_outside_month(ts: str, month: str) -> str:
    """Check whether `year_month` differs from a YYYY-MM string. Integer matches skip formatting."""
    is_same_month = f"{month_key(ts)} = try_cast(replace({month}, '-') AS int)"
    return f"(({is_same_month}) IS NOT TRUE AND {year_month(ts)} != {month})"


def is_in_months(ts: str, months: Iterable[str]) -> str:
    """Check whether a timestamp is in one of the YYYY-MM months. Malformed months match nothing.

    Consecutive months are merged into range predicates, so no date is computed per row.
    """

    def to_literal(index: int) -> str:
        return f"TIMESTAMP_NTZ '{index // 12:04d}-{index % 12 + 1:02d}-01 00:00:00'"

    valid_months = (
        month for month in months if re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", month)
    )
    month_indices = {int(month[:4]) * 12 + int(month[5:]) - 1 for month in valid_months}
    boundaries = sorted(month_indices ^ {index + 1 for index in month_indices})
    ranges = zip(boundaries[::2], boundaries[1::2], strict=True)
    predicates = [
        f"{ts} >= {to_literal(start)} AND {ts} < {to_literal(end)}"
        for start, end in ranges
    ]
    return f"({' OR '.join(predicates) or 'false'})"


def month_number(month: str) -> str:
    """Convert a YYYY-MM string to a sequential month index, so that months can be subtracted."""
    return (
        f"(try_cast(left({month}, 4) AS int) * 12 + try_cast(right({month}, 2) AS int))"
    )
