"""Rounding, decimal conversion and unrounded means.

Spark converts a double to a string in order to round it or cast it to a decimal. That gives the
expected result (1.005 becomes 1.01, although the double is slightly below the midpoint) but is
slow, so these functions use that path only for the few values that need it.
"""


def round_to_whole(number: str) -> str:
    """Round a double to a whole number, with ties away from zero."""
    return f"if(rint({number}) = {number}, {number}, round({number}))"


def round_to_cents(number: str) -> str:
    """Round a double's decimal representation to two places, with ties away from zero."""
    return f"if(rint({number} * 100D) / 100D = {number}, {number}, round({number}, 2))"


def to_decimal(number: str, precision: int = 10) -> str:
    """Convert a double to ``decimal(precision,2)``. Callers must pre-round values near a tie."""
    return from_hundredths(f"rint({number} * 100D)", precision)


def from_hundredths(number: str, precision: int) -> str:
    """Convert a number of hundredths to ``decimal(precision,2)``, truncating any fraction."""
    cents = f"cast(cast({number} AS bigint) AS decimal({precision},0))"
    return f"cast({cents} * 0.01 AS decimal({precision},2))"


def to_decimal_strict(number: str) -> str:
    """Like `to_decimal`, for values known to fit. Overflow fails even when ANSI mode is off.

    Spark multiplies decimals with arbitrary precision, but casts intervals with integer arithmetic.
    """
    return f"cast(cast(rint({number} * 100D) AS bigint) * INTERVAL '0.01' SECOND AS decimal(10,2))"


def positive_or_null(number: str) -> str:
    """Return the number if it is positive, otherwise null."""
    return f"if({number} > 0, {number}, NULL)"


def ratio(dividend: str, divisor: str) -> str:
    """Return the quotient as a double, or null if the divisor is null or zero."""
    return f"try_divide(cast({dividend} AS double), cast({divisor} AS double))"


def mean(number: str) -> str:
    """Aggregate to the unrounded mean. Spark's ``avg`` rounds a mean of decimals to six places."""
    return ratio(f"sum({number})", f"count({number})")
