"""Reconcile layers by period. An empty result means that they match.

Both sides are aggregated before the join, so only one row per period is joined. A null period
never matches and is always reported.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from meterhouse.operators.frames import summarize
from meterhouse.schemas import PERIOD

# Maps each non-empty period to (row count, billed total in cents).
Totals = Mapping[str | None, tuple[int, int | None]]


def reconcile_row_counts(bronze: DataFrame, staged: DataFrame) -> DataFrame:
    """Return bronze periods whose row count differs in the staged table."""
    bronze_counts = summarize(bronze, [PERIOD], bronze_rows="count(*)")
    staged_counts = summarize(staged, [PERIOD], silver_rows="count(*)")
    return bronze_counts.join(staged_counts, PERIOD, "left").filter(
        "NOT bronze_rows <=> silver_rows"
    )


def reconcile_totals(valid: DataFrame, fact: DataFrame) -> DataFrame:
    """Return periods where valid trips and the fact table differ in count or exact billed total.

    Unreliable fares are included because this is a reconciliation, not a revenue report.
    """
    silver = summarize(
        valid, [PERIOD], silver_trips="count(*)", silver_revenue="sum(total_amount)"
    )
    gold = summarize(
        fact, [PERIOD], gold_trips="count(*)", gold_revenue="sum(total_amount)"
    )
    return (
        silver.join(gold, PERIOD, "full")
        .filter("NOT (silver_trips <=> gold_trips AND silver_revenue <=> gold_revenue)")
        .select(PERIOD, "silver_trips", "gold_trips", "silver_revenue", "gold_revenue")
    )


def count_unaccounted(bronze: Totals, staged: Totals) -> int:
    """Count the rows `reconcile_row_counts` would return, using precomputed totals."""
    return sum(
        period is None or period not in staged or staged[period][0] != row_count
        for period, (row_count, _) in bronze.items()
    )


def count_differing(valid: Totals, fact: Totals) -> int:
    """Count the rows `reconcile_totals` would return, using precomputed totals."""
    mismatches = sum(
        valid.get(period) != fact.get(period) for period in {*valid, *fact} - {None}
    )
    return mismatches + (None in valid) + (None in fact)
