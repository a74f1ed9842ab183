"""Audits of monetary amounts: negative fares, reversals, mismatched totals and fare outliers."""

from pyspark.sql import DataFrame

from meterhouse.functions.numbers import mean
from meterhouse.operators.frames import summarize
from meterhouse.operators.lookups import broadcast_if_small
from meterhouse.operators.quantiles import order_statistics, percentile_position
from meterhouse.plans import silver
from meterhouse.plans.layers import Layers
from meterhouse.plans.star import PICKUP_MONTH, ROUTE_KEYS
from meterhouse.sources.scratch import materialize

# A reversal cancels a charge that matches it on all of these columns.
REVERSAL_KEY = (*silver.NATURAL_KEY, "amount")

BILLING_GAP = f"total_amount - (fare_amount + {' + '.join(silver.OPTIONAL_CHARGES)})"

_MONTH_VENDOR_PAYMENT_KEYS = (PICKUP_MONTH, "vendor_key", "payment_type_key")


def unreliable_fare_trend(layers: Layers) -> DataFrame:
    """Summarize trips with negative fares by month, vendor and payment type."""
    measures = {
        "avg_fare": "fare_amount",
        "avg_total": "total_amount",
        "avg_distance_mi": "trip_distance",
        "avg_minutes": "trip_duration_minutes",
    }
    unreliable_count = "count_if(NOT is_fare_reliable)"
    return summarize(
        layers["fct_trips"],
        _MONTH_VENDOR_PAYMENT_KEYS,
        trips="count(*)",
        unreliable=unreliable_count,
        unreliable_share=f"{unreliable_count} / count(*)",
        **{
            name: mean(f"if(is_fare_reliable, NULL, {col})")
            for name, col in measures.items()
        },
    ).filter("unreliable > 0")


def charges_and_reversals(standardized: DataFrame) -> DataFrame:
    """Select `REVERSAL_KEY` and an ``is_reversal`` flag for rows with a non-zero total."""
    return standardized.filter("total_amount != 0").selectExpr(
        *silver.NATURAL_KEY,
        "abs(total_amount) AS amount",
        "total_amount < 0 AS is_reversal",
    )


def reversal_matching(layers: Layers) -> DataFrame:
    """Match reversals to charges one-to-one and count matched and unmatched reversals per key.

    Both are counted in a single aggregation to avoid a many-to-many join on duplicate keys.
    """
    counts = summarize(
        charges_and_reversals(silver.standardize(layers["bronze_trips"])),
        REVERSAL_KEY,
        reversals="count_if(is_reversal)",
        charges="count_if(NOT is_reversal)",
    )
    return counts.filter("reversals > 0").selectExpr(
        "*",
        "least(reversals, charges) AS matched",
        "greatest(reversals - charges, 0) AS unmatched",
    )


def total_vs_components(layers: Layers) -> DataFrame:
    """Reconcile billed totals against the sum of their charges for trips with reliable fares."""
    trips = (
        layers["fct_trips"]
        .filter("is_fare_reliable")
        .selectExpr("*", f"{BILLING_GAP} AS gap")
    )
    return summarize(
        trips,
        _MONTH_VENDOR_PAYMENT_KEYS,
        trips="count(*)",
        overbilled="count_if(gap > 0)",
        underbilled="count_if(gap < 0)",
        net_gap="cast(sum(gap) AS decimal(20,2))",
        largest_gap="cast(max(abs(gap)) AS decimal(20,2))",
    )


def route_fare_outliers(
    layers: Layers, min_trips: int = 8, fence: int = 3
) -> DataFrame:
    """Return trips whose fare is more than ``fence`` IQRs below their route's Q1 or above its Q3.

    Only reliable fares are considered. Routes with fewer than ``min_trips`` of them are skipped.
    """
    columns = ["trip_id", "pickup_datetime", *ROUTE_KEYS, "fare_amount"]
    fares = layers.reusable(
        layers["fct_trips"].filter("is_fare_reliable").selectExpr(*columns)
    )
    positions = {"q1_fare": percentile_position(25), "q3_fare": percentile_position(75)}
    quartiles = order_statistics(fares, ROUTE_KEYS, "fare_amount", positions)
    route_stats = broadcast_if_small(materialize(quartiles.filter(f"n >= {min_trips}")))
    iqr_margin = f"{fence} * (q3_fare - q1_fare)"
    return (
        fares.join(route_stats, list(ROUTE_KEYS))
        .filter(
            f"fare_amount NOT BETWEEN q1_fare - {iqr_margin} AND q3_fare + {iqr_margin}"
        )
        .selectExpr(
            *columns,
            "n AS route_trips",
            "q1_fare",
            "q3_fare",
            "if(fare_amount > q3_fare, 'high', 'low') AS side",
        )
    )
