"""Audits of rows rejected by the validation rules, and of the impact of alternative limits."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from meterhouse.operators.frames import summarize
from meterhouse.operators.rules import all_failed_rules, first_failed_rule
from meterhouse.plans import silver
from meterhouse.plans.layers import Layers
from meterhouse.plans.star import REVENUE
from meterhouse.schemas import PERIOD
from meterhouse.settings import Limits

_IS_VALID = "rejection_reason IS NULL"
_REJECTED_COUNT = "count(rejection_reason)"
_DUPLICATE_COUNT = "count_if(rejection_reason = 'duplicate')"


def rejection_summary(layers: Layers) -> DataFrame:
    """Count rejected rows per file period and reason, most frequent reason first."""
    counts = summarize(
        layers["rejected_trips"], [PERIOD, "rejection_reason"], rows_rejected="count(*)"
    )
    return counts.orderBy(PERIOD, counts.rows_rejected.desc(), "rejection_reason")


def valid_vs_rejected(layers: Layers) -> DataFrame:
    """Count valid and rejected rows per file period."""
    return summarize(
        layers["stage_trips"],
        [PERIOD],
        valid=f"count_if({_IS_VALID})",
        rejected=_REJECTED_COUNT,
    ).orderBy(PERIOD)


def vendor_quality_profile(layers: Layers) -> DataFrame:
    """Count rejected rows, and data quality issues in valid trips, per period and vendor."""
    unknown_members = {code: member for code, _, member in silver.CODES}
    issues = {
        "unknown_passengers": "passenger_count IS NULL",
        "unknown_rate_code": f"rate_code_id = {unknown_members['rate_code_id']}",
        "zero_distance": "trip_distance = 0",
        "unreliable_fares": "NOT is_fare_reliable",
        "sent_later": "is_store_and_forward",
    }
    return summarize(
        layers["stage_trips"],
        [PERIOD, "vendor_id"],
        n_rows="count(*)",
        rejected=_REJECTED_COUNT,
        duplicates=_DUPLICATE_COUNT,
        reject_rate=f"{_REJECTED_COUNT} / count(*)",
        **{
            name: f"count_if({_IS_VALID} AND {condition})"
            for name, condition in issues.items()
        },
    )


def rule_overlap(layers: Layers) -> DataFrame:
    """Count rows per combination of failed rules; the stored reason records only the first."""
    rules = silver.build_validation_rules(layers.settings.limits)
    failure_flags = [
        f"({condition}) IS TRUE AS {name}" for name, condition in rules.items()
    ]
    failed_rules = all_failed_rules({name: name for name in rules})
    return summarize(
        layers.conformed_trips(), failure_flags, n_rows="count(*)"
    ).selectExpr(
        f"coalesce(nullif(array_join({failed_rules}, ','), ''), 'none') AS broken_rules",
        f"size({failed_rules}) AS n_rules",
        "n_rows",
    )


def limit_sensitivity(
    layers: Layers,
    minute_limits: Sequence[int] = (60, 180, 720, 1440, 2880),
    mile_limits: Sequence[int] = (25, 100, 500, 1000),
) -> DataFrame:
    """Compute valid trips, revenue and over-limit rows per pair of duration and distance limits.

    Trips are staged once with the most permissive limits and bucketed by the largest limits they
    exceed. Each pair is then evaluated against this small aggregate.
    """
    max_limits = Limits(max(minute_limits), max(mile_limits))
    staged = silver.stage(
        layers["bronze_trips"],
        layers.staging_catalogs(),
        max_limits,
        layers.settings.rank_within,
    )
    buckets = summarize(
        staged,
        [
            "rejection_reason",
            f"{_largest_exceeded_limit('trip_duration_minutes', minute_limits)} AS minutes_exceeded",
            f"{_largest_exceeded_limit('trip_distance', mile_limits)} AS miles_exceeded",
        ],
        n_rows="count(*)",
        revenue=REVENUE,
    )
    pairs = ", ".join(
        f"struct({a}, {b})" for a, b in product(minute_limits, mile_limits)
    )
    explode_expr = f"inline(array({pairs})) AS (max_minutes, max_miles)"
    rules = {
        reason: f"rejection_reason = '{reason}'" for reason in silver.REJECTION_REASONS
    }
    rules["duration_over_limit"] = "minutes_exceeded >= max_minutes"
    rules["distance_over_limit"] = "miles_exceeded >= max_miles"
    reason_expr = f"{first_failed_rule(rules)} AS reason"
    evaluated = buckets.selectExpr("*", explode_expr).selectExpr("*", reason_expr)
    limit_grid = layers.spark.range(1, numPartitions=1).selectExpr(explode_expr)
    return summarize(
        evaluated.unionByName(limit_grid, allowMissingColumns=True),
        ["max_minutes", "max_miles"],
        valid_trips="coalesce(sum(n_rows) FILTER (WHERE reason IS NULL), 0)",
        over_duration="sum(if(reason = 'duration_over_limit', n_rows, 0))",
        over_distance="sum(if(reason = 'distance_over_limit', n_rows, 0))",
        revenue="cast(sum(revenue) FILTER (WHERE reason IS NULL) AS decimal(20,2))",
    )


def _largest_exceeded_limit(measure: str, limits: Sequence[int]) -> str:
    branches = [
        f"WHEN {measure} > {limit} THEN {limit}"
        for limit in sorted(limits, reverse=True)
    ]
    return f"CASE {' '.join(branches)} END"
