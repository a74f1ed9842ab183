"""Per-period data profiling, used to design cleaning rules and detect drift."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterhouse.operators.frames import summarize, union_all
from meterhouse.operators.sampling import stratified_sample
from meterhouse.plans import silver
from meterhouse.plans.layers import Layers
from meterhouse.schemas import PERIOD
from meterhouse.sources.scratch import materialize

MEASURES = ("trip_distance", "trip_duration_minutes", "fare_amount", "total_amount")
DRIFT_ATTRIBUTES = (
    "vendor_key",
    "rate_code_key",
    "payment_type_key",
    "pickup_location_key",
    "request_source",
)


def column_profile(layers: Layers) -> DataFrame:
    """Profile business columns by period: null, exact distinct, zero and negative counts, min/max.

    Columns of the same type share one scan that computes value counts, and all statistics are
    derived from those counts. Each column is therefore read once, and only the high-cardinality
    timestamp columns cause a significant shuffle.
    """
    df = silver.standardize(layers["bronze_trips"])
    columns_by_type = defaultdict(list)
    for name, sql_type in df.dtypes:
        if name in silver.BUSINESS_COLUMNS:
            columns_by_type["bigint" if sql_type == "int" else sql_type].append(name)
    return union_all(
        _profile_columns(
            df, columns, is_numeric=sql_type not in ("string", "timestamp_ntz")
        )
        for sql_type, columns in columns_by_type.items()
    )


def _profile_columns(df: DataFrame, columns: list[str], is_numeric: bool) -> DataFrame:
    unpivoted = df.unpivot(PERIOD, columns, "column_name", "value")
    numeric_value = "value" if is_numeric else "int(NULL)"
    default_count = "0" if is_numeric else "NULL"
    return summarize(
        summarize(unpivoted, [PERIOD, "column_name", "value"], n="count(*)"),
        [PERIOD, "column_name"],
        n_rows="sum(n)",
        nulls="sum(if(value IS NULL, n, 0))",
        distinct_values="count(value)",
        zeros=f"sum(if({numeric_value} = 0, n, {default_count}))",
        negatives=f"sum(if({numeric_value} < 0, n, {default_count}))",
        min_value=f"cast(min({numeric_value}) AS decimal(22,2))",
        max_value=f"cast(max({numeric_value}) AS decimal(22,2))",
    )


def approx_measure_percentiles(
    layers: Layers,
    per_milles: Sequence[int] = (10, 250, 500, 750, 990, 999),
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate distance, duration and amount percentiles per period, before validation.

    Useful for setting limits. Estimates come from mergeable, bounded-size quantile sketches. Each
    is an observed value with a rank error of at most the value count divided by ``accuracy``.
    """
    fractions = ", ".join(f"{per_mille / 1000}D" for per_mille in per_milles)

    def agg_expr(measure: str) -> str:
        estimates = (
            f"percentile_approx(double({measure}), array({fractions}), {accuracy})"
        )
        return f"struct(count({measure}) AS n_values, {estimates} AS estimates)"

    summaries = summarize(
        layers.conformed_trips(), [PERIOD], **{m: agg_expr(m) for m in MEASURES}
    )
    explode_expr = (
        f"posexplode(array({', '.join(map(str, per_milles))})) AS (position, per_mille)"
    )
    return (
        summaries.unpivot(PERIOD, list(MEASURES), "measure", "summary")
        .selectExpr("*", explode_expr)
        .selectExpr(
            PERIOD,
            "measure",
            "per_mille",
            "summary.n_values",
            "cast(summary.estimates[position] AS decimal(12,2)) AS estimate",
        )
    )


def monthly_code_drift(
    layers: Layers, attributes: Sequence[str] = DRIFT_ATTRIBUTES
) -> DataFrame:
    """Measure month-over-month drift in each attribute's value distribution.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    values = layers["fct_trips"].selectExpr(
        "trunc(cast(pickup_datetime AS date), 'month') AS month",
        *(f"cast({name} AS string) AS {name}" for name in attributes),
    )
    unpivoted = values.unpivot("month", list(attributes), "attribute", "value")
    counts = materialize(
        summarize(unpivoted, ["attribute", "month", "value"], trips="count(*)")
    )
    totals = summarize(counts, ["attribute", "month"], total="sum(trips)")

    # Emit each share twice: for its own month, and as the baseline for the following month.
    stacked_shares = counts.join(totals, ["attribute", "month"]).selectExpr(
        "attribute",
        "value",
        "stack(2, month, trips / total, 0D, add_months(month, 1), 0D, trips / total)"
        " AS (seen_in, share, past_share)",
    )
    shares = summarize(
        stacked_shares,
        ["attribute", "seen_in", "value"],
        now="sum(share)",
        past="sum(past_share)",
    )
    monthly_drift = summarize(
        shares,
        ["attribute", "date_format(seen_in, 'yyyy-MM') AS year_month"],
        drift="sum(abs(now - past)) / 2",
        new_values="count_if(past = 0)",
        gone_values="count_if(now = 0)",
        has_both="max(now) > 0 AND max(past) > 0",
    )
    return monthly_drift.filter("has_both").drop("has_both")


def stratified_audit_sample(layers: Layers, size: int = 25, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of staged rows per period and outcome for manual review."""
    columns = [
        "trip_id",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "total_amount",
    ]
    staged = layers.staged_with_key().selectExpr(
        PERIOD,
        "coalesce(rejection_reason, 'valid') AS outcome",
        *columns,
        *silver.RANKED_BY,
    )
    sample = stratified_sample(staged, [PERIOD, "outcome"], size, seed)
    return sample.selectExpr(
        PERIOD, "outcome", "draw", "stratum_rows", "weight", *columns
    )
