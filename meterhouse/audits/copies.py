"""Audits of duplicate trips within a file, across monthly files and in republished files.

Each audit first counts rows per trip, so partial aggregation reduces heavily duplicated trips
before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from meterhouse.functions import wallclock
from meterhouse.operators.frames import summarize
from meterhouse.operators.lookups import broadcast_if_small
from meterhouse.plans import bronze, silver
from meterhouse.plans.layers import Layers
from meterhouse.plans.silver import NATURAL_KEY, TRIP_ID, TRIP_KEY
from meterhouse.schemas import LOADED_AT, PERIOD, SOURCE_FILE
from meterhouse.sources.scratch import materialize

# Aggregate form of `silver.COPY_ORDER`: the minimum struct is the top-ranked duplicate.
_TOP_RANKED_DUPLICATE = f"min(struct(-unix_micros({LOADED_AT}) AS age, {SOURCE_FILE}))"


def identify_trips(layers: Layers) -> DataFrame:
    """Return row and file counts per trip, valid or not, with the source of the retained row."""
    keys = [*TRIP_KEY, *NATURAL_KEY, "total_amount"]
    per_file = summarize(
        silver.with_trip_key(layers["bronze_trips"]),
        [*keys, SOURCE_FILE],
        copies="count(*)",
        **{LOADED_AT: f"max({LOADED_AT})"},
    )
    trips = summarize(
        per_file,
        keys,
        copies="sum(copies)",
        files="count(*)",
        kept=_TOP_RANKED_DUPLICATE,
    )
    return trips.selectExpr(
        TRIP_ID,
        *NATURAL_KEY,
        "total_amount",
        "copies",
        "files",
        f"kept.{SOURCE_FILE} AS kept_file",
        "timestamp_micros(-kept.age) AS kept_loaded_at",
    )


def _classify_rows(layers: Layers) -> DataFrame:
    return silver.with_rejection_reason(
        layers.conformed_trips(), silver.build_validation_rules(layers.settings.limits)
    )


def _group_trips_by_period(df: DataFrame) -> DataFrame:
    """Aggregate to one row per trip and source period.

    ``rejection_reason`` reflects only the row-level validation rules, and ``ranks_first``
    indicates whether the trip's top-ranked duplicate is in this period.
    """
    pickup_month = f"{silver.MONTH_OF_PICKUP} AS pickup_month"
    per_period = summarize(
        df,
        ["trip_id", PERIOD, pickup_month, "rejection_reason"],
        copies="count(*)",
        first_copy=_TOP_RANKED_DUPLICATE,
    )
    rank_expr = "row_number() OVER (PARTITION BY trip_id ORDER BY first_copy)"
    return per_period.selectExpr("*", f"{rank_expr} = 1 AS ranks_first")


def stage_month_by_month(layers: Layers) -> DataFrame:
    """Count outcomes as if each period were staged separately; ``rescued`` counts recovered trips.

    When periods are staged together, an out-of-period duplicate loaded later outranks the valid
    row and is then rejected itself. This measures the impact of `Settings.rank_within_period`.
    """
    is_valid = "rejection_reason IS NULL"
    return summarize(
        _group_trips_by_period(_classify_rows(layers)),
        [PERIOD],
        valid=f"count_if({is_valid})",
        rejected=f"sum(copies) - count_if({is_valid})",
        duplicates=f"sum(if({is_valid}, copies - 1, 0))",
        rescued=f"count_if({is_valid} AND NOT ranks_first)",
    )


def out_of_period_rows(layers: Layers) -> DataFrame:
    """Count late and early rows per file period and pickup month, with their trips' outcomes.

    The few affected trip ids are found first, so only their rows need to be aggregated.
    """
    trip_ids = (
        layers.conformed_trips().filter(silver.IS_STRAY).select("trip_id").distinct()
    )
    affected_ids = broadcast_if_small(materialize(trip_ids))
    affected_rows = _classify_rows(layers).join(affected_ids, "trip_id", "left_semi")
    trip_window = (
        "OVER (PARTITION BY trip_id ORDER BY first_copy"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    trips = _group_trips_by_period(affected_rows).selectExpr(
        "*",
        f"bool_or({PERIOD} = pickup_month) {trip_window} AS is_in_own_file",
        f"first(rejection_reason IS NULL) {trip_window} AS has_valid_row",
    )
    months_late = (
        f"{wallclock.month_number(PERIOD)} - {wallclock.month_number('pickup_month')}"
    )
    return summarize(
        trips.filter("rejection_reason = 'pickup_outside_file_period'"),
        [PERIOD, "pickup_month", f"{months_late} AS months_late"],
        n_rows="sum(copies)",
        trips="count(*)",
        in_own_file="count_if(is_in_own_file)",
        without_valid_row="count_if(NOT has_valid_row)",
    )


def republished_file_diff(
    landed: DataFrame, pending: DataFrame, files: Sequence[str]
) -> DataFrame:
    """Diff pending files against landed data: rows kept, added and removed, and the billing delta.

    A file's old and new rows are compared as multisets of trips, so a corrected row counts as one
    removed and one added.

    Args:
        landed: The landing table.
        pending: Schema-aligned rows of the pending files, including ``_source_file``.
        files: The ``_source_file`` values to compare; other landed files aren't read.
    """
    old_rows = landed.filter(col(SOURCE_FILE).isin(list(files)))
    new_rows = pending.withColumn(LOADED_AT, expr("cast(NULL AS timestamp)"))

    def prepare_for_diff(df: DataFrame, is_new: bool) -> DataFrame:
        return silver.with_trip_key(bronze.bronze_trips(df)).withColumn(
            "is_new", lit(is_new)
        )

    per_trip = summarize(
        prepare_for_diff(old_rows, False).unionByName(prepare_for_diff(new_rows, True)),
        [*TRIP_KEY, SOURCE_FILE, "total_amount"],
        new="count_if(is_new)",
        old="count_if(NOT is_new)",
    )
    return summarize(
        per_trip,
        [SOURCE_FILE],
        kept="sum(least(old, new))",
        added="sum(greatest(new - old, 0))",
        removed="sum(greatest(old - new, 0))",
        total_change="cast(coalesce(sum((new - old) * total_amount), 0) AS decimal(20,2))",
    )
