"""Profile source data quality by applying the silver and gold checks to uncleaned rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from meterhouse.functions import wallclock
from meterhouse.operators.frames import (
    date_spine,
    create_literal_df,
    summarize,
    union_all,
)
from meterhouse.plans import silver
from meterhouse.plans.layers import Layers
from meterhouse.quality import offenders
from meterhouse.quality.checks import RESULT_COLUMNS, Check, run_checks
from meterhouse.quality.suite import FACT_CONDITIONS, VALID_TRIP_CONDITIONS
from meterhouse.schemas import PERIOD, SOURCE_FILE, catalog_key
from meterhouse.session import run_concurrently

REQUIRED_COLUMNS = (
    *silver.NATURAL_KEY,
    "trip_distance",
    "rate_code_id",
    "payment_type_id",
    "total_amount",
)
FLAG_VALUES = ("Y", "N")

_TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
_DATE_KEYS = tuple(
    f"{wallclock.date_key(f'{end}_datetime')} AS {end}_date_key"
    for end in ("pickup", "dropoff")
)


def quarantine_effect(layers: Layers, checks: Sequence[Check]) -> DataFrame:
    """Return check results plus ``failures_unfiltered``, the failure count without quarantine."""
    unfiltered = layers.using(valid_trips=layers["stage_trips"])
    unfiltered = unfiltered.using(fct_trips=unfiltered.derive("fct_trips"))
    affected_checks = [
        check for check in checks if check.relation in ("valid_trips", "fct_trips")
    ]
    tasks = [
        partial(run_checks, layers, checks),
        partial(run_checks, unfiltered, affected_checks),
    ]
    results, unfiltered_results = run_concurrently(layers.spark, tasks)
    failures = {
        result.check: result.failures for result in (*results, *unfiltered_results)
    }
    return create_literal_df(
        layers.spark,
        {**RESULT_COLUMNS, "failures_unfiltered": "bigint"},
        [(*result.as_row(), failures[result.check]) for result in results],
    )


def find_missing_values(layers: Layers) -> DataFrame:
    """Return each standardized row once per required column that is null."""
    df = offenders.find_null_rows(
        silver.standardize(layers["bronze_trips"]), REQUIRED_COLUMNS
    )
    return df.select("column_name", SOURCE_FILE, *_TIMESTAMP_COLUMNS, "total_amount")


def find_duplicate_natural_keys(layers: Layers) -> DataFrame:
    """Return duplicate natural keys. ``n_trips`` is 1 for true duplicates, more with a reversal."""
    keyed_trips = silver.with_trip_key(layers["bronze_trips"])
    trip_count_expr = f"count(DISTINCT {', '.join(silver.TRIP_KEY)})"
    return offenders.find_duplicate_keys(
        keyed_trips, silver.NATURAL_KEY, n_trips=trip_count_expr
    )


def find_orphan_values(layers: Layers) -> DataFrame:
    """Return orphan code, zone and date keys with their row and source file counts."""
    days = date_spine(
        layers.spark, layers.settings.first_day, layers.settings.last_day, "day"
    )
    calendar = days.selectExpr(f"{wallclock.date_key('day')} AS date_key")
    parents = {
        code: (layers[catalog], catalog_key(catalog))
        for code, catalog, _ in silver.CODES
    }
    for end in ("pickup", "dropoff"):
        parents[f"{end}_location_id"] = (layers["zone_lookup"], "location_id")
        parents[f"{end}_date_key"] = (calendar, "date_key")

    trips = silver.standardize(layers["bronze_trips"]).selectExpr("*", *_DATE_KEYS)
    orphans_wide = trips.withColumns(
        {
            column: when(offenders.is_orphan(column, parent, parent_key), expr(column))
            for column, (parent, parent_key) in parents.items()
        }
    )
    orphans_long = orphans_wide.unpivot(
        SOURCE_FILE, list(parents), "column_name", "orphan_value"
    )
    return summarize(
        orphans_long.filter("orphan_value IS NOT NULL"),
        ["column_name", "orphan_value"],
        n_records="count(*)",
        files=f"count(DISTINCT {SOURCE_FILE})",
    )


def find_invalid_flags_and_reasons(layers: Layers) -> DataFrame:
    """Return raw and standardized flags other than Y or N, and unknown rejection reasons."""
    flag_spec = ("store_and_fwd_flag", FLAG_VALUES)
    check_specs = {
        "raw_trips": (layers["raw_trips"], *flag_spec),
        "standardize_trips": (silver.standardize(layers["bronze_trips"]), *flag_spec),
        "stage_trips": (
            layers["stage_trips"],
            "rejection_reason",
            silver.REJECTION_REASONS,
        ),
    }
    return union_all(
        offenders.find_unaccepted_values(df, column, accepted_values).selectExpr(
            f"'{relation}' AS relation", f"'{column}' AS column_name", "*"
        )
        for relation, (df, column, accepted_values) in check_specs.items()
    )


def find_condition_violations(layers: Layers) -> DataFrame:
    """Return each staged row once per valid-trip or fact table condition that it violates."""
    staged = layers["stage_trips"].selectExpr("*", *_DATE_KEYS)
    return offenders.find_failing_rows(
        staged, VALID_TRIP_CONDITIONS | FACT_CONDITIONS
    ).select(
        "check_name",
        PERIOD,
        *_TIMESTAMP_COLUMNS,
        "trip_distance",
        "total_amount",
        "rejection_reason",
    )
