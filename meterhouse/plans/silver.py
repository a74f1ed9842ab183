"""Silver layer: typed, keyed, conformed and validated trips, and cleaned zones.

No rows are dropped during staging. A row that fails a rule stays in the staging table with the name
of that rule, and two views split the table into valid and rejected trips.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterhouse.functions import numbers, text, wallclock
from meterhouse.functions.codegen import without_whole_stage_codegen
from meterhouse.functions.keys import fingerprint, surrogate_key
from meterhouse.operators.duplicates import (
    Probe,
    keep_first_per_key,
    mark_duplicates_with_window,
    mark_duplicates,
    split_duplicate_candidates,
)
from meterhouse.operators.frames import to_select_exprs, repartition_for_write
from meterhouse.operators.lookups import conform_code, exists_in_catalog
from meterhouse.operators.rules import first_failed_rule
from meterhouse.schemas import LOADED_AT, PERIOD, SOURCE_FILE, catalog_key
from meterhouse.settings import Limits
from meterhouse.sources.splits import count_splits, exceeds_sort_limit

Catalogs = Mapping[str, DataFrame]

# The 21 business columns of a trip, mapped from standard name to landing table name.
BUSINESS_COLUMNS = {
    "vendor_id": "vendorid",
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "rate_code_id": "ratecodeid",
    "store_and_fwd_flag": "store_and_fwd_flag",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
    "payment_type_id": "payment_type",
    "fare_amount": "fare_amount",
    "extra_amount": "extra",
    "mta_tax_amount": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "improvement_surcharge_amount": "improvement_surcharge",
    "congestion_surcharge_amount": "congestion_surcharge",
    "airport_fee_amount": "airport_fee",
    "cbd_congestion_fee_amount": "cbd_congestion_fee",
    "total_amount": "total_amount",
    "request_source": "request_source",
}
LINEAGE = (SOURCE_FILE, PERIOD, LOADED_AT)
AMOUNTS = tuple(name for name in BUSINESS_COLUMNS if name.endswith("_amount"))
DECIMALS = ("trip_distance", *AMOUNTS)
OPTIONAL_CHARGES = tuple(
    name for name in AMOUNTS if name not in ("fare_amount", "total_amount")
)

# Each code column, its catalog, and the default member for unknown codes.
CODES = (
    ("vendor_id", "meter_vendors", 99),
    ("rate_code_id", "rate_codes", 99),
    ("payment_type_id", "payment_types", 5),
)

# The trip key is shuffled as two bigints and exposed as a string surrogate key.
TRIP_KEY = ("_trip_high", "_trip_low")
TRIP_ID = f"{surrogate_key(TRIP_KEY)} AS trip_id"
RANKED_BY = ("_ranked_high", "_ranked_low")

# Would be unique per trip if meter data had no errors. A reversal has the same key as its charge.
NATURAL_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
)

# Deduplication order: latest load first, with ties broken by ascending file name.
COPY_ORDER = (f"{LOADED_AT} DESC", SOURCE_FILE)

MONTH_OF_PICKUP = wallclock.year_month("pickup_datetime")
IS_STRAY = wallclock.is_outside_month("pickup_datetime", PERIOD)


def build_validation_rules(limits: Limits = Limits()) -> dict[str, str]:
    """Return the failure condition of each row-level rule for conformed rows, in priority order."""
    return {
        "missing_timestamp": "pickup_datetime IS NULL OR dropoff_datetime IS NULL",
        "pickup_outside_file_period": IS_STRAY,
        "non_positive_duration": "dropoff_datetime <= pickup_datetime",
        "duration_over_limit": f"trip_duration_minutes > {limits.max_minutes}",
        "invalid_distance": "(trip_distance >= 0) IS NOT TRUE",
        "distance_over_limit": f"trip_distance > {limits.max_miles}",
        "non_positive_total_amount": "(total_amount > 0) IS NOT TRUE",
        "missing_fare_amount": "fare_amount IS NULL",
        "unknown_location": "NOT (is_known_pickup_location AND is_known_dropoff_location)",
    }


REJECTION_REASONS = (*build_validation_rules(), "duplicate")


def _fail_on_invalid_numbers(bronze: DataFrame) -> DataFrame:
    """Fail on NaN, infinity and overflow.

    Casts would hide them outside ANSI mode, and in any mode if the column is pruned.
    """
    max_abs_value = (
        f"greatest({', '.join(f'abs({BUSINESS_COLUMNS[name]})' for name in DECIMALS)})"
    )
    is_out_of_range = (
        f"{max_abs_value} >= 99999999.995D"
        " OR abs(passenger_count) >= 2147483647.5D OR abs(ratecodeid) >= pow(2, 63)"
    )
    error_expr = f"raise_error('a number does not fit its type in ' || {SOURCE_FILE})"
    return bronze.filter(f"if({is_out_of_range}, {error_expr}, true)")


def with_trip_key(bronze: DataFrame) -> DataFrame:
    """Standardize the rows and add the `TRIP_KEY` columns, a hash of all business columns.

    The key is computed before conforming, so rows that differ only by null versus 0 are distinct
    trips. It is also computed before amounts are cast to decimal, as most jobs need only a few.
    """
    return _standardize_with_key(_fail_on_invalid_numbers(bronze))


def _standardize_with_key(bronze: DataFrame) -> DataFrame:
    clean_exprs = {
        **BUSINESS_COLUMNS,
        **{name: numbers.round_to_cents(BUSINESS_COLUMNS[name]) for name in DECIMALS},
        "passenger_count": f"cast({numbers.round_to_whole('passenger_count')} AS int)",
        "rate_code_id": f"cast({numbers.round_to_whole('ratecodeid')} AS bigint)",
        "store_and_fwd_flag": text.normalize_code(
            without_whole_stage_codegen("store_and_fwd_flag")
        ),
        "request_source": text.blank_to_null(text.normalize_code("request_source")),
    }
    cast_exprs = {
        name: numbers.to_decimal_strict(name) if name in DECIMALS else name
        for name in clean_exprs
    }
    key_exprs = dict(zip(TRIP_KEY, fingerprint(list(clean_exprs)), strict=True))
    return bronze.selectExpr(*to_select_exprs(clean_exprs), *LINEAGE).selectExpr(
        *to_select_exprs(key_exprs), *to_select_exprs(cast_exprs), *LINEAGE
    )


def standardize(bronze: DataFrame) -> DataFrame:
    """Rename columns, cast to exact types and normalize text. Out-of-range numbers fail the job."""
    return with_trip_key(bronze).drop(*TRIP_KEY)


def conform(keyed: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Conform codes to their catalogs, fill null optional charges, and derive flags and duration.

    Unknown codes belong to real, paid trips, so they are mapped to a default rather than rejected.
    Unknown passenger counts are never imputed. A negative fare flags the amounts as unreliable, but
    the trip is kept. Expects the output of `with_trip_key`; extra columns are passed through.
    """
    zones = catalogs["zone_lookup"]
    enriched = keyed.withColumns(
        {
            **{
                code: conform_code(
                    code, catalogs[catalog], catalog_key(catalog), default_code
                )
                for code, catalog, default_code in CODES
            },
            "is_known_pickup_location": exists_in_catalog(
                "pickup_location_id", zones, "location_id"
            ),
            "is_known_dropoff_location": exists_in_catalog(
                "dropoff_location_id", zones, "location_id"
            ),
        }
    )
    duration = wallclock.duration_minutes("pickup_datetime", "dropoff_datetime")
    standard_columns = {*TRIP_KEY, *BUSINESS_COLUMNS}
    return enriched.selectExpr(
        TRIP_ID,
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        f"{numbers.positive_or_null('passenger_count')} AS passenger_count",
        "trip_distance",
        "rate_code_id",
        f"{text.flag_to_boolean('store_and_fwd_flag')} AS is_store_and_forward",
        "pickup_location_id",
        "dropoff_location_id",
        "payment_type_id",
        "fare_amount",
        *(f"coalesce({charge}, 0.00) AS {charge}" for charge in OPTIONAL_CHARGES),
        "total_amount",
        "(fare_amount >= 0) IS TRUE AS is_fare_reliable",
        "request_source",
        f"{duration} AS trip_duration_minutes",
        "is_known_pickup_location",
        "is_known_dropoff_location",
        *(column for column in keyed.columns if column not in standard_columns),
    )


def with_rejection_reason(conformed: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``rejection_reason``: the first rule that the row fails, or null if it is valid."""
    return conformed.selectExpr("*", f"{first_failed_rule(rules)} AS rejection_reason")


def mark_copies(
    bronze: DataFrame,
    within: Sequence[str] = (),
    cluster_by: str | None = None,
    find_hot_trips: bool = True,
) -> DataFrame:
    """Apply `with_trip_key` and add ``is_duplicate``, false only for each trip's top-ranked row.

    Duplicates are ranked across all input rows, or per group of the ``within`` columns if provided.
    """
    keyed = with_trip_key(bronze)
    dedup_keys = [*TRIP_KEY, *within]
    if not find_hot_trips:
        return mark_duplicates_with_window(keyed, dedup_keys, COPY_ORDER)
    natural_key = to_select_exprs(
        {name: BUSINESS_COLUMNS[name] for name in NATURAL_KEY}
    )
    probe = Probe(bronze.selectExpr(*natural_key, *LINEAGE), NATURAL_KEY)
    return mark_duplicates(keyed, dedup_keys, COPY_ORDER, probe, cluster_by)


def stage(
    bronze: DataFrame,
    catalogs: Catalogs,
    limits: Limits = Limits(),
    within: Sequence[str] = (),
    cluster_by: str | None = None,
    find_hot_trips: bool = True,
) -> DataFrame:
    """Conform every bronze row and add its ``rejection_reason``.

    A row that fails no other rule is a ``duplicate`` unless `mark_copies` ranks it first for its
    trip. Rejected rows are included in that ranking.

    Args:
        bronze: The batch of rows to stage.
        catalogs: The four catalogs used to conform the rows.
        limits: Thresholds for the validation rules.
        within: Additional columns that partition the duplicate ranking.
        cluster_by: Reuse the deduplication shuffle to cluster rows for a partitioned write: by the
            period, by a ``within`` column, or by `MONTH_OF_PICKUP` if only valid rows are written.
        find_hot_trips: Whether to detect skewed trip keys. If false, no job runs eagerly, which
            suits queries that don't use the rejection reason.
    """
    if cluster_by == PERIOD and PERIOD not in within:
        # Duplicates share a pickup month, which matches the period for all but a few rows. Those
        # out-of-period rows are rejected regardless of rank, and are repartitioned separately so
        # that each task doesn't write small files for them.
        ranked = mark_copies(bronze, within, MONTH_OF_PICKUP, find_hot_trips)
        out_of_period = (
            _standardize_with_key(bronze)
            .filter(IS_STRAY)
            .selectExpr("*", "true AS is_duplicate")
        )
        marked = ranked.filter(f"({IS_STRAY}) IS NOT TRUE").union(
            repartition_for_write(out_of_period, PERIOD)
        )
    else:
        marked = mark_copies(bronze, within, cluster_by, find_hot_trips)
    return _conform_and_classify(marked, catalogs, limits)


def stage_for_write(
    bronze: DataFrame,
    catalogs: Catalogs,
    limits: Limits = Limits(),
    within: Sequence[str] = (),
    partition_column: str = PERIOD,
) -> DataFrame:
    """Return the rows of `stage` for a write partitioned by period or by a ``within`` column.

    Nearly every trip is unique and is written without a shuffle. Only duplicate candidates (rows
    sharing a `NATURAL_KEY` and total) are shuffled and ranked, unless there are too many of them.
    Unique rows are repartitioned only if a task would otherwise exceed the sort limit.
    """
    total = numbers.round_to_cents(BUSINESS_COLUMNS["total_amount"])
    candidate_split = split_duplicate_candidates(
        bronze, [*map(BUSINESS_COLUMNS.get, NATURAL_KEY), total, *within]
    )
    if candidate_split is None:
        return stage(bronze, catalogs, limits, within, partition_column)
    unique = with_trip_key(candidate_split.single).selectExpr(
        "*", "false AS is_duplicate"
    )
    if exceeds_sort_limit(bronze, partition_column):
        unique = repartition_for_write(unique, partition_column)
    needs_sample = candidate_split.may_be_hot or candidate_split.are_many
    ranked = mark_copies(candidate_split.repeated, within, find_hot_trips=needs_sample)
    return _conform_and_classify(
        unique.unionByName(repartition_for_write(ranked, partition_column)),
        catalogs,
        limits,
    )


def stage_with_key(
    bronze: DataFrame,
    catalogs: Catalogs,
    limits: Limits = Limits(),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return staged rows with the `RANKED_BY` columns. Grouping by them needs no extra shuffle."""
    marked = mark_copies(bronze, within).withColumns(
        dict(zip(RANKED_BY, map(col, TRIP_KEY)))
    )
    return _conform_and_classify(marked, catalogs, limits)


def _conform_and_classify(
    marked: DataFrame, catalogs: Catalogs, limits: Limits
) -> DataFrame:
    rules = {**build_validation_rules(limits), "duplicate": "is_duplicate"}
    return with_rejection_reason(conform(marked, catalogs), rules).drop("is_duplicate")


def select_with_duplicate_candidates(
    bronze: DataFrame, periods: Collection[str]
) -> DataFrame:
    """Select the given periods' rows, plus out-of-period rows elsewhere that may outrank them."""
    is_pickup_in_periods = wallclock.is_in_months(
        BUSINESS_COLUMNS["pickup_datetime"], periods
    )
    return bronze.filter(expr(is_pickup_in_periods) | col(PERIOD).isin(*periods))


def stage_deduplicated(
    bronze: DataFrame,
    catalogs: Catalogs,
    limits: Limits = Limits(),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top-ranked row of `stage` for each trip. This includes all valid rows.

    Duplicates are dropped before the shuffle, so this is a cheaper way to get the valid trips when
    quarantined rows aren't needed. Input with more than one split is ranked by `mark_copies`
    instead, which sorts only after a shuffle sized by sampling.
    """
    if count_splits(bronze) > 1:
        deduplicated = (
            mark_copies(bronze, within).filter("NOT is_duplicate").drop("is_duplicate")
        )
    else:
        deduplicated = keep_first_per_key(
            with_trip_key(bronze), [*TRIP_KEY, *within], COPY_ORDER
        )
    return with_rejection_reason(
        conform(deduplicated, catalogs), build_validation_rules(limits)
    )


def valid_trips(staged: DataFrame) -> DataFrame:
    """Return the valid, deduplicated trips, without the columns that only explain rejections."""
    return staged.filter("rejection_reason IS NULL").drop(
        "rejection_reason", "is_known_pickup_location", "is_known_dropoff_location"
    )


def rejected_trips(staged: DataFrame) -> DataFrame:
    """Return the quarantined rows with their rejection reason and lineage."""
    return staged.filter("rejection_reason IS NOT NULL")


def silver_zones(bronze_zones: DataFrame) -> DataFrame:
    """Trim zone labels and replace missing ones with ``Unknown``."""
    labels = {"borough": "borough", "zone": "zone_name", "service_zone": "service_zone"}
    clean_exprs = [
        f"{text.label_or_unknown(label)} AS {name}" for name, label in labels.items()
    ]
    return bronze_zones.selectExpr("location_id", *clean_exprs)
