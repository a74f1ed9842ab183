"""Incremental table updates that overwrite only the changed period partitions.

A period is overwritten in full rather than upserted, because trips have no primary key and a
republished file may delete some. Each table records the source file versions that each period was
built from. Change detection therefore reads no data files from other periods, and after an
interruption at any point each table can independently determine what it still needs to process.
"""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterhouse.operators.frames import summarize
from meterhouse.plans.bronze import parse_period
from meterhouse.schemas import LOADED_AT, PERIOD, SOURCE_FILE
from meterhouse.sources.scratch import materialize
from meterhouse.sources.tables import PartitionVersions, PartitionedTable

log = logging.getLogger(__name__)

# The periods that an update overwrites, or `ALL_PERIODS` for a full rebuild.
Periods = list[str] | None
ALL_PERIODS = None


def find_changed_periods(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return source periods that are missing from the target or have a strictly newer load time.

    Contents aren't compared, so a file that was reloaded unchanged counts as changed.
    """
    combined = source.selectExpr(PERIOD, LOADED_AT, "true AS in_source").unionByName(
        target.selectExpr(PERIOD, LOADED_AT, "false AS in_source")
    )
    load_stats = summarize(
        combined.filter(f"{PERIOD} IS NOT NULL"),
        [PERIOD],
        source_loaded_at=f"max({LOADED_AT}) FILTER (WHERE in_source)",
        target_loaded_at=f"max({LOADED_AT}) FILTER (WHERE NOT in_source)",
        rows_to_process="count_if(in_source)",
        target_rows="count_if(NOT in_source)",
    )
    is_newer = "rows_to_process > 0 AND (target_rows = 0 OR source_loaded_at > target_loaded_at)"
    return load_stats.filter(is_newer).drop("target_rows")


def find_stale_periods(
    source: DataFrame, target: DataFrame, loaded_files: Collection[str] = ()
) -> set[str]:
    """Return the changed periods, plus those that still have rows from a file reloaded as empty.

    Only ``loaded_files`` can count as empty. Any other file missing from the source may just have
    been archived, so its period's rows are retained.
    """
    if loaded_files:
        source, target = _latest_loads(source, target)
    stale_periods = find_changed_periods(source, target).select(PERIOD)
    if loaded_files:
        target_files = target.select(PERIOD, SOURCE_FILE).filter(
            col(SOURCE_FILE).isin(*loaded_files)
        )
        empty_files = target_files.join(
            source.select(SOURCE_FILE), SOURCE_FILE, "left_anti"
        )
        stale_periods = stale_periods.union(empty_files.select(PERIOD))
    return {row[PERIOD] for row in stale_periods.collect()}


def _latest_loads(source: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest load time per file for the source and the target, scanning each once."""
    group_keys = [PERIOD, SOURCE_FILE]
    combined = source.selectExpr(
        *group_keys, LOADED_AT, "true AS in_source"
    ).unionByName(target.selectExpr(*group_keys, LOADED_AT, "false AS in_source"))
    loads = materialize(
        summarize(
            combined, [*group_keys, "in_source"], **{LOADED_AT: f"max({LOADED_AT})"}
        )
    )
    return loads.filter("in_source"), loads.filter("NOT in_source")


def versions_by_period(file_versions: PartitionVersions) -> PartitionVersions:
    """Combine the landing table's file versions into one version per period."""
    versions = {}
    for file, version in file_versions.items():
        versions[parse_period(file)] = versions.get(parse_period(file), "") + version
    return versions


def find_periods_to_refresh(
    target: PartitionedTable,
    source: DataFrame,
    file_versions: PartitionVersions | None = None,
) -> Periods:
    """Return the stale or partially written periods of a table built from landed rows.

    Returns `ALL_PERIODS` if the table doesn't exist yet, or if a rebuild was requested or
    interrupted. If the landing table's ``file_versions`` are provided, only periods with a new
    version are read and compared.
    """
    state = target.state()
    if state is None or state.needs_rebuild:
        return ALL_PERIODS
    if file_versions is None:
        return sorted(
            find_stale_periods(source, target.read_as_is()).union(state.unfinished)
        )
    period_versions = versions_by_period(file_versions)
    candidate_periods = target.partitions_behind(period_versions) - {None}
    if archived := sorted(candidate_periods - period_versions.keys()):
        log.warning(
            "keeping %s, which the landing table no longer has", ", ".join(archived)
        )
    candidate_periods &= period_versions.keys()
    to_refresh = set(state.unfinished)
    if candidate_periods:
        loaded_files = [
            file for file in file_versions if parse_period(file) in candidate_periods
        ]
        source_slice = incremental_slice(source, candidate_periods)
        to_refresh |= find_stale_periods(
            source_slice, target.read_as_is(candidate_periods), loaded_files
        )
    return sorted(to_refresh)


def incremental_slice(source: DataFrame, periods: Collection[str] | None) -> DataFrame:
    """Filter the source to the given periods, using literals to enable partition pruning."""
    return (
        source
        if periods is ALL_PERIODS
        else source.filter(col(PERIOD).isin(sorted(periods)))
    )


def replace_periods(target: PartitionedTable, df: DataFrame, periods: Periods) -> None:
    """Overwrite the given periods with ``df``; a period with no rows in ``df`` is truncated.

    New columns in ``df`` are added to the table schema and are null in the other periods.
    """
    if periods is ALL_PERIODS:
        log.info("building all of %s", target.path)
        target.replace_all(df)
    elif periods:
        log.info("replacing %s in %s", ", ".join(periods), target.path)
        target.replace_partitions(df, periods)
    else:
        log.info("%s is up to date", target.path)
        target.add_columns(df.schema)


def update_periods(
    target: PartitionedTable,
    source: PartitionedTable,
    transform: Callable[[DataFrame], DataFrame],
) -> Periods:
    """Reprocess and return the periods whose source version changed since the target's last update.

    Load times are ignored. Fails if the source has a partially written period.

    Args:
        target: A table partitioned by period.
        source: The upstream table, also partitioned by period.
        transform: Maps the source rows of a set of periods to the target rows of those periods.
    """
    source_versions = source.editions()
    state = target.state()
    if state is None or state.needs_rebuild:
        periods = ALL_PERIODS
    else:
        periods = sorted(
            target.partitions_behind(source_versions).union(state.unfinished) - {None}
        )
    replace_periods(target, transform(source.read(periods)), periods)
    target.note_source(source_versions)
    return periods
