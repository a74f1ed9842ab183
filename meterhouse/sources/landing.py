"""The landing table: raw rows from all monthly files, with lineage columns.

The table is partitioned by source file. Loading a month overwrites only that file's partition,
so loads are idempotent.
"""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from meterhouse.schemas import LANDING_COLUMNS, SOURCE_FILE, to_ddl
from meterhouse.sources import monthly_files
from meterhouse.sources.errors import SPARK_ERRORS, describe_read_failure
from meterhouse.sources.monthly_files import file_name, source_file
from meterhouse.sources.tables import PartitionedTable

log = logging.getLogger(__name__)

# Valid periods: 2000-01 to 2099-12.
PERIOD_PATTERN = "20[0-9]{2}-(0[1-9]|1[0-2])"
# Inclusive range of months that are reported as missing if they have no file.
EXPECTED_PERIODS = ("2025-01", "2026-08")


@dataclass(frozen=True)
class MonthLoad:
    """The result of loading one requested period.

    Attributes:
        period: The period as it was requested.
        status: ``loaded``; ``refused`` if the period is invalid; ``missing`` if it has no file;
            ``failed`` if the file is unreadable or contains an invalid value. Only ``loaded``
            modifies the table.
        rows_loaded: Number of rows written by this load, counted in the stored table.
        reason: Why nothing was loaded.
    """

    period: str
    status: str
    rows_loaded: int = 0
    reason: str | None = None


def is_period(text: str) -> bool:
    """Return whether the text is a valid period of the form 20YY-MM."""
    return re.fullmatch(PERIOD_PATTERN, text) is not None


def period_range(first: str, last: str) -> list[str]:
    """Return all periods from ``first`` to ``last``, inclusive."""
    if not (is_period(first) and is_period(last)):
        raise ValueError(
            f"{first!r} to {last!r} is not a range of periods of the form 20YY-MM"
        )
    start, end = (
        int(period[:4]) * 12 + int(period[5:]) - 1 for period in (first, last)
    )
    months = (divmod(month_index, 12) for month_index in range(start, end + 1))
    return [f"{year}-{month + 1:02d}" for year, month in months]


def landing_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a handle to the landing table at a path. The table need not exist yet."""
    return PartitionedTable(spark, path, SOURCE_FILE)


def init_landing(landing: PartitionedTable) -> None:
    """Create the landing table with its fixed schema if it doesn't exist."""
    landing.create(StructType.fromDDL(to_ddl(LANDING_COLUMNS)))


def get_default_periods(spark: SparkSession, source_dir: str) -> list[str]:
    """Return the periods to load by default: the expected months plus any others with a file."""
    published = map(
        monthly_files.period_in, monthly_files.list_monthly_files(spark, source_dir)
    )
    return sorted({*period_range(*EXPECTED_PERIODS), *filter(is_period, published)})


def rows_loaded(landing: PartitionedTable, periods: Sequence[str]) -> dict[str, int]:
    """Count each period's rows in the landing table, reading only Parquet footers."""
    landing_df = landing.read([source_file(period) for period in periods])
    counts = dict(landing_df.groupBy(SOURCE_FILE).count().collect())
    return {period: counts.get(source_file(period), 0) for period in periods}


def ingest_period(
    landing: PartitionedTable,
    source_dir: str,
    period: str,
    loaded_at: datetime | None = None,
) -> MonthLoad:
    """Load one month using `backfill`. A malformed period raises before anything is read."""
    if not is_period(period):
        raise ValueError(f"{period!r} is not a period of the form 20YY-MM")
    return backfill(landing, source_dir, [period], loaded_at)[0]


def backfill(
    landing: PartitionedTable,
    source_dir: str,
    periods: Sequence[str],
    loaded_at: datetime | None = None,
) -> list[MonthLoad]:
    """Load each period's file atomically, even if it hasn't changed.

    A month that can't be loaded logs a warning and keeps its existing rows; the others still load.

    Args:
        landing: The landing table; created if it doesn't exist.
        source_dir: The directory containing the monthly files.
        periods: The months to load, as YYYY-MM.
        loaded_at: The load timestamp to record; defaults to the current time.
    """
    loaded_at = loaded_at or datetime.now(UTC)
    loads = {
        period: MonthLoad(period, "refused", reason="not of the form 20YY-MM")
        for period in periods
        if not is_period(period)
    }
    init_landing(landing)
    published = set(monthly_files.list_monthly_files(landing.spark, source_dir))
    for period in periods:
        if period not in loads and file_name(period) not in published:
            loads[period] = MonthLoad(
                period, "missing", reason="the file isn't published"
            )

    for load in loads.values():
        log.warning("period %s is %s: %s", load.period, load.status, load.reason)
    if pending := sorted(set(periods) - set(loads)):
        loads |= {
            load.period: load
            for load in land_files(landing, source_dir, pending, loaded_at)
        }
    return [loads[period] for period in periods]


def land_files(
    landing: PartitionedTable,
    source_dir: str,
    periods: Sequence[str],
    loaded_at: datetime,
) -> list[MonthLoad]:
    """Load files that are known to exist in one Spark job, and return a result per period.

    Corrupt data in a file with a valid footer is detected only during the copy and fails the job.
    The job is then retried without the file named in the error.
    """
    failures = {}
    while pending := {
        file_name(period): period for period in periods if period not in failures
    }:
        try:
            scan = monthly_files.scan_aligned(
                landing.spark, source_dir, loaded_at, pending
            )
            failures |= {
                pending[name]: reason for name, reason in scan.given_up.items()
            }
            if readable := [
                source_file(period) for period in periods if period not in failures
            ]:
                landing.replace_partitions(scan.rows, readable)
            break
        except SPARK_ERRORS as error:
            reason = describe_read_failure(error) or ""
            names_in_error = re.findall(monthly_files.NAME_PATTERN, reason)
            if not names_in_error or names_in_error[-1] not in pending:
                raise
            log.warning("giving up %s: %s", names_in_error[-1], reason)
            failures[pending[names_in_error[-1]]] = reason
    counts = rows_loaded(
        landing, [period for period in periods if period not in failures]
    )
    return [
        (
            MonthLoad(period, "failed", reason=failures[period])
            if period in failures
            else MonthLoad(period, "loaded", counts[period])
        )
        for period in periods
    ]
