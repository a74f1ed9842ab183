"""Read the published monthly files into the landing schema, handling schema drift.

A monthly file is a Parquet file, or a directory of Parquet part files, named after its month.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from meterhouse.operators.alignment import align_schema, has_bad_value
from meterhouse.operators.frames import create_literal_df, union_all
from meterhouse.schemas import FILE_COLUMNS, LANDING_COLUMNS, LOADED_AT, SOURCE_FILE
from meterhouse.session import run_concurrently
from meterhouse.sources import filesystem, splits
from meterhouse.sources.errors import SPARK_ERRORS, describe_error

log = logging.getLogger(__name__)

# The publisher's file naming convention, and the directory prefix recorded in lineage.
NAME_PREFIX = "yellow_tripdata_"
NAME_SUFFIX = ".parquet"
NAME_PATTERN = r"yellow_tripdata_[0-9]{4}-[0-9]{2}\.parquet"
LINEAGE_FOLDER = "yellow/"


@dataclass(frozen=True)
class ScanResult:
    """Rows from the readable files, and the failure reason for each skipped file by name."""

    rows: DataFrame
    given_up: dict[str, str]


@dataclass(frozen=True)
class FilePart:
    """All or part of the monthly file ``name``, readable with a single schema."""

    name: str
    path: str
    schema: StructType


def file_name(period: str) -> str:
    """Return the file name for a period."""
    return f"{NAME_PREFIX}{period}{NAME_SUFFIX}"


def period_in(name: str) -> str:
    """Extract the period from a monthly file name."""
    return name.removeprefix(NAME_PREFIX).removesuffix(NAME_SUFFIX)


def source_file(period: str) -> str:
    """Return the ``_source_file`` value for a period."""
    return LINEAGE_FOLDER + file_name(period)


def list_monthly_files(spark: SparkSession, source_dir: str) -> list[str]:
    """List the monthly file names in a directory, ignoring temporary and unrelated files."""
    names = filesystem.list_names(spark, source_dir)
    return [name for name in names if re.fullmatch(NAME_PATTERN, name)]


def with_source_file(df: DataFrame) -> DataFrame:
    """Add ``_source_file`` to a batch or streaming scan of monthly files.

    Uses the last monthly file name in each row's path, so parent directories don't affect it.
    """
    path_suffix = f"substring_index(_metadata.file_path, '/{NAME_PREFIX}', -1)"
    name_expr = f"concat('{LINEAGE_FOLDER}{NAME_PREFIX}', left({path_suffix}, 7), '{NAME_SUFFIX}')"
    return df.withColumn(SOURCE_FILE, expr(name_expr))


def scan_aligned(
    spark: SparkSession,
    source_dir: str,
    loaded_at: datetime,
    names: Iterable[str] | None = None,
) -> ScanResult:
    """Read monthly files, by default all in the directory, and align them to the landing schema.

    A single Spark scan can't read a column that is an integer in one file and a double in another,
    so files (or their parts, if necessary) are grouped by footer schema and each group is scanned
    separately. A file that can't be opened or that contains an invalid value is skipped entirely,
    with a warning.
    """
    names = list_monthly_files(spark, source_dir) if names is None else list(names)
    parts_by_schema, failures = _group_by_schema(spark, source_dir, names)

    def read_parts(schema: StructType, parts: list[FilePart]) -> DataFrame:
        paths = [part.path for part in parts]
        return splits.scan(
            spark,
            lambda session: with_source_file(
                session.read.schema(schema).parquet(*paths)
            ),
        )

    for schema, parts in parts_by_schema.items():
        if is_invalid := has_bad_value(schema, FILE_COLUMNS):
            invalid_files = (
                read_parts(schema, parts)
                .filter(is_invalid)
                .select(SOURCE_FILE)
                .distinct()
            )
            for (invalid_file,) in invalid_files.collect():
                failures[invalid_file.removeprefix(LINEAGE_FOLDER)] = (
                    "a value can't be converted"
                )
    scans = [
        read_parts(schema, valid_parts).selectExpr(
            *align_schema(schema, FILE_COLUMNS), SOURCE_FILE
        )
        for schema, parts in parts_by_schema.items()
        if (valid_parts := [part for part in parts if part.name not in failures])
    ]
    for name, reason in failures.items():
        log.warning("giving up %s: %s", name, reason)
    if not scans:
        return ScanResult(create_literal_df(spark, LANDING_COLUMNS, []), failures)
    return ScanResult(union_all(scans).withColumn(LOADED_AT, lit(loaded_at)), failures)


def _get_file_parts(spark: SparkSession, source_dir: str, name: str) -> list[FilePart]:
    """Return one part with the merged schema, or one per part file if column types conflict."""

    def inspect_part(path: str) -> FilePart:
        return FilePart(
            name, path, spark.read.option("mergeSchema", True).parquet(path).schema
        )

    base_path = f"{source_dir}/{name}"
    try:
        return [inspect_part(base_path)]
    except SPARK_ERRORS as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    files = [
        file
        for file in filesystem.list_names(spark, base_path)
        if not file.startswith("_")
    ]
    return run_concurrently(
        spark, [partial(inspect_part, f"{base_path}/{file}") for file in files]
    )


def _group_by_schema(
    spark: SparkSession, source_dir: str, names: list[str]
) -> tuple[dict[StructType, list[FilePart]], dict[str, str]]:
    """Group file parts by schema, and collect the error for each file with an unreadable footer."""
    failures = {}

    def try_get_parts(name: str) -> list[FilePart]:
        try:
            return _get_file_parts(spark, source_dir, name)
        except SPARK_ERRORS as error:
            failures[name] = describe_error(error)
            return []

    parts_by_schema = defaultdict(list)
    for parts in run_concurrently(
        spark, [partial(try_get_parts, name) for name in names]
    ):
        for part in parts:
            parts_by_schema[part.schema].append(part)
    return parts_by_schema, failures
