"""Read pending monthly files, provided as one table per file schema.

Each row identifies its file in ``file_name``. The result matches the rows that loading the same
files would land, so a load can be previewed before anything is written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.alignment import align_schema, has_bad_value
from meterhouse.operators.frames import summarize, union_all
from meterhouse.schemas import FILE_COLUMNS, SOURCE_FILE
from meterhouse.sources.dataset import PENDING_TABLES, read_table
from meterhouse.sources.monthly_files import LINEAGE_FOLDER, NAME_PATTERN


def read_pending_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the tables of pending files from a data directory."""
    return [read_table(spark, data_dir, table) for table in PENDING_TABLES]


def filter_loadable_files(tables: Sequence[DataFrame]) -> tuple[DataFrame, list[str]]:
    """Return the schema-aligned rows of loadable files, with ``_source_file``, and the file list.

    Files with an unexpected name or an invalid value are excluded. Identifying them runs one job,
    which collects one row per monthly file.
    """
    validation_df = union_all(
        table.selectExpr(
            "file_name",
            f"{position} AS position",
            f"{has_bad_value(table.schema, FILE_COLUMNS) or 'false'} AS is_bad",
        )
        for position, table in enumerate(tables)
    ).filter(rf"file_name RLIKE r'\A{NAME_PATTERN}\z'")
    versions = summarize(
        validation_df, ["position", "file_name"], is_bad="bool_or(is_bad)"
    ).collect()
    latest_versions = {version.file_name: version for version in sorted(versions)}
    loadable = [version for version in latest_versions.values() if not version.is_bad]

    lineage_expr = f"'{LINEAGE_FOLDER}' || file_name AS {SOURCE_FILE}"
    aligned_df = union_all(
        table.filter(
            table.file_name.isin(
                [file.file_name for file in loadable if file.position == position]
            )
        ).selectExpr(*align_schema(table.schema, FILE_COLUMNS), lineage_expr)
        for position, table in enumerate(tables)
    )
    return aligned_df, [LINEAGE_FOLDER + file.file_name for file in loadable]
