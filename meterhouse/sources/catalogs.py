"""Readers for the five catalogs, small lookup tables delivered as CSV files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.text import blank_to_null
from meterhouse.operators.frames import to_select_exprs
from meterhouse.schemas import CATALOG_COLUMNS, to_ddl
from meterhouse.session import run_concurrently

# RFC 4180 with a header row. Spaces, quotes and line breaks inside a field are preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CatalogNames:
    """Overrides for source file and column names that differ from the warehouse's names.

    Attributes:
        files: File name by catalog. Defaults to ``<catalog>.csv``.
        headers: CSV header name by column. Defaults to the column name.
    """

    files: Mapping[str, str] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict)

    def file_of(self, catalog: str) -> str:
        """Return the file name for a catalog."""
        return self.files.get(catalog, f"{catalog}.csv")


# File and header names used in the city's published catalogs.
PUBLISHED_NAMES = CatalogNames(
    files={
        "zone_lookup": "taxi_zone_lookup.csv",
        "meter_vendors": "vendors.csv",
        "holidays": "us_holidays.csv",
    },
    headers={"zone_name": "zone"},
)


def read_catalog(
    spark: SparkSession,
    catalog_dir: str,
    catalog: str,
    names: CatalogNames = CatalogNames(),
) -> DataFrame:
    """Read a catalog with its declared schema. Blank strings become null; ``N/A`` is preserved.

    Raises on a header mismatch or a value of the wrong type, because a silently
    corrupted catalog would misclassify trips.
    """
    path = f"{catalog_dir}/{names.file_of(catalog)}"
    columns = CATALOG_COLUMNS[catalog]
    header = spark.read.options(**CSV_DIALECT).csv(path).columns
    expected = [names.headers.get(name, name).lower() for name in columns]
    if [name.strip().lower() for name in header] != expected:
        raise ValueError(f"{path} has the columns {header} instead of {expected}")

    column_exprs = {name: name for name in columns}
    # Strip the trailing CR here: Spark's CRLF detection would also rewrite CRLFs inside fields.
    if header[-1].endswith("\r"):
        last_column = list(columns)[-1]
        column_exprs[last_column] = rf"regexp_replace({last_column}, r'\r\z', '')"
    for name, sql_type in columns.items():
        if sql_type == "string":
            column_exprs[name] = blank_to_null(column_exprs[name])
    df = (
        spark.read.schema(to_ddl(columns))
        .options(**CSV_DIALECT, mode="FAILFAST")
        .csv(path)
    )
    # Parse eagerly so that a malformed file fails here, not while overwriting the stored catalog.
    df.write.format("noop").mode("append").save()
    return df.selectExpr(*to_select_exprs(column_exprs))


def read_catalogs(
    spark: SparkSession, catalog_dir: str, names: CatalogNames = CatalogNames()
) -> dict[str, DataFrame]:
    """Read all five catalogs from a directory and return them keyed by name."""
    reads = [
        partial(read_catalog, spark, catalog_dir, name, names)
        for name in CATALOG_COLUMNS
    ]
    return dict(zip(CATALOG_COLUMNS, run_concurrently(spark, reads), strict=True))
