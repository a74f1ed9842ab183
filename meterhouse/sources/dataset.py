"""Reader for a data directory with one ``<table>.parquet`` file or directory per table.

Landing rows are stored as ``raw_trips``, and the five catalogs under their own names.
"""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.schemas import CATALOG_COLUMNS, LANDING_COLUMNS, to_ddl
from meterhouse.sources import splits

SOURCE_COLUMNS = {"raw_trips": LANDING_COLUMNS, **CATALOG_COLUMNS}
# Ordered oldest to newest. If a file name appears in several tables, the newest takes precedence.
PENDING_TABLES = ("trip_files_old", "trip_files_new", "trip_files_text")
TRIP_TABLES = ("raw_trips", *PENDING_TABLES)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory, using its declared schema if it has one."""

    def read_parquet(session: SparkSession) -> DataFrame:
        reader = session.read
        if table in SOURCE_COLUMNS:
            reader = reader.schema(to_ddl(SOURCE_COLUMNS[table]))
        return reader.parquet(f"{data_dir}/{table}.parquet")

    return (
        splits.scan(spark, read_parquet)
        if table in TRIP_TABLES
        else read_parquet(spark)
    )
