"""Bronze layer: raw source data with lineage columns."""

import re

from pyspark.sql import DataFrame

from meterhouse.schemas import FILE_COLUMNS, LOADED_AT, PERIOD, SOURCE_FILE
from meterhouse.sources.monthly_files import LINEAGE_FOLDER, NAME_PREFIX

# Regex for the period in a file name, and the published file name of the zone catalog.
PERIOD_IN_NAME = "[0-9]{4}-[0-9]{2}"
ZONE_CATALOG_FILE = "taxi_zone_lookup.csv"

# Standard source path prefix, up to the first digit. A period cannot start within it.
_USUAL_START = re.match("[^0-9]*", LINEAGE_FOLDER + NAME_PREFIX)[0]


def parse_period(source_file: str | None) -> str | None:
    """Extract the period from a file name using the same rule as `bronze_trips`."""
    match = re.search(PERIOD_IN_NAME, source_file or "")
    return match[0] if match else None


def bronze_trips(landing_df: DataFrame) -> DataFrame:
    """Add the period to landed rows: the first YYYY-MM in the file name, or null if absent.

    The landing table is partitioned by file, so filtering on the period prunes entire files.
    """
    # The regex runs on every row and tries each position, so skip the standard prefix.
    suffix = (
        f"string(substring(binary({SOURCE_FILE}), {len(_USUAL_START.encode()) + 1}))"
    )
    search_text = (
        f"if(startswith({SOURCE_FILE}, '{_USUAL_START}'), {suffix}, {SOURCE_FILE})"
    )
    period_expr = f"regexp_substr({search_text}, '{PERIOD_IN_NAME}') AS {PERIOD}"
    return landing_df.selectExpr(*FILE_COLUMNS, SOURCE_FILE, period_expr, LOADED_AT)


def bronze_zones(zone_lookup: DataFrame) -> DataFrame:
    """Add the source file name to the zone catalog."""
    return zone_lookup.selectExpr("*", f"'{ZONE_CATALOG_FILE}' AS {SOURCE_FILE}")
