"""Gold layer: a star schema with one trip fact table and six dimensions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions import numbers, wallclock
from meterhouse.operators.frames import date_spine, minute_spine
from meterhouse.operators.lookups import join_dimension
from meterhouse.plans.silver import AMOUNTS
from meterhouse.schemas import LOADED_AT, PERIOD

# Labels for the four six-hour day parts, starting at midnight, and the rush hours.
DAY_PARTS = ("Madrugada", "Mañana", "Tarde", "Noche")
RUSH_HOURS = (7, 8, 9, 16, 17, 18, 19)


def average_speed(miles: str, minutes: str) -> str:
    """Return SQL for uncapped mph to two decimal places, or null unless the duration is positive.

    Uses doubles because decimal division is slow. Both inputs have scale 2, so doubles represent
    their hundredths exactly and the quotient precisely enough to match decimal rounding (half
    away from zero).
    """
    hundredths = f"6000D * rint({miles} * 100D) / rint({minutes} * 100D)"
    rounded = numbers.from_hundredths(
        f"{hundredths} + if({miles} < 0, -0.5D, 0.5D)", 12
    )
    return f"if({minutes} > 0, {rounded}, NULL)"


def fct_trips(
    valid_df: DataFrame, lineage_cols: Sequence[str] = (PERIOD, LOADED_AT)
) -> DataFrame:
    """Build one fact row per valid trip. Dimension keys are derived without a join or shuffle."""
    dimension_roles = (
        "pickup_location",
        "dropoff_location",
        "vendor",
        "rate_code",
        "payment_type",
    )
    return valid_df.selectExpr(
        "trip_id",
        f"{wallclock.date_key('pickup_datetime')} AS pickup_date_key",
        f"{wallclock.time_key('pickup_datetime')} AS pickup_time_key",
        f"{wallclock.date_key('dropoff_datetime')} AS dropoff_date_key",
        f"{wallclock.time_key('dropoff_datetime')} AS dropoff_time_key",
        *(f"{role}_id AS {role}_key" for role in dimension_roles),
        "pickup_datetime",
        "dropoff_datetime",
        "is_store_and_forward",
        "request_source",
        "is_fare_reliable",
        "passenger_count",
        "trip_distance",
        "trip_duration_minutes",
        f"{average_speed('trip_distance', 'trip_duration_minutes')} AS avg_speed_mph",
        *AMOUNTS,
        *lineage_cols,
    )


def dim_date(holidays_df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Build one row per day in the inclusive range, with English names, ISO weeks and holidays."""
    dates_df = join_dimension(
        date_spine(holidays_df.sparkSession, start_date, end_date, "full_date"),
        "full_date",
        holidays_df,
        "holiday_date",
        {"holiday": "holiday_date", "holiday_name": "holiday_name"},
        how="left",
    )
    return dates_df.selectExpr(
        f"{wallclock.date_key('full_date')} AS date_key",
        "full_date",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        f"{wallclock.year_month('full_date')} AS year_month",
        "day(full_date) AS day_of_month",
        "weekday(full_date) + 1 AS day_of_week",
        "dayname(full_date) AS day_name",
        "weekofyear(full_date) AS week_of_year",
        "weekday(full_date) >= 5 AS is_weekend",
        "holiday IS NOT NULL AS is_holiday",
        "holiday_name",
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """Build one row per minute of the day. Rush hours are the same on every day of the week."""
    return minute_spine(spark).selectExpr(
        "hour * 100 + minute AS time_key",
        "hour",
        "minute",
        "format_string('%02d:%02d', hour, minute) AS time_label",
        f"array{DAY_PARTS}[cast(hour DIV 6 AS int)] AS day_part",
        f"hour IN {RUSH_HOURS} AS is_rush_hour",
    )


def dim_location(silver_zones_df: DataFrame) -> DataFrame:
    """Build one row per zone. Airports are flagged by name because the service zone misses some."""
    flagged_df = silver_zones_df.selectExpr(
        "*", "zone RLIKE '(?i)airport' AS is_airport"
    )
    return flagged_df.withColumnRenamed("location_id", "location_key")


def build_code_dimension(catalog_df: DataFrame) -> DataFrame:
    """Build a dimension keyed by ``<code>_key`` from a ``<code>_id``, ``<code>_name`` catalog."""
    id_col = catalog_df.columns[0]
    return catalog_df.withColumnRenamed(id_col, id_col.removesuffix("_id") + "_key")
