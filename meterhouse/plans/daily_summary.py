"""Materialized summary by day and pickup zone, so dashboards avoid scanning the fact table."""

from pyspark.sql import DataFrame

from meterhouse.operators.frames import repartition_for_write, summarize
from meterhouse.plans.incremental import Periods, update_periods
from meterhouse.plans.star import PICKUP_DATE, REVENUE
from meterhouse.plans.warehouse import Warehouse
from meterhouse.schemas import LOADED_AT, PERIOD


def update_daily_summary(warehouse: Warehouse) -> Periods:
    """Refresh the summary for the fact table's changed periods and return those periods.

    The first call creates the summary, and every later build keeps it up to date. A fact table
    with a partially written period is rejected.
    """
    tables = warehouse.tables
    return update_periods(
        tables["daily_summary"], tables["fct_trips"], _summarize_periods
    )


def read_daily_summary(warehouse: Warehouse) -> DataFrame:
    """Return trip count, miles and revenue per day and pickup zone.

    Trips from files without a period are stored separately from other trips on the same day, so
    the stored rows are re-aggregated on read.
    """
    return summarize(
        warehouse.tables["daily_summary"].read(),
        ["pickup_date", "pickup_location_key"],
        trips="sum(trips)",
        distance_mi="cast(sum(distance_mi) AS decimal(20,2))",
        revenue="cast(sum(revenue) AS decimal(20,2))",
    )


def _summarize_periods(fact: DataFrame) -> DataFrame:
    summary_df = summarize(
        fact,
        [PERIOD, PICKUP_DATE, "pickup_location_key"],
        trips="count(*)",
        distance_mi="sum(trip_distance)",
        revenue=REVENUE,
        **{LOADED_AT: f"max({LOADED_AT})"},
    )
    return repartition_for_write(summary_df, PERIOD)
