"""Revenue and tip reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from meterhouse.functions import wallclock
from meterhouse.functions.numbers import mean, ratio
from meterhouse.operators.frames import summarize
from meterhouse.plans.layers import Layers
from meterhouse.plans.silver import AMOUNTS
from meterhouse.plans.star import (
    PICKUP_MONTH,
    REVENUE,
    if_reliable,
    join_dimension_role,
)


def trips_by_borough_month(layers: Layers) -> DataFrame:
    """Return trips, revenue, mean total amount and mean distance per month and pickup borough.

    Rows are ordered by month, then by descending trip count.
    """
    trips = join_dimension_role(
        layers["fct_trips"], layers, "pickup_date_key", year_month="year_month"
    )
    trips = join_dimension_role(
        trips, layers, "pickup_location_key", pickup_borough="borough"
    )
    return summarize(
        trips,
        ["year_month", "pickup_borough"],
        trips="count(*)",
        revenue=REVENUE,
        avg_ticket=mean(if_reliable("total_amount")),
        avg_distance_mi=mean("trip_distance"),
    ).orderBy("year_month", desc("trips"), "pickup_borough")


def revenue_by_borough_month(layers: Layers) -> DataFrame:
    """Return the end-of-run summary: trip count and revenue per month and pickup borough."""
    report = trips_by_borough_month(layers)
    return report.selectExpr(
        "year_month", "pickup_borough AS borough", "trips", "revenue"
    )


def tips_by_payment_and_daypart(layers: Layers) -> DataFrame:
    """Average the per-trip tip percentage for reliable fares by payment type and day part.

    Zero-fare trips are counted but excluded from the average.
    """
    trips = layers["fct_trips"].filter("is_fare_reliable")
    trips = join_dimension_role(
        trips, layers, "payment_type_key", payment_type_name="payment_type_name"
    )
    trips = join_dimension_role(trips, layers, "pickup_time_key", day_part="day_part")
    group_keys = ["payment_type_name", "day_part"]
    tip_ratio = ratio("tip_amount", "fare_amount")
    report = summarize(
        trips, group_keys, trips="count(*)", avg_tip_pct=f"100 * avg({tip_ratio})"
    )
    return report.orderBy(group_keys)


def revenue_cube(layers: Layers) -> DataFrame:
    """Build a cube of trip counts and charges over month, vendor, rate code and payment type.

    Trips are pre-aggregated to the finest grain so the cube doesn't expand every trip 16 times.
    """
    dimension_keys = ["vendor_key", "rate_code_key", "payment_type_key"]
    pre_aggregated = summarize(
        layers["fct_trips"],
        [PICKUP_MONTH, *dimension_keys],
        trips="count(*)",
        reliable_trips="count_if(is_fare_reliable)",
        **{amount: f"sum({if_reliable(amount)})" for amount in AMOUNTS},
    )
    return pre_aggregated.cube("year_month", *dimension_keys).agg(
        *(expr(f"sum({column}) AS {column}") for column in ("trips", "reliable_trips")),
        *(
            expr(f"cast(sum({amount}) AS decimal(20,2)) AS {amount}")
            for amount in AMOUNTS
        ),
    )


def year_over_year_growth(layers: Layers) -> DataFrame:
    """Compare each month with the same month of the prior year, per pickup borough.

    ``reliable_trip_ratio`` shows the growth that would be reported if trips with unreliable fares
    were dropped instead of flagged.
    """
    trips = join_dimension_role(
        layers["fct_trips"], layers, "pickup_location_key", pickup_borough="borough"
    )
    monthly_totals = summarize(
        trips,
        [PICKUP_MONTH, "pickup_borough"],
        trips="count(*)",
        reliable="count_if(is_fare_reliable)",
        revenue=REVENUE,
    )

    def prior_year_expr(measure: str) -> str:
        return (
            f"max({measure}) OVER (PARTITION BY pickup_borough"
            f" ORDER BY {wallclock.month_number('year_month')}"
            " RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)"
        )

    return monthly_totals.selectExpr(
        "year_month",
        "pickup_borough",
        "trips",
        f"{prior_year_expr('trips')} AS trips_year_before",
        "revenue",
        f"{prior_year_expr('revenue')} AS revenue_year_before",
        f"{ratio('trips', prior_year_expr('trips'))} AS trip_ratio",
        f"{ratio('reliable', prior_year_expr('reliable'))} AS reliable_trip_ratio",
    )
