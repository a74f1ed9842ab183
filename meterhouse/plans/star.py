"""Star schema joins and measures shared across reports."""

from pyspark.sql import DataFrame

from meterhouse.functions import wallclock
from meterhouse.operators.lookups import join_dimension
from meterhouse.plans.layers import Layers

# Maps each foreign key in the fact table to its dimension table and join key.
DIMENSION_ROLES = {
    "pickup_date_key": ("dim_date", "date_key"),
    "pickup_time_key": ("dim_time", "time_key"),
    "pickup_location_key": ("dim_location", "location_key"),
    "dropoff_date_key": ("dim_date", "date_key"),
    "dropoff_time_key": ("dim_time", "time_key"),
    "dropoff_location_key": ("dim_location", "location_key"),
    "vendor_key": ("dim_vendor", "vendor_key"),
    "rate_code_key": ("dim_rate_code", "rate_code_key"),
    "payment_type_key": ("dim_payment_type", "payment_type_key"),
}

ROUTE_KEYS = ("pickup_location_key", "dropoff_location_key")
PICKUP_MONTH = f"{wallclock.year_month('pickup_datetime')} AS year_month"
PICKUP_DATE = f"{wallclock.day_of('pickup_datetime')} AS pickup_date"


def if_reliable(amount: str) -> str:
    """Return a SQL expression that yields ``amount`` if the fare is reliable and null otherwise.

    Volume metrics count every trip, but monetary totals only include trips with reliable fares.
    """
    return f"if(is_fare_reliable, {amount}, NULL)"


REVENUE = f"sum({if_reliable('total_amount')})"


def join_dimension_role(
    rows: DataFrame, layers: Layers, foreign_key: str, **attributes: str
) -> DataFrame:
    """Join dimension attributes (``alias="column"``) on a foreign key, dropping unmatched rows."""
    dimension, dimension_key = DIMENSION_ROLES[foreign_key]
    return join_dimension(
        rows, foreign_key, layers[dimension], dimension_key, attributes
    )


def star_join(layers: Layers) -> DataFrame:
    """Build a denormalized trip table for analysts with attributes of all nine dimension roles."""
    columns_by_dimension = {
        "date": ("full_date", "is_holiday"),
        "time": ("day_part", "is_rush_hour"),
        "location": ("borough", "zone", "is_airport"),
    }
    attributes_by_key = {
        f"{role}_{dimension}_key": {f"{role}_{column}": column for column in columns}
        for role in ("pickup", "dropoff")
        for dimension, columns in columns_by_dimension.items()
    }
    for code_type in ("vendor", "rate_code", "payment_type"):
        attributes_by_key[f"{code_type}_key"] = {
            f"{code_type}_name": f"{code_type}_name"
        }

    joined_df = layers["fct_trips"]
    for foreign_key, attributes in attributes_by_key.items():
        joined_df = join_dimension_role(joined_df, layers, foreign_key, **attributes)
    return joined_df.selectExpr(
        "trip_id",
        "pickup_datetime",
        "dropoff_datetime",
        *(name for attributes in attributes_by_key.values() for name in attributes),
        "is_fare_reliable",
        "trip_distance",
        "total_amount",
    )
