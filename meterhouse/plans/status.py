"""Post-run status reports by source file and period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from meterhouse.operators.frames import summarize, union_all
from meterhouse.operators.lookups import exists_in_catalog
from meterhouse.plans.layers import Layers
from meterhouse.schemas import LOADED_AT, PERIOD, SOURCE_FILE


def load_audit(layers: Layers) -> DataFrame:
    """Return the row count and latest load time for each source file."""
    return summarize(
        layers["raw_trips"],
        [SOURCE_FILE],
        rows_loaded="count(*)",
        loaded_at=f"max({LOADED_AT})",
    ).orderBy(SOURCE_FILE)


def summarize_layers_by_period(
    layers: Layers, with_airports: bool = False
) -> DataFrame:
    """Return per-layer row counts and the fact total for every period present in any layer.

    ``with_airports`` also counts fact trips with an airport pickup, which needs ``dim_location``.
    """
    fact_df = layers["fct_trips"].withColumn("kind", lit("fact"))
    measures = {
        "landed_rows": "count_if(kind = 'landed')",
        "valid_rows": "count_if(kind = 'valid')",
        "rejected_rows": "count_if(kind IN ('rejected', 'unplaced'))",
        "unknown_location_rows": "count_if(kind = 'unplaced')",
        "fact_trips": "count_if(kind IN ('fact', 'airport'))",
        "fact_total": "coalesce(sum(total_amount), 0)",
    }
    if with_airports:
        airports_df = layers["dim_location"].filter("is_airport")
        is_from_airport = exists_in_catalog(
            "pickup_location_key", airports_df, "location_key"
        )
        fact_df = fact_df.withColumn(
            "kind", when(is_from_airport, "airport").otherwise("fact")
        )
        measures["airport_trips"] = "count_if(kind = 'airport')"
    rejection_expr = "if(rejection_reason = 'unknown_location', 'unplaced', 'rejected')"
    status_expr = f"if(rejection_reason IS NULL, 'valid', {rejection_expr})"
    layer_dfs = [
        layers["bronze_trips"].selectExpr(
            PERIOD, "'landed' AS kind", "NULL AS total_amount"
        ),
        layers["stage_trips"].selectExpr(
            PERIOD, f"{status_expr} AS kind", "NULL AS total_amount"
        ),
        fact_df.select(PERIOD, "kind", "total_amount"),
    ]
    return summarize(union_all(layer_dfs), [PERIOD], **measures)


def period_status(layers: Layers) -> DataFrame:
    """Return landed, valid, rejected and fact row counts plus the fact total per landed period."""
    summary_df = summarize_layers_by_period(layers).filter("landed_rows > 0")
    return summary_df.drop("unknown_location_rows").orderBy(PERIOD)
