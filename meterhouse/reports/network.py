"""Graph reports with zones as nodes. Trips are first aggregated to one edge per route."""

from pyspark.sql import DataFrame

from meterhouse.operators import graphs
from meterhouse.operators.frames import summarize
from meterhouse.operators.quantiles import LOWER_MEDIAN_POSITION, order_statistics
from meterhouse.plans.layers import Layers
from meterhouse.sources.scratch import materialize

_EDGE_COLUMNS = ("pickup_location_key AS source", "dropoff_location_key AS target")


def _zone_nodes(layers: Layers) -> DataFrame:
    return layers["dim_location"].selectExpr("location_key AS node")


def zone_flow_rank(layers: Layers, damping: float = 0.85) -> DataFrame:
    """Score zones with PageRank, weighting each route by its trip count."""
    edges = materialize(
        summarize(layers["fct_trips"], _EDGE_COLUMNS, weight="count(*)")
    )
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, out, into)"
    )
    traffic = summarize(
        endpoints, ["node"], pickups="sum(`out`)", dropoffs="sum(`into`)"
    )
    scores = graphs.page_rank(_zone_nodes(layers), edges, damping)
    return scores.join(traffic, "node", "left").selectExpr(
        "node AS location_key",
        "coalesce(pickups, 0) AS pickups",
        "coalesce(dropoffs, 0) AS dropoffs",
        "score",
    )


def zone_fastest_paths(layers: Layers, min_trips: int = 3) -> DataFrame:
    """Compute shortest paths between all connected zones, weighted by median route duration.

    Only routes with at least ``min_trips`` trips are used as edges.
    """
    trips = layers["fct_trips"].selectExpr(
        *_EDGE_COLUMNS, "trip_duration_minutes AS time"
    )
    routes = order_statistics(
        trips, ["source", "target"], "time", {"direct_minutes": LOWER_MEDIAN_POSITION}
    )
    legs = materialize(
        routes.filter(f"source != target AND n >= {min_trips}").drop("n")
    )
    edges = legs.selectExpr("source", "target", "direct_minutes * 100 AS weight")
    paths = graphs.shortest_paths(edges)
    return paths.join(legs, ["source", "target"], "left").selectExpr(
        "source AS from_key",
        "target AS to_key",
        "cast(weight * 0.01 AS decimal(12,2)) AS minutes",
        "hops AS legs",
        "direct_minutes",
    )


def zone_catchments(layers: Layers) -> DataFrame:
    """Group zones into service areas, linking each to its top destination other than itself."""
    flows = summarize(layers["fct_trips"], _EDGE_COLUMNS, trips="count(*)").filter(
        "source != target"
    )
    edges = materialize(
        summarize(flows, ["source"], target="min(struct(-trips, target)).target")
    )
    components = graphs.connected_components(_zone_nodes(layers), edges)
    component_sizes = summarize(components, ["component"], catchment_zones="count(*)")
    return (
        components.join(component_sizes, "component")
        .join(edges.withColumnRenamed("source", "node"), "node", "left")
        .selectExpr(
            "node AS location_key",
            "target AS main_destination",
            "component AS catchment_key",
            "catchment_zones",
        )
    )
