"""Graph algorithms implemented as iterative joins between node values and edges.

Edges have the columns ``source``, ``target`` and, for weighted algorithms, ``weight``; nodes have
the column ``node``. Each algorithm iterates until convergence, regardless of path length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterhouse.operators.frames import summarize, union_all
from meterhouse.operators.lookups import broadcast_if_small
from meterhouse.sources.scratch import materialize

STEPS_PER_JOB = 8

# Path weight and hop count are packed into one bigint so that `min` compares both.
_HOP_BITS = 20


def _propagate(
    values_df: DataFrame,
    edges_df: DataFrame,
    combine: str,
    is_moving: str = "NOT value <=> previous",
    per: Sequence[str] = (),
) -> DataFrame:
    """Update each node's ``value`` by aggregating over its incoming edges until convergence.

    Each job runs several iterations and is materialized to scratch space to truncate the lineage.

    Args:
        values_df: Initial ``node`` and ``value`` for each combination of the ``per`` columns.
        edges_df: Must include a self-loop on every node, which supplies the ``previous`` value.
        combine: SQL aggregate over the source node's ``value`` and the edge's ``weight``.
        is_moving: SQL predicate on ``value`` and ``previous``, true if a node has not converged.
        per: Grouping columns that identify independent runs.
    """
    edges_df = broadcast_if_small(
        materialize(edges_df.withColumnRenamed("source", "node"))
    )
    while True:
        for _ in range(STEPS_PER_JOB):
            values_df = summarize(
                values_df.join(edges_df, "node"),
                [*per, "target AS node"],
                value=combine,
                previous="max(if(node = target, value, NULL))",
            )
        values_df = materialize(values_df)
        if values_df.filter(is_moving).isEmpty():
            return values_df.drop("previous")


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Compute each node's weighted PageRank as ``score``, normalized to sum to 1.

    Teleportation, which dangling nodes always use, is routed through a virtual hub node. This
    preserves the relative scores of the real nodes and makes each iteration a plain join.

    Args:
        nodes_df: All nodes, including both endpoints of every edge.
        edges_df: One row per source and target pair, with a positive weight.
        damping: Probability of following an edge.
        tolerance: Iteration stops when no score's relative change exceeds this threshold.
    """
    node_count = nodes_df.count()
    if node_count == 0:
        return nodes_df.selectExpr("node", "0D AS score")
    hub = "'hub'"
    node_ids_df = nodes_df.selectExpr(
        "node AS original", "concat('node ', node) AS node"
    )
    out_weights_df = summarize(edges_df, ["source"], total="sum(weight)")
    transitions_df = edges_df.join(out_weights_df, "source").selectExpr(
        "concat('node ', source) AS source",
        "concat('node ', target) AS target",
        f"{damping}D * weight / total AS weight",
    )
    teleports_df = node_ids_df.join(
        out_weights_df, expr("original = source"), "left"
    ).selectExpr(
        f"""stack(4,
            node, {hub}, if(total IS NULL, 1D, 1 - {damping}D),
            {hub}, node, 0.5D / {node_count},
            {hub}, {hub}, 0.5D / {node_count},
            node, node, 0D) AS (source, target, weight)"""
    )
    ranks_df = _propagate(
        node_ids_df.selectExpr("node", f"1D / {node_count} AS value"),
        transitions_df.unionByName(teleports_df),
        combine="sum(value * weight)",
        is_moving=f"abs(value - previous) > {tolerance}D * value",
    ).join(node_ids_df, "node")
    total = ranks_df.selectExpr("sum(value)").scalar()
    return ranks_df.select(
        expr("original AS node"), (col("value") / total).alias("score")
    )


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Compute the shortest path from each ``source`` to every other reachable ``target``.

    Paths are compared by ``weight``, with ties broken by ``hops``. Weights must be non-negative
    integers. Path weights must stay below 2^43 and hop counts below 2^20.
    """
    nodes_df = edges_df.selectExpr("explode(array(source, target)) AS node").distinct()
    packed_edges_df = edges_df.selectExpr(
        "source",
        "target",
        f"shiftleft(cast(weight AS bigint), {_HOP_BITS}) + 1 AS weight",
    ).unionByName(
        nodes_df.selectExpr("node AS source", "node AS target", "0L AS weight")
    )
    start_df = nodes_df.selectExpr("node AS origin", "node", "0L AS value")
    paths_df = _propagate(
        start_df, packed_edges_df, combine="min(value + weight)", per=["origin"]
    )
    return paths_df.filter("origin != node").selectExpr(
        "origin AS source",
        "node AS target",
        f"shiftright(value, {_HOP_BITS}) AS weight",
        f"cast(value & {2**_HOP_BITS - 1} AS int) AS hops",
    )


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Set each node's ``component`` to the smallest node in its weakly connected component."""
    adjacency_df = union_all(
        [
            edges_df.select("source", "target"),
            edges_df.selectExpr("target AS source", "source AS target"),
            nodes_df.selectExpr("node AS source", "node AS target"),
        ]
    )
    labels_df = _propagate(
        nodes_df.selectExpr("node", "node AS value"), adjacency_df, "min(value)"
    )
    return labels_df.withColumnRenamed("value", "component")
