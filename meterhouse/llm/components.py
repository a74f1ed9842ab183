"""Connected components of a duplicate graph, computed in few iterations even for long paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterhouse.llm.columns import allow_skew_join
from meterhouse.sources.scratch import materialize


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each child to the minimum of its parent and that parent's own parents."""
    min_parent_df = edges_df.groupBy(col("child").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    joined_df = edges_df.join(allow_skew_join(min_parent_df), "parent", "left")
    return joined_df.selectExpr("child", "coalesce(lowest, parent) AS parent")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each child, and all its other parents, to its minimum parent."""
    min_parent_df = edges_df.groupBy("child").agg(F.min("parent").alias("lowest"))
    joined_df = edges_df.join(allow_skew_join(min_parent_df), "child")
    return joined_df.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Check whether every component is a star: each child has one parent and no children."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("any(is_child) AND count(*) > 1 AS is_unsettled")
    )
    return nodes_df.filter("is_unsettled").count() == 0


def find_component_roots(links_df: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its component's smallest node, ``root``. Roots are excluded.

    ``links_df`` has the columns ``source`` and ``target``. The algorithm alternates large-star and
    small-star steps (Kiveris et al. 2014). The edge count never grows, and the number of iterations
    is roughly logarithmic in the longest path. Each step is an aggregation and a join, so no task
    holds all edges of a high-degree node. Each iteration is materialized to shared scratch storage.
    """
    edges_df = links_df.filter("source != target").selectExpr(
        "greatest(source, target) AS child", "least(source, target) AS parent"
    )
    while True:
        edges_df = materialize(_small_star(_large_star(edges_df)).distinct())
        if _has_converged(edges_df):
            return edges_df.toDF("node", "root")
