"""Find cliques of mutually similar shingle sets without pairwise comparisons.

Near-duplicates differ only slightly from a *core*, the shingles that most of them share. If two
sets are missing ``m1`` and ``m2`` of a core's ``c`` shingles and add ``a1`` and ``a2``, their
intersection has size at least ``c - m1 - m2`` and their union at most ``c + a1 + a2``. All sets for
which ``(c - 2m) / (c + 2a)`` meets the Jaccard threshold therefore form a clique, and their edge
counts follow from its size.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, row_number, xxhash64

from meterhouse.llm.columns import as_lookup, allow_skew_join
from meterhouse.operators.frames import summarize
from meterhouse.sources.scratch import materialize

# The bounds hold for any core, so computing it from a small sample can't cause false positives.
CORE_SAMPLE_SIZE = 15


def _compute_core_shingles(sets_df: DataFrame) -> DataFrame:
    """Return the ``core`` of each ``crowd``: the shingles in a majority of its sampled sets."""
    window = Window.partitionBy("crowd")
    sample_rank = row_number().over(window.orderBy(xxhash64("node"), "node"))
    sample_df = sets_df.select("node", "crowd", sample_rank.alias("draw")).filter(
        col("draw") <= CORE_SAMPLE_SIZE
    )
    lookup_df = as_lookup(
        sample_df.select("node", count("*").over(window).alias("n_voters"))
    )
    shingles_df = sets_df.join(lookup_df, "node").selectExpr(
        "*", "explode(shingles) AS shingle"
    )
    majority_df = (
        shingles_df.groupBy("crowd", "n_voters", "shingle")
        .count()
        .filter("2 * count > n_voters")
    )
    return summarize(majority_df, ["crowd"], core="collect_list(shingle)")


def find_cliques(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the sets close enough to their group's core that every pair meets the Jaccard threshold.

    ``sets_df`` has one row per ``node``, with its candidate group (``crowd``), its distinct
    ``shingles`` and the number of ``copies`` it represents. It is read three times, so it should be
    materialized.

    Returns each clique member's ``node``, the clique's smallest node as ``root``, and ``n_links``:
    the total copies of the clique's other nodes. No task has to hold a whole group, and the cost is
    linear in the group size.
    """
    numerator, denominator = threshold.as_integer_ratio()
    core_diff_df = sets_df.join(
        as_lookup(_compute_core_shingles(sets_df)), "crowd"
    ).selectExpr(
        *("node", "crowd", "copies"),
        "bigint(size(core)) AS n_core",
        "bigint(size(array_except(core, shingles))) AS n_missing",
        "bigint(size(array_except(shingles, core))) AS n_added",
    )
    is_member = f"{denominator} * (n_core - 2 * n_missing) >= {numerator} * (n_core + 2 * n_added)"
    members_df = materialize(
        core_diff_df.filter(is_member).select("node", "crowd", "copies")
    )
    totals_df = summarize(members_df, ["crowd"], root="min(node)", total="sum(copies)")
    return members_df.join(allow_skew_join(totals_df), "crowd").selectExpr(
        "node", "root", "total - copies AS n_links"
    )
