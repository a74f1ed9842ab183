"""Deduplicate rows by key, with handling for heavily skewed keys."""

from collections.abc import Mapping, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from meterhouse.operators.frames import create_literal_df, summarize
from meterhouse.operators.lookups import exists_in_catalog
from meterhouse.sources.scratch import materialize
from meterhouse.sources.splits import count_splits

# A key is hot if it would add 25% to an average shuffle partition or fill a task on its own, and it
# appears at least five times in a 0.1% sample.
SAMPLE_FRACTION = 0.001
HOT_PARTITION_SHARE = 0.25
MIN_HOT_SAMPLES = 5
# Above this many hot keys, use a join instead of an IN list in the plan.
MAX_LISTED_HOT_KEYS = 1000
ROWS_PER_BUCKET = 500_000
# Use more shuffle partitions than the session setting if a task would rank more rows than this.
ROWS_PER_TASK = 500_000
# Tasks may grow by up to this factor if that avoids a buffered shuffle.
MAX_TASK_GROWTH = 4
# The maximum number of duplicate hashes to broadcast, at 8 bytes each, and the maximum rows per
# hash that a single task can rank without skew handling.
MAX_SIFTED_HASHES = 4_000_000
MAX_PLAIN_COPIES = 100_000

_MAX_SIZED_CLUSTERS = 10_000


class Probe(NamedTuple):
    """A sampling proxy for keys that are expensive to compute.

    Attributes:
        rows: A cheaper representation of the same rows.
        columns: Columns present in both representations and equal across all duplicates of a key.
    """

    rows: DataFrame
    columns: Sequence[str]


class DuplicateSplit(NamedTuple):
    """Input split into unique rows and duplicate candidates.

    Attributes:
        single: Rows known to be unique.
        repeated: Duplicate candidates, which may include false positives.
        may_be_hot: Whether a key may have more than `MAX_PLAIN_COPIES` rows.
        are_many: Whether the candidates need more shuffle partitions than the session setting.
    """

    single: DataFrame
    repeated: DataFrame
    may_be_hot: bool
    are_many: bool


def split_duplicate_candidates(
    rows: DataFrame, match_exprs: Sequence[str]
) -> DuplicateSplit | None:
    """Split out rows that match another on ``match_exprs``, SQL that is equal across duplicates.

    An eager job shuffles one hash per row, and the duplicate hashes are broadcast, so full rows are
    not shuffled. Returns None if there are too many to broadcast; all rows must then be ranked.

    A second job materializes the candidates to scratch space. Spark would otherwise push later
    filters below the join and rescan the full input for each sample or branch of the candidates.
    """
    row_hash = f"xxhash64({', '.join(match_exprs)})"
    duplicate_hashes = materialize(_count_hashes(rows, row_hash).filter("n > 1"))
    stats = duplicate_hashes.selectExpr(
        "count(*)", "coalesce(max(n), 0)", "coalesce(sum(n), 0)"
    )
    hash_count, max_copies, candidate_count = stats.first()
    if hash_count > MAX_SIFTED_HASHES:
        return None
    hash_lookup = broadcast(duplicate_hashes.select("_hash"))
    join_condition = expr(f"{row_hash} = _hash")
    return DuplicateSplit(
        rows.join(hash_lookup, join_condition, "left_anti"),
        materialize(rows.join(hash_lookup, join_condition, "left_semi")),
        max_copies > MAX_PLAIN_COPIES,
        _scaled_up_task_count(rows, candidate_count) is not None,
    )


def _count_hashes(rows: DataFrame, row_hash: str) -> DataFrame:
    """Return each ``_hash`` with its exact row count ``n``.

    Nearly all hashes are distinct, so map-side aggregation would hold one entry per row of a task's
    row group. Hashes are counted after the shuffle instead, except for hot ones found by sampling.
    """

    def count_by_hash(df: DataFrame) -> DataFrame:
        return summarize(df, ["_hash"], n="count(*)")

    hashes = rows.selectExpr(f"{row_hash} AS _hash")
    num_splits = count_splits(rows)
    if num_splits <= 1:
        return count_by_hash(hashes)
    hot_hashes, cluster_sizes = _sample_counts(rows, row_hash, None)
    num_tasks = max(
        min(num_splits, _max_unbuffered_tasks(rows)),
        _estimate_task_count(rows, sum(cluster_sizes.values())),
        1,
    )
    if not hot_hashes:
        return count_by_hash(hashes.repartition(num_tasks, "_hash"))
    is_hot = _is_in_hashes(hashes, "_hash", hot_hashes)
    non_hot = hashes.filter(~is_hot).repartition(num_tasks, "_hash")
    return count_by_hash(non_hot).unionByName(count_by_hash(hashes.filter(is_hot)))


def _window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"(PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"


def _position(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"row_number() OVER {_window_spec(keys, order)}"


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order``, SQL sort expressions such as ``loaded DESC``.

    Spark applies the limit before the shuffle as well, so a task sends at most one row per key.
    """
    ranked = rows.selectExpr("*", f"{_position(keys, order)} AS _position")
    return ranked.filter("_position = 1").drop("_position")


def mark_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    probe: Probe | None = None,
    cluster_by: str | None = None,
) -> DataFrame:
    """Keep every row and add ``is_duplicate``, which is false only for the first row of each key.

    Non-hot keys take one shuffle. Hot keys, detected by an eager sampling job, take a separate path
    where no task has to hold all rows of a key. The sample only selects the path; both keep every
    row and produce exact flags. The sample is also used to size the shuffle for large tables.

    Args:
        rows: Input DataFrame.
        keys: Deduplication key columns.
        order: SQL sort expressions, such as ``loaded DESC``.
        probe: What to sample; defaults to the keys themselves.
        cluster_by: SQL expression that is equal across duplicates. The same shuffle then groups its
            values into evenly sized buckets for a partitioned write. Hot keys stay distributed.
    """
    probe = probe or Probe(rows, keys)
    key_hash = f"xxhash64({', '.join(probe.columns)})"
    hot_hashes, cluster_sizes = _sample_counts(probe.rows, key_hash, cluster_by)
    is_hot = _is_in_hashes(rows, key_hash, hot_hashes) if hot_hashes else None
    non_hot = rows if is_hot is None else rows.filter(~is_hot)
    num_tasks = _ranking_task_count(rows, sum(cluster_sizes.values()))
    if cluster_by:
        bucketed = non_hot.withColumn(
            "_bucket", _bucket(cluster_by, cluster_sizes, keys)
        )
        partitioned = bucketed.repartition(
            *([num_tasks] if num_tasks else []), "_bucket"
        )
        marked = mark_duplicates_with_window(
            partitioned, [*keys, "_bucket"], order
        ).drop("_bucket")
    else:
        partitioned = non_hot.repartition(num_tasks, *keys) if num_tasks else non_hot
        marked = mark_duplicates_with_window(partitioned, keys, order)
    if is_hot is None:
        return marked
    return marked.unionByName(
        _mark_hot_key_duplicates(rows.filter(is_hot), keys, order)
    )


def mark_duplicates_with_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Flag rows like `mark_duplicates` using a plain window, with no eager job or skew handling.

    Uses ``lag`` to flag any row with a predecessor. Filtering on a rank would make Spark also sort
    before the shuffle, where a task holds an entire row group regardless of its size.
    """
    return rows.selectExpr(
        "*", f"lag(true, 1, false) OVER {_window_spec(keys, order)} AS is_duplicate"
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _max_unbuffered_tasks(rows: DataFrame) -> int:
    """Return the task count above which map tasks buffer all their rows, even a large row group."""
    return int(
        rows.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )


def _estimate_task_count(rows: DataFrame, row_count: float) -> int:
    """Estimate the number of tasks needed to shuffle ``row_count`` rows."""
    num_tasks = ceil(row_count / ROWS_PER_TASK)
    bypass_threshold = _max_unbuffered_tasks(rows)
    return (
        bypass_threshold
        if bypass_threshold < num_tasks <= bypass_threshold * MAX_TASK_GROWTH
        else num_tasks
    )


def _scaled_up_task_count(rows: DataFrame, row_count: float) -> int | None:
    """Return the task count for ranking, or None if the session's shuffle partitions suffice."""
    num_tasks = _estimate_task_count(rows, row_count)
    return num_tasks if num_tasks > _get_shuffle_partitions(rows) else None


def _ranking_task_count(rows: DataFrame, row_count: float) -> int | None:
    """Like `_scaled_up_task_count`, but scale down if needed to keep a large shuffle unbuffered."""
    bypass_threshold = _max_unbuffered_tasks(rows)
    if (
        1
        < _estimate_task_count(rows, row_count)
        <= bypass_threshold
        < _get_shuffle_partitions(rows)
    ):
        return bypass_threshold
    return _scaled_up_task_count(rows, row_count)


def _sample_counts(
    rows: DataFrame, key_hash: str, cluster_by: str | None
) -> tuple[list[int], dict[int, float]]:
    """Return the hot key hashes and the estimated row count per cluster hash, from one sample.

    The number of hot keys is bounded by a fixed multiple of the number of ranking tasks.
    """
    num_partitions = _get_shuffle_partitions(rows)
    cluster_hash = f"xxhash64({cluster_by or 0})"
    sampled = rows.sample(SAMPLE_FRACTION, seed=0).selectExpr(
        f"stack(2, true, {cluster_hash}, false, {key_hash}) AS (is_cluster, hash)"
    )
    counts = summarize(sampled, ["is_cluster", "hash"], n="count(*)")
    sorted_counts = counts.filter(f"n >= {MIN_HOT_SAMPLES}").orderBy(
        desc("is_cluster"), desc("n")
    )
    top_counts = sorted_counts.take(
        _MAX_SIZED_CLUSTERS + ceil(num_partitions / HOT_PARTITION_SHARE)
    )
    cluster_counts = {row.hash: row.n for row in top_counts if row.is_cluster}
    samples_per_partition = sum(cluster_counts.values()) / num_partitions
    threshold = min(
        HOT_PARTITION_SHARE * samples_per_partition, ROWS_PER_TASK * SAMPLE_FRACTION
    )
    hot_hashes = [
        row.hash for row in top_counts if not row.is_cluster and row.n >= threshold
    ]
    return hot_hashes, {
        cluster: n / SAMPLE_FRACTION for cluster, n in cluster_counts.items()
    }


def _is_in_hashes(rows: DataFrame, key_hash: str, hashes: Sequence[int]) -> Column:
    if len(hashes) <= MAX_LISTED_HOT_KEYS:
        return expr(key_hash).isin(hashes)
    hash_lookup = create_literal_df(
        rows.sparkSession, {"hash": "bigint"}, ([value] for value in hashes)
    )
    return exists_in_catalog(key_hash, hash_lookup, "hash")


def _bucket(
    cluster_by: str, cluster_sizes: Mapping[int, float], keys: Sequence[str]
) -> Column:
    """Return a bucket ID shared by about `ROWS_PER_BUCKET` rows of a cluster, or all of a small one."""
    cluster_hash = f"xxhash64({cluster_by})"
    bucket_counts = (
        (value, ceil(n / ROWS_PER_BUCKET)) for value, n in cluster_sizes.items()
    )
    large_cluster_entries = ", ".join(
        f"{value}L, {count}" for value, count in bucket_counts if count > 1
    )
    if not large_cluster_entries:
        return expr(cluster_hash)
    bucket_index = f"pmod(xxhash64({', '.join(keys)}), coalesce(map({large_cluster_entries})[{cluster_hash}], 1))"
    return expr(f"xxhash64({cluster_hash}, {bucket_index})")


def _mark_hot_key_duplicates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Aggregate identical rows before the shuffle, rank them, then explode them back into rows.

    A key may also have many distinct rows, so ranking has two stages: rows are first ranked within
    salted groups, and only the top row of each group is sent to a single task for the final rank.
    """
    num_partitions = _get_shuffle_partitions(rows)
    salt = f"pmod(xxhash64({', '.join(rows.columns)}), {num_partitions}) AS _salt"
    counted = summarize(rows, rows.columns, _copies="count(*)").selectExpr("*", salt)
    marked_per_salt = mark_duplicates_with_window(counted, [*keys, "_salt"], order)
    final_rank = _position([*keys, "if(is_duplicate, _salt, -1)"], order)
    ranked = marked_per_salt.selectExpr(
        "*", f"is_duplicate OR {final_rank} > 1 AS _lost"
    )

    # Explode n copies as about sqrt(n) chunks of sqrt(n) rows to keep arrays and tasks small.
    chunk_size = "ceil(sqrt(_copies))"
    chunks = ranked.selectExpr(
        "*", f"explode(sequence(1, _copies, {chunk_size})) AS _from"
    )
    copies = chunks.repartition(num_partitions, "_salt", "_from").selectExpr(
        "*",
        f"explode(sequence(_from, least(_from + {chunk_size} - 1, _copies))) AS _copy",
    )
    return copies.selectExpr(*rows.columns, "_lost OR _copy > 1 AS is_duplicate")
