"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Two lines within ``k`` edits become equal when at most ``k`` characters are deleted from each
(Bocek, Hunt and Stiller 2007). Each line therefore emits a hash of every deletion variant. Joining
on these hashes yields candidate pairs, which are verified by checking their edit distance.

A line has as many variants as characters, far too many to shuffle for a whole corpus, so two
lossless pruning steps run first. Exact duplicates (the zero-deletion variant) are aggregated into
one row. Lines whose segments are all unique cannot have a near duplicate and are filtered out.
"""

from collections.abc import Iterator
from itertools import chain, combinations, islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from meterhouse.llm.columns import (
    as_lookup,
    content_hash,
    document_key,
    named,
    get_shuffle_partitions,
    allow_skew_join,
    sanitize_text,
    unique_column_name,
)
from meterhouse.llm.kernels import (
    map_partitions,
    mix64,
    iter_row_tuples,
    with_kernel_columns,
)
from meterhouse.sources.scratch import materialize

WHITESPACE = " \t\x0b\x0c\r"

_HASH_BASE = 0x9E3779B97F4A7C15
_VARIANT_BATCH_SIZE = 1 << 16


def _explode_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return each non-blank ``line`` with its ``content`` hash and corpus position (``place``)."""
    exploded = docs.select(
        document_key(id_col, text_col).alias("document"),
        sanitize_text(text_col).alias("text"),
    ).select("document", posexplode(split("text", "\n")).alias("number", "raw"))
    line = btrim("raw", lit(WHITESPACE))
    return exploded.filter(line != "").select(
        struct("document", "number").alias("place"),
        line.alias("line"),
        content_hash(line).alias("content"),
    )


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    If the shorter line is split into ``max_edits + 1`` segments, at least one is unedited and
    appears in the longer line at one of a few offsets (Li, Deng, Wang and Feng 2011).
    """
    num_segments, keys = max_edits + 1, []
    for length_diff in range(num_segments):
        shorter_len = length - length_diff
        bounds = [
            floor(shorter_len * i / num_segments).cast("int")
            for i in range(num_segments + 1)
        ]
        for i in range(num_segments):
            remaining = max_edits - i
            for shift in range(
                max(-i, length_diff - remaining), min(i, length_diff + remaining) + 1
            ):
                segment = substring(
                    line, bounds[i] + (shift + 1), bounds[i + 1] - bounds[i]
                )
                keys.append(xxhash64(shorter_len, lit(i), segment))
    return array(*keys)


def _collect_line_numbers(positions: DataFrame) -> DataFrame:
    by_document = positions.groupBy(col("place.document").alias("document"))
    return by_document.agg(collect_set("place.number").alias("numbers"))


def _find_candidate_lines(
    distinct_lines: DataFrame, docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the distinct lines that share a segment key, with their text and a ``line_id``."""
    segments = distinct_lines.select("place", explode("segments").alias("segment"))
    shared_segments = (
        segments.groupBy("segment").count().filter("count > 1").select("segment")
    )
    positions = segments.join(as_lookup(shared_segments), "segment", "left_semi")
    line_numbers = as_lookup(_collect_line_numbers(positions))
    texts = docs.select(
        document_key(id_col, text_col).alias("document"),
        sanitize_text(text_col).alias("text"),
    )
    split_docs = texts.join(line_numbers, "document").select(
        "document", "numbers", explode(array(split("text", "\n"))).alias("lines")
    )
    selected_lines = expr("transform(numbers, number -> struct(number, lines[number]))")
    return materialize(
        split_docs.select(
            "document", inline(selected_lines).alias("number", "raw")
        ).select(
            monotonically_increasing_id().alias("line_id"),
            struct("document", "number").alias("place"),
            btrim("raw", lit(WHITESPACE)).alias("line"),
        )
    )


def deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of hashes and gaps for all variants with up to ``max_edits`` deletions.

    Hashes are computed from the prefix sums of a polynomial hash, so variant strings are never
    built. A gap encodes the position of a deletion in the variant; -1 means no deletion. For two
    lines that share a variant, the size of the union of their gaps is an upper bound on their edit
    distance, since a shared gap counts as one substitution.
    """
    char_hashes = mix64(np.frombuffer(line.encode("utf-32-le"), "<u4") + np.uint64(1))
    terms = char_hashes * np.full(len(line), _HASH_BASE, np.uint64).cumprod()
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), terms.cumsum()])
    yield prefix_sums[-1:], np.full((1, max_edits), -1)
    for count in range(1, max_edits + 1):
        shifts = np.array(
            [pow(_HASH_BASE, -i, 2**64) for i in range(count + 1)], np.uint64
        )
        positions = chain.from_iterable(combinations(range(len(line)), count))
        while len(
            deleted := np.fromiter(
                islice(positions, count * _VARIANT_BATCH_SIZE), np.int64
            )
        ):
            deleted = deleted.reshape(-1, count)
            corrections = (
                prefix_sums[deleted] * shifts[:-1]
                - prefix_sums[deleted + 1] * shifts[1:]
            )
            gaps = np.full((len(deleted), max_edits), -1)
            gaps[:, :count] = (deleted - np.arange(count)) * max_edits
            for i in range(1, count):
                gaps[:, i] = np.maximum(gaps[:, i], gaps[:, i - 1] + 1)
            yield corrections.sum(axis=1) + prefix_sums[-1:] * shifts[-1:], gaps


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``. Linear in text length."""
    if first == second:
        return True
    if max_edits == 0 or abs(len(first) - len(second)) > max_edits:
        return False
    prefix_len = len(commonprefix([first, second]))
    return any(
        is_within_edit_distance(
            first[prefix_len + i :], second[prefix_len + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _find_shared_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return ``line_id``, ``variant`` and ``gaps`` for variants shared by multiple lines."""
    gap_columns = [f"gap_{i}" for i in range(max_edits)]

    def generate_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffer, buffered_rows = [], 0
        for line_id, line in iter_row_tuples(batches):
            for hashes, gaps in deletion_variants(line, max_edits):
                buffer.append(
                    [np.full(len(hashes), line_id), hashes.view(np.int64), *gaps.T]
                )
                buffered_rows += len(hashes)
                if buffered_rows >= _VARIANT_BATCH_SIZE:
                    yield [np.concatenate(column) for column in zip(*buffer)]
                    buffer, buffered_rows = [], 0
        if buffer:
            yield [np.concatenate(column) for column in zip(*buffer)]

    repartitioned = candidates.select("line_id", "line").repartition(
        get_shuffle_partitions(candidates), "line_id"
    )
    schema = ", ".join(
        f"{name} bigint" for name in ["line_id", "variant", *gap_columns]
    )
    # The number of distinct lines per variant is bounded by the number of possible insertions into
    # it, so window partitions don't grow with the corpus.
    variant_window = Window.partitionBy("variant")
    is_shared = F.min("line_id").over(variant_window) < F.max("line_id").over(
        variant_window
    )
    variants = map_partitions(repartitioned, schema, generate_variants).withColumn(
        "is_shared", is_shared
    )
    gaps = array_remove(array(*gap_columns), -1)
    return materialize(
        variants.filter("is_shared").select("line_id", "variant", gaps.alias("gaps"))
    )


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each candidate that is within ``max_edits`` of an earlier one.

    The edit distance bound for two lines sharing a variant depends only on their gap counts and
    common gaps. Only the earliest line for each such combination needs to be compared against, which
    caps a line's comparisons per variant regardless of how many lines share it.
    """
    index_subsets = (
        c for n in range(max_edits + 1) for c in combinations(range(max_edits), n)
    )
    gap_subsets = array(
        *(array_compact(array(*(get("gaps", i) for i in c))) for c in index_subsets)
    )
    line_variants = (
        _find_shared_variants(candidates, max_edits)
        .join(candidates.drop("line"), "line_id")
        .withColumn("common", explode(array_distinct(gap_subsets)))
    )
    earliest_per_group = line_variants.groupBy(
        "variant", "common", size("gaps").alias("leader_gaps")
    ).agg(F.min(struct("place", "line_id")).alias("leader"))
    id_pairs = (
        line_variants.join(earliest_per_group, ["variant", "common"])
        .filter(
            f"leader.place < place AND size(gaps) + leader_gaps - size(common) <= {max_edits}"
        )
        .selectExpr("line_id", "leader.line_id AS earlier_id")
        .distinct()
    )
    earlier = candidates.selectExpr("line_id AS earlier_id", "line AS earlier_line")
    pairs = id_pairs.join(earlier, "earlier_id").join(candidates, "line_id")

    def verify_pairs(lines: pa.Array, earlier_lines: pa.Array) -> list:
        text_pairs = zip(lines.to_pylist(), earlier_lines.to_pylist())
        return [[is_within_edit_distance(*pair, max_edits) for pair in text_pairs]]

    inputs = [col("line"), col("earlier_line")]
    return (
        with_kernel_columns(pairs, inputs, "is_near boolean", verify_pairs)
        .filter("is_near")
        .select("place")
    )


def _find_duplicate_lines(
    docs: DataFrame, max_edits: int, min_near_chars: int, id_col: str, text_col: str
) -> DataFrame:
    """Return the ``place`` of every exact or near-duplicate line to remove."""
    lines = _explode_lines(docs, id_col, text_col)
    keys = _segment_keys(col("line"), col("length"), max_edits)
    lines_with_length = lines.withColumn("length", F.length("line"))
    lines_with_keys = lines_with_length.select(
        "content",
        "place",
        when(col("length") >= min_near_chars, keys).alias("segments"),
    )
    distinct_lines = materialize(
        lines_with_keys.groupBy("content").agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            any_value("segments").alias("segments"),
        )
    )
    first_occurrences = distinct_lines.filter("copies > 1").selectExpr(
        "content", "place AS first_place"
    )
    exact_duplicates = (
        lines.join(first_occurrences, "content")
        .filter("place != first_place")
        .select("place")
    )
    if max_edits == 0:
        return exact_duplicates
    return exact_duplicates.union(
        _find_near_duplicate_lines(
            _find_candidate_lines(distinct_lines, docs, id_col, text_col), max_edits
        )
    )


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_near_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str = "removed_lines",
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence.

    Lines are split on ``\\n``, trimmed for comparison, and ordered by document id and line number.
    A line is removed if it is an exact or near duplicate of any earlier line, even one that is itself
    removed. Blank lines are always kept. Every row is returned, with ``text_col`` cleaned and
    ``removed_col`` listing the zero-based removed line numbers, replacing any column of that name.

    A text with no removed lines is unchanged, even if null; one with all lines removed becomes empty.
    Lines are compared in full regardless of length. Null ids sort last, and ties on id are broken
    deterministically by text. Rows with the same id and text count as one document and get the same
    result. Empty input produces empty output.

    Args:
        docs: DataFrame with an id column and a text column.
        max_edits: Maximum Levenshtein distance between near duplicates. The cost per candidate
            line is its length raised to this power.
        min_near_chars: Minimum length of both lines for a near match, so that short lines such as
            "No." and "So." aren't treated as duplicates.
        id_col: Name of the column that orders the documents.
        text_col: Name of the text column.
        removed_col: Name of the output column of removed line numbers.
    """
    if not 0 <= max_edits < min_near_chars:
        raise ValueError("max_edits must be at least 0 and less than min_near_chars")
    join_key = unique_column_name(docs, "document")
    numbers_col = unique_column_name(docs, "numbers")
    duplicates = _find_duplicate_lines(
        docs, max_edits, min_near_chars, id_col, text_col
    )
    removals = allow_skew_join(_collect_line_numbers(duplicates)).toDF(
        join_key, numbers_col
    )
    joined = docs.withColumn(join_key, document_key(id_col, text_col)).join(
        removals, join_key, "left"
    )

    def rebuild_text(lines: Column) -> Column:
        retained_numbers = array_except(sequence(lit(0), size(lines) - 1), numbers_col)
        return concat_ws(
            "\n", transform(retained_numbers, lambda number: lines[number])
        )

    cleaned = transform(array(split(sanitize_text(text_col), "\n")), rebuild_text)[0]
    output_columns = {
        text_col: when(col(numbers_col).isNull(), named(text_col)).otherwise(cleaned),
        removed_col: coalesce(sort_array(numbers_col), array()),
    }
    return joined.withColumns(output_columns).drop(join_key, numbers_col)


def drop_duplicate_lines(
    docs: DataFrame, text_col: str = "text", **options: object
) -> DataFrame:
    """Run `dedup_lines`, then drop the removed-lines column and any documents left blank.

    Documents that were already blank or null are kept.
    """
    removed_col = unique_column_name(docs, "removed")
    cleaned = dedup_lines(docs, text_col=text_col, removed_col=removed_col, **options)
    has_text = btrim(named(text_col), lit(WHITESPACE + "\n")) != ""
    return cleaned.filter((size(removed_col) == 0) | has_text).drop(removed_col)
