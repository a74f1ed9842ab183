"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Deduplication: documents with identical shingle sets collapse into one *node*, so exact
   duplicates add no further work.
2. Prefix filter: two linked sets share a shingle in their prefixes (their few rarest shingles).
   Nodes sharing such a shingle form a *block*, keyed by the smallest node. Most nodes are in no block.
3. Length filter: linked sets also have similar sizes. Each block is split into size bands and each
   band into *cells* of bounded size. A *tile* pairs two cells from the same or adjacent bands and is
   the unit of work, so even a block with a third of the corpus is distributed across the cluster.
4. Bitmap filter: within a tile, signature popcounts give an upper bound on each overlap (Sandes,
   Teodoro and Melo 2020). Shingles are fetched only for nodes in a candidate pair, and only those
   pairs are intersected. A tile returns one row per node, never one per pair.
5. Skew handling: in a block too large for one cell, the near-duplicates of one text are first grouped
   in linear time and marked *tied*. Tiles compare tied nodes with all others, but not with each other.

No step introduces false negatives. Shingles are compared by their 55-bit hashes and lengths.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    ln,
    max_by,
    monotonically_increasing_id,
    struct,
)

from meterhouse.llm.cliques import find_cliques
from meterhouse.llm.columns import (
    as_lookup,
    document_key,
    allow_skew_join,
    sanitize_text,
    unique_column_name,
)
from meterhouse.llm.components import find_component_roots
from meterhouse.llm.kernels import (
    map_groups,
    map_partitions,
    slice_batch,
    with_kernel_columns,
)
from meterhouse.llm.shingles import ShingleSets, bitmap_matrix
from meterhouse.operators.frames import summarize
from meterhouse.sources.scratch import materialize

_COMMONNESS_SLOTS = 1 << 22
_SHINGLES_PER_CELL = 1 << 20
_LINK_FIELDS = "node bigint, root bigint, n_links bigint"

# Each item is a row index within a tile and the indices of its candidate matches.
_Pairs = Iterator[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class Similarity:
    """Link criterion: Jaccard similarity of ``width``-word shingle sets of at least ``threshold``.

    The threshold is treated as an exact decimal and compared using integer arithmetic.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need a width of at least 1 and a threshold above 0 and at most 1"
            )

    @cached_property
    def fraction(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def band_ratio(self) -> float:
        """The size ratio between bands. Sets whose sizes differ by this factor cannot link."""
        return max(1 / self.threshold, 1.05) * 1.001

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's prefix length: the number of shingles a match may lack, plus one."""
        numerator, denominator = self.fraction.as_integer_ratio()
        return np.minimum(sizes * (denominator - numerator) // denominator + 1, sizes)

    def is_reached(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Return whether each pair meets the threshold, given its overlap and sum of set sizes."""
        numerator, denominator = self.fraction.as_integer_ratio()
        return denominator * overlaps >= numerator * (size_sums - overlaps)


def _estimate_shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Build a fixed-size table of log-scaled shingle frequencies, indexed by hash bucket.

    Ordering by frequency keeps boilerplate out of the prefixes. Only shingles that repeat within a
    batch slice are counted, which finds the frequent ones while keeping the shuffle small. The
    estimates affect block sizes, but not which links are found.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = np.zeros(_COMMONNESS_SLOTS, np.int32)
        for (text_slice,) in (
            batch_slice
            for batch in batches
            for batch_slice in slice_batch(batch.columns)
        ):
            hashes = np.sort(ShingleSets.of(text_slice.unique(), width).hashes)
            np.add.at(
                totals, hashes[1:][hashes[1:] == hashes[:-1]] % _COMMONNESS_SLOTS, 1
            )
        buckets = np.flatnonzero(totals)
        yield [buckets, totals[buckets]]

    partial_counts = map_partitions(
        texts.select("text"), "slot int, repeats int", count_repeats
    )
    bucket_counts = (
        partial_counts.groupBy("slot").agg(F.sum("repeats").alias("repeats")).toArrow()
    )
    totals = np.zeros(_COMMONNESS_SLOTS, np.float32)
    totals[bucket_counts["slot"].to_numpy()] = bucket_counts["repeats"].to_numpy()
    return np.log2(1 + totals / (1 + 4 * np.median(totals))).astype(np.uint8)


def _generate_candidate_pairs(tile: pa.Table, similarity: Similarity) -> _Pairs:
    """Yield each row of a tile's first cell with the second-cell rows that pass the bitmap filter.

    Pairs within a clique are skipped, since they are already known to link.
    """
    sizes = tile["size"].to_numpy()
    cliques = tile["clique"].to_numpy()
    bitmaps = bitmap_matrix(tile["signature"].to_pylist())
    in_second = tile["in_second"].to_numpy()
    second_rows = np.flatnonzero(in_second)
    for row in np.flatnonzero(tile["in_first"].to_numpy()).tolist():
        candidates = second_rows[row + 1 :] if in_second[row] else second_rows
        hamming_distances = np.bitwise_count(bitmaps[row] ^ bitmaps[candidates]).sum(
            axis=1, dtype=np.int64
        )
        size_sums = sizes[row] + sizes[candidates]
        max_overlaps = np.minimum(
            (size_sums - hamming_distances) // 2,
            np.minimum(sizes[row], sizes[candidates]),
        )
        may_link = similarity.is_reached(max_overlaps, size_sums)
        if len(
            candidates := candidates[may_link & (cliques[candidates] != cliques[row])]
        ):
            yield row, candidates


def _deduplicate_pairs(pairs: _Pairs, tile: pa.Table) -> _Pairs:
    """Drop pairs that also occur in an earlier block, so that each pair is verified only once."""
    earlier_blocks = tile["earlier_blocks"].to_pylist()
    rows_by_block: dict[int, list[int]] = {}
    for row, blocks in enumerate(earlier_blocks):
        for block in blocks:
            rows_by_block.setdefault(block, []).append(row)
    row_arrays_by_block = {
        block: np.array(rows) for block, rows in rows_by_block.items()
    }
    for row, candidates in pairs:
        is_new = np.ones(len(tile), bool)
        for block in earlier_blocks[row]:
            is_new[row_arrays_by_block[block]] = False
        if len(candidates := candidates[is_new[candidates]]):
            yield row, candidates


def _get_pairs_to_verify(tile: pa.Table, similarity: Similarity) -> _Pairs:
    pairs = _generate_candidate_pairs(tile, similarity)
    return (
        _deduplicate_pairs(pairs, tile)
        if "earlier_blocks" in tile.column_names
        else pairs
    )


def _prefilter_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    is_candidate = np.zeros(len(tile), bool)
    for row, candidates in _get_pairs_to_verify(tile, similarity):
        is_candidate[row] = is_candidate[candidates] = True
    return tile.filter(is_candidate) if is_candidate.any() else tile.slice(0, 0)


def _verify_tile(tile: pa.Table, similarity: Similarity, count_links: bool) -> pa.Table:
    """Return each linked node with its smallest connected node and link count within the tile."""
    shingle_sets = ShingleSets.from_lists(tile["shingles"].combine_chunks())
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    sizes = shingle_sets.sizes
    roots = nodes.copy()
    n_links = np.zeros(len(tile), np.int64)
    deviations = shingle_sets.deviations()
    for row, candidates in _get_pairs_to_verify(tile, similarity):
        if not count_links:
            candidates = candidates[roots[candidates] != roots[row]]
        if len(candidates):
            size_sums = sizes[row] + sizes[candidates]
            overlaps = (size_sums - deviations.distances(row, candidates)) // 2
            linked = candidates[similarity.is_reached(overlaps, size_sums)]
            n_links[row] += copies[linked].sum()
            n_links[linked] += copies[row]
            roots_to_merge = np.append(roots[linked], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _assign_cells(members: DataFrame, cell_rows: int) -> DataFrame:
    """Hash-partition the members of each (block, band, kind) group into cells."""
    group_keys = ["block", "band", "kind"]
    cells_needed = greatest(count("*") / cell_rows, F.sum("size") / _SHINGLES_PER_CELL)
    oversized_groups = (
        members.groupBy(*group_keys)
        .agg(ceil(cells_needed).alias("n_cells"))
        .filter("n_cells > 1")
    )
    cell_number = expr("pmod(xxhash64(node), coalesce(n_cells, 1)) AS number")
    with_cell_counts = members.join(
        allow_skew_join(oversized_groups), group_keys, "left"
    )
    return with_cell_counts.withColumn("cell", struct("band", "kind", cell_number))


def _in_tiles(celled: DataFrame, kind: str = "open") -> DataFrame:
    """Replicate each member to its cell's tiles. Each tile has at least one cell of ``kind``."""
    cells = celled.groupBy("block", "cell").count()
    cell_pairs = (
        cells.filter(col("cell.kind") == kind)
        .selectExpr("block", "cell AS first", "count")
        .join(cells.selectExpr("block", "cell AS second"), "block")
        .filter("abs(second.band - first.band) <= 1")
        .filter(
            "first.kind != second.kind OR first < second OR first = second AND count > 1"
        )
    )
    tiles = cell_pairs.selectExpr(
        "block",
        "struct(block, first, second) AS tile",
        "explode(array_distinct(array(first, second))) AS cell",
    )
    return celled.join(tiles, ["block", "cell"]).selectExpr(
        "tile",
        "cell = tile.first AS in_first",
        "cell = tile.second AS in_second",
        "node",
        "clique",
    )


def _assign_cliques(members: DataFrame, cliques: DataFrame) -> DataFrame:
    """Set each member's ``clique``, and mark members of each block's largest clique as tied."""
    with_roots = members.join(cliques, "node", "left")
    clique_sizes = (
        with_roots.filter("root IS NOT NULL").groupBy("block", "root").count()
    )
    largest_cliques = summarize(
        clique_sizes, ["block"], largest="max_by(root, struct(count, root))"
    )
    clique_columns = {
        "clique": coalesce("root", "node"),
        "kind": expr("if(root = largest, 'tied', 'open')"),
    }
    labeled = with_roots.join(
        allow_skew_join(largest_cliques), "block", "left"
    ).withColumns(clique_columns)
    return materialize(labeled.select(*members.columns))


class _SelfJoin:
    """Stages of the self-join. Reused results are materialized in the shared scratch directory."""

    def __init__(
        self, texts: DataFrame, similarity: Similarity, cell_rows: int
    ) -> None:
        self.texts = texts
        self.similarity = similarity
        self.cell_rows = cell_rows
        broadcast_frequencies = texts.sparkSession.sparkContext.broadcast(
            _estimate_shingle_frequencies(texts, similarity.width)
        )

        def compute_features(text_slice: pa.Array) -> list:
            shingle_sets = ShingleSets.of(text_slice, similarity.width)
            ranks = broadcast_frequencies.value[shingle_sets.hashes % _COMMONNESS_SLOTS]
            prefixes = shingle_sets.prefixes(
                similarity.prefix_lengths(shingle_sets.sizes), ranks
            )
            return [
                shingle_sets.sizes,
                shingle_sets.digests(),
                shingle_sets.signatures(),
                prefixes,
            ]

        schema = "size bigint, digest binary, signature binary, prefix array<bigint>"
        features = with_kernel_columns(
            texts, [col("text")], schema, compute_features
        ).drop("text")
        self.rows = materialize(
            features.withColumn("row", monotonically_increasing_id())
        )
        aggregations = {
            "node": "min(row)",
            "copies": "count(*)",
            "document": "min(document)",
        }
        self.nodes = materialize(
            summarize(self.rows.filter("size > 0"), ["digest"], **aggregations)
        )

    def _described_nodes(self) -> DataFrame:
        features = self.rows.selectExpr("row AS node", "size", "signature", "prefix")
        return features.join(self.nodes.select("node", "copies"), "node")

    def _members(self) -> DataFrame:
        """Return a row per (node, block); ``ties`` counts the node's prefix shingles in the block."""
        postings = self._described_nodes().selectExpr(
            "node", "explode(prefix) AS shingle"
        )
        shared_shingles = summarize(
            postings, ["shingle"], block="min(node)", n="count(*)"
        ).filter("n > 1")
        block_postings = postings.join(
            allow_skew_join(shared_shingles.drop("n")), "shingle"
        )
        members = summarize(block_postings, ["node", "block"], ties="count(*)")
        with_sizes = materialize(
            members.join(self.rows.selectExpr("row AS node", "size"), "node")
        )
        band = floor(ln("size") / math.log(self.similarity.band_ratio))
        return with_sizes.withColumns(
            {"band": band, "kind": lit("open"), "clique": col("node")}
        )

    def _sets(self, nodes: DataFrame) -> DataFrame:
        """Return one row per distinct input node, with ``shingles`` recomputed from its text."""
        width = self.similarity.width

        def compute_shingles(texts: pa.Array) -> list:
            return [ShingleSets.of(texts, width).lists()]

        requested_nodes = self.nodes.join(nodes, "node", "left_semi").select(
            "node", "document"
        )
        texts = self.texts.join(as_lookup(requested_nodes), "document").select(
            "node", "text"
        )
        distinct_texts = texts.dropDuplicates(["node"])
        shingle_sets = with_kernel_columns(
            distinct_texts, [col("text")], "shingles array<bigint>", compute_shingles
        )
        return shingle_sets.drop("text")

    def _screened(self, tiles: DataFrame) -> DataFrame:
        prefilter = partial(_prefilter_tile, similarity=self.similarity)
        return map_groups(tiles, "tile", tiles.schema, prefilter)

    def _links(
        self, tiles: DataFrame, count_links: bool, once: bool = True
    ) -> DataFrame:
        """Apply the bitmap filter, fetch shingles for the remaining candidates, and verify them.

        If ``once`` is set, each pair is verified only in the first block that contains it.
        """
        with_signatures = tiles.join(self._described_nodes().drop("prefix"), "node")
        candidates = materialize(self._screened(with_signatures))
        shingle_sets = self._sets(candidates)
        if once:
            blocks_expr = "collect_set(tile.block) OVER (PARTITION BY node)"
            earlier_blocks_expr = (
                f"filter({blocks_expr}, block -> block < tile.block) AS earlier_blocks"
            )
            candidates = self._screened(candidates.selectExpr("*", earlier_blocks_expr))
        verify = partial(
            _verify_tile, similarity=self.similarity, count_links=count_links
        )
        return materialize(
            map_groups(
                candidates.join(shingle_sets, "node"), "tile", _LINK_FIELDS, verify
            )
        )

    def all_links(self) -> DataFrame:
        """Return rows of ``node``, a connected ``root``, and a partial ``n_links`` count.

        A node in oversized blocks is grouped under the one it shares the most shingles with (its
        ``crowd``). Links within each group's clique are derived from the clique's size, and all
        other links are counted in tiles.
        """
        members = self._members()
        with_cells = _assign_cells(members, self.cell_rows)
        best_block_expr = "max_by(block, struct(ties, -block))"
        skewed_nodes = materialize(
            summarize(with_cells.filter("n_cells > 1"), ["node"], crowd=best_block_expr)
        )
        if skewed_nodes.isEmpty():
            return self._links(_in_tiles(with_cells), count_links=True)

        with_copy_counts = skewed_nodes.join(
            self.nodes.select("node", "copies"), "node"
        )
        shingle_sets = materialize(
            self._sets(skewed_nodes).join(with_copy_counts, "node")
        )
        cliques = materialize(find_cliques(shingle_sets, self.similarity.fraction))
        tiles = _in_tiles(
            _assign_cells(_assign_cliques(members, cliques), self.cell_rows)
        )
        return cliques.union(self._links(tiles, count_links=True))

    def spanning_links(self) -> DataFrame:
        """Like `all_links`, but return only enough links to form the same connected components.

        In a block too large for one cell, all members are first compared with a centre node, the
        most representative member. Those that link to it are already connected and need no pairwise
        comparison, so a large group of near-duplicates is processed in linear time.
        """
        members = self._members()
        with_cells = _assign_cells(members, self.cell_rows)
        centre_node = max_by("node", struct("ties", "node")).alias("centre")
        centres = materialize(
            with_cells.filter("n_cells > 1").groupBy("block").agg(centre_node)
        )
        if centres.isEmpty():
            return self._links(_in_tiles(with_cells), count_links=False)

        kind = expr("if(node = centre, 'centre', 'open')")
        star_members = members.join(centres, "block").withColumn("kind", kind)
        star_tiles = _in_tiles(_assign_cells(star_members, self.cell_rows), "centre")
        star_links = self._links(star_tiles, count_links=False, once=False)
        roots = _find_roots(star_links)
        centre_roots = centres.join(
            roots.toDF("centre", "centre_root"), "centre", "left"
        )
        is_connected_to_centre = "coalesce(root, node) = coalesce(centre_root, centre)"
        labeled = (
            members.join(roots, "node", "left")
            .join(centre_roots, "block", "left")
            .withColumn("kind", expr(f"if({is_connected_to_centre}, 'tied', 'open')"))
        )
        reassigned_members = _assign_cells(
            materialize(labeled.select(*members.columns)), self.cell_rows
        )
        return star_links.union(
            self._links(_in_tiles(reassigned_members), count_links=False)
        )

    def documents(self, links: DataFrame) -> DataFrame:
        """Return each row's ``document``, ``size``, ``n_links`` and component key (``first``)."""
        degrees = summarize(links, ["node"], to_other_sets="sum(n_links)")
        nodes = self.nodes.join(degrees, "node", "left").join(
            _find_roots(links), "node", "left"
        )
        with_roots = nodes.withColumn("root", coalesce("root", "node"))
        first_documents = summarize(
            with_roots.filter("to_other_sets > 0"), ["root"], first="min(document)"
        )
        results_by_digest = with_roots.join(
            allow_skew_join(first_documents), "root", "left"
        ).selectExpr(
            "digest",
            "coalesce(first, document) AS first",
            "copies - 1 + coalesce(to_other_sets, 0) AS n_links",
        )
        return self.rows.join(results_by_digest, "digest", "left").selectExpr(
            "document",
            "size",
            "coalesce(first, document) AS first",
            "coalesce(n_links, 0) AS n_links",
        )


def _find_roots(links: DataFrame) -> DataFrame:
    return find_component_roots(links.selectExpr("node AS source", "root AS target"))


def _select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        document_key(id_col, text_col).alias("document"),
        sanitize_text(text_col).alias("text"),
    )


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = True,
    cell_rows: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link all similar documents and return one row per input row.

    The output columns are ``id_col``, ``n_shingles``, ``component_id`` (the smallest id in the row's
    connected component) and, if ``count_links`` is set, ``n_links`` (the number of other rows it
    links to). In a large group of near-duplicates, links among those close to its core are counted
    in linear time, and less similar members are compared with the whole group in tiles. Without
    ``count_links``, only enough pairs to connect the group are verified.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words than the
    shingle width forms one shingle. Null or blank text has no shingles and no links. Texts are never
    truncated, and the threshold is inclusive. Duplicate rows are separate documents that link to
    each other. A row with a null id links like any other; its ``component_id`` is null only if every
    id in the component is null. All other columns are dropped, regardless of name, and empty input
    produces empty output.

    ``cell_rows`` is the target number of sets on each side of a tile and doesn't affect the result.
    """
    self_join = _SelfJoin(
        _select_keyed_texts(docs, id_col, text_col), similarity, cell_rows
    )
    links = self_join.all_links() if count_links else self_join.spanning_links()
    return self_join.documents(links).select(
        col("document.id").alias(id_col),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    cell_rows: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per connected component of `jaccard_join`, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken deterministically
    by text. Among rows with the same id and text, an arbitrary one is kept. Rows with no words are
    always kept.
    """
    self_join = _SelfJoin(
        _select_keyed_texts(docs, id_col, text_col), similarity, cell_rows
    )
    key_col = unique_column_name(docs, "document")
    duplicate_keys = materialize(
        self_join.documents(self_join.spanning_links())
        .filter("size > 0")
        .groupBy(col("document").alias(key_col), expr("document = first AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    deduplicated = keyed_docs.join(
        as_lookup(duplicate_keys.select(key_col)), key_col, "left_anti"
    )
    retained_duplicate_keys = duplicate_keys.filter("stays").select(key_col)
    if not retained_duplicate_keys.isEmpty():
        exact_duplicates = keyed_docs.join(
            as_lookup(retained_duplicate_keys), key_col, "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)
