"""Detect benchmark contamination, including fuzzy matches, with q-gram filtering and alignment.

By the q-gram lemma, a passage of ``n`` characters that matches with at most ``k`` edits shares at
least ``n + 1 - q * (k + 1)`` q-grams with the match, all on ``k + 1`` adjacent diagonals. Shared
q-grams are therefore counted in overlapping bands of diagonals, and banded alignment runs only on
the few candidate regions that reach the bound (Rasmussen, Stoye and Myers 2006). The filter has no
false negatives, and the alignment removes all false positives.

The benchmark is broadcast in blocks of bounded size, and documents are scanned without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from meterhouse.llm.columns import (
    as_lookup,
    content_hash,
    named,
    sanitize_text,
    unique_column_name,
)
from meterhouse.llm.kernels import (
    split_by_weight,
    lengths_to_offsets,
    concat_ranges,
    with_kernel_columns,
)
from meterhouse.operators.frames import union_all

_SPACE, _PADDING = ord(" "), 0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HIT_BATCH_SIZE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 1 << 13
_NUM_SIZING_BUCKETS = 1 << 16
_MATCH_FIELDS = "start int, end int, coverage double, edits int"


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching benchmark text in a document.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
    An item is split into passages that start every ``stride`` characters, plus one aligned to its
    end, so any substring of ``passage_chars + stride - 1`` characters contains a full passage.

    Attributes:
        passage_chars: The length of a passage. A shorter item is a single passage.
        stride: The distance between the starts of consecutive passages.
        error_rate: The allowed edit distance as a fraction of the passage length. For ``n``
            characters, edits are capped at ``n // q - 1``, the most for which the lemma holds.
        q: The length of a q-gram, at most 8.
        min_item_chars: Shorter items, such as "Yes", would match by chance and are ignored.
    """

    passage_chars: int = 64
    stride: int = 8
    error_rate: float = 0.1
    q: int = 8
    min_item_chars: int = 24

    def __post_init__(self) -> None:
        if not (1 <= self.q <= min(8, self.min_item_chars, self.passage_chars)):
            raise ValueError(
                "q must be 1 to 8, and no longer than an item or a passage"
            )
        if not (
            1 <= self.stride <= self.passage_chars <= 4096 and 0 <= self.error_rate < 1
        ):
            raise ValueError(
                "need 1 <= stride <= passage_chars <= 4096 and 0 <= error_rate < 1"
            )

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of this length."""
        return min(math.floor(self.error_rate * length + 1e-9), length // self.q - 1)

    def passages(self, length: int) -> list[tuple[int, int]]:
        """Return the start and end offsets of each passage in an item of this length."""
        if length < self.min_item_chars:
            return []
        size = min(length, self.passage_chars)
        return [
            (pos, pos + size)
            for pos in [*range(0, length - size, self.stride), length - size]
        ]


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that maps each code point to its normalized form."""
    characters = map(chr, range(0x110000))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalnum() else _SPACE for c in characters), "<u4"
    )


class _NormalizedTexts:
    """Normalized texts concatenated into one code point array, with padding around each."""

    def __init__(self, texts: Sequence[str], padding: int) -> None:
        separator = " " * padding
        source = (separator + separator.join(texts) + separator).encode("utf-32-le")
        codes = _build_normalization_table().take(np.frombuffer(source, "<u4"))
        self.source_starts = (
            lengths_to_offsets([len(text) + padding for text in texts]) + padding
        )
        pad_indices = concat_ranges(
            self.source_starts - padding, np.full(len(texts) + 1, padding)
        )
        is_alnum = codes != _SPACE
        self._is_kept = is_alnum.copy()
        self._is_kept[1:] |= is_alnum[:-1]
        self._is_kept[pad_indices], codes[pad_indices] = True, _PADDING
        self.codes = codes[self._is_kept]

    @cached_property
    def source_positions(self) -> np.ndarray:
        """The offset of each normalized code point in the padded source texts."""
        return np.flatnonzero(self._is_kept)

    def grams(self, q: int) -> np.ndarray:
        """Encode the q-gram at each position as an integer. Equal q-grams get equal values."""
        low_bytes = np.append(self.codes.astype(np.uint8), np.zeros(8, np.uint8))
        windows = np.ndarray(len(self.codes), "<u8", low_bytes, strides=1)
        return windows & np.uint64(2 ** (8 * q) - 1)


class _PassageIndex:
    """An index of benchmark passages, with a hash table from q-grams to their positions."""

    def __init__(self, items: Sequence[str], rule: MatchRule) -> None:
        self.q = rule.q
        self.max_length = rule.passage_chars
        self.max_edits = rule.budget(rule.passage_chars)
        # Bands start every 2 ** band_bits diagonals and overlap by max_edits.
        self.band_bits = max(4, (4 * self.max_edits).bit_length())
        self.band_width = (1 << self.band_bits) + self.max_edits

        normalized = _NormalizedTexts(items, padding=1)
        self.codes = normalized.codes
        bounds = np.searchsorted(normalized.source_positions, normalized.source_starts)
        ends = bounds[1:] - 1 - (self.codes[bounds[1:] - 2] == _SPACE)
        passages = [
            (item, item_start + start, item_start + end, rule.budget(end - start))
            for item, (item_start, item_end) in enumerate(
                zip(bounds.tolist(), ends.tolist())
            )
            for start, end in rule.passages(item_end - item_start)
        ]
        table = np.array(passages, np.int64).reshape(-1, 4)
        self.item, self.start, self.end, self.budget = np.ascontiguousarray(table.T)
        self.passages_per_item = np.bincount(self.item, minlength=len(items))

        n_grams = self.end - self.start - self.q + 1
        self.hits_needed = np.zeros(len(self.codes), np.int32)
        self.hits_needed[concat_ranges(self.start, n_grams)] = np.repeat(
            n_grams - self.q * self.budget, n_grams
        )
        positions = np.flatnonzero(self.hits_needed)
        self.slot_bits = min(22, (32 * len(positions) + 1).bit_length())
        grams = normalized.grams(self.q)[positions]
        slots = self._slots(grams)
        order = np.argsort(slots)
        self.positions = positions[order]
        self.grams = grams[order]
        counts = np.bincount(slots, minlength=1 << self.slot_bits)
        self.is_used = counts > 0
        self.slot_starts = lengths_to_offsets(counts).astype(np.int32)

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return (grams * _HASH_MULTIPLIER >> np.uint64(64 - self.slot_bits)).view(
            np.int64
        )

    def _hits(self, text: _NormalizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions of shared q-grams in the text and in the benchmark items.

        Each batch covers a range of the text with a bounded number of hits. The ranges overlap
        enough that every match is fully contained in one of them.
        """
        grams = text.grams(self.q)
        slots = self._slots(grams)
        candidates = np.flatnonzero(self.is_used.take(slots))
        slots = slots[candidates]
        starts = self.slot_starts.take(slots)
        counts = self.slot_starts.take(slots + 1) - starts
        for low, high in split_by_weight(counts, _HIT_BATCH_SIZE):
            high = np.searchsorted(
                candidates, candidates[high - 1] + self.max_length + self.max_edits
            )
            entries = concat_ranges(starts[low:high], counts[low:high])
            text_pos = np.repeat(candidates[low:high], counts[low:high])
            is_equal = self.grams.take(entries) == grams.take(text_pos)
            yield text_pos[is_equal], self.positions.take(entries[is_equal])

    def _regions(
        self, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passages with enough hits in a band, each with that band's first diagonal."""
        span = len(self.codes) + self.max_length
        diagonal = text_pos - item_pos + span
        keys = (diagonal >> self.band_bits) * span + item_pos
        in_overlap = diagonal & ((1 << self.band_bits) - 1) < self.max_edits
        keys = np.sort(np.concatenate([keys, keys[in_overlap] - span]))
        # A hit starts a candidate region if the required hits all fall within one passage length.
        last_hits = np.arange(len(keys)) + self.hits_needed.take(keys % span) - 1
        extent = (
            np.append(keys, np.iinfo(np.int64).max // 2).take(last_hits, mode="clip")
            - keys
        )
        candidates = np.flatnonzero(extent <= self.max_length - self.q)
        band, pos = np.divmod(keys[candidates], span)
        first_passage = np.searchsorted(self.end, pos + extent[candidates] + self.q)
        n_passages = np.maximum(
            np.searchsorted(self.start, pos, side="right") - first_passage, 0
        )
        regions = np.unique(
            concat_ranges(band * len(self.start) + first_passage, n_passages)
        )
        band, passage = np.divmod(regions, len(self.start))
        return passage, (band << self.band_bits) - span

    def _align(
        self, text: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        """Return (passage, edits, start, end) rows for banded alignments within the edit limit.

        Each dynamic programming cell stores the edit distance so far in its upper 16 bits, and the
        diagonal on which the alignment started in its lower 16 bits.
        """
        edit_cost = np.int32(1 << 16)
        offsets = np.arange(self.band_width, dtype=np.int32)[:, None]
        starts = self.start[passage]
        lengths = self.end[passage] - self.start[passage]
        origin = starts + diagonal
        window = text.take(
            origin + np.arange(self.max_length + len(offsets))[:, None], mode="clip"
        )
        row = np.repeat(offsets, len(passage), axis=1)
        last_row = row.copy()
        for i in range(lengths.max()):
            is_mismatch = window[i : i + len(offsets)] != self.codes.take(
                starts + i, mode="clip"
            )
            prev_row, row = row, row + is_mismatch * edit_cost
            np.minimum(row[:-1], prev_row[1:] + edit_cost, out=row[:-1])
            row = np.minimum.accumulate(row - offsets * edit_cost) + offsets * edit_cost
            np.copyto(last_row, row, where=lengths == i + 1)
        edits, start_offset = np.divmod(last_row.min(axis=0), edit_cost)
        alignments = [
            passage,
            edits,
            origin + start_offset,
            origin + lengths + last_row.argmin(axis=0),
        ]
        return np.column_stack(alignments)[edits <= self.budget[passage]]

    def search(self, texts: Sequence[str]) -> Iterator[tuple]:
        """Yield (text index, item index, start, end, coverage, min edits) per matching pair."""
        padding = self.band_width + self.max_edits
        normalized = _NormalizedTexts(texts, padding)
        matches = [np.empty((0, 4), np.int64)]
        for hits in self._hits(normalized):
            passage, diagonal = self._regions(*hits)
            for offset in range(0, len(passage), _ALIGNMENT_BATCH_SIZE):
                batch = slice(offset, offset + _ALIGNMENT_BATCH_SIZE)
                matches.append(
                    self._align(normalized.codes, passage[batch], diagonal[batch])
                )
        passage, edits, start, end = np.concatenate(matches).T
        if not len(passage):
            return
        start, middle, last = normalized.source_positions[
            [start, (start + end) // 2, end - 1]
        ]
        doc_indices = (
            np.searchsorted(normalized.source_starts, middle, side="right") - 1
        )
        pair_keys = doc_indices * len(self.passages_per_item) + self.item[passage]
        order = np.argsort(pair_keys)
        for group in np.split(order, np.flatnonzero(np.diff(pair_keys[order])) + 1):
            doc_index = doc_indices[group[0]]
            item_index = self.item[passage[group[0]]]
            bounds = np.array([start[group].min(), last[group].max() + 1])
            bounds = np.clip(
                bounds - normalized.source_starts[doc_index], 0, len(texts[doc_index])
            )
            coverage = len(set(passage[group])) / self.passages_per_item[item_index]
            yield doc_index, item_index, *bounds, coverage, edits[group].min()


@dataclass
class _BenchmarkBlock:
    """A block of benchmark items to broadcast. Each worker builds the index lazily."""

    item_ids: list
    texts: list[str]
    rule: MatchRule

    @cached_property
    def index(self) -> _PassageIndex:
        return _PassageIndex(self.texts, self.rule)

    def leaks(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the id and match metrics of every benchmark item found in each text."""
        matches = [[] for _ in texts]
        for doc_index, item_index, *metrics in self.index.search(texts):
            matches[doc_index].append((self.item_ids[item_index], *metrics))
        return matches


def _iter_benchmark_blocks(
    items_df: DataFrame, rule: MatchRule, block_chars: int
) -> Iterator[_BenchmarkBlock]:
    """Yield blocks of about ``block_chars``. Sizes are computed before any item is collected."""
    bucket = pmod(xxhash64("item_id", "text"), lit(_NUM_SIZING_BUCKETS))
    bucket_sizes = items_df.groupBy(bucket).agg(F.sum(F.length("text") + 1)).collect()
    buckets, sizes = zip(*sorted(bucket_sizes) or [(0, 0)])
    for low, high in split_by_weight(np.array(sizes), block_chars):
        rows = items_df.filter(
            bucket.between(buckets[low], buckets[high - 1])
        ).collect()
        yield _BenchmarkBlock(
            [row.item_id for row in rows], [row.text for row in rows], rule
        )


def _search_block(
    docs_df: DataFrame, text: Column, block: Broadcast, schema: str
) -> DataFrame:
    """Add each row's matches against one benchmark block, as the column declared in ``schema``."""
    return with_kernel_columns(
        docs_df, [text], schema, lambda texts: [block.value.leaks(texts.to_pylist())]
    )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 1 << 21,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    leaks_col: str = "leaks",
) -> DataFrame:
    """Add ``leaks_col``, listing the benchmark items that have a matching passage in the document.

    Each entry has the ``item_id``, the ``start`` offset of the item's first matching passage in the
    document and the ``end`` offset of its last, the ``coverage`` (the fraction of the item's
    passages that match) and ``edits`` (their minimum edit distance). Entries are sorted, and a
    clean document gets an empty array.

    Null and empty texts on either side match nothing, and long texts are never truncated. Identical
    texts get identical entries regardless of their ids. Benchmark rows are deduplicated, and an
    item without an id is reported with a null ``item_id``. An existing ``leaks_col`` is replaced.
    Empty input produces empty output, and an empty benchmark produces no matches.

    The documents are scanned once per ``block_chars`` of benchmark text, which bounds the broadcast
    size. The first block is searched inline, so a single-block benchmark needs no shuffle, however
    many documents are contaminated. Matches from the other blocks are materialized and joined back.
    """
    items_df = benchmark_df.select(
        named(item_id_col).alias("item_id"), sanitize_text(item_text_col).alias("text")
    ).distinct()
    join_key, matches_col, extra_col = (
        unique_column_name(docs_df, name) for name in ("content", "entries", "further")
    )
    id_type = items_df.schema["item_id"].dataType.simpleString()
    text = sanitize_text(text_col)
    schema = f"{matches_col} array<struct<item_id {id_type}, {_MATCH_FIELDS}>>"
    blocks = _iter_benchmark_blocks(items_df, rule, block_chars)
    first_block, *extra_blocks = map(
        docs_df.sparkSession.sparkContext.broadcast, blocks
    )

    annotated_df = _search_block(docs_df, text, first_block, schema)
    leaks = col(matches_col)
    if extra_blocks:
        searched_df = union_all(
            _search_block(docs_df, text, block, schema) for block in extra_blocks
        )
        matches_df = searched_df.select(
            content_hash(text).alias(join_key), explode(matches_col).alias("entry")
        )
        lookup_df = as_lookup(
            matches_df.groupBy(join_key).agg(collect_set("entry").alias(extra_col))
        )
        annotated_df = annotated_df.withColumn(join_key, content_hash(text)).join(
            lookup_df, join_key, "left"
        )
        leaks = concat(leaks, coalesce(extra_col, array()))
    sorted_leaks = sort_array(array_distinct(leaks))
    return annotated_df.withColumn(leaks_col, sorted_leaks).drop(
        join_key, matches_col, extra_col
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, **options: object
) -> DataFrame:
    """Drop the documents that `find_leaks` flags with these options. Columns are unchanged."""
    leaks_col = unique_column_name(docs_df, "leaks")
    annotated_df = find_leaks(docs_df, benchmark_df, leaks_col=leaks_col, **options)
    return annotated_df.filter(F.size(leaks_col) == 0).drop(leaks_col)
