"""Sampled SentencePiece segmentation (subword regularization, Kudo 2018) and lossless decoding.

The possible segmentations of a text into vocabulary pieces form a lattice. Forward filtering sums
the weights of all paths up to each position. Backward sampling then draws pieces from last to
first, so each segmentation is sampled with probability exactly proportional to its weight.

Each random number is a hash of the seed, the row key and the position in the text, so sampling is
deterministic regardless of partitioning, batching or task retries.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from meterhouse.llm.columns import named, sanitize_text
from meterhouse.llm.kernels import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    read_vocabulary_file,
    with_kernel_columns,
)

SPACE = 0x20
SPACE_MARK = "▁"
MAX_ALPHA = 10_000
MAX_SEGMENT_BYTES = 4096

_NO_PIECE = -1
# Approximates log(0) with a finite value so that subtracting two such weights is well defined.
_NO_PIECE_WEIGHT = -1e30
_DEAD, _ROOT = 0, 1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _is_char_start(utf8: np.ndarray) -> np.ndarray:
    return utf8 & 0xC0 != 0x80


@dataclass(frozen=True)
class _Trie:
    """Double-array trie over the pieces' bytes, with vectorized traversal."""

    base: np.ndarray
    parent: np.ndarray
    child: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, bytes_by_id: dict[int, bytes]) -> "_Trie":
        children: list[dict[int, int]] = [{}, {}]
        terminals = {}
        for piece_id, piece_bytes in bytes_by_id.items():
            node = _ROOT
            for byte in piece_bytes:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminals[node] = piece_id
        base = np.zeros(len(children), np.int32)
        edges = []
        next_free = 256
        for node, branches in enumerate(children):
            if branches:
                base[node] = offset = next_free - min(branches)
                edges += [
                    (offset + byte, node, target) for byte, target in branches.items()
                ]
                next_free = offset + max(branches) + 1
        slots, parents, targets = np.array(edges).T
        parent = np.full(next_free + 256, -1, np.int32)
        child = np.zeros(next_free + 256, np.int32)
        parent[slots], child[slots] = parents, targets
        piece = np.full(len(children), _NO_PIECE, np.int32)
        piece[list(terminals)] = list(terminals.values())
        return cls(base, parent, child, piece)

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        slots = self.base.take(nodes) + next_bytes
        return np.where(self.parent.take(slots) == nodes, self.child.take(slots), _DEAD)


@dataclass(frozen=True)
class _Lattice:
    """Candidate pieces ending at each position in a batch of segments, with their probabilities.

    The candidates after ``depth`` bytes of segment ``i`` start at ``base[depth] + i * width[depth]``,
    for pieces of 1, 2, ... bytes. ``chance`` holds cumulative probabilities, ending at 1.
    """

    base: np.ndarray
    width: np.ndarray
    piece: np.ndarray
    chance: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with byte fallback, stored as lookup tables for the lattice.

    Attributes:
        spellings: Byte sequence for each id; empty for control ids.
        log_probabilities: Log probability of each id; byte pieces get the lowest piece score.
        byte_ids: Fallback id for each byte value.
        inside_piece: Whether a byte pair, indexed as a 16-bit integer, occurs within any piece.
        adds_space: Whether the model prepends a space to the text.
    """

    spellings: pa.Array
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    inside_piece: np.ndarray
    adds_space: bool
    trie: _Trie

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "PieceModel":
        """Load a ``.model`` file on the driver, so executors don't need access to it.

        A unigram model's scores are log probabilities. A BPE model only ranks its pieces by merge
        order, so their probabilities are assigned using Zipf's law. The model's own normalization
        is skipped because it isn't reversible.
        """
        processor = SentencePieceProcessor(
            model_proto=read_vocabulary_file(spark, path)
        )
        byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32
        )
        if not all(processor.is_byte(byte_ids.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so it can't encode every text"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_pieces = {
            i: processor.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            for i in range(len(processor))
            if not any(is_special(i) for is_special in special_checks)
        }
        scores = np.array(processor.get_score(list(normal_pieces)))
        if np.array_equal(scores, np.rint(scores)):
            zipf = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf / zipf.sum())
        log_probabilities = np.full(len(processor), scores.min())
        log_probabilities[list(normal_pieces)] = scores
        inside_piece = np.zeros(1 << 16, bool)
        inside_piece[
            [a << 8 | b for s in normal_pieces.values() for a, b in zip(s, s[1:])]
        ] = True
        bytes_by_id = normal_pieces | {
            i: bytes([byte]) for byte, i in enumerate(byte_ids.tolist())
        }
        return cls(
            pa.array(
                [bytes_by_id.get(i, b"") for i in range(len(processor))],
                pa.large_binary(),
            ),
            log_probabilities,
            byte_ids,
            inside_piece,
            processor.encode("a", out_type=str)[0].startswith(SPACE_MARK),
            _Trie.of(normal_pieces),
        )

    def _needs_fallback(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in characters that have no single-character piece."""
        starts = np.flatnonzero(_is_char_start(data))
        lengths = np.diff(starts, append=len(data))
        nodes = self.trie.step(np.full(len(starts), _ROOT, np.int32), data[starts])
        for depth in range(1, 4):
            active = np.flatnonzero(lengths > depth)
            nodes[active] = self.trie.step(nodes[active], data[starts[active] + depth])
        return np.repeat(self.trie.piece.take(nodes) == _NO_PIECE, lengths)

    def _filter_forward(self, segments: pa.Array, alpha: float) -> _Lattice:
        """Run forward filtering byte by byte over all segments, which must be sorted longest first.

        Row ``r`` of each matrix corresponds to the piece of ``r + 1`` bytes ending at that position.
        """
        data, offsets = flatten_bytes(segments)
        lengths = np.diff(offsets)
        needs_fallback = self._needs_fallback(data)
        log_weights = np.append(alpha * self.log_probabilities, _NO_PIECE_WEIGHT)
        nodes = np.empty((0, len(segments)), np.int32)
        log_sums = np.zeros((1, len(segments)))
        widths, pieces, cdfs = [], [], []
        for depth, n in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            pos = offsets[:n] + depth
            nodes = self.trie.step(
                np.vstack([np.full(n, _ROOT, np.int32), nodes[:, :n]]), data[pos]
            )
            nodes = nodes[: 1 + np.flatnonzero(nodes.any(axis=1)).max(initial=0)]
            piece_ids = self.trie.piece.take(nodes)
            piece_ids[0] = np.where(
                needs_fallback[pos], self.byte_ids[data[pos]], piece_ids[0]
            )
            log_sums = log_sums[: len(nodes), :n]
            path_scores = log_weights.take(piece_ids) + log_sums
            max_scores = path_scores.max(axis=0)
            cum_weights = np.exp(path_scores - max_scores).cumsum(axis=0)
            log_sums = np.vstack([max_scores + np.log(cum_weights[-1]), log_sums])
            widths.append(len(nodes))
            pieces.append(piece_ids.T.ravel())
            cdfs.append((cum_weights / cum_weights[-1]).astype(np.float32).T.ravel())
        base = lengths_to_offsets([0, *map(len, pieces)])
        return _Lattice(
            base, np.array([0, *widths]), *map(np.concatenate, (pieces, cdfs))
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets that split the lattice into independent segments, usually words.

        A boundary falls wherever no piece can span two adjacent characters. One is also forced after
        every `MAX_SEGMENT_BYTES` without a natural boundary.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary[1:-1] = ~self.inside_piece.take(byte_pairs) & _is_char_start(
            data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        for i in np.flatnonzero(np.diff(bounds) > MAX_SEGMENT_BYTES):
            forced_bounds = np.arange(bounds[i], bounds[i + 1], MAX_SEGMENT_BYTES)
            for _ in range(3):
                forced_bounds -= ~_is_char_start(data[forced_bounds])
            is_boundary[forced_bounds] = True
        return np.flatnonzero(is_boundary)

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample one segmentation per text, returned as lists of piece ids."""
        data, offsets = flatten_bytes(texts)
        if self.adds_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], SPACE)
            offsets = offsets + lengths_to_offsets(is_nonempty)
        if not len(data):
            return to_list_array(offsets, np.empty(0, np.int32))

        # Run forward filtering once per distinct segment, then sample each occurrence independently.
        bounds = self._cuts(data, offsets)
        segments = to_binary_array(bounds, data).dictionary_encode()
        longest_first = np.argsort(-pc.binary_length(segments.dictionary).to_numpy())
        lattice = self._filter_forward(segments.dictionary.take(longest_first), alpha)

        segment_ids = np.argsort(longest_first)[segments.indices.to_numpy()]
        row_seeds = seeds.view(np.uint64) - offsets[:-1].view(np.uint64) * _GOLDEN_RATIO
        segment_seeds = np.repeat(row_seeds, np.diff(np.searchsorted(bounds, offsets)))
        sampled_ids = _sample_backward(lattice, segment_ids, bounds, segment_seeds)
        ends = np.flatnonzero(sampled_ids != _NO_PIECE)
        return to_list_array(
            np.searchsorted(ends, offsets, side="right"), sampled_ids[ends]
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of ids to text, skipping null and unknown ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self.spellings))
        piece_bytes = self.spellings.take(pa.array(ids, mask=is_unknown)).fill_null(b"")
        data, offsets = flatten_bytes(piece_bytes)
        bounds = offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        prefix = b" " if self.adds_space else b""
        rows = to_binary_array(bounds, data).to_pylist()
        return [row.removeprefix(prefix).decode(errors="replace") for row in rows]


def _sample_backward(
    lattice: _Lattice,
    segment_ids: np.ndarray,
    bounds: np.ndarray,
    segment_seeds: np.ndarray,
) -> np.ndarray:
    """Sample each segment from end to start and return the piece id ending at each offset."""
    sampled_ids = np.full(bounds[-1] + 1, _NO_PIECE, np.int32)
    end, depth = bounds[1:], np.diff(bounds)
    while len(end):
        random_bits = mix64(
            segment_seeds + end.view(np.uint64) * _GOLDEN_RATIO
        ) >> np.uint64(40)
        uniform = random_bits.astype(np.float32) / np.float32(1 << 24)
        first_slot = lattice.base.take(depth) + segment_ids * lattice.width.take(depth)
        slot = first_slot.copy()
        pending = np.flatnonzero(lattice.chance.take(slot) <= uniform)
        while len(pending):
            slot[pending] += 1
            pending = pending[lattice.chance.take(slot[pending]) <= uniform[pending]]
        sampled_ids[end] = lattice.piece.take(slot)
        piece_len = slot - first_slot + 1
        active = np.flatnonzero(depth > piece_len)
        end = (end - piece_len)[active]
        depth = (depth - piece_len)[active]
        segment_ids = segment_ids[active]
        segment_seeds = segment_seeds[active]
    return sampled_ids


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full, adding ``piece_ids`` (a sampled segmentation), ``n_pieces`` and
    ``lossless`` (whether the ids decode to the original text). Requires no shuffle.

    Out-of-vocabulary characters use byte fallback, as does a literal ``▁``, which would otherwise
    decode as a space. Runs of more than 4,096 bytes with no natural boundary, such as one repeated
    letter, are split every 4,096 bytes. A null or empty text has no pieces. Rows with the same key
    and text get the same sample, and null is a valid key. Existing columns with the three output
    names are replaced. Empty input produces empty output.

    Args:
        docs: DataFrame with a key column and a text column.
        model: The SentencePiece vocabulary.
        alpha: Segmentations are sampled in proportion to their probability raised to this power.
            0 samples uniformly; large values select only the most probable.
        seed: Random seed. Change it to get different samples, e.g. for each epoch.
        key_col: Name of the column that seeds each row's sample.
        text_col: Name of the text column.
    """
    if not 0 <= alpha <= MAX_ALPHA:
        raise ValueError(f"alpha must lie between 0 and {MAX_ALPHA}")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> list:
        ids = broadcast_model.value.sample(texts, seeds.to_numpy(), alpha)
        decoded = pa.array(broadcast_model.value.decode(ids), texts.type)
        return [ids, pc.list_value_length(ids), pc.equal(decoded, texts)]

    inputs = [sanitize_text(text_col), xxhash64(lit(seed).cast("long"), named(key_col))]
    schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    return with_kernel_columns(docs, inputs, schema, encode_batch)


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into a ``decoded`` text column, replacing any column of that name.

    A null or empty list decodes to an empty string. Control ids, unknown ids and null elements are
    skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return with_kernel_columns(
        df,
        [named(ids_col)],
        "decoded string",
        lambda ids: [broadcast_model.value.decode(ids)],
    )
