"""Word shingle sets stored as sorted hash arrays, and their bitmap signatures.

Each hash encodes the shingle's length in its top byte so that long shingles sort first. Long
shingles are rarer, which makes an array's prefix a selective sample of the set.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterhouse.llm.kernels import (
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_WORD_BITS = 64


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts, flattened into ``hashes`` and indexed by ``offsets``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of ``width``-word shingles; a shorter text forms one shingle.

        Words are split on ASCII whitespace, and only A-Z are lowercased.
        """
        normalized = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        word_lists = pc.ascii_split_whitespace(normalized)
        words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        vocabulary = words.dictionary.to_pylist()
        word_ids = np.append(words.indices.to_numpy(), np.full(width, len(vocabulary)))
        word_hashes = np.array(
            [*map(xxhash.xxh3_64_intdigest, vocabulary), 0], np.uint64
        )[word_ids]
        word_lengths = np.array([*map(len, vocabulary), 0], np.uint32)[word_ids]

        word_offsets = word_lists.offsets.to_numpy()
        n_words = np.diff(word_offsets)
        n_shingles = np.maximum(n_words - width + 1, 1) * (
            pc.binary_length(normalized).to_numpy() > 0
        )
        starts = concat_ranges(word_offsets[:-1], n_shingles)
        available_words = np.repeat(n_words, n_shingles)
        hashes = np.zeros(len(starts), np.uint64)
        lengths = np.zeros(len(starts), np.uint64)
        for i in range(width):
            positions = np.where(i < available_words, starts + i, -1)
            hashes = mix64(hashes + word_hashes[positions])
            lengths += word_lengths[positions]
        hashes = ((255 - np.minimum(lengths, 255)) << 55 | hashes >> 9).view(np.int64)

        offsets = lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        return cls(hashes[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets])

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "ShingleSets":
        """Build shingle sets from an Arrow list array. Inverse of `lists`."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def lists(self) -> pa.Array:
        """Return each set as a sorted list of hashes."""
        return to_list_array(self.offsets, self.hashes)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.offsets)
        ]

    def prefixes(self, lengths: np.ndarray, frequencies: np.ndarray) -> pa.Array:
        """Return each set's prefix, ordered by ``frequencies`` (a byte per shingle), then hash."""
        set_indices = np.repeat(np.arange(len(lengths)), self.sizes)
        order = np.argsort(set_indices << 8 | frequencies, kind="stable")
        prefix_indices = order[concat_ranges(self.offsets[:-1], lengths)]
        return to_list_array(lengths_to_offsets(lengths), self.hashes[prefix_indices])

    def signatures(self) -> pa.Array:
        """Return an XOR bitmap signature for each set, in which every shingle flips one bit.

        Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on
        the size of the sets' symmetric difference. The width is a power of two that grows with
        the set size.
        """
        widths = 1 << np.ceil(np.log2(np.maximum(self.sizes, _WORD_BITS))).astype(
            np.int64
        )
        bit_offsets = lengths_to_offsets(widths)
        bit_indices = self.hashes & np.repeat(widths - 1, self.sizes)
        flip_counts = np.bincount(
            bit_indices + np.repeat(bit_offsets[:-1], self.sizes),
            minlength=bit_offsets[-1],
        )
        return to_binary_array(
            bit_offsets // 8, np.packbits(flip_counts.astype(np.uint8) & 1)
        )

    def deviations(self) -> "ShingleSets":
        """Return each set's symmetric difference with the majority set, plus a shared sentinel.

        This preserves pairwise symmetric differences and gives much smaller sets for
        near-duplicates.
        """
        values, counts = np.unique(self.hashes, return_counts=True)
        majority_set = np.append(-1, values[2 * counts > len(self.sizes)])
        sets = np.split(self.hashes, self.offsets[1:-1])
        deltas = [
            np.setxor1d(hashes, majority_set, assume_unique=True) for hashes in sets
        ]
        return ShingleSets(
            np.concatenate(deltas), lengths_to_offsets(list(map(len, deltas)))
        )

    def distances(self, query_index: int, candidate_indices: np.ndarray) -> np.ndarray:
        """Return the size of the symmetric difference between the query set and each candidate."""
        sizes = self.sizes
        return (
            sizes[query_index]
            + sizes[candidate_indices]
            - 2 * self.overlaps(query_index, candidate_indices)
        )

    def overlaps(self, query_index: int, candidate_indices: np.ndarray) -> np.ndarray:
        """Return the query set's exact intersection size per candidate. Sets must be non-empty."""
        query_hashes = self.hashes[
            self.offsets[query_index] : self.offsets[query_index + 1]
        ]
        sizes = self.offsets[candidate_indices + 1] - self.offsets[candidate_indices]
        candidate_hashes = self.hashes[
            concat_ranges(self.offsets[candidate_indices], sizes)
        ]
        is_shared = (
            query_hashes.take(
                np.searchsorted(query_hashes, candidate_hashes), mode="clip"
            )
            == candidate_hashes
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )


def bitmap_matrix(signatures: list[bytes]) -> np.ndarray:
    """Stack signatures as matrix rows, XOR-folding wider ones to the narrowest width."""
    n_words = min(map(len, signatures)) * 8 // _WORD_BITS
    reshaped = (
        np.frombuffer(signature, np.uint64).reshape(-1, n_words)
        for signature in signatures
    )
    return np.array([np.bitwise_xor.reduce(rows) for rows in reshaped])
