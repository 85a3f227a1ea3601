"""Compressed integer sequences that support vectorized lookups without decompression.

Each structure is backed by a single array of 64-bit words, which can be a view of a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

from spinledger.llm.arrays import changes, lengths_to_offsets, runs

# Each value is read with a single eight-byte load that may start up to seven bits before the value.
MAX_BIT_WIDTH = 56

BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
BYTE_POPCOUNT = BYTE_TO_BITS.sum(axis=1, dtype=np.int64)
SET_BIT_POSITIONS = np.argsort(1 - BYTE_TO_BITS, axis=1, kind="stable")


class PackedIntegers:
    """Frame-of-reference encoding: offsets from the minimum value, bit-packed to the width of the largest offset."""

    def __init__(self, words: np.ndarray) -> None:
        self.least = int(words[0])
        self.width = int(words[1])
        self.loads = np.ndarray(
            8 * len(words) - 23, "<i8", words, offset=16, strides=(1,)
        )

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min()) if len(values) else 0
        deltas = (values - min_value).astype(np.uint64)
        width = int(deltas.max(initial=0)).bit_length()
        bit_offsets = np.arange(len(values), dtype=np.uint64) * np.uint64(width)
        word_idx = bit_offsets >> np.uint64(6)
        shift = bit_offsets & np.uint64(63)
        starts, _ = runs(word_idx)
        data = np.zeros(len(values) * width // 64 + 2, np.uint64)
        data[word_idx[starts]] = np.bitwise_or.reduceat(deltas << shift, starts)
        data[word_idx[starts] + np.uint64(1)] |= np.bitwise_or.reduceat(
            deltas >> np.uint64(1) >> (63 - shift), starts
        )
        return np.concatenate(([min_value, width], data.view(np.int64)))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            self.loads[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.width) - 1
        ) + self.least


class EliasFano:
    """A non-decreasing sequence of non-negative integers, stored in about 2 + log2(max / count) bits per value.

    The low bits of each value are bit-packed. The high bits identify a bucket, and buckets are unary-coded:
    a zero bit starts each bucket, followed by a one bit for each value in it.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.length, self.low_width, self.n_buckets, n_high_words = map(int, words[:4])
        self.high = words[4 : 4 + n_high_words].view(np.uint8)
        self.lows = PackedIntegers(words[4 + n_high_words :])
        self.ones_before = lengths_to_offsets(BYTE_POPCOUNT[self.high])
        self.zeros_before = 8 * np.arange(len(self.ones_before)) - self.ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        max_value = int(values.max(initial=0))
        low_width = min(
            max((max_value // max(len(values), 1)).bit_length() - 1, 0), MAX_BIT_WIDTH
        )
        n_buckets = (max_value >> low_width) + 1
        bits = np.zeros((len(values) + n_buckets + 2) // 64 * 64 + 64, bool)
        bits[(values >> low_width) + np.arange(1, len(values) + 1)] = True
        high = np.packbits(bits, bitorder="little").view(np.int64)
        lows = PackedIntegers.encode(values & (1 << low_width) - 1)
        return np.concatenate(
            ([len(values), low_width, n_buckets, len(high)], high, lows)
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices - 1
        ) << self.low_width | self.lows[indices]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether that element is an exact match."""
        buckets = np.minimum(values >> self.low_width, self.n_buckets)
        lows = values & (1 << self.low_width) - 1
        indices = self._select(buckets, ones=False) - buckets
        ends = self._select(buckets + 1, ones=False) - buckets - 1
        upper = ends.copy()
        active = np.flatnonzero(indices < ends)
        while len(active):
            mid = (indices[active] + upper[active]) >> 1
            is_less = self.lows[mid] < lows[active]
            indices[active[is_less]], upper[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active = active[indices[active] < upper[active]]
        return indices, (indices < ends) & (self.lows[indices] == lows)

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the one bit (or zero bit, if `ones` is false) with each zero-based rank."""
        prefix_counts = self.ones_before if ones else self.zeros_before
        byte_idx = np.searchsorted(prefix_counts, ranks, side="right") - 1
        return (
            8 * byte_idx
            + SET_BIT_POSITIONS[
                self.high[byte_idx] if ones else ~self.high[byte_idx],
                ranks - prefix_counts[byte_idx],
            ]
        )


class TrieLevel:
    """One level of a trie, stored as two Elias-Fano sequences (Pibiri and Venturini, 2017).

    `pointers` holds the offset of each parent's first child. Each child's label is offset by the last value stored
    before its sibling group, so that all labels form a single ascending sequence.
    """

    def __init__(self, pointers: np.ndarray, labels: np.ndarray) -> None:
        self.pointers = EliasFano(pointers)
        self.labels = EliasFano(labels)

    @staticmethod
    def encode(
        parents: np.ndarray, labels: np.ndarray, n_parents: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pointer and label sequences. Nodes must be distinct and sorted by (parent, label)."""
        deltas = np.where(changes(parents), labels + 1, np.diff(labels, prepend=0))
        child_counts = np.bincount(parents, minlength=n_parents)
        return EliasFano.encode(lengths_to_offsets(child_counts)), EliasFano.encode(
            lengths_to_offsets(deltas)
        )

    def find(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the child index for each (parent, label) pair, or -1 if there is no match or either input is -1."""
        valid_indices = np.flatnonzero((parents >= 0) & (labels >= 0))
        n_labels = int(labels.max(initial=0)) + 1
        unique_keys, inverse = np.unique(
            parents[valid_indices] * n_labels + labels[valid_indices],
            return_inverse=True,
        )
        run_starts, run_lengths = runs(unique_keys // n_labels)
        unique_parents = unique_keys[run_starts] // n_labels
        child_starts = self.pointers[unique_parents]
        child_ends = self.pointers[unique_parents + 1]
        indices, is_match = self.labels.successor(
            np.repeat(self.labels[child_starts], run_lengths)
            + unique_keys % n_labels
            + 1
        )
        children = np.full(len(parents), -1)
        children[valid_indices] = np.where(
            is_match & (indices <= np.repeat(child_ends, run_lengths)), indices - 1, -1
        )[inverse]
        return children
