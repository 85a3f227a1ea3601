"""DivideSkip T-occurrence search over the inverted index of one block of sets (Li, Lu and Lu, ICDE 2008)."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from spinledger.llm.arrays import lengths_to_offsets, concat_ranges

# Cost of probing relative to merging, taken from the paper. Determines how many posting lists are treated as long.
PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each token in a block of sets to a sorted posting list of the ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        sizes = [len(tokens) for tokens in sets]
        self.n_sets = len(sets)
        self.set_offsets = lengths_to_offsets(sizes)
        _, self.list_of, self.lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self.list_starts = lengths_to_offsets(self.lengths)
        # Store all posting lists in one sorted array so that binary searches can be vectorized.
        self.postings = np.sort(
            self.list_of * self.n_sets + np.repeat(np.arange(self.n_sets), sizes)
        )
        self.shared = np.diff(
            lengths_to_offsets(self.lengths[self.list_of] > 1)[self.set_offsets]
        )

    def search(
        self, query_id: int, eligible: np.ndarray, min_overlap: np.ndarray
    ) -> np.ndarray:
        """Return the ids of `eligible` sets that share at least their `min_overlap` tokens with set `query_id`.

        A set that meets the threshold T must occur at least T - L times outside the L longest posting lists.
        Only the short lists are merged, and the resulting candidates are then looked up in the long lists.
        """
        list_ids = self.list_of[
            self.set_offsets[query_id] : self.set_offsets[query_id + 1]
        ]
        list_ids = list_ids[np.argsort(self.lengths[list_ids])][
            len(list_ids) - self.shared[query_id] :
        ]
        threshold = int(min_overlap[eligible].min())
        n_long = min(
            threshold - 1,
            int(threshold / (PROBE_COST * math.log2(self.lengths[list_ids[-1]]) + 1)),
        )
        short_lists = list_ids[: len(list_ids) - n_long]
        long_lists = list_ids[len(list_ids) - n_long :]

        set_ids = (
            self.postings[
                concat_ranges(self.list_starts[short_lists], self.lengths[short_lists])
            ]
            % self.n_sets
        )
        is_eligible = eligible[set_ids]
        offsets = lengths_to_offsets(is_eligible)[
            lengths_to_offsets(self.lengths[short_lists])
        ]
        merged = merge_skip(
            set_ids[is_eligible].tolist(), offsets.tolist(), threshold - n_long
        )
        candidates, counts = np.array(list(merged), np.int64).reshape(-1, 2).T

        probes = np.sort(long_lists)[:, None] * self.n_sets + candidates
        found = (
            self.postings.take(np.searchsorted(self.postings, probes), mode="clip")
            == probes
        )
        return candidates[counts + found.sum(axis=0) >= min_overlap[candidates]]


def merge_skip(
    values: list[int], offsets: list[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for each value that occurs in at least `threshold` sorted lists.

    Consecutive `offsets` delimit the lists in `values`. If the smallest value misses the threshold, so does every
    value below the head of the `threshold`-th list, so the preceding lists skip ahead to it by binary search.
    """
    heap = [
        (values[start], start, end)
        for start, end in zip(offsets, offsets[1:])
        if start < end
    ]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            popped += [heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, idx, end in popped:
            if (idx := bisect_left(values, target, idx, end)) < end:
                heapq.heappush(heap, (values[idx], idx, end))
