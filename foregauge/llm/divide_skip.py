"""T-occurrence search: find the indexed sets that contain at least T of a query's elements.

DivideSkip merges only the short posting lists, using a heap, and then probes the long lists for
the resulting candidates by binary search. See Li, Lu and Lu, "Efficient Merging and Filtering
Algorithms for Approximate String Searches" (ICDE 2008).
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np

# Cost of a binary search relative to a merge step, taken from the paper.
PROBE_COST = 0.0085
INITIAL_STRIDE = 16


class InvertedIndex:
    """An inverted index over sets given as flattened elements and offsets. Set ids start at 0."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray):
        self._set_count = len(offsets) - 1
        self._elements, list_ids = np.unique(elements, return_inverse=True)
        set_ids = np.repeat(np.arange(self._set_count), np.diff(offsets))
        # Store all posting lists in one sorted array so a single call can probe many of them.
        self._postings = np.sort(list_ids * self._set_count + set_ids)
        self._holders = self._postings % self._set_count
        self._starts = self._postings.searchsorted(
            np.arange(len(self._elements) + 1) * self._set_count
        )

    def search(
        self, query: np.ndarray, min_overlaps: np.ndarray, active_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and overlaps of the active sets that meet their ``min_overlaps`` entry.

        Batches are yielded in ascending id order. The caller may clear entries of ``active_mask``
        between batches, and the search stops early once no active set is left to scan.
        """
        if not active_mask.any():
            return
        threshold = int(min_overlaps[active_mask].min())
        positions = self._elements.searchsorted(query)
        list_ids = positions[self._elements.take(positions, mode="clip") == query]
        if len(list_ids) < threshold:
            return

        lengths = self._starts[list_ids + 1] - self._starts[list_ids]
        long_count = min(
            threshold - 1, int(threshold / (PROBE_COST * math.log2(lengths.max()) + 1))
        )
        long_ids, short_ids = np.split(
            list_ids[np.argsort(-lengths, kind="stable")], [long_count]
        )
        short_lists = [
            self._holders[start:end]
            for start, end in zip(self._starts[short_ids], self._starts[short_ids + 1])
        ]
        for set_ids, counts in merge_skip(short_lists, threshold - long_count):
            is_candidate = active_mask[set_ids] & (
                counts + long_count >= min_overlaps[set_ids]
            )
            candidates = set_ids[is_candidate]
            overlaps = counts[is_candidate] + self._probe(long_ids, candidates)
            if (is_match := overlaps >= min_overlaps[candidates]).any():
                yield candidates[is_match], overlaps[is_match]
            if not active_mask[set_ids[-1] + 1 :].any():
                return

    def _probe(self, list_ids: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Count how many of the given posting lists contain each set id."""
        probe_keys = list_ids[:, None] * self._set_count + set_ids
        found_keys = self._postings.take(
            self._postings.searchsorted(probe_keys), mode="clip"
        )
        return (found_keys == probe_keys).sum(axis=0)


def merge_skip(
    lists: list[np.ndarray], threshold: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids that occur in at least ``threshold`` of the sorted lists, with their counts.

    A min-heap orders the lists by their heads. No id below the ``threshold``-th head can occur
    often enough, so the merge skips to that head. It then processes a range of ids at once, with a
    growing stride that keeps early results cheap and lets NumPy vectorize long merges.
    """
    heap = [(int(postings[0]), index) for index, postings in enumerate(lists)]
    heapq.heapify(heap)
    stride = INITIAL_STRIDE
    while len(heap) >= threshold:
        popped = [heapq.heappop(heap) for _ in range(threshold)]
        pivot = popped[-1][0]
        while heap and heap[0][0] < pivot + stride:
            popped.append(heapq.heappop(heap))

        runs = []
        bounds = np.array([pivot, pivot + stride])
        for _, index in popped:
            postings = lists[index]
            start, end = postings.searchsorted(bounds).tolist()
            runs.append(postings[start:end])
            if end < len(postings):
                heapq.heappush(heap, (int(postings[end]), index))
        counts = np.bincount(np.concatenate(runs) - pivot)
        if (match_offsets := np.flatnonzero(counts >= threshold)).size:
            yield pivot + match_offsets, counts[match_offsets]
        stride *= 8
