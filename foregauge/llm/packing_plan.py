"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

Each piece, longest first, is matched with up to three others that fill its sequence exactly.
Unmatched pieces are then packed with best-fit decreasing. Identical sequences are processed
together, so time and memory depend on the capacity and not on the number of pieces.
"""

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENTS = 3


class Pattern(NamedTuple):
    """A sequence layout given as ``runs`` of (length, piece count), used ``sequences`` times."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack exactly ``counts[length]`` pieces per length up to ``capacity``."""
    remaining = _RemainingPieces(counts, capacity)
    patterns, unmatched_counts = [], {}
    for length in sorted(counts, reverse=True):
        while remaining.counts[length]:
            remaining.change(length, -1)
            complement = remaining.complement(capacity - length)
            remaining.change(length, +1)
            if complement is None:
                unmatched_counts[length] = int(remaining.counts[length])
                remaining.change(length, -unmatched_counts[length])
                continue
            runs = Counter([length, *complement])
            num_sequences = int(
                min(remaining.counts[size] // count for size, count in runs.items())
            )
            for size, count in runs.items():
                remaining.change(size, -count * num_sequences)
            patterns.append(Pattern(tuple(runs.items()), num_sequences))
    return patterns + best_fit_decreasing(unmatched_counts, capacity)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign each piece, longest first, to the fullest sequence that can fit it."""
    bins = [(capacity, Pattern((), sum(counts.values())))]
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            free_space, pattern = bins.pop(bisect.bisect_left(bins, (length,)))
            num_pieces = min(free_space // length, remaining)
            num_sequences = min(pattern.sequences, remaining // num_pieces)
            remaining -= num_pieces * num_sequences
            extended_pattern = Pattern(
                (*pattern.runs, (length, num_pieces)), num_sequences
            )
            bisect.insort(bins, (free_space - num_pieces * length, extended_pattern))
            if num_sequences < pattern.sequences:
                bisect.insort(
                    bins,
                    (
                        free_space,
                        Pattern(pattern.runs, pattern.sequences - num_sequences),
                    ),
                )
    return [pattern for _, pattern in bins if pattern.runs]


class _RemainingPieces:
    """Counts of unassigned pieces, with a subset-sum table for up to three of them.

    ``_ways[k, total]`` is the number of combinations of ``k`` lengths that sum to ``total``
    without using any length more often than it is available.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((MAX_COMPLEMENTS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        old_count = min(self.counts[length], MAX_COMPLEMENTS)
        self.counts[length] += delta
        new_count = min(self.counts[length], MAX_COMPLEMENTS)
        if old_count != new_count:
            sizes = range(1, MAX_COMPLEMENTS + 1)
            for size in sizes:
                self._ways[size] -= self._ways_using(length, old_count, size)
            for size in reversed(sizes):
                self._ways[size] += self._ways_using(length, new_count, size)

    def complement(self, gap: int) -> list[int] | None:
        """Return the fewest available lengths (at most three) that sum to ``gap``, or None."""
        sizes = np.flatnonzero(self._ways[:, gap])
        return self._combination(gap, int(sizes[0])) if sizes.size else None

    def _combination(self, total: int, size: int) -> list[int] | None:
        """Return ``size`` available lengths that sum to ``total``, or None.

        Similar lengths are preferred, which saves the short pieces for small gaps.
        """
        if not self._ways[size, total]:
            return None
        if size == 0:
            return []
        candidates = np.arange(-(-total // size), total + 1)
        is_viable = (self.counts[candidates] > 0) & (
            self._ways[size - 1, total - candidates] > 0
        )
        for length in candidates[is_viable].tolist():
            self.change(length, -1)
            other_lengths = self._combination(total - length, size - 1)
            self.change(length, +1)
            if other_lengths is not None:
                return [length, *other_lengths]
        return None

    def _ways_using(self, length: int, available: int, size: int) -> np.ndarray:
        """Count, for each sum, the combinations of ``size`` lengths that include ``length``.

        Assumes the ``_ways`` rows for smaller sizes currently exclude ``length``.
        """
        ways = np.zeros(len(self.counts), np.int64)
        for copies in range(1, min(available, size, (len(ways) - 1) // length) + 1):
            ways[copies * length :] += self._ways[size - copies, : -copies * length]
        return ways
