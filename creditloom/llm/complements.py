"""Bin packing over a histogram of chunk lengths, whose size depends on the capacity rather than the corpus size.

A plan is a list of (pattern, sequence count) pairs. A pattern lists the chunk lengths packed into one sequence.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

PackingPlan = list[tuple[tuple[int, ...], int]]


class SumIndex:
    """Tracks unassigned chunks and the sums reachable with one, two or three of their lengths.

    `ways[k][total]` counts the ordered k-tuples of available lengths that sum to `total`. The arrays are
    indexed by sum, so a single lookup tells whether a gap can be filled exactly.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.free = np.zeros(capacity + 1, np.int64)
        self.free[list(counts)] = list(counts.values())
        singles = (self.free > 0).astype(np.int64)
        pairs = np.convolve(singles, singles)[: capacity + 1]
        self.ways = {
            1: singles,
            2: pairs,
            3: np.convolve(pairs, singles)[: capacity + 1],
        }

    def take(self, length: int, count: int) -> None:
        self.free[length] -= count
        if self.free[length] == 0:
            self._unlist(length)

    def longest(self, gap: int, reserved: Counter) -> int | None:
        """Return the longest available length that fits `gap`, excluding `reserved` chunks."""
        candidates = map(int, np.flatnonzero(self.free[: gap + 1])[::-1])
        return next(
            (length for length in candidates if self.free[length] > reserved[length]),
            None,
        )

    def complement(self, gap: int, reserved: Counter) -> tuple[int, ...] | None:
        """Return the fewest available lengths (at most three) that sum to `gap`, excluding `reserved` chunks."""
        for size in self.ways:
            for lengths in self._choices(gap, size):
                if all(
                    self.free[length] >= reserved[length] + lengths.count(length)
                    for length in lengths
                ):
                    return lengths
        return None

    def _choices(self, total: int, size: int) -> Iterator[tuple[int, ...]]:
        """Yield tuples of `size` lengths that sum to `total`.

        Frequent lengths are tried first, saving rare ones for gaps that nothing else can fill.
        """
        if not self.ways[size][total]:
            return
        if size == 1:
            yield (total,)
            return
        candidate_counts = self.free[:total] * (self.ways[size - 1][total:0:-1] > 0)
        while candidate_counts[first := int(candidate_counts.argmax())]:
            candidate_counts[first] = 0
            for rest in self._choices(total - first, size - 1):
                yield (first, *rest)

    def _unlist(self, length: int) -> None:
        """Subtract the tuples containing `length` from `ways`, using inclusion-exclusion over its positions."""

        def shift(ways: np.ndarray) -> np.ndarray:
            return np.concatenate([np.zeros(length, np.int64), ways[:-length]])

        identity = np.zeros_like(self.free)
        identity[0] = 1
        self.ways[3] -= shift(
            3 * self.ways[2] - shift(3 * self.ways[1] - shift(identity))
        )
        self.ways[2] -= shift(2 * self.ways[1] - shift(identity))
        self.ways[1][length] = 0


def plan_packing(counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Pack `counts[length]` chunks of each length, using exact fits first and best fit for the remainder."""
    index = SumIndex(counts, capacity)
    plan, residuals = [], {}
    while longest := index.longest(capacity, Counter()):
        if pattern := _find_exact_fit_pattern(index, longest, capacity):
            num_sequences = min(
                int(index.free[length]) // per_sequence
                for length, per_sequence in pattern.items()
            )
            plan.append((tuple(pattern.elements()), num_sequences))
            for length, per_sequence in pattern.items():
                index.take(length, per_sequence * num_sequences)
        else:
            residuals[longest] = int(index.free[longest])
            index.take(longest, residuals[longest])
    return plan + best_fit(residuals, capacity)


def best_fit(counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Pack with best-fit decreasing, filling all sequences that share a pattern in one step."""
    bins_by_gap = [(capacity, (), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, pattern, num_sequences = bins_by_gap.pop(
                bisect_left(bins_by_gap, (length,))
            )
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            remaining -= per_sequence * num_filled
            insort(
                bins_by_gap,
                (
                    gap - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if num_filled < num_sequences:
                insort(bins_by_gap, (gap, pattern, num_sequences - num_filled))
    return [
        (pattern, num_sequences) for _, pattern, num_sequences in bins_by_gap if pattern
    ]


def _find_exact_fit_pattern(
    index: SumIndex, first_length: int, capacity: int
) -> Counter | None:
    """Start from `first_length` and greedily add the longest chunks that fit until the gap can be filled exactly."""
    pattern = Counter([first_length])
    gap = capacity - first_length
    while gap:
        next_lengths = index.complement(gap, pattern) or (index.longest(gap, pattern),)
        if next_lengths == (None,):
            return None
        pattern.update(next_lengths)
        gap -= sum(next_lengths)
    return pattern
