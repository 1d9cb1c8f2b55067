"""A BM25 inverted index, searched by block-max WAND (Ding and Suel, 2011) for all items above a threshold."""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from creditloom.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)

# Standard BM25 parameters: term frequency saturation (K1) and length normalization (B).
K1, B = 1.2, 0.75
BLOCK = 32


class Bm25Index(NamedTuple):
    """Postings sorted by term and then item, with the maximum weight per term and per BLOCK of its postings.

    Each item's weights are normalized to sum to 1, so a score is a fraction of the item's BM25 score against
    itself, and the same threshold works for short and long items.
    """

    terms: np.ndarray
    offsets: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    term_max: np.ndarray
    block_offsets: np.ndarray
    block_max: np.ndarray

    @classmethod
    def build(cls, item_terms: np.ndarray, item_offsets: np.ndarray) -> "Bm25Index":
        """Build an index from hashed terms, delimited into items by `item_offsets`. Item IDs start at 0."""
        lengths = np.diff(item_offsets)
        terms, term_ids = np.unique(item_terms, return_inverse=True)
        pairs, term_freqs = np.unique(
            term_ids << 32 | offsets_to_parent_indices(item_offsets), return_counts=True
        )
        term_ids, items = pairs >> 32, pairs & (2**32 - 1)
        offsets = find_run_offsets(term_ids)
        doc_freqs = np.diff(offsets)

        idf = np.log1p((len(lengths) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = lengths[items] * len(lengths) / max(len(item_terms), 1)
        weights = (
            idf[term_ids]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + K1 * (1 - B + B * relative_length))
        )
        weights /= np.bincount(items, weights)[items]

        num_blocks = -(-doc_freqs // BLOCK)
        block_starts = np.repeat(offsets[:-1], num_blocks) + BLOCK * concat_ranges(
            np.zeros_like(num_blocks), num_blocks
        )
        term_max, block_max = (
            np.maximum.reduceat(weights, starts)
            for starts in (offsets[:-1], block_starts)
        )
        return cls(
            terms,
            offsets,
            items,
            weights,
            term_max,
            lengths_to_offsets(num_blocks),
            block_max,
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `hashes` that match an indexed term, and the matching term IDs."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        candidate_ids = np.searchsorted(self.terms, hashes)
        positions = np.flatnonzero(
            self.terms.take(candidate_ids, mode="clip") == hashes
        )
        return positions, candidate_ids[positions]

    def search(
        self, term_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield every (item, score) at or above `threshold`, which must be positive. Query terms must be distinct."""
        cursors = [_PostingCursor(self, term_id) for term_id in term_ids]
        while True:
            cursors.sort(key=attrgetter("item"))
            pivot_index = bisect_left(
                list(accumulate(cursor.most for cursor in cursors)), threshold
            )
            if (
                pivot_index == len(cursors)
                or (pivot := cursors[pivot_index].item) == math.inf
            ):
                return
            leading = [cursor for cursor in cursors if cursor.item <= pivot]
            upper_bounds, block_ends = zip(
                *(cursor.block_at(pivot) for cursor in leading), strict=True
            )
            if sum(upper_bounds) < threshold:
                target = min(
                    [
                        min(block_ends) + 1,
                        *(cursor.item for cursor in cursors[len(leading) :]),
                    ]
                )
            elif leading[0].item < pivot:
                target = pivot
            else:
                target = pivot + 1
                if (
                    score := sum(self.weights[cursor.place] for cursor in leading)
                ) >= threshold:
                    yield int(pivot), float(score)
            for cursor in leading:
                cursor.skip_to(target)


class _PostingCursor:
    """A cursor over one term's posting list. `item` is infinity once the list is exhausted."""

    def __init__(self, index: Bm25Index, term_id: int):
        self._index = index
        self._first = int(index.offsets[term_id])
        self._end = int(index.offsets[term_id + 1])
        self._first_block = int(index.block_offsets[term_id])
        self.most = float(index.term_max[term_id])
        self.place = self._first
        self.item = int(index.items[self.place])

    def block_at(self, item: int) -> tuple[float, float]:
        """Return the maximum weight and last item of the block that would contain `item`, reading only block ends."""
        for start in range(
            self.place - (self.place - self._first) % BLOCK, self._end, BLOCK
        ):
            last_item = int(self._index.items[min(start + BLOCK, self._end) - 1])
            if last_item >= item:
                return (
                    self._index.block_max[
                        self._first_block + (start - self._first) // BLOCK
                    ],
                    last_item,
                )
        return 0.0, math.inf

    def skip_to(self, item: float) -> None:
        self.place = bisect_left(self._index.items, item, self.place, self._end)
        self.item = (
            int(self._index.items[self.place]) if self.place < self._end else math.inf
        )
