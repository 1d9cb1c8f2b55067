"""Grouped prefix-filter similarity join for one tile: a bounded slice of probe sets against a bounded slice of targets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from creditloom.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from creditloom.llm.shingles import min_required_overlap

EDGE_SCHEMA = "node bigint, other bigint, similarity double"
VERIFY_BATCH_SIZE = 64


class PrefixGroups:
    """Shingle sets grouped by prefix and size, with one posting (token, owning group, reach) per prefix token.

    `reach` is the maximum size of a set that could match the group if that token were the first one they
    share. It implements the positional filter and, at the first prefix position, the length filter.
    """

    def __init__(self, sets: pa.Table, percent: int):
        sets = sets.sort_by(
            [
                ("centrality", "descending"),
                ("group", "ascending"),
                ("node", "ascending"),
            ]
        )
        self.nodes, self.sizes, self.inside = (
            sets[name].to_numpy() for name in ("node", "size", "inside")
        )
        self.shingles, self.offsets = _flatten_lists(sets["shared"])
        self.bounds = find_run_offsets(sets["group"].to_numpy())
        self.tokens, self.token_offsets = _flatten_lists(
            sets["prefix"].take(self.bounds[:-1])
        )
        self.owner = offsets_to_parent_indices(self.token_offsets)
        self.owner_size = self.sizes[self.bounds[self.owner]]
        remaining_tokens = (
            self.token_offsets[self.owner + 1] - np.arange(len(self.tokens)) - 1
        )
        self.reach = (
            min_required_overlap(self.owner_size, percent) + remaining_tokens
        ) * (100 + percent) // percent - self.owner_size

    def members(self, groups: np.ndarray) -> np.ndarray:
        return concat_ranges(
            self.bounds[groups], self.bounds[groups + 1] - self.bounds[groups]
        )

    def overlaps(self, members: np.ndarray, sorted_shingles: np.ndarray) -> np.ndarray:
        """Return the size of each member's intersection with `sorted_shingles`, which must be in ascending order."""
        lengths = self.offsets[members + 1] - self.offsets[members]
        member_shingles = self.shingles[concat_ranges(self.offsets[members], lengths)]
        is_match = (
            sorted_shingles.take(
                np.searchsorted(sorted_shingles, member_shingles), mode="clip"
            )
            == member_shingles
        )
        return np.add.reduceat(
            is_match, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )


def join_tile(tile: pa.Table, percent: int, all_edges: bool) -> pa.Table:
    """Return the similarity edges (EDGE_SCHEMA) between the probe rows and the target rows of `tile`.

    Unless `all_edges` is set, sets already in the same connected component are not compared: those flagged
    `inside`, which are all linked to one leader, and those connected by the edges found so far.
    """
    is_probe = tile["probe"].to_numpy()
    probes = PrefixGroups(tile.filter(is_probe), percent)
    targets = PrefixGroups(tile.filter(~is_probe), percent)
    edges = list(_find_similar_pairs(probes, targets, percent, all_edges))
    field_types = {"node": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
    return pa.Table.from_struct_array(pa.array(edges, pa.struct(field_types)))


def _find_similar_pairs(
    probes: PrefixGroups, targets: PrefixGroups, percent: int, all_edges: bool
) -> Iterator[tuple[int, int, float]]:
    labels = np.where(targets.inside, -1, targets.nodes)
    for group, target_groups in _find_candidate_groups(probes, targets):
        candidates = targets.members(target_groups)
        for member in range(probes.bounds[group], probes.bounds[group + 1]):
            node = probes.nodes[member]
            label = next(iter(labels[targets.nodes == node]), node)
            shingles = np.sort(
                probes.shingles[probes.offsets[member] : probes.offsets[member + 1]]
            )
            # A pair with neither set `inside` occurs in both probe/target orders, so only compare it in one.
            pending = candidates[
                targets.inside[candidates] | (targets.nodes[candidates] > node)
            ]
            while len(pending := pending[labels[pending] != label]):
                batch = pending[:VERIFY_BATCH_SIZE]
                pending = pending[VERIFY_BATCH_SIZE:]
                intersection_sizes = targets.overlaps(batch, shingles)
                union_sizes = (
                    probes.sizes[member] + targets.sizes[batch] - intersection_sizes
                )
                for i in np.flatnonzero(
                    100 * intersection_sizes >= percent * union_sizes
                ):
                    if labels[batch[i]] != label:
                        yield node, targets.nodes[batch[i]], intersection_sizes[
                            i
                        ] / union_sizes[i]
                        if not all_edges:
                            labels[labels == labels[batch[i]]] = label


def _find_candidate_groups(
    probes: PrefixGroups, targets: PrefixGroups
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe group with the target groups that pass the prefix, length and positional filters."""
    token_order = np.argsort(targets.tokens)
    starts, ends = (
        np.searchsorted(targets.tokens[token_order], probes.tokens, side)
        for side in ("left", "right")
    )
    for group in np.unique(probes.owner[ends > starts]):
        postings = np.arange(
            probes.token_offsets[group], probes.token_offsets[group + 1]
        )
        match_counts = ends[postings] - starts[postings]
        probe_idx = np.repeat(postings, match_counts)
        target_idx = token_order[concat_ranges(starts[postings], match_counts)]
        is_candidate = (targets.owner_size[target_idx] <= probes.reach[probe_idx]) & (
            probes.owner_size[probe_idx] <= targets.reach[target_idx]
        )
        if is_candidate.any():
            yield group, np.flatnonzero(
                np.bincount(targets.owner[target_idx[is_candidate]])
            )


def _flatten_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )
