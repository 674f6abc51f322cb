"""Similarity self-join of the shingle sets within one task, using recursive prefix filtering.

Shingles are ordered rarest first. Each of two similar sets has only a few shingles that the other
lacks, so their first shared shingle is in a short prefix of both, their second is in a short prefix
of the remainder, and so on (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). Posting lists are therefore split recursively by the next possible shared shingle for as long
as that saves work. Pages that share a template separate after one or two splits, while a dense
cluster stays in one list.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wickwork.llm.minhash import MinHash, marks_to_matrix, iter_pairs_by_offset
from wickwork.llm.rows import ragged_arange

_POSTINGS_PER_BATCH = 1 << 17
_BITMAP_WORDS_PER_BATCH = 1 << 18
_BITS_PER_SHINGLE = 8

Pairs = tuple[np.ndarray, np.ndarray]


def link_similar_pairs(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return the edges of a spanning forest that connects all similar `probe`/`partner` pairs.

    Rows with the same `clan` start in the same connected component. The result has fewer edges
    than the tile has rows.
    """
    tile = tile.sort_by("n_shingles")
    nodes, probe, partner = (
        tile[name].to_numpy() for name in ("node", "probe", "partner")
    )
    components = tile["clan"].to_numpy().copy()
    marks = marks_to_matrix(tile["marks"])
    edges = []
    sets = RankedSets(tile["shingles"].combine_chunks(), minhash)
    for left, right in sets.candidates():
        is_eligible = probe[left] & partner[right] | partner[left] & probe[right]
        mask = is_eligible & (components[left] != components[right])
        for i, j in zip(
            *minhash.colliding(marks, *sets.close(left[mask], right[mask]))
        ):
            if components[i] != components[j] and sets.are_similar(i, j):
                edges.append((nodes[i], nodes[j]))
                components[components == components[j]] = components[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


class _Postings(NamedTuple):
    """Postings sorted by list and member. `behind` counts the member's shingles consumed so far."""

    lists: np.ndarray
    members: np.ndarray
    behind: np.ndarray

    def where(self, selection: np.ndarray | slice) -> "_Postings":
        """Return the selected postings, with their lists renumbered from 0."""
        list_ids = self.lists[selection]
        renumbered = np.cumsum(np.diff(list_ids, prepend=list_ids[:1]) != 0)
        return _Postings(renumbered, self.members[selection], self.behind[selection])

    @property
    def list_ends(self) -> np.ndarray:
        return np.cumsum(np.bincount(self.lists))[self.lists]

    @property
    def list_starts(self) -> np.ndarray:
        return self.list_ends - np.bincount(self.lists)[self.lists]


class RankedSets:
    """Sets in ascending order of size, with shingles replaced by frequency rank, rarest first."""

    def __init__(self, sets: pa.ListArray, minhash: MinHash) -> None:
        self._minhash = minhash
        self._sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        _, inverse, counts = np.unique(
            sets.flatten(), return_inverse=True, return_counts=True
        )
        ranks = np.argsort(np.argsort(counts, stable=True))
        self._distinct = len(counts)
        set_ids = np.repeat(np.arange(len(sets)), self._sizes)
        self._ranks = (
            np.sort(set_ids * self._distinct + ranks[inverse]) % self._distinct
        )

        is_common = self._ranks >= np.count_nonzero(counts == 1)
        self._common = np.bincount(set_ids[is_common], minlength=len(sets))
        n_bits = min(
            np.count_nonzero(counts > 1), _BITS_PER_SHINGLE * int(self._common.mean())
        )
        flags = np.zeros((len(sets), 64 * (n_bits // 64 + 1)), bool)
        flags[set_ids[is_common], self._ranks[is_common] % flags.shape[1]] = True
        self._bitmaps = np.packbits(flags, axis=1).view(np.uint64)

    def candidates(self) -> Iterator[Pairs]:
        """Yield batches of candidate pairs that include every similar pair at least once."""
        members = np.arange(len(self._sizes))
        root = _Postings(np.zeros_like(members), members, self._sizes - self._common)
        batch_size = max(1, _BITMAP_WORDS_PER_BATCH // self._bitmaps.shape[1])
        for postings, depth in self._final_lists(root, depth=0):
            anchors = np.flatnonzero(self._are_anchors(postings, depth))
            for left, right in iter_pairs_by_offset(anchors, postings.list_ends):
                for start in range(0, len(left), batch_size):
                    batch = slice(start, start + batch_size)
                    yield postings.members[left[batch]], postings.members[right[batch]]

    def close(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Prune pairs with a bitmap filter: each differing bit implies an unshared shingle."""
        hamming = np.bitwise_count(self._bitmaps[left] ^ self._bitmaps[right]).sum(
            1, np.int64
        )
        max_overlap = (self._common[left] + self._common[right] - hamming) // 2
        may_match = self._minhash.are_similar(
            max_overlap, self._sizes[left] + self._sizes[right]
        )
        return left[may_match], right[may_match]

    def are_similar(self, left: int, right: int) -> bool:
        """Check similarity exactly, using the full sets."""
        a, b = (self._ranks[self._starts[n] :][: self._sizes[n]] for n in (left, right))
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        return self._minhash.are_similar(overlap, len(a) + len(b))

    def _final_lists(
        self, postings: _Postings, depth: int
    ) -> Iterator[tuple[_Postings, int]]:
        """Split posting lists recursively and yield the leaf lists with their depths.

        The members of each input list already share `depth` shingles.
        """
        postings = postings.where(self._choices(postings, depth) > 0)
        list_ids = postings.lists
        n_pairs = np.bincount(postings.lists, self._pairs(postings, depth))
        cost = np.bincount(list_ids, self._choices(postings, depth))
        sizes = self._sizes[postings.members]
        # Very small sets may already meet the threshold without sharing another shingle.
        may_already_match = (
            np.bincount(list_ids, self._minhash.least_shared(sizes, sizes) <= depth) > 0
        )
        try_split = (cost < n_pairs) & ~may_already_match
        is_split = np.zeros(len(n_pairs), bool)

        batch_ids = np.cumsum(cost * try_split) // _POSTINGS_PER_BATCH
        for batch_id in np.unique(batch_ids[try_split]):
            in_batch = try_split & (batch_ids == batch_id)
            children, parents = self._divided(postings.where(in_batch[list_ids]), depth)
            n_child_pairs = np.bincount(
                parents, self._pairs(children, depth + 1), in_batch.sum()
            )
            is_split[in_batch] = is_cheaper = (
                cost[in_batch] + n_child_pairs < n_pairs[in_batch]
            )
            yield from self._final_lists(children.where(is_cheaper[parents]), depth + 1)
        yield postings.where(~is_split[list_ids]), depth

    def _divided(self, postings: _Postings, depth: int) -> tuple[_Postings, np.ndarray]:
        """Split lists by each possible next shared shingle; return postings and parent list ids."""
        prefix_lengths = self._choices(postings, depth)
        parents, members, offsets = (
            np.repeat(column, prefix_lengths) for column in postings
        )
        positions = offsets + ragged_arange(prefix_lengths)
        list_ids = (
            parents * self._distinct + self._ranks[self._starts[members] + positions]
        )
        order = np.argsort(list_ids * len(self._sizes) + members)
        return _Postings(list_ids, members, positions + 1).where(order), parents[order]

    def _choices(self, postings: _Postings, depth: int) -> np.ndarray:
        """Return each posting's prefix length: how many shingles could be the next shared one."""
        sizes = self._sizes[postings.members]
        still_needed = (
            self._minhash.least_shared(sizes, sizes[postings.list_starts]) - depth
        )
        return np.maximum(sizes - postings.behind - still_needed + 1, 0)

    def _are_anchors(self, postings: _Postings, depth: int) -> np.ndarray:
        """Return a mask of anchors: members that can still be the smaller set of a similar pair."""
        sizes = self._sizes[postings.members]
        return self._minhash.are_similar(sizes - postings.behind + depth, 2 * sizes)

    def _pairs(self, postings: _Postings, depth: int) -> np.ndarray:
        """Count candidate pairs per posting. An anchor pairs with all later members of its list."""
        n_following = postings.list_ends - np.arange(len(postings.lists)) - 1
        return n_following * self._are_anchors(postings, depth)
