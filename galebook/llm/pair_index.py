"""Vectorised BPE merging over many pre-tokens, using an inverted index from each pair to its positions.

Merges are applied in ascending rank order, each at all of its positions in one step. A merge only
changes the adjacent pairs, so only their position lists are extended. Entries invalidated by a merge
are skipped lazily when their rank is processed.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

from galebook.llm.arrays import RaggedArray, lengths_to_offsets, run_boundaries

_SENTINEL = np.int32(-1)
_POSITIONS_PER_STEP = 1 << 17


class MergeTable:
    """A vocabulary's merge rules as ``(left, right, result)`` token ids, in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self.left, self.right, self.result = np.array(merges, np.int64).reshape(-1, 3).T
        pair_keys = self.left << 32 | self.right
        order = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order.astype(np.int32), _SENTINEL)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token id pair, or -1 if it has no merge rule."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _SENTINEL
        )


class PairIndex:
    """Stores the symbols of non-empty ``pretokens`` as linked lists, with one sentinel node for all boundaries."""

    def __init__(self, pretokens: RaggedArray, merges: MergeTable) -> None:
        size = len(pretokens.values)
        self._merges = merges
        self._offsets = pretokens.offsets
        self._symbols = np.append(pretokens.values.astype(np.int32), _SENTINEL)
        self._next = np.arange(1, size + 2, dtype=np.int32)
        self._next[pretokens.offsets - 1] = size
        self._previous = np.arange(-1, size, dtype=np.int32)
        self._previous[pretokens.offsets] = size
        self._rank_at = np.full(size + 1, _SENTINEL)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, size, _POSITIONS_PER_STEP):
            self._enter(
                np.arange(start, min(start + _POSITIONS_PER_STEP, size), dtype=np.int32)
            )

    def merge_all(self) -> RaggedArray:
        """Apply merges until none remain and return the token ids of each pre-token."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[self._rank_at[positions] == rank]
            if len(positions):
                self._merge(rank, positions)
        is_token = self._symbols != _SENTINEL
        return RaggedArray(
            self._symbols[is_token], lengths_to_offsets(is_token)[self._offsets]
        )

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        if self._merges.left[rank] == self._merges.right[rank]:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self._next[positions]
        self._symbols[positions] = self._merges.result[rank]
        self._symbols[right_positions] = self._rank_at[right_positions] = _SENTINEL
        self._next[positions] = successors = self._next[right_positions]
        self._previous[successors] = positions
        predecessors = self._previous[positions]
        self._enter(
            np.concatenate(
                [predecessors[self._rank_at[predecessors] != rank], positions]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of the same symbol, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.concatenate(
            [[True], self._next[positions[:-1]] != positions[1:]]
        )
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that now start at ``positions`` by merge rank."""
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        boundaries = run_boundaries(ranks).tolist()
        for rank, start, end in zip(
            ranks[boundaries[:-1]].tolist(), boundaries, boundaries[1:]
        ):
            if rank in self._positions:
                self._positions[rank].append(positions[start:end])
            elif rank != _SENTINEL:
                self._positions[rank] = [positions[start:end]]
                heapq.heappush(self._active_ranks, rank)
