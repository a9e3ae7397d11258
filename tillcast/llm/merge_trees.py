"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores the rank of the pair starting at position ``i``, with the position packed into its
low bits. Each internal node stores the minimum of its children, so the root is the leftmost pair with
the lowest rank. A merge updates three leaves, each in logarithmic time, so a piece of ``n`` bytes
takes ``O(n log n)`` time in the worst case.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tillcast.llm.arrays import concat_ranges

GAP = -1
POSITION_BITS = 32
POSITION_MASK = 2**POSITION_BITS - 1
LEAVES_PER_BATCH = 2**16
SMALL_BATCH_PIECES = 24


class MergeRules:
    """BPE rules that map a pair of token ids to a merged id, in ascending rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        pairs = pd.Index(left << 32 | right)
        is_last_occurrence = ~pairs.duplicated(keep="last")
        self.pairs = pairs[is_last_occurrence]
        self.merged = merged[is_last_occurrence]
        self.no_rank = len(self.pairs)
        self.rank_of: dict[int, int] = {}

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each piece until no rule applies, and return the new symbols and offsets.

        Pieces with the same tree size are batched, with one merge per piece at each step. Batches
        too small to benefit from vectorization run the same algorithm one piece at a time.
        """
        symbols = symbols.astype(np.int64)
        sizes = np.diff(offsets)
        heights = np.frexp(sizes)[1]
        for height in np.unique(heights[sizes > 1]).tolist():
            pieces = np.flatnonzero(heights == height)
            num_leaves = 2**height
            batch_size = max(LEAVES_PER_BATCH // num_leaves, 1)
            for start in range(0, len(pieces), batch_size):
                batch = pieces[start : start + batch_size]
                symbol_indices = concat_ranges(offsets[batch], sizes[batch])
                valid_mask = np.arange(num_leaves) < sizes[batch, None]
                rows = np.full(valid_mask.shape, GAP)
                rows[valid_mask] = symbols[symbol_indices]
                trees = self._trees(rows)
                if len(batch) > SMALL_BATCH_PIECES:
                    self._merge_together(rows.ravel(), trees.ravel(), num_leaves)
                else:
                    for row, tree in zip(rows, trees):
                        self._merge_one(row.data, tree.data)
                symbols[symbol_indices] = rows[valid_mask]
        remaining_indices = np.flatnonzero(symbols != GAP)
        return symbols[remaining_indices].astype(np.int32), np.searchsorted(
            remaining_indices, offsets
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, self.no_rank, ranks)

    def _trees(self, rows: np.ndarray) -> np.ndarray:
        """Build a segment tree for each row of symbols. Every row ends in ``GAP``, so no pair spans two rows."""
        num_rows, num_leaves = rows.shape
        trees = np.empty((num_rows, 2 * num_leaves), np.int64)
        ranks = self._ranks(rows.ravel(), np.roll(rows.ravel(), -1)).reshape(rows.shape)
        trees[:, num_leaves:] = ranks << POSITION_BITS | np.arange(num_leaves)
        while num_leaves > 1:
            level = trees[:, num_leaves : 2 * num_leaves]
            trees[:, num_leaves // 2 : num_leaves] = np.minimum(
                level[:, ::2], level[:, 1::2]
            )
            num_leaves //= 2
        return trees

    def _merge_together(
        self, symbols: np.ndarray, trees: np.ndarray, num_leaves: int
    ) -> None:
        successors = np.arange(len(symbols)) + 1
        predecessors = np.arange(len(symbols)) - 1
        tree_offsets = np.arange(0, len(trees), 2 * num_leaves)
        while len(
            tree_offsets := tree_offsets[
                trees[tree_offsets + 1] >> POSITION_BITS < self.no_rank
            ]
        ):
            roots = trees[tree_offsets + 1]
            left_pos = tree_offsets // 2 + (roots & POSITION_MASK)
            prev_pos = predecessors[left_pos]
            right_pos = successors[left_pos]
            next_pos = successors[right_pos]
            symbols[left_pos], symbols[right_pos] = (
                self.merged[roots >> POSITION_BITS],
                GAP,
            )
            successors[left_pos], predecessors[next_pos] = next_pos, left_pos
            left_rank = self._ranks(symbols[prev_pos], symbols[left_pos])
            right_rank = self._ranks(symbols[left_pos], symbols[next_pos])
            for changed_pos, rank in (
                (prev_pos, left_rank),
                (left_pos, right_rank),
                (right_pos, self.no_rank),
            ):
                position = changed_pos & num_leaves - 1
                node = num_leaves + position
                min_key = rank << POSITION_BITS | position
                for _ in range(num_leaves.bit_length() - 1):
                    flat_index = tree_offsets + node
                    trees[flat_index] = min_key
                    np.minimum(min_key, trees[flat_index ^ 1], out=min_key)
                    node >>= 1
                trees[tree_offsets + 1] = min_key

    def _merge_one(self, symbols: memoryview, tree: memoryview) -> None:
        self.rank_of = self.rank_of or dict(
            zip(self.pairs.tolist(), range(self.no_rank))
        )
        num_leaves = len(symbols)
        merged = self.merged.data
        successors, predecessors = (
            (np.arange(num_leaves) + step & num_leaves - 1).data for step in (1, -1)
        )
        while (rank := tree[1] >> POSITION_BITS) < self.no_rank:
            left_pos = tree[1] & POSITION_MASK
            right_pos = successors[left_pos]
            next_pos = successors[right_pos]
            symbols[left_pos], symbols[right_pos] = merged[rank], GAP
            successors[left_pos], predecessors[next_pos] = next_pos, left_pos
            for position in (predecessors[left_pos], left_pos, right_pos):
                rank = self.rank_of.get(
                    symbols[position] << 32 | symbols[successors[position]],
                    self.no_rank,
                )
                node = num_leaves + position
                min_key = rank << POSITION_BITS | position
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    min_key = min(min_key, tree[node ^ 1])
                    node >>= 1
