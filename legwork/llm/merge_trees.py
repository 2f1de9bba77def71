"""Byte-pair encoding (BPE) merges, prioritised with a segment tree over adjacent symbol pairs.

Leaf i of a word's tree stores ``rank * width + i`` for the pair starting at symbol i, and each internal
node stores the minimum of its children. The root therefore identifies the leftmost lowest-rank pair.
A merge updates three leaves and their paths to the root, so a word of n symbols takes O(n log n).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from legwork.llm.arrays import lengths_to_offsets, concat_ranges

TOMBSTONE = -1
_FOREST_LEAVES = 1 << 16
_MAX_FOREST_TREE_WIDTH = 1 << 8


class MergeRules:
    """BPE merge rules as ``(left, right, merged)`` symbol ids, highest priority first."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._ranks = {
            (left << 32) + right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._never = len(rules)
        self._pairs = pd.Index(list(self._ranks), dtype=np.int64)
        self._pair_ranks = np.array([*self._ranks.values(), self._never])
        self._merged = np.array([merged for _, _, merged in rules], np.int64)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge within each word until no rule applies. Symbols removed by a merge are set to :data:`TOMBSTONE`."""
        symbols = symbols.astype(np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        # Each tree is wider than its word, so the last leaf can act as a sentinel for both ends of the word.
        widths = 1 << np.frexp(lengths)[1]
        for width in np.unique(widths[lengths > 1]).tolist():
            bucket = np.flatnonzero(widths == width)
            for batch in np.array_split(
                bucket, min(len(bucket), 1 + len(bucket) * width // _FOREST_LEAVES)
            ):
                positions = concat_ranges(starts[batch], lengths[batch])
                mask = np.arange(width) < lengths[batch, None]
                padded_words = np.full(mask.shape, TOMBSTONE)
                padded_words[mask] = symbols[positions]
                if width <= _MAX_FOREST_TREE_WIDTH:
                    self._merge_forest(padded_words)
                else:
                    padded_words[:] = [
                        self._merge_word(word) for word in padded_words.tolist()
                    ]
                symbols[positions] = padded_words[mask]
        return symbols

    def _merge_word(self, symbols: list[int]) -> list[int]:
        """Apply merges to a single long word using one segment tree."""
        width = len(symbols)
        next_index = [*range(1, width), 0]
        prev_index = [width - 1, *range(width - 1)]
        tree = self._plant(np.array([symbols]))[0].tolist()
        while tree[1] < self._never * width:
            rank, left = divmod(tree[1], width)
            right = next_index[left]
            symbols[left], symbols[right] = int(self._merged[rank]), TOMBSTONE
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            for leaf in (prev_index[left], left, right):
                node = width + leaf
                pair_key = (symbols[leaf] << 32) + symbols[next_index[leaf]]
                tree[node] = self._ranks.get(pair_key, self._never) * width + leaf
                while node > 1:
                    tree[node >> 1] = min(tree[node], tree[node ^ 1])
                    node >>= 1
        return symbols

    def _merge_forest(self, padded_words: np.ndarray) -> None:
        """Apply merges in place to a batch of short words, one per row.

        Vectorised version of :meth:`_merge_word`: each iteration applies one merge to every unfinished word.
        """
        width = padded_words.shape[1]
        symbols = padded_words.reshape(-1)
        trees = self._plant(padded_words).reshape(-1)
        flat_indices = np.arange(padded_words.size).reshape(padded_words.shape)
        next_index = np.roll(flat_indices, -1, axis=1).ravel()
        prev_index = np.roll(flat_indices, 1, axis=1).ravel()
        word_offsets = flat_indices[:, 0]
        while len(
            word_offsets := word_offsets[
                trees[2 * word_offsets + 1] < self._never * width
            ]
        ):
            tree_offsets = 2 * word_offsets
            ranks, left = np.divmod(trees[tree_offsets + 1], width)
            left += word_offsets
            right = next_index[left]
            symbols[left], symbols[right] = self._merged[ranks], TOMBSTONE
            predecessors = prev_index[left]
            successors = next_index[right]
            next_index[left], prev_index[successors] = successors, left
            updates = (
                (predecessors, self._rank(symbols[predecessors], symbols[left])),
                (left, self._rank(symbols[left], symbols[successors])),
                (right, self._never),
            )
            for leaves, ranks in updates:
                nodes = width + leaves - word_offsets
                min_values = ranks * width + leaves - word_offsets
                trees[tree_offsets + nodes] = min_values
                for _ in range(width.bit_length() - 1):
                    np.minimum(
                        min_values, trees[tree_offsets + (nodes ^ 1)], out=min_values
                    )
                    nodes >>= 1
                    trees[tree_offsets + nodes] = min_values

    def _plant(self, padded_words: np.ndarray) -> np.ndarray:
        """Build a segment tree per row, with the root at index 1 and the children of node n at 2n and 2n + 1."""
        width = padded_words.shape[1]
        trees = np.empty((len(padded_words), 2 * width), np.int64)
        ranks = self._rank(
            padded_words.ravel(), np.roll(padded_words, -1, axis=1).ravel()
        )
        trees[:, width:] = ranks.reshape(padded_words.shape) * width + np.arange(width)
        while width > 1:
            trees[:, width // 2 : width] = np.minimum(
                trees[:, width : 2 * width : 2], trees[:, width + 1 : 2 * width : 2]
            )
            width //= 2
        return trees

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer((left << 32) + right)]
