"""Incremental suffix arrays built with the logarithmic method of Bentley and Saxe (1980)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

PREFIX_BYTES = 8
_SCAN_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes of ``text``, sorted and deduplicated by their first ``depth`` bytes.

    ``heads`` stores each suffix's leading bytes as an integer, which resolves most comparisons.
    """

    text: np.ndarray
    depth: int
    starts: np.ndarray
    heads: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray, starts: np.ndarray, depth: int) -> SuffixArray:
        """Sort and deduplicate the suffixes at ``starts``, keeping the first occurrence of each."""
        heads = _sliding_byte_view(text, f">u{PREFIX_BYTES}")[starts].astype(np.uint64)
        order = np.argsort(heads)
        starts, heads = starts[order], heads[order]

        same_head = heads[1:] == heads[:-1]
        tied = np.flatnonzero(np.append(same_head, False) | np.append(False, same_head))
        tied_starts = np.sort(starts[tied])
        strings = _sliding_byte_view(text, f"S{depth}")[tied_starts]
        order = np.argsort(strings, kind="stable")
        starts[tied], strings = tied_starts[order], strings[order]
        return cls(text, depth, starts, heads).without(
            tied[1:][strings[1:] == strings[:-1]]
        )

    def without(self, ranks: np.ndarray) -> SuffixArray:
        return replace(
            self,
            starts=np.delete(self.starts, ranks),
            heads=np.delete(self.heads, ranks),
        )

    def scan(self, other: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the insertion index of each suffix of ``other`` and whether this array already contains it."""
        low, high = (
            np.searchsorted(self.heads, other.heads, side) for side in ("left", "right")
        )
        found = np.zeros(len(low), bool)
        candidates = np.flatnonzero(low < high)
        for offset in range(0, len(candidates), _SCAN_CHUNK_SIZE):
            ranks = candidates[offset : offset + _SCAN_CHUNK_SIZE]
            while len(ranks):
                middle = (low[ranks] + high[ranks]) >> 1
                pivots = self._strings(middle)
                targets = other._strings(ranks)
                is_less = pivots < targets
                is_equal = pivots == targets
                found[ranks[is_equal]] = True
                low[ranks[is_less]] = middle[is_less] + 1
                high[ranks[~is_less]] = middle[~is_less]
                ranks = ranks[~is_equal & (low[ranks] < high[ranks])]
        return high, found

    def merge(self, other: SuffixArray) -> SuffixArray:
        """Merge two disjoint suffix arrays."""
        insert_indices, _ = self.scan(other)
        starts = np.insert(self.starts, insert_indices, other.starts + len(self.text))
        heads = np.insert(self.heads, insert_indices, other.heads)
        return SuffixArray(
            np.concatenate([self.text, other.text]), self.depth, starts, heads
        )

    def _strings(self, ranks: np.ndarray) -> np.ndarray:
        return _sliding_byte_view(self.text, f"S{self.depth}")[self.starts[ranks]]


class IndexFamily:
    """Suffix arrays over all batches added so far. Level i, if present, covers 2**i batches.

    After n batches, both the number of levels and the merges per suffix are at most log2(n) + 1.
    """

    def __init__(self, depth: int):
        self.depth = depth
        self.levels: dict[int, SuffixArray] = {}

    def add(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Index a batch and return the ``starts`` whose first ``depth`` bytes have occurred before."""
        new_suffixes = SuffixArray.build(text, starts, self.depth)
        for existing in self.levels.values():
            new_suffixes = new_suffixes.without(existing.scan(new_suffixes)[1])
        is_first = np.zeros(len(text), bool)
        is_first[new_suffixes.starts] = True

        if len(new_suffixes.starts):
            level = 0
            new_suffixes = replace(new_suffixes, text=text.copy())
            while level in self.levels:
                new_suffixes = self.levels.pop(level).merge(new_suffixes)
                level += 1
            self.levels[level] = new_suffixes
        return starts[~is_first[starts]]


def _sliding_byte_view(text: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of ``text`` with one ``dtype`` element starting at each byte offset."""
    return np.ndarray(
        len(text) - np.dtype(dtype).itemsize + 1, dtype, text, strides=(1,)
    )
