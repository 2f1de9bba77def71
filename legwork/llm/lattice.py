"""Subword segmentation lattices and the forward-backward algorithm."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from legwork.llm.arrays import parent_indices, run_starts
from legwork.llm.batches import to_bytes


class PieceTrie:
    """Trie over a byte-level subword vocabulary. Includes every single byte, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = [
            piece
            for piece in dict.fromkeys(
                [*pieces, *(bytes([byte]) for byte in range(256))]
            )
            if piece
        ]
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(1, len(piece) + 1)}
        )
        node_ids = {b"": -1} | {
            prefix: node_id for node_id, prefix in enumerate(prefixes)
        }
        self.arcs = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self.piece_at = np.full(len(prefixes), -1)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_rank_file(cls, path: Path | str) -> PieceTrie:
        """Load a tiktoken rank file, where each line starts with a Base64-encoded piece."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line.strip()
            ]
        )

    def __len__(self) -> int:
        return len(self.pieces)


class Lattice:
    """Segmentation lattice for a batch of words.

    Each word has one node per byte boundary, including both ends, and one edge per piece match.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = to_bytes(words)
        word_indices = parent_indices(np.diff(offsets))
        edges = [np.zeros((3, 0), np.int64)]
        starts = np.arange(len(data))
        ends = np.arange(len(data))
        trie_nodes = np.full(len(data), -1)
        while len(starts):
            trie_nodes = trie.arcs.get_indexer(trie_nodes * 256 + data[ends])
            ends = ends + 1
            matches = np.flatnonzero(
                (trie_nodes >= 0) & (trie.piece_at[trie_nodes] >= 0)
            )
            edges.append(
                np.stack(
                    [starts[matches], ends[matches], trie.piece_at[trie_nodes[matches]]]
                )
            )
            active = np.flatnonzero(
                (trie_nodes >= 0) & (ends < offsets[word_indices[starts] + 1])
            )
            starts = starts[active]
            ends = ends[active]
            trie_nodes = trie_nodes[active]

        starts, ends, self.piece = np.hstack(edges)
        self.word = word_indices[starts]
        self.source, self.target = starts + self.word, ends + self.word
        self.first = offsets[:-1] + np.arange(len(words))
        self.last = offsets[1:] + np.arange(len(words))
        self.nodes = len(data) + len(words)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each column of ``log_probabilities``.

        Uses the forward algorithm to sum over all segmentations.
        """
        return self._sweep(self.first, self.source, self.target, log_probabilities)[
            self.last
        ]

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts, weighted by ``word_counts``, with the forward-backward algorithm."""
        forward = self._sweep(self.first, self.source, self.target, log_probabilities)
        backward = self._sweep(self.last, self.target, self.source, log_probabilities)
        edge_log_probs = (
            forward[self.source] + log_probabilities[self.piece] + backward[self.target]
        )
        edge_counts = (
            np.exp(edge_log_probs - forward[self.last][self.word])
            * word_counts[self.word]
        )
        return np.bincount(self.piece, edge_counts, len(log_probabilities))

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total path weight to each node. Vectorised across words, one byte position per step."""
        log_totals = np.zeros((self.nodes, *weights.shape[1:]))
        depths = np.abs(targets - origins[self.word])
        order = np.argsort(depths * self.nodes + targets)
        sources = sources[order]
        targets = targets[order]
        piece_ids = self.piece[order]
        edge_offsets = np.append(run_starts(targets), len(targets))
        layer_starts = run_starts(depths[order[edge_offsets[:-1]]])
        for start, end in pairwise([*layer_starts.tolist(), len(edge_offsets) - 1]):
            edges = slice(edge_offsets[start], edge_offsets[end])
            group_starts = edge_offsets[start:end]
            path_scores = log_totals.take(sources[edges], axis=0) + weights.take(
                piece_ids[edges], axis=0
            )
            log_totals[targets[group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts - edges.start
            )
        return log_totals
