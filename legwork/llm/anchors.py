"""Minimizer anchors (Roberts et al., 2004) that give identical text windows the same grouping key.

A window's anchor is the minimum hash over its n-grams, where n is about a third of the window length.
It depends only on the window's bytes, and adjacent windows usually share the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from legwork.llm.arrays import mix64, run_starts

_CHUNK_SIZE = 1 << 15
_BYTE_HASHES = mix64(np.arange(256, dtype=np.uint64))
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. ``sightings`` counts the anchor's occurrences in each run."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[AnchorRuns]:
    """Yield anchor runs covering every ``length``-byte window of the texts delimited by ``offsets``."""
    start_limits = offsets[1:] - length + 1
    boundaries = np.unique(np.concatenate([offsets, start_limits]))
    for base in range(0, len(data) - length + 1, _CHUNK_SIZE):
        hashes, minimizers = _compute_minimizers(
            data[base : base + _CHUNK_SIZE + length - 1], length
        )
        is_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(minimizers)]))
            ]
            - base
        ] = True

        starts = np.flatnonzero(is_start)
        rows = np.searchsorted(offsets, base + starts, "right") - 1
        anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)
        in_bounds = base + starts < start_limits[rows]

        first = run_starts(rows, anchors, in_bounds)
        num_windows = np.diff(starts[first], append=len(minimizers))
        occurrences = np.diff(first, append=len(starts))
        runs = (
            rows[first],
            base + starts[first] - offsets[rows[first]],
            num_windows,
            anchors[first],
            occurrences,
        )
        yield AnchorRuns(*(column[in_bounds[first]] for column in runs))


def _compute_minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each byte offset, and each window's minimum hash with its position in the low bits."""
    hashes, ngram_size = _BYTE_HASHES.take(data), 1
    while 2 * ngram_size <= length // 3:
        hashes = (
            hashes[:-ngram_size] * (_BYTE_HASHES[ngram_size.bit_length()] | 1)
            + hashes[ngram_size:]
        )
        ngram_size *= 2

    minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    ngrams_per_window = length - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return hashes, minimizers
