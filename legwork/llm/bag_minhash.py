"""Word shingle bags (multisets), BagMinHash signatures (Ertl, 2018) and exact intersection sizes.

A shingle that occurs w times has weight levels 1 to w. Each (shingle, level) pair defines a Poisson
process whose points are assigned to random signature slots, and each slot keeps its earliest point.
Two bags match in a slot if that point comes from a level they share, so the match probability
equals their weighted Jaccard similarity. Levels are not simulated individually: one process covers
a range of levels and is bisected only while its next point can still affect the signature.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from legwork.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    window_hashes,
)
from legwork.llm.batches import TokenizedTexts, hash_strings

_POINTS_PER_STEP = 1 << 14
_MATRIX_CELLS = 1 << 22


class _PoissonProcesses(NamedTuple):
    """Poisson processes over weight levels ``(low, high]``, each with its next arrival ``time``."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray
    seed: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(column[indices] for column in self))

    @classmethod
    def joined(cls, parts: list[_PoissonProcesses]) -> _PoissonProcesses:
        return cls(*map(np.concatenate, zip(*parts)))


def shingle_bags(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted hashes of lowercased ``width``-word shingles, with duplicates, and the bag sizes.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words = TokenizedTexts.of(pc.utf8_lower(texts))
    padded_offsets = lengths_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = hash_strings(
        words.vocabulary
    )[words.codes]
    sizes = np.maximum(words.counts - width + 1, np.sign(words.counts))
    shingles = mix64(
        window_hashes(padded, width)[concat_ranges(padded_offsets[:-1], sizes)]
    )
    for start, end in pairwise(lengths_to_offsets(sizes).tolist()):
        shingles[start:end].sort()
    return shingles, sizes


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return each bag's signature: a hash identifying the earliest point in each slot. Empty bags get zeros."""
    bags = parent_indices(sizes)
    starts = run_starts(bags, shingles)
    bags = bags[starts]
    elements = shingles[starts]
    weights = np.diff(starts, append=len(shingles))

    times = np.full((len(sizes), num_slots), np.inf)
    signatures = np.zeros(times.shape, np.uint64)
    # About 90% of bags fill every slot within this time horizon. The rest are retried with the horizon doubled.
    horizon = num_slots * (np.log(num_slots) + 2.25) / np.maximum(sizes, 1)
    while len(bags):
        _update_slot_minima(
            _split_to_single_levels(
                _init_dyadic_processes(bags, elements, weights), horizon
            ),
            horizon,
            times,
            signatures,
        )
        unfinished = np.isinf(times).any(axis=1)[bags]
        bags = bags[unfinished]
        elements = elements[unfinished]
        weights = weights[unfinished]
        horizon = 2 * horizon
    return signatures


def pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of multiset intersection sizes between bags. Only off-diagonal entries are valid."""
    bags = parent_indices(sizes)
    occurrence = concat_ranges(
        0, np.diff(run_starts(bags, shingles), append=len(shingles))
    )
    # Numbering a shingle's occurrences turns the bags into sets with the same intersections.
    items = shingles + occurrence.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(items)
    doc_freq = np.diff(run_starts(items[order]), append=len(items))
    rows = bags[order[np.repeat(doc_freq > 1, doc_freq)]]
    columns = parent_indices(doc_freq[doc_freq > 1])

    intersections = np.zeros((len(sizes), len(sizes)))
    block_starts = run_starts(columns // max(1, _MATRIX_CELLS // len(sizes)))
    for start, end in pairwise([*block_starts.tolist(), len(columns)]):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += incidence @ incidence.T
    return intersections


def _init_dyadic_processes(
    bags: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> _PoissonProcesses:
    """Create the top-level processes for level ranges 1, 2, 3-4, 5-8 and so on, until each weight is covered."""
    parts, low, high = [], 0, 1
    while len(bags):
        seeds = mix64(elements + np.uint64(high))
        bounds = np.full(len(bags), low), np.full(len(bags), high)
        parts.append(
            _PoissonProcesses(
                bags, weights, *bounds, _sample_exponential(seeds) / (high - low), seeds
            )
        )
        remaining = weights > high
        bags = bags[remaining]
        elements = elements[remaining]
        weights = weights[remaining]
        low = high
        high = 2 * high
    return _PoissonProcesses.joined(parts)


def _split_to_single_levels(
    processes: _PoissonProcesses, horizon: np.ndarray
) -> _PoissonProcesses:
    """Bisect the processes down to single levels, pruning those above the weight or beyond the time horizon."""
    leaves = []
    while len(processes.bag):
        is_relevant = (processes.low < processes.weight) & (
            processes.time <= horizon[processes.bag]
        )
        is_leaf = processes.high - processes.low == 1
        leaves.append(processes.where(is_relevant & is_leaf))
        parents = processes.where(is_relevant & ~is_leaf)

        # One child inherits the parent's pending point. The other samples a later first arrival.
        half_width = (parents.high - parents.low) // 2
        inheriting_side = (mix64(parents.seed) & 1).astype(np.int64)
        children = []
        for side in (0, 1):
            low = parents.low + side * half_width
            seed = mix64(parents.seed + np.uint64(side + 1))
            time = (
                parents.time
                + (inheriting_side != side) * _sample_exponential(seed) / half_width
            )
            children.append(
                parents._replace(low=low, high=low + half_width, time=time, seed=seed)
            )
        processes = _PoissonProcesses.joined(children)
    return _PoissonProcesses.joined(leaves)


def _update_slot_minima(
    leaves: _PoissonProcesses,
    horizon: np.ndarray,
    times: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Simulate single-level processes up to the time horizon, recording each slot's earliest point in place."""
    num_slots = times.shape[1]
    times = times.reshape(-1)
    signatures = signatures.reshape(-1)
    bag = leaves.bag
    time = leaves.time
    seed = leaves.seed
    while len(bag):
        steps = (
            np.arange(
                min(num_slots, 1 + _POINTS_PER_STEP // len(bag)) + 1, dtype=np.uint64
            )[:, None]
            * GOLDEN_GAMMA
        )
        hashes = mix64(seed + steps[:-1])
        arrivals = np.cumsum(np.vstack([time, _sample_exponential(hashes)]), axis=0)
        in_horizon = arrivals <= horizon[bag]

        slot_indices = (bag * num_slots + (hashes % num_slots).astype(np.int64))[
            in_horizon[:-1]
        ]
        point_times = arrivals[:-1][in_horizon[:-1]]
        point_hashes = hashes[in_horizon[:-1]]
        np.minimum.at(times, slot_indices, point_times)
        is_earliest = times[slot_indices] == point_times
        signatures[slot_indices[is_earliest]] = point_hashes[is_earliest]
        bag = bag[in_horizon[-1]]
        time = arrivals[-1][in_horizon[-1]]
        seed = seed[in_horizon[-1]] + steps[-1]


def _sample_exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(((bits >> 11).view(np.int64) + 0.5) * 2.0**-53)
