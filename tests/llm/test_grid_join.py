"""Test the epsilon grid order join against the full cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from legwork.llm.grid_join import (
    GridJoin,
    link_embeddings,
    find_candidate_intervals,
    find_candidate_points,
)
from legwork.sources.tables import create_local_df
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def cluster_brute_force(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], i == component_ids[i])
        for i in range(len(vectors))
    ]


@pytest.mark.parametrize(
    "join",
    [GridJoin(), GridJoin(block_vectors=40, fan_out=4, grid_axes=3)],
    ids=["one block", "tree"],
)
def test_neighbor_counts_and_components_match_brute_force(spark, join):
    rng = np.random.default_rng(0)
    samples = rng.normal(size=(700, 12)) * [3, 3, 3, *[0.5] * 9]
    vectors = rng.permutation(
        np.vstack(
            [
                samples,
                samples[:1] + rng.normal(0, 0.2, (300, 12)),
                *[samples[1:4]] * 100,
            ]
        )
    )
    result = link_embeddings(
        create_local_df(spark, enumerate(vectors.tolist()), SCHEMA), join
    )
    assert collect_sorted_tuples(result) == cluster_brute_force(vectors)


def test_prunes_distant_intervals():
    points = np.linspace(0, 64, 1 << 15)[:, None]
    full_range = slice(0, 1 << 15)
    assert {
        (right.start - left.start)
        for left, right in find_candidate_intervals(points, full_range, full_range, 0.5)
    } == {0, 512}


@pytest.mark.parametrize("epsilon", [1e-6, 0.3])
def test_prunes_distant_points_and_keeps_points_at_epsilon(epsilon):
    directions = np.random.default_rng(0).normal(size=(2100, 16))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    points = 0.7 * directions[:2000]
    points[1900:] = points[:100] + epsilon * directions[2000:]
    left_indices, right_indices = zip(
        *find_candidate_points(points, slice(0, 1000), slice(1000, 2000), epsilon)
    )
    assert np.concatenate([*left_indices, *right_indices]).tolist() == [
        *range(100),
        *range(1900, 2000),
    ]


def test_handles_edge_case_vectors(spark):
    isolated = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, math.inf],
        [-1, 0],
        [1, 0, 0],
    ]
    near, far = (
        [math.cos(angle), math.sin(angle)]
        for angle in (math.acos(0.95) - 1e-9, -math.acos(0.95) - 1e-9)
    )
    rows = [
        *enumerate([*isolated, far]),
        (20, [1e300, 0]),
        (21, [1e-300, 0]),
        (22, near),
        *[(30, [0, 1])] * 2,
        (None, [1, 0]),
    ]
    assert collect_sorted_tuples(
        link_embeddings(with_conflicting_columns(create_local_df(spark, rows, SCHEMA)))
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(isolated) + 1)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        *[(30, 1, 30, True)] * 2,
        (None, 0, None, True),
    ]
