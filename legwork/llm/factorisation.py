"""A factorisation machine (Rendle, 2010) for binary classification, trained by parameter averaging over shards."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from legwork.llm.batches import from_lists, map_groups, to_lists

_SHARD_ROWS = 4000
_BATCH_ROWS = 32
_STEPS_PER_PASS = 250
_STEPS_PER_EPOCH = 0.2
_REGULARIZATION = 1e-4


class SparseRows(NamedTuple):
    """Sparse rows stored as flattened feature indices and values. Every row must be non-empty."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class FactorisationMachine:
    """Binary classifier whose ``parameters`` hold linear weights in row 0 and latent factors in the other rows.

    The interaction weight of two features is the dot product of their factors. A constant feature serves as the bias.
    """

    parameters: np.ndarray

    @classmethod
    def fit(
        cls, train_df: DataFrame, num_features: int, rank: int, num_passes: int
    ) -> FactorisationMachine:
        """Train on ``features``, ``values`` and ``label``, sharding and ordering rows by the hash column ``draw``.

        Each pass trains independently on shards of a few thousand rows, then averages their
        parameters (McDonald, Hall and Mann, 2010). With no training data, all scores are 0.5.
        """
        num_shards = math.ceil(train_df.count() / _SHARD_ROWS)
        parameters = np.zeros((1 + rank, num_features), np.float32)
        if not num_shards:
            return cls(parameters)
        parameters[1:] = np.random.default_rng(0).normal(0, 0.01, (rank, num_features))
        sharded_df = train_df.withColumn("shard", F.pmod("draw", num_shards))
        for seed in range(num_passes):
            shard_models = map_groups(
                sharded_df,
                ["shard"],
                _train_shard,
                "parameters array<float>",
                parameters,
                seed,
            ).toArrow()
            parameters = from_lists(shard_models["parameters"])[0].reshape(
                -1, *parameters.shape
            )
            parameters = parameters.mean(axis=0, dtype=np.float64).astype(np.float32)
        return cls(parameters)

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.margins(rows)[0])

    def margins(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and its value-weighted sums of latent factors.

        The pairwise interaction term equals (square of the sum - sum of squares) / 2,
        so the cost is linear in the number of features in the row.
        """
        starts = lengths_to_offsets(rows.lengths)[:-1]
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, starts, axis=1, dtype=np.float64)
        sum_squares = np.add.reduceat(terms[1:] ** 2, starts, axis=1, dtype=np.float64)
        return sums[0] + (sums[1:] ** 2 - sum_squares).sum(axis=0) / 2, sums[1:]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features in ``rows`` and the gradient of the mean logistic loss for their parameters."""
        margins, sums = self.margins(rows)
        row_ids = parent_indices(rows.lengths)
        weight_grad = ((_sigmoid(margins) - labels) / len(labels))[
            row_ids
        ] * rows.values
        factor_grads = weight_grad * (
            sums[:, row_ids]
            - self.parameters[1:].take(rows.features, axis=1) * rows.values
        )
        active, inverse = np.unique(rows.features, return_inverse=True)
        return active, np.array(
            [np.bincount(inverse, grad) for grad in (weight_grad, *factor_grads)]
        )


def _train_shard(shard: pa.Table, parameters: np.ndarray, seed: int) -> pa.Table:
    """Run mini-batch AdaGrad on one shard (learning rate ``_STEPS_PER_EPOCH``) and return the updated parameters."""
    shard = shard.sort_by("draw")
    (features, lengths), (values, _) = from_lists(shard["features"]), from_lists(
        shard["values"]
    )
    labels = shard["label"].to_numpy()
    offsets = lengths_to_offsets(lengths)
    model = FactorisationMachine(parameters.copy())
    grad_sq_sum = np.full(parameters.shape, 1e-4)
    order = np.random.default_rng(seed).permutation(len(shard))
    for batch in np.resize(order, (_STEPS_PER_PASS, min(_BATCH_ROWS, len(shard)))):
        indices = concat_ranges(offsets[batch], lengths[batch])
        active, gradient = model.gradient(
            SparseRows(features[indices], values[indices], lengths[batch]),
            labels[batch],
        )
        gradient += _REGULARIZATION * model.parameters[:, active]
        grad_sq_sum[:, active] += gradient**2
        model.parameters[:, active] -= (
            _STEPS_PER_EPOCH * gradient / np.sqrt(grad_sq_sum[:, active])
        )
    return pa.table(
        {"parameters": to_lists(model.parameters.ravel(), np.array([parameters.size]))}
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
