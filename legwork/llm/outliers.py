"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

A group's estimate is the mean and covariance of the fixed-size subset of its vectors with the
smallest covariance determinant. It is initialised from the medians and refined with concentration
steps, or C-steps (Rousseeuw and Van Driessen, 1999): select the vectors closest to the current
estimate and refit. A variance floor keeps the covariance matrix non-singular when most vectors have
the same value in a dimension, as in the regularised MCD of Boudt et al. (2020).

Each step is a single aggregation. Vectors are pre-aggregated by group and narrow distance bin
(*shell*) before the shuffle, so a task receives only a few hundred shells per group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.batches import from_lists, map_groups
from legwork.operators.joins import lookup_join
from legwork.workspace import stage

_SHELLS_PER_LOG_UNIT = 25
_ESTIMATE_SCHEMA = "group long, centre array<double>, whitening array<double>, log_determinant double, gain double"


def fit_robust_estimates(
    df: DataFrame,
    floors: Sequence[float],
    support: float,
    max_steps: int = 10,
    tolerance: float = 0.05,
) -> DataFrame:
    """Estimate the ``centre`` and flattened ``whitening`` matrix of the ``vector`` column for each ``group``.

    ``floors`` gives the minimum standard deviation per dimension, and ``support`` is the fraction of
    each group used for the estimate. Stops after ``max_steps``, or once no log-determinant decreases
    by more than ``tolerance``.
    """
    dim = len(floors)
    sums = [f"sum(vector[{i}])" for i in range(dim)]
    products = [
        f"sum(vector[{i}] * vector[{j}])" for i, j in zip(*np.tril_indices(dim))
    ]
    moments = F.expr(f"array(double(count(*)), {', '.join(sums + products)})").alias(
        "moments"
    )
    shell = F.floor(
        F.log1p(squared_mahalanobis_distance(dim)) * _SHELLS_PER_LOG_UNIT
    ).alias("shell")

    estimates = stage(_compute_initial_estimates(df, floors))
    for _ in range(max_steps):
        shells = (
            lookup_join(df, estimates, ["group"])
            .groupBy("group", "log_determinant", shell)
            .agg(moments)
        )
        estimates = stage(
            map_groups(
                shells,
                ["group"],
                _concentration_step,
                _ESTIMATE_SCHEMA,
                np.array(floors),
                support,
            )
        )
        if estimates.where(F.col("gain") > tolerance).isEmpty():
            break
    return estimates.select("group", "centre", "whitening")


def squared_mahalanobis_distance(dim: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector``, using the row's ``centre`` and ``whitening``."""
    whitened = [
        " + ".join(
            f"whitening[{i * dim + j}] * (vector[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(dim)
    ]
    return reduce(add, (F.pow(F.expr(component), 2) for component in whitened))


def chi_squared_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty (1931) normal approximation to the cube root of chi-squared divided by ``dof``."""
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _compute_initial_estimates(df: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Initialise each dimension's centre from its median and its scale from the distance to the nearer quartile."""
    quartiles = [
        F.percentile_approx(F.col("vector")[i], [0.25, 0.5, 0.75], 1000)
        for i in range(len(floors))
    ]
    summary = df.groupBy("group").agg(F.array(*quartiles).alias("quartiles"))
    stddevs = F.transform(
        "quartiles",
        lambda q: F.least(q[1] - q[0], q[2] - q[1]) / NormalDist().inv_cdf(0.75),
    )
    scales = F.zip_with(
        stddevs, F.lit(list(floors)), lambda stddev, floor: 1 / F.hypot(stddev, floor)
    )
    diagonal = F.flatten(
        F.transform(
            scales, lambda scale: F.array_prepend(F.lit([0.0] * len(floors)), scale)
        )
    )
    return summary.select(
        "group",
        F.transform("quartiles", lambda q: q[1]).alias("centre"),
        F.slice(diagonal, 1, len(floors) ** 2).alias("whitening"),
        F.lit(math.inf).alias("log_determinant"),
    )


def _concentration_step(
    shells: pa.Table, floors: np.ndarray, support: float
) -> pa.Table:
    """Refit a group's estimate on its innermost shells, giving the boundary shell a fractional weight."""
    dim = len(floors)
    moments = from_lists(shells.sort_by("shell")["moments"])[0].reshape(len(shells), -1)
    counts = moments[:, 0]
    weights = np.clip(
        (support * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
    )
    means = weights @ moments[:, 1:] / (weights @ counts)

    centre = means[:dim]
    second_moments = np.zeros((dim, dim))
    second_moments[np.tril_indices(dim)] = second_moments.T[np.tril_indices(dim)] = (
        means[dim:]
    )
    # Consistency correction: truncating a normal distribution to its central fraction scales variance by this factor.
    variance_ratio = (
        _wilson_hilferty_distribution(dim + 2).cdf(
            math.cbrt(chi_squared_quantile(support, dim) / (dim + 2))
        )
        / support
    )
    cholesky = np.linalg.cholesky(
        (second_moments - np.outer(centre, centre)) / variance_ratio
        + np.diag(floors**2)
    )
    log_determinant = 2 * np.log(np.diag(cholesky)).sum()
    return pa.table(
        {
            "group": shells["group"][:1],
            "centre": [centre],
            "whitening": [np.linalg.inv(cholesky).ravel()],
            "log_determinant": [log_determinant],
            "gain": [shells["log_determinant"][0].as_py() - log_determinant],
        }
    )
