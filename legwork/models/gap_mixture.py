"""Learn the gap threshold between connections and stays, as an alternative to a fixed limit.

Log gaps are modelled as a two-component Gaussian mixture. Spark aggregates all gaps into at most a
thousand narrow bins, each with a count, mean and variance. Expectation maximisation (EM) then runs
on those statistics from multiple initialisations, without another pass over the data.
"""

from __future__ import annotations

import math
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.operators.trips import compute_departure_gaps
from legwork.rules import BOOKING_RULES
from legwork.sources.tables import read_input, create_local_df

# Shorter gaps come from rescheduled duplicates of a leg, and longer ones from an incorrect year.
VALID_GAP_HOURS = (1, 8760)
MIN_SD = 0.1

_BIN_WIDTH = MIN_SD / 10
_TOLERANCE = 1e-8
_MAX_ITERATIONS = 500
_RESULT_SCHEMA = (
    "gaps bigint, short_weight double, short_mean double, short_sd double, "
    "long_mean double, long_sd double, threshold_hours double"
)


class GaussianMixture(NamedTuple):
    """A two-component Gaussian mixture over log hours."""

    short_weight: float
    short_mean: float
    short_sd: float
    long_mean: float
    long_sd: float

    def threshold_hours(self) -> float | None:
        """Return the gap between the two means at which a connection and a stay are equally likely, or None."""
        low, high = self.short_mean, self.long_mean
        if self._odds_of_short(low) < 0 or self._odds_of_short(high) > 0:
            return None
        while high - low > 1e-13:
            middle = (low + high) / 2
            low, high = (
                (middle, high) if self._odds_of_short(middle) > 0 else (low, middle)
            )
        return math.exp(low)

    def _odds_of_short(self, log_hours: float) -> float:
        short_log_pdf = _log_density(
            self.short_weight, self.short_sd, (log_hours - self.short_mean) ** 2
        )
        return short_log_pdf - _log_density(
            1 - self.short_weight, self.long_sd, (log_hours - self.long_mean) ** 2
        )


def fit_gap_mixture(gaps: DataFrame) -> DataFrame:
    """Return one row with the count of valid ``gap_hours``, the best-fitting mixture and its threshold.

    With fewer than two distinct gaps there is nothing to fit, so only the count is populated.
    """
    hours = F.col("gap_hours")
    log_hours = F.ln(hours)
    bins = gaps.where(hours.between(*VALID_GAP_HOURS)).groupBy(
        F.floor(log_hours / _BIN_WIDTH)
    )
    bin_stats_df = bins.agg(
        F.count("*"),
        F.avg(log_hours),
        F.var_pop(log_hours),
        F.min(hours) < F.max(hours),
    )
    bin_stats = sorted(bin_stats_df.collect())
    _, counts, means, variances, has_variation = (
        np.array(bin_stats, dtype=float).reshape(-1, 5).T
    )

    if len(bin_stats) > 1:
        mixture = _fit_best_mixture(counts / counts.sum(), means, variances)
    elif has_variation.any():
        mixture = GaussianMixture(0.5, means[0], MIN_SD, means[0], MIN_SD)
    else:
        return create_local_df(
            gaps.sparkSession, [(int(counts.sum()), *[None] * 6)], _RESULT_SCHEMA
        )
    return create_local_df(
        gaps.sparkSession,
        [(int(counts.sum()), *mixture, mixture.threshold_hours())],
        _RESULT_SCHEMA,
    )


def learn_trip_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trip gap threshold from the departures in ``bookings``."""
    return fit_gap_mixture(
        compute_departure_gaps(read_input(spark, data_dir, "bookings"), BOOKING_RULES)
    )


def _log_density(weight, sd, squared_distance):
    return np.log(weight / (sd * math.sqrt(2 * math.pi))) - squared_distance / (
        2 * sd**2
    )


def _fit_best_mixture(
    bin_weights: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> GaussianMixture:
    """Return the best EM fit, initialising one component on each decile range and the largest and outermost bins."""
    deciles = np.unique(
        means[np.searchsorted(np.cumsum(bin_weights), np.linspace(0, 0.9, 10))]
    )
    range_masks = [
        (means >= low) & (means < high) for low, high in combinations(deciles, 2)
    ]
    peak_masks = [
        np.abs(means - means[index]) <= 2 * MIN_SD
        for index in (*np.argsort(-bin_weights)[:8], 0, -1)
    ]
    init_masks = [
        mask
        for mask in (*range_masks, *peak_masks, means == means[0])
        if not mask.all()
    ]
    return max(_run_em(bin_weights, means, variances, mask) for mask in init_masks)[1]


def _run_em(
    bin_weights: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    init_mask: np.ndarray,
) -> tuple[float, GaussianMixture]:
    """Run EM from the bin assignment in ``init_mask`` and return the mean log-likelihood and the mixture."""
    responsibilities = np.array([init_mask, ~init_mask], dtype=float)
    log_likelihood = -math.inf
    for _ in range(_MAX_ITERATIONS):
        mass = responsibilities * bin_weights
        weights = np.maximum(mass.sum(axis=1, keepdims=True), 1e-15)
        component_means = (mass * means).sum(axis=1, keepdims=True) / weights
        squared_distances = (means - component_means) ** 2 + variances
        sds = np.maximum(
            np.sqrt((mass * squared_distances).sum(axis=1, keepdims=True) / weights),
            MIN_SD,
        )

        log_densities = _log_density(weights, sds, squared_distances)
        log_mixture_density = np.logaddexp(*log_densities)
        responsibilities = np.exp(log_densities - log_mixture_density)
        prev_log_likelihood = log_likelihood
        log_likelihood = float(bin_weights @ log_mixture_density)
        if log_likelihood - prev_log_likelihood < _TOLERANCE:
            break
    short, long = np.argsort(component_means[:, 0])
    params = (
        weights[short],
        component_means[short],
        sds[short],
        component_means[long],
        sds[long],
    )
    return log_likelihood, GaussianMixture(*(param.item() for param in params))
