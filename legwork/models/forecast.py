"""Forecast each airport's weekly departures.

Per-airport series are too noisy to estimate trend and seasonality, so both are fitted to network-wide
weekly totals. Each airport's forecast is its historical share of that curve, times a seasonal factor
from the same weeks of earlier years. The factor is shrunk towards 1 for low-volume airports.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.airports import known_airport
from legwork.operators.trips import extract_deduped_legs
from legwork.rules import BOOKING_RULES
from legwork.sources.tables import read_input
from legwork.workspace import stage

FIRST_WEEK = date(2025, 6, 30)
HISTORY_WEEKS = 130
FORECAST_WEEKS = 13

_WEEKS_PER_YEAR = 365.25 / 7
_HARMONICS = 2
_IRLS_ITERATIONS = 20
# Shrinkage prior: an airport's own seasonality gets 50% weight at this many expected in-season legs.
_PRIOR_LEGS = 3000


def forecast_departures(
    legs: DataFrame,
    first_week: date = FIRST_WEEK,
    history: int = HISTORY_WEEKS,
    horizon: int = FORECAST_WEEKS,
) -> DataFrame:
    """Return actual and forecast leg counts per origin for the ``horizon`` weeks from ``first_week``.

    Only the preceding ``history`` weeks are used for training, and origins absent from them are excluded.
    """
    week, count = F.col("week"), F.col("count")
    week_index = (
        F.floor(F.datediff("departure", F.lit(first_week)) / 7)
        .cast("int")
        .alias("week")
    )
    departures = legs.select(
        known_airport("origin").alias("origin"), week_index
    ).dropna()
    weekly_counts = stage(
        departures.where(week.between(-history, horizon - 1))
        .groupBy("origin", "week")
        .count()
    )

    totals = np.zeros(history)
    for week_offset, total in (
        weekly_counts.where(week < 0).groupBy(week).sum("count").collect()
    ):
        totals[week_offset] = total
    weeks = np.arange(-history, horizon)
    curve = _fit_seasonal_trend(weeks, totals)
    season_weeks = [
        int(week_offset)
        for week_offset in weeks[:history]
        if week_offset % 52 < horizon
    ]

    # Each map holds one origin's forecast weeks, so it has at most ``horizon`` entries.
    origin_stats = weekly_counts.groupBy("origin").agg(
        F.sum(F.when(week < 0, count)).alias("in_history"),
        F.sum(F.when(week.isin(season_weeks), count).otherwise(0)).alias("in_season"),
        F.map_from_entries(
            F.collect_list(F.when(week >= 0, F.struct(week, count)))
        ).alias("actual"),
    )
    share = F.col("in_history") / max(totals.sum(), 1.0)
    seasonal_factor = (F.col("in_season") + _PRIOR_LEGS) / (
        share * totals[season_weeks].sum() + _PRIOR_LEGS
    )
    network_forecast = F.posexplode(F.lit(curve[history:].tolist())).alias(
        "week", "network_legs"
    )
    return (
        origin_stats.where(F.col("in_history") > 0)
        .select("*", network_forecast)
        .select(
            "origin",
            F.date_add(F.lit(first_week), week * 7).alias("week_start"),
            F.coalesce(F.try_element_at("actual", week), F.lit(0)).alias("actual_legs"),
            (F.col("network_legs") * share * seasonal_factor).alias("forecast_legs"),
        )
    )


def forecast_airport_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airport's departures for the 13 weeks from 2025-06-30, using the preceding 130 weeks."""
    return forecast_departures(
        extract_deduped_legs(read_input(spark, data_dir, "bookings"), BOOKING_RULES)
    )


def _fit_seasonal_trend(weeks: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Fit trend and yearly seasonality to the ``totals`` of the leading ``weeks``, and predict all weeks.

    The regression is in log space with Huber weights, so that outlier weeks, such as the first of a
    dataset, do not bias the trend. The curve is then rescaled to match the last year's total.
    """
    years = weeks / _WEEKS_PER_YEAR
    fourier_terms = [
        fn(2 * np.pi * order * years)
        for order in range(1, _HARMONICS + 1)
        for fn in (np.sin, np.cos)
    ]
    features = np.column_stack([np.ones_like(years), years, *fourier_terms])
    active_weeks = np.flatnonzero(totals)
    if len(active_weeks) < _WEEKS_PER_YEAR * 1.25:
        # Trend and seasonality cannot be separated without observations a year apart.
        return np.full(
            len(weeks), totals[active_weeks[0] :].mean() if len(active_weeks) else 0.0
        )

    train_features = features[active_weeks]
    log_totals = np.log(totals[active_weeks])
    weights = np.ones(len(active_weeks))
    for _ in range(_IRLS_ITERATIONS):
        coefficients, *_ = np.linalg.lstsq(
            train_features * weights[:, None], log_totals * weights
        )
        abs_residuals = np.abs(log_totals - train_features @ coefficients)
        huber_threshold = max(2 * np.median(abs_residuals), 1e-9)
        weights = np.sqrt(huber_threshold / np.maximum(abs_residuals, huber_threshold))
    curve = np.exp(features @ coefficients)
    last_year = slice(len(totals) - 52, len(totals))
    return curve * totals[last_year].sum() / curve[last_year].sum()
