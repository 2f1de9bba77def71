"""Exact quantiles per key without collecting a key's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.operators.groups import SkewAwareGroups
from legwork.operators.running import reverse_running_sum, running_sum
from legwork.workspace import stage


def describe_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute the ``count``, ``mean`` and named ``quantiles`` of the non-null values for each key.

    Quantile q of n values is the value at rank ceil(q * n). Spark's exact percentiles buffer all of
    a key's values in one task, so this uses cumulative counts of the distinct values instead.
    """
    counts = stage(
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_weight"))
    )
    weight = F.col("_weight")
    cumulative_count = F.col("_so_far")
    total = cumulative_count + F.col("_from_here") - weight
    quantile_exprs = [
        F.min(
            F.when(
                cumulative_count * quantile.denominator >= total * quantile.numerator,
                F.col(value_col),
            )
        ).alias(name)
        for name, quantile in quantiles.items()
    ]
    mean = F.sum(F.col(value_col) * weight) / F.sum(weight)
    scanned = (
        SkewAwareGroups.of(counts, keys)
        .order_by(value_col)
        .scan(_so_far=running_sum(weight), _from_here=reverse_running_sum(weight))
    )
    return scanned.aggregate(
        [], F.sum(weight).alias("count"), mean.alias("mean"), *quantile_exprs
    )
