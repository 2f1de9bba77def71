"""Per-key interval overlap and nearest-time lookups, using a sweep line instead of pairwise joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.operators.groups import SkewAwareGroups
from legwork.operators.rows import union_by_name
from legwork.operators.running import running_max, reverse_running_min, lag_value


def find_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], owner: str, start: str, end: str, tie: str
) -> DataFrame:
    """Return spans that overlap a span with the same key and a different non-null ``owner``.

    Bounds are inclusive, and ``start``, ``owner`` and ``tie`` must uniquely identify a span within its key.
    In start order, each span is intersected with the preceding span that ends latest, if their owners
    differ. These overlaps cover exactly the times with two or more owners, so a span is returned
    if it intersects either the latest overlap so far or the next one.
    """
    prior_span = F.col("_rival")
    overlaps_prior = (prior_span[owner] != F.col(owner)) & (
        prior_span[end] >= F.col(start)
    )
    scanned_groups = (
        SkewAwareGroups.of(spans, keys)
        .order_by(start, owner, tie)
        .scan(_furthest=running_max(F.struct(end, owner)))
        .scan(_rival=lag_value("_furthest"))
        .scan(
            _contested_until=running_max(
                F.when(overlaps_prior, F.least(prior_span[end], F.col(end)))
            ),
            _next_contest=reverse_running_min(F.when(overlaps_prior, F.col(start))),
        )
    )
    has_overlap = (F.col("_contested_until") >= F.col(start)) | (
        F.col("_next_contest") <= F.col(end)
    )
    return scanned_groups.rows().where(has_overlap).select(*spans.columns)


def with_nearest_time(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the nearest ``time_col`` value in ``lookup_df`` with matching ``keys``.

    Ties resolve to the earlier time. The column is null if there is no match.
    """
    lookup_times = lookup_df.select(*keys, time_col, F.col(time_col).alias("_known"))
    # The hash is only a tiebreaker, so that many rows with the same key and time can be split across blocks.
    probe_df = df.withColumn("_spread", F.xxhash64(*df.columns))
    scanned_groups = (
        SkewAwareGroups.of(union_by_name([probe_df, lookup_times]), keys)
        .order_by(time_col, "_spread")
        .scan(_earlier=running_max("_known"), _later=reverse_running_min("_known"))
    )
    current = F.col(time_col)
    earlier = F.col("_earlier")
    later = F.col("_later")
    nearest = F.when(
        earlier.isNull() | (later - current < current - earlier), later
    ).otherwise(earlier)
    return (
        scanned_groups.rows()
        .where(F.col("_spread").isNotNull())
        .select(*df.columns, nearest.alias(output_col))
    )
