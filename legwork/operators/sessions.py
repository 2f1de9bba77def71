"""Split timestamped rows into sessions based on the gap between consecutive rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.operators.groups import SkewAwareGroups
from legwork.operators.running import running_max, row_number, lag_value, running_sum
from legwork.rules import GapRule


def sessionize(
    groups: SkewAwareGroups,
    time_col: str,
    gap: GapRule,
    stretch: str = "trip_no",
    place: str = "leg_no",
) -> SkewAwareGroups:
    """Add a session number per key (``stretch``) and a row number per session (``place``), both 1-based.

    Rows are processed in the sort order of ``groups``, which need not be chronological. Also adds
    ``previous_<time_col>``, the previous row's timestamp, even across session boundaries.
    """
    previous_time_col = f"previous_{time_col}"
    is_session_start = gap.starts_trip(F.col(previous_time_col), F.col(time_col))
    position_in_session = F.col("_position") - F.col("_start") + 1
    return (
        groups.scan(
            **{previous_time_col: lag_value(time_col), "_position": row_number()}
        )
        .scan(
            **{
                stretch: running_sum(is_session_start.cast("int")),
                "_start": running_max(F.when(is_session_start, F.col("_position"))),
            }
        )
        .transform(
            lambda df: df.withColumn(place, position_in_session).drop(
                "_position", "_start"
            )
        )
    )


def aggregate_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: GapRule,
    aggregates: Sequence[Column],
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Sessionize chronologically and return ``session_no`` and ``aggregates`` for each key and session.

    Rows with a null timestamp are ignored. Rows are deduplicated by key and timestamp, keeping the
    first when ordered by ``prefer``.
    """
    deduped = SkewAwareGroups.of(
        df.where(F.col(time_col).isNotNull()), keys
    ).keep_first(time_col, prefer or [time_col])
    sessions = sessionize(
        deduped.order_by(time_col), time_col, gap, stretch="session_no", place="_place"
    )
    return sessions.aggregate(["session_no"], *aggregates)
