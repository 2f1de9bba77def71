"""Pivot legs back into the slot columns of a wide row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.layout import Layout

LEG_FIELDS = ("flight", "departure", "origin", "destination")


def with_leg_struct(legs: DataFrame, fields: Sequence[str] = LEG_FIELDS) -> DataFrame:
    """Add the ``leg`` struct column that :func:`collect_legs_by_position` aggregates."""
    return legs.withColumn("leg", F.struct(*fields))


def collect_legs_by_position(position_col: str, layout: Layout) -> Column:
    """Aggregate a group's ``leg`` structs into an array with one element per slot, by their unique ``position_col``.

    The aggregation buffer has a fixed size regardless of group size; legs positioned beyond the
    last slot are ignored.
    """
    slot_exprs = [
        f"any_value(if({position_col} = {slot}, leg, null), true)"
        for slot in range(1, layout.slots + 1)
    ]
    return F.expr(f"array({', '.join(slot_exprs)})")


def chained_slots(legs: str, layout: Layout) -> list[Column]:
    """Build slot columns from the ``legs`` array; the airports are the first origin, then each leg's destination."""
    return [
        *_leg_field_columns(legs, "flight", layout.flights),
        *_leg_field_columns(legs, "departure", layout.departures),
        *_leg_field_columns(legs, "origin", layout.airports[:1]),
        *_leg_field_columns(legs, "destination", layout.airports[1:]),
    ]


def origin_slots(legs: str, layout: Layout) -> list[Column]:
    """Build slot columns from the ``legs`` array; the airports are each leg's origin, so the last one is null."""
    return [
        *_leg_field_columns(legs, "flight", layout.flights),
        *_leg_field_columns(legs, "departure", layout.departures),
        *_leg_field_columns(legs, "origin", layout.airports),
    ]


def _leg_field_columns(legs: str, field: str, columns: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"get({legs}, {index}).{field} AS `{name}`")
        for index, name in enumerate(columns)
    ]
