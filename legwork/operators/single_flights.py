"""Split connecting trips into one row per flight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.layout import Layout, conform_to_layout
from legwork.operators.legs import value_at_slot


def split_connections(
    trips: DataFrame, layout: Layout, max_legs: int | None = None
) -> DataFrame:
    """Explode connecting trips into one row per leg, with the leg in the first slot. Does not shuffle.

    A trip is connecting if its first three airports are non-null; other trips pass through
    unchanged. If ``max_legs`` is set, each connecting trip produces exactly that many rows and any
    later legs are dropped. Otherwise, it produces one row per flight.
    """
    is_connecting = F.expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in layout.airports[:3])
    )
    slots = F.sequence(
        F.lit(1), F.when(is_connecting, max_legs or layout.slots).otherwise(1)
    )
    exploded = conform_to_layout(trips, layout).withColumn("_slot", F.explode(slots))
    if max_legs is None:
        exploded = exploded.where(
            ~is_connecting | value_at_slot(layout.flights, "_slot").isNotNull()
        )

    slot_exprs = {
        name: F.when(~is_connecting, F.col(name)) for name in layout.slot_columns
    }
    for columns in (
        layout.flights,
        layout.departures,
        layout.airports[:-1],
        layout.airports[1:],
    ):
        slot_exprs[columns[0]] = value_at_slot(columns, "_slot")
    return exploded.withColumns(slot_exprs).drop("_slot")
