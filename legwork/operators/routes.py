"""Build routes: sequences of legs on adjacent days, with departure dates and origin airports only.

Unlike trips, routes keep the ticket number and never merge the rows of a passenger.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions import flights
from legwork.functions.text import trim_white_space, upper
from legwork.functions.times import (
    BOOKING_YEARS,
    Years,
    coerce_timestamp,
    is_in_year_range,
    nullify_outside_years,
)
from legwork.layout import BOOKING, ROW_ID, Layout, conform_to_layout
from legwork.operators.groups import SkewAwareGroups
from legwork.operators.legs import departure_type, slot_array, unpivot_slots
from legwork.operators.pivot import (
    collect_legs_by_position,
    origin_slots,
    with_leg_struct,
)
from legwork.operators.rows import (
    merge_counts,
    with_columns_evaluated_once,
    top_n_per_key,
)
from legwork.operators.sessions import sessionize
from legwork.rules import GapRule
from legwork.workspace import stage

_LEGS = "_legs"
_ADJACENT_DAYS_GAP = GapRule(hours=24)


def calendar_day_routes(
    rows: DataFrame, layout: Layout = BOOKING, years: Years = BOOKING_YEARS
) -> DataFrame:
    """Split each row into routes where consecutive legs are more than one calendar day apart.

    Skips flights ending in 000, duplicate slots and slots without a valid departure. Each route is
    deduplicated by flight and date. Does not shuffle.
    """
    return _split_rows_into_routes(
        _calendar_day_legs(conform_to_layout(rows, layout), layout, years),
        layout,
        _are_days_adjacent,
    )


def elapsed_time_routes(
    rows: DataFrame, layout: Layout = BOOKING, years: Years = BOOKING_YEARS
) -> DataFrame:
    """Split each row into routes by the whole days elapsed between legs. Does not shuffle.

    A leg continues the route if it departs at most 24 hours before and less than 48 hours after the
    previous leg. A leg without a valid departure is dropped but still ends the route. All-zero
    flights are skipped, and values that are not plain flight numbers are left unchanged.
    """
    routes = _split_rows_into_routes(
        _elapsed_time_legs(conform_to_layout(rows, layout), layout, years),
        layout,
        _are_times_adjacent,
    )
    return routes.withColumns(
        {name: F.col(name).cast("date") for name in layout.departures}
    )


def whole_booking_routes(
    rows: DataFrame, layout: Layout = BOOKING, drop_padding: bool = True
) -> DataFrame:
    """Return one row per ticket header and run of consecutive travel days across its whole booking.

    Flight numbers are unchanged, except that ``drop_padding`` strips leading zeros. Flights ending
    in 000 are skipped. Any year is accepted and duplicate legs are retained. Legs are ordered by
    date, slot and row ID, with leg content as the tiebreaker if the source has no row ID.
    """
    booking_key = layout.passenger[0]
    order = ["departure", "slot", ROW_ID if ROW_ID in rows.columns else "leg"]
    route_keys = [booking_key, "run_no", "header"]

    def extract_dated_legs(df: DataFrame) -> DataFrame:
        raw_flight = F.col("raw_flight")
        slots = unpivot_slots(df, layout).where(
            raw_flight.isNotNull() & ~flights.has_placeholder_suffix(raw_flight)
        )
        day = coerce_timestamp(F.col("raw_departure"), departure_type(df, layout)).cast(
            "date"
        )
        legs = with_columns_evaluated_once(
            slots,
            flight=(
                flights.strip_zero_padding(raw_flight) if drop_padding else raw_flight
            ),
            departure=day,
        )
        dated_legs = legs.where(F.col("departure").isNotNull()).withColumn(
            "header", F.struct(*layout.header)
        )
        return with_leg_struct(dated_legs, ["flight", "departure", "origin"])

    def pivot_routes(legs: DataFrame) -> DataFrame:
        ranked_legs = top_n_per_key(legs, route_keys, order, layout.slots, "place")
        routes = ranked_legs.groupBy(*route_keys).agg(
            collect_legs_by_position("place", layout).alias(_LEGS)
        )
        return routes.select("header.*", *origin_slots(_LEGS, layout))

    legs = SkewAwareGroups.of(conform_to_layout(rows, layout), [booking_key]).transform(
        extract_dated_legs
    )
    ordered = legs.select(*dict.fromkeys([*order, "header", "leg"])).order_by(*order)
    return (
        sessionize(ordered, "departure", _ADJACENT_DAYS_GAP, stretch="run_no")
        .transform(pivot_routes)
        .rows()
    )


def count_routes(
    rows: DataFrame, layout: Layout = BOOKING, years: Years = BOOKING_YEARS
) -> DataFrame:
    """Count routes per passenger under each of the three rules without building them. Reads ``rows`` once."""
    rows = conform_to_layout(rows, layout)
    booking_key = layout.passenger[0]
    data_type = departure_type(rows, layout)
    flight_legs = F.filter(
        slot_array(layout),
        lambda leg: leg.flight.isNotNull()
        & ~flights.has_placeholder_suffix(leg.flight),
    )
    days = F.transform(
        flight_legs, lambda leg: coerce_timestamp(leg.departure, data_type).cast("date")
    )
    rows = _calendar_day_legs(rows, layout, years).withColumn(
        "calendar_day_routes", _count_routes_in_row(_are_days_adjacent)
    )
    rows = _elapsed_time_legs(rows, layout, years).withColumn(
        "elapsed_time_routes", _count_routes_in_row(_are_times_adjacent)
    )
    route_count_cols = "calendar_day_routes", "elapsed_time_routes"
    summaries = stage(
        rows.select(
            *layout.header, *route_count_cols, F.array_distinct(days).alias("days")
        )
    )

    travel_days = SkewAwareGroups.of(summaries, [booking_key]).select(
        F.struct(*layout.header).alias("header"), "days"
    )
    travel_days = travel_days.transform(
        lambda df: df.withColumn("day", F.explode(F.array_compact("days")))
    )
    ordered = (
        travel_days.select("header", "day")
        .transform(lambda df: df.distinct())
        .order_by("day", "header")
    )
    runs = sessionize(ordered, "day", _ADJACENT_DAYS_GAP, stretch="run_no")
    runs = runs.aggregate(
        ["header"], F.count_distinct("run_no").alias("whole_booking_routes")
    )
    booking_counts = runs.select(
        *(f"header.{name}" for name in layout.passenger), "whole_booking_routes"
    )
    return merge_counts(
        [summaries.select(*layout.passenger, *route_count_cols), booking_counts],
        layout.passenger,
    )


def _calendar_day_legs(rows: DataFrame, layout: Layout, years: Years) -> DataFrame:
    data_type = departure_type(rows, layout)

    def normalize_flight(leg: Column) -> Column:
        return _build_leg_struct(
            leg, upper(trim_white_space(leg.flight)), leg.departure
        )

    def clean_leg(leg: Column) -> Column:
        return _build_leg_struct(
            leg,
            flights.strip_zero_padding(leg.flight),
            coerce_timestamp(leg.departure, data_type).cast("date"),
        )

    flight_legs = F.filter(
        F.transform(_non_empty_slots(layout), normalize_flight),
        lambda leg: (leg.flight != "") & ~flights.has_placeholder_suffix(leg.flight),
    )
    dated_legs = F.filter(
        F.transform(_dedup_leg_array(_LEGS), clean_leg),
        lambda leg: is_in_year_range(leg.departure, years),
    )
    return rows.withColumn(_LEGS, flight_legs).withColumn(_LEGS, dated_legs)


def _elapsed_time_legs(rows: DataFrame, layout: Layout, years: Years) -> DataFrame:
    data_type = departure_type(rows, layout)

    def clean_leg(leg: Column) -> Column:
        normalized = upper(trim_white_space(leg.flight))
        flight = F.when(
            flights.is_plain_flight(normalized), flights.strip_zero_padding(normalized)
        ).otherwise(leg.flight)
        return _build_leg_struct(
            leg, flight, coerce_timestamp(leg.departure, data_type)
        )

    flight_legs = F.filter(
        F.transform(_non_empty_slots(layout), clean_leg),
        lambda leg: ~flights.is_zero_flight(leg.flight),
    )
    dated_legs = F.transform(
        flight_legs,
        lambda leg: _build_leg_struct(
            leg, leg.flight, nullify_outside_years(leg.departure, years)
        ),
    )
    return rows.withColumn(_LEGS, dated_legs)


def _are_days_adjacent(before: Column, day: Column) -> Column:
    return F.abs(F.datediff(day, before)) <= 1


def _are_times_adjacent(before: Column, time: Column) -> Column:
    return (time - before >= timedelta(hours=-24)) & (
        time - before < timedelta(hours=48)
    )


def _is_route_start(
    are_adjacent: Callable[[Column, Column], Column], index: Column
) -> Column:
    return ~F.coalesce(
        are_adjacent(F.get(_LEGS, index - 1).departure, F.get(_LEGS, index).departure),
        F.lit(False),
    )


def _count_routes_in_row(are_adjacent: Callable[[Column, Column], Column]) -> Column:
    return F.size(
        F.filter(
            _LEGS,
            lambda leg, index: leg.departure.isNotNull()
            & _is_route_start(are_adjacent, index),
        )
    )


def _non_empty_slots(layout: Layout) -> Column:
    return F.filter(slot_array(layout), lambda leg: leg.flight != "")


def _build_leg_struct(leg: Column, flight: Column, departure: Column) -> Column:
    fields = {
        "slot": leg.slot,
        "flight": flight,
        "departure": departure,
        "origin": leg.origin,
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _dedup_leg_array(legs_col: str) -> Column:
    """Deduplicate an array of legs by flight and departure, keeping the lowest slot."""

    def is_duplicate_of(leg: Column, other: Column) -> Column:
        return (
            (other.slot < leg.slot)
            & (other.flight == leg.flight)
            & other.departure.eqNullSafe(leg.departure)
        )

    return F.filter(
        legs_col,
        lambda leg: ~F.exists(legs_col, lambda other: is_duplicate_of(leg, other)),
    )


def _split_rows_into_routes(
    rows: DataFrame, layout: Layout, are_adjacent: Callable[[Column, Column], Column]
) -> DataFrame:
    """Split each row's leg array wherever ``are_adjacent(previous_departure, departure)`` is false or null."""
    legs = F.col(_LEGS)
    start_indices = F.col("_starts")

    def starts_route(index: Column) -> Column:
        return _is_route_start(are_adjacent, index)

    def slice_route(start: Column, route_index: Column) -> Column:
        end = F.coalesce(F.get(start_indices, route_index + 1), F.size(legs))
        return F.slice(legs, start + 1, end - start)

    return (
        rows.withColumn(
            "_starts", F.filter(F.transform(legs, lambda _, index: index), starts_route)
        )
        .select(
            *layout.header,
            F.explode(F.transform(start_indices, slice_route)).alias(_LEGS),
        )
        .where(F.get(legs, 0).departure.isNotNull())
        .withColumn(_LEGS, _dedup_leg_array(_LEGS))
        .select(*layout.header, *origin_slots(_LEGS, layout))
    )
