"""Build trips from wide source rows: unpivot to legs, deduplicate, sessionize and pivot back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.functions.times import seconds_between
from legwork.layout import ROW_ID, conform_to_layout
from legwork.operators.groups import SkewAwareGroups
from legwork.operators.legs import clean_legs, with_known_airports
from legwork.operators.pivot import (
    LEG_FIELDS,
    chained_slots,
    collect_legs_by_position,
    with_leg_struct,
)
from legwork.operators.rows import keep_first
from legwork.operators.running import lag_value
from legwork.operators.sessions import sessionize
from legwork.rules import TripRules


def dedup_legs(legs: DataFrame, rules: TripRules) -> DataFrame:
    """Deduplicate legs by passenger and exact departure, keeping the first by ``rules.preference``."""
    return keep_first(legs, [*rules.source.passenger, "departure"], rules.preference)


def extract_deduped_legs(df: DataFrame, rules: TripRules) -> DataFrame:
    """Extract cleaned, deduplicated legs from wide rows without assigning them to trips."""
    return dedup_legs(clean_legs(df, rules), rules)


def group_by_passenger(df: DataFrame, rules: TripRules) -> SkewAwareGroups:
    """Group wide rows by passenger. Grouping before unpivoting shuffles each header once, not once per leg."""
    return SkewAwareGroups.of(
        conform_to_layout(df, rules.source), rules.source.passenger
    )


def group_legs_by_passenger(df: DataFrame, rules: TripRules) -> SkewAwareGroups:
    """Extract cleaned legs from wide rows, grouped by passenger and including duplicates."""
    return group_by_passenger(df, rules).transform(clean_legs, rules)


def assign_trip_numbers(
    legs: SkewAwareGroups, rules: TripRules, columns: Sequence[str] = LEG_FIELDS
) -> SkewAwareGroups:
    """Deduplicate cleaned ``legs``, retaining ``columns`` and adding ``trip_no``, ``leg_no`` and ``previous_departure``."""
    sort_cols = dict.fromkeys(["departure", *rules.preference, *rules.order])
    projected = legs.select(
        *sort_cols, carry=[name for name in columns if name not in sort_cols]
    )
    deduped = projected.keep_first("departure", rules.preference)
    return sessionize(deduped.order_by(*rules.order), "departure", rules.gap).unpack()


def trip_legs(
    df: DataFrame, rules: TripRules, columns: Sequence[str] = LEG_FIELDS
) -> SkewAwareGroups:
    """Convert wide rows to long-format trips: one row per deduplicated leg, with its trip and leg numbers."""
    return assign_trip_numbers(group_legs_by_passenger(df, rules), rules, columns)


def assemble_trips(legs: SkewAwareGroups, rules: TripRules) -> DataFrame:
    """Pivot cleaned ``legs`` into one wide row per trip, dropping legs beyond the layout's last slot."""
    layout = rules.target
    trips = assign_trip_numbers(
        legs.transform(with_leg_struct), rules, ["leg", *rules.carried]
    ).aggregate(
        ["trip_no"],
        collect_legs_by_position("leg_no", layout).alias("legs"),
        *[_first_trip_value(name, rules).alias(name) for name in rules.carried],
    )
    available_cols = {*layout.passenger, *rules.carried}
    header = [
        name if name in available_cols else F.lit(None).cast("string").alias(name)
        for name in layout.header
    ]
    return trips.select(*header, *chained_slots("legs", layout))


def build_trips(df: DataFrame, rules: TripRules) -> DataFrame:
    """Build one cleaned wide row per passenger trip from wide source rows. Row IDs are optional."""
    rules = rules if ROW_ID in df.columns else rules.without_row_id()
    return assemble_trips(group_legs_by_passenger(df, rules), rules)


def get_trip_endpoints(df: DataFrame, rules: TripRules) -> DataFrame:
    """Return each trip's ``first_departure``, first ``origin``, last ``destination`` and number of ``legs``.

    Unknown airports are null.
    """
    trips = trip_legs(df, rules, ["origin", "destination"]).aggregate(
        ["trip_no"],
        F.min_by("departure", "leg_no").alias("first_departure"),
        F.min_by("origin", "leg_no").alias("origin"),
        F.max_by("destination", "leg_no").alias("destination"),
        F.count("*").alias("legs"),
    )
    return with_known_airports(trips).select(*trips.columns)


def compute_departure_gaps(df: DataFrame, rules: TripRules) -> DataFrame:
    """Compute ``gap_hours`` between each passenger's consecutive distinct departures, including across trips."""
    order = dict.fromkeys(["departure", *rules.preference])
    legs = (
        group_legs_by_passenger(df, rules)
        .select(*order)
        .order_by(*order)
        .scan(before=lag_value("departure"))
    )
    previous_departure = F.col("before")
    departure = F.col("departure")
    return (
        legs.rows()
        .where(previous_departure < departure)
        .select(
            (seconds_between(previous_departure, departure) / 3600).alias("gap_hours")
        )
    )


def _first_trip_value(col_name: str, rules: TripRules) -> Column:
    leg_no = F.col("leg_no")
    return F.min_by(
        col_name,
        (
            leg_no
            if rules.carry_from_first_leg
            else F.when(F.col(col_name).isNotNull(), leg_no)
        ),
    )
