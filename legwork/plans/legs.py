"""Intermediate stages of the main job as standalone tables, and trip formats that preserve every leg."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.layout import BOOKING, ROW_ID
from legwork.operators.legs import clean_legs, unpivot_legs
from legwork.operators.pivot import (
    LEG_FIELDS,
    chained_slots,
    collect_legs_by_position,
    with_leg_struct,
)
from legwork.operators.running import reverse_running_min
from legwork.operators.trips import trip_legs
from legwork.rules import BOOKING_RULES, TripRules
from legwork.sources.tables import read_input


def dedup_legs_with_counts(
    legs: DataFrame, rules: TripRules = BOOKING_RULES
) -> DataFrame:
    """Deduplicate cleaned ``legs`` by passenger and departure, counting occurrences in ``copies``."""
    passenger_keys = rules.source.passenger
    preferred_leg = F.min(
        F.struct(*rules.preference, "flight", "origin", "destination")
    )
    deduped_df = legs.groupBy(*passenger_keys, "departure").agg(
        preferred_leg.alias("kept"), F.count("*").alias("copies")
    )
    return deduped_df.select("*", "kept.*").select(
        *passenger_keys, *LEG_FIELDS, ROW_ID, "slot", "copies"
    )


def nest_trips(rows: DataFrame, rules: TripRules = BOOKING_RULES) -> DataFrame:
    """Return one row per trip with all its legs in an ordered array. Row size grows with trip length."""
    sorted_legs = F.sort_array(
        F.collect_list(F.struct("leg_no", F.struct(*LEG_FIELDS).alias("leg")))
    )
    return trip_legs(rows, rules).aggregate(
        ["trip_no"], F.count("*").alias("leg_count"), sorted_legs.leg.alias("legs")
    )


def trips_in_pieces(rows: DataFrame, rules: TripRules = BOOKING_RULES) -> DataFrame:
    """Pivot trips to wide format, putting overflow legs in continuation rows numbered by ``piece_no``."""
    layout = rules.target
    leg_index = F.col("leg_no") - 1
    position_columns = {
        "piece_no": F.floor(leg_index / layout.slots) + 1,
        "place": leg_index % layout.slots + 1,
    }

    def aggregate_pieces(legs: DataFrame) -> DataFrame:
        pieces = (
            with_leg_struct(legs)
            .withColumns(position_columns)
            .groupBy(*layout.passenger, "trip_no", "piece_no")
        )
        return pieces.agg(
            collect_legs_by_position("place", layout).alias("legs"),
            F.max("leg_no").alias("last_leg"),
        )

    # Over the current and following rows, the minimum (trip_no, -last_leg) is the current trip's last piece.
    trip_end = reverse_running_min(
        F.struct("trip_no", (-F.col("last_leg")).alias("falling"), "last_leg")
    )
    pieces = (
        trip_legs(rows, rules)
        .transform(aggregate_pieces)
        .order_by("trip_no", "piece_no")
        .scan(end=trip_end)
        .rows()
    )
    trip_length = F.col("end.last_leg").alias("trip_legs")
    return pieces.select(
        *layout.passenger,
        "trip_no",
        "piece_no",
        trip_length,
        *chained_slots("legs", layout),
    )


def unpivot_booking_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot ``bookings`` to one raw row per slot that has a flight."""
    legs = unpivot_legs(read_input(spark, data_dir, "bookings"), BOOKING)
    return legs.select(
        ROW_ID,
        "slot",
        *BOOKING.header,
        "raw_flight",
        "raw_departure",
        "origin",
        "destination",
    )


def clean_booking_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every usable leg in ``bookings`` with a cleaned flight number and a parsed departure."""
    legs = clean_legs(read_input(spark, data_dir, "bookings"), BOOKING_RULES)
    return legs.select(ROW_ID, "slot", *BOOKING.header, *LEG_FIELDS)


def dedup_booking_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate booking legs by passenger and exact departure, with occurrence counts."""
    return dedup_legs_with_counts(
        clean_legs(read_input(spark, data_dir, "bookings"), BOOKING_RULES)
    )


def booking_trip_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's trips in long format: each retained leg with its trip and leg numbers."""
    legs = trip_legs(read_input(spark, data_dir, "bookings"), BOOKING_RULES).rows()
    return legs.select(
        *BOOKING.passenger,
        "trip_no",
        "leg_no",
        *LEG_FIELDS,
        "previous_departure",
        ROW_ID,
        "slot",
    )


def nested_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's trips with all legs in an ordered array, each with its own origin and destination."""
    return nest_trips(read_input(spark, data_dir, "bookings"))


def trips_with_continuation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's trips in wide format, with continuation rows for trips of more than seven legs."""
    return trips_in_pieces(read_input(spark, data_dir, "bookings"))
