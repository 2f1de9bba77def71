"""Data quality checks on the rebuilt trips, for issues not visible in the wide trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.airports import known_airport
from legwork.functions.text import trim_upper, is_blank
from legwork.layout import BOOKING, ROW_ID, conform_to_layout
from legwork.operators.intervals import find_overlapping_spans
from legwork.operators.running import lag_value
from legwork.operators.trips import trip_legs
from legwork.rules import BOOKING_RULES, TripRules
from legwork.sources.tables import read_input
from legwork.workspace import stage

_LINEAGE_LISTS = {
    "eticket_no": "tickets",
    "client_code": "client_codes",
    "airline": "airlines",
    "journey_type": "journey_types",
}


def find_chain_breaks(rows: DataFrame, rules: TripRules = BOOKING_RULES) -> DataFrame:
    """Find legs whose origin differs from the previous destination in the trip, with the ``kind`` of mismatch."""
    legs = (
        trip_legs(rows, rules, ["origin", "destination"])
        .scan(previous_destination=lag_value("destination"))
        .rows()
    )
    previous_destination = F.col("previous_destination")
    origin = F.col("origin")
    mismatch_kind = (
        F.when(is_blank(previous_destination) | is_blank(origin), "missing")
        .when(trim_upper(previous_destination) == trim_upper(origin), "spelling")
        .otherwise("different")
    )
    mismatches = legs.where(
        (F.col("leg_no") > 1) & ~previous_destination.eqNullSafe(origin)
    )
    return mismatches.select(
        *rules.source.passenger,
        "trip_no",
        "leg_no",
        previous_destination,
        origin,
        mismatch_kind.alias("kind"),
    )


def trace_trips(bookings: DataFrame) -> DataFrame:
    """Summarize each trip's source rows and header values, setting ``conflicting`` if carried columns disagree."""
    trip_key = [*BOOKING.passenger, "trip_no"]
    lineage_columns = [ROW_ID, *_LINEAGE_LISTS]
    legs = trip_legs(bookings, BOOKING_RULES, lineage_columns)
    source_rows = legs.transform(
        lambda df: df.select(*trip_key, *lineage_columns).distinct()
    )
    lineage = source_rows.aggregate(
        ["trip_no"],
        F.count("*").alias("source_rows"),
        F.min(ROW_ID).alias("first_src_row"),
        *[
            F.sort_array(F.collect_set(column)).alias(alias)
            for column, alias in _LINEAGE_LISTS.items()
        ],
    )
    max_distinct_count = F.greatest(
        *[F.size(_LINEAGE_LISTS[column]) for column in BOOKING_RULES.carried]
    )
    return lineage.withColumn("conflicting", max_distinct_count > 1)


def check_journey_shapes(bookings: DataFrame) -> DataFrame:
    """Infer each passenger's journey ``shape`` from their trips and compare it with the ``declared`` type."""
    trip_no = F.col("trip_no")
    leg_no = F.col("leg_no")
    first_leg = F.struct("origin", "departure", "journey_type")
    journeys = trip_legs(
        bookings, BOOKING_RULES, ["origin", "destination", "journey_type"]
    ).aggregate(
        [],
        F.max(trip_no).alias("trips"),
        F.max(F.when((trip_no == 1) & (leg_no == 1), first_leg)).alias("first"),
        F.max(F.when((trip_no == 2) & (leg_no == 1), F.col("departure"))).alias(
            "second_start"
        ),
        F.max_by("destination", F.struct(trip_no, leg_no)).alias("end"),
    )
    trip_count = F.col("trips")
    declared_type = F.col("first.journey_type")
    is_round_trip = (trip_count == 2) & (
        known_airport("first.origin") == known_airport("end")
    )
    shape = (
        F.when(trip_count == 1, "OneWay")
        .when(is_round_trip, "Return")
        .otherwise("MultiStop")
    )
    return journeys.select(
        *BOOKING.passenger,
        trip_count,
        shape.alias("shape"),
        F.when(is_round_trip, F.datediff("second_start", "first.departure")).alias(
            "days_until_return"
        ),
        declared_type.alias("declared"),
        F.when(
            ~is_blank(declared_type), trim_upper(declared_type) == trim_upper(shape)
        ).alias("agrees"),
    )


def find_double_bookings(bookings: DataFrame) -> DataFrame:
    """Find trips that overlap in time and share a passenger name but have different booking references."""
    valid_bookings = conform_to_layout(bookings, BOOKING).where(
        ~is_blank("booking_ref") & ~is_blank("pax_name")
    )
    trip_intervals = trip_legs(valid_bookings, BOOKING_RULES, []).aggregate(
        ["trip_no"],
        F.min("departure").alias("first_departure"),
        F.max("departure").alias("last_departure"),
    )
    return find_overlapping_spans(
        stage(trip_intervals),
        ["pax_name"],
        owner="booking_ref",
        start="first_departure",
        end="last_departure",
        tie="trip_no",
    )


def airport_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport mismatches between consecutive legs of the main job's trips."""
    return find_chain_breaks(read_input(spark, data_dir, "bookings"))


def trip_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of the main job's trips: source rows, tickets, clients, airlines and journey types."""
    return trace_trips(read_input(spark, data_dir, "bookings"))


def journey_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each passenger's declared journey type against their rebuilt trips."""
    return check_journey_shapes(read_input(spark, data_dir, "bookings"))


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double bookings among the main job's trips."""
    return find_double_bookings(read_input(spark, data_dir, "bookings"))
