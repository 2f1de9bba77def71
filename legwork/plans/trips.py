"""Jobs that build the trip tables, with one cleaned wide row per passenger trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from legwork.layout import AGENT_TRIP, BOOKING
from legwork.operators.trips import build_trips
from legwork.plans.jobs import JobResult, rebuild
from legwork.rules import (
    AGENT_RULES,
    BOOKING_RULES,
    EXTRACT_RULES,
    FORWARD_GAP_RULES,
    TripRules,
)
from legwork.sinks.tables import append_by_name, create_empty_table
from legwork.sources.tables import resolve_input_name, read_table
from legwork.workspace import generate_table_name, short_lived_folders

TRIP_SCHEMA = BOOKING.schema(TimestampNTZType())
UNIFIED_SCHEMA = StructType([StructField("source_table", StringType()), *TRIP_SCHEMA])


def rebuild_trips(
    spark: SparkSession, source: str, target: str, rules: TripRules = BOOKING_RULES
) -> JobResult:
    """Overwrite ``target`` with the trips built from the wide rows of ``source`` using ``rules``."""
    return rebuild(spark, source, target, lambda df: build_trips(df, rules))


def to_booking_layout(agent_trips: DataFrame) -> DataFrame:
    """Rename agent trip columns to the booking layout. Drops the airline PNR, which has no equivalent there."""
    column_mapping = {
        "pnr_crs": "booking_ref",
        "ticket_number": "eticket_no",
        "airlines": "airline",
    }
    column_mapping.update(zip(AGENT_TRIP.flights, BOOKING.flights))
    column_mapping.update(zip(AGENT_TRIP.departures, BOOKING.departures))
    return agent_trips.drop("pnr_airline").withColumnsRenamed(column_mapping)


@short_lived_folders()
def rebuild_unified_trips(
    spark: SparkSession, bookings: str, archive: str, tickets: str, target: str
) -> DataFrame:
    """Recreate ``target`` as an empty table and append each source's trips, tagged with ``source_table``."""
    trips_by_source = {
        "bookings": build_trips(read_table(spark, bookings), BOOKING_RULES),
        "booking_archive": build_trips(read_table(spark, archive), EXTRACT_RULES),
        "agent_tickets": to_booking_layout(
            build_trips(read_table(spark, tickets), AGENT_RULES)
        ),
    }
    create_empty_table(spark, target, UNIFIED_SCHEMA)
    for source_table, trips in trips_by_source.items():
        append_by_name(trips.withColumn("source_table", F.lit(source_table)), target)
    return read_table(spark, target, UNIFIED_SCHEMA)


def booking_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: build trips from ``bookings``, splitting on gaps over 36 hours and on negative gaps."""
    return rebuild_trips(
        spark,
        resolve_input_name(data_dir, "bookings"),
        generate_table_name(spark, "trips"),
    ).table


def booking_trips_forward_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trips from ``bookings``, splitting only on forward gaps. Only all-zero flights count as placeholders."""
    return rebuild_trips(
        spark,
        resolve_input_name(data_dir, "bookings"),
        generate_table_name(spark, "trips"),
        FORWARD_GAP_RULES,
    ).table


def archive_trips_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips from ``booking_archive`` (a typed extract with fewer slots and no row ID) as zstd Parquet."""
    return rebuild_trips(
        spark,
        resolve_input_name(data_dir, "booking_archive"),
        generate_table_name(spark, "trips"),
        EXTRACT_RULES,
    ).table


def unified_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine booking, archive and agent trips into one table with the booking layout."""
    sources = [
        resolve_input_name(data_dir, table)
        for table in ("bookings", "booking_archive", "agent_tickets")
    ]
    return rebuild_unified_trips(spark, *sources, generate_table_name(spark, "unified"))
