"""Report how the cleaning rules handle every raw flight number and departure string in the sources.

Values are grouped and counted first, so each rule runs once per distinct string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions import flights
from legwork.functions.lenient_times import parse_time_candidates
from legwork.functions.text import trim_upper, trim_white_space
from legwork.functions.times import (
    AGENT_YEARS,
    BOOKING_YEARS,
    read_time,
    nullify_outside_years,
)
from legwork.layout import AGENT_TICKET, BOOKING
from legwork.operators.rows import with_columns_evaluated_once, union_by_name
from legwork.sources.tables import read_input


def count_spellings(
    output_column: str, *sources: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Return each distinct non-null value in the source columns as ``output_column``, with its count as ``cells``."""
    unpivoted = union_by_name(
        rows.select(F.explode(F.array(*columns)).alias(output_column))
        for rows, columns in sources
    )
    return (
        unpivoted.where(F.col(output_column).isNotNull())
        .groupBy(output_column)
        .agg(F.count("*").alias("cells"))
    )


def map_flights(value_counts: DataFrame) -> DataFrame:
    """Normalize each ``raw_flight`` with both the booking rule and the agent rule."""
    return value_counts.select(
        "raw_flight",
        flights.clean_flight("raw_flight").alias("flight"),
        flights.clean_agent_flight("raw_flight").alias("agent_flight"),
        "cells",
    )


def flag_placeholders(value_counts: DataFrame) -> DataFrame:
    """Return each ``raw_flight`` with a boolean flag for every placeholder rule and the void rule."""
    raw_flight = F.col("raw_flight")
    return value_counts.select(
        raw_flight,
        flights.is_zero_flight(trim_upper(raw_flight)).alias("zeros_only"),
        flights.has_placeholder_suffix(flights.clean_flight(raw_flight)).alias(
            "suffix_clean"
        ),
        flights.has_placeholder_suffix(trim_white_space(raw_flight)).alias(
            "suffix_trimmed"
        ),
        flights.has_placeholder_suffix(raw_flight).alias("suffix_raw"),
        flights.is_void(trim_upper(raw_flight)).alias("is_void"),
        "cells",
    )


def map_departures(value_counts: DataFrame) -> DataFrame:
    """Parse each ``raw_departure``, with a ``verdict`` marking it as valid, unparseable or out of range."""
    parsed_time = F.col("time")
    departure = nullify_outside_years(parsed_time, BOOKING_YEARS)
    parse_status = (
        F.when(parsed_time.isNull(), "unreadable")
        .when(departure.isNull(), "out_of_range")
        .otherwise("valid")
    )
    return value_counts.withColumn("time", read_time(F.col("raw_departure"))).select(
        "raw_departure",
        parse_status.alias("verdict"),
        departure.alias("departure"),
        departure.cast("date").alias("departure_date"),
        nullify_outside_years(parsed_time, AGENT_YEARS).alias("agent_departure"),
        "cells",
    )


def recover_departures(value_counts: DataFrame) -> DataFrame:
    """Try fallback formats on each unparseable ``raw_departure`` and report the matching one, if any, as ``layout``.

    ``ambiguous`` flags values parsed as month-first that would give a different date if parsed as day-first.
    """
    raw_departure = F.col("raw_departure")
    candidates = parse_time_candidates(raw_departure)
    parsed_values = with_columns_evaluated_once(
        value_counts.where(read_time(raw_departure).isNull()), **candidates
    )
    departure = nullify_outside_years(F.coalesce(*candidates), BOOKING_YEARS)
    matched_format = F.coalesce(
        *[
            F.when(F.col(format_name) == departure, format_name)
            for format_name in candidates
        ]
    )
    is_ambiguous = F.coalesce(
        (matched_format == "month_first") & (F.col("day_first") != departure),
        F.lit(False),
    )
    return parsed_values.select(
        raw_departure,
        matched_format.alias("layout"),
        departure.alias("departure"),
        is_ambiguous.alias("ambiguous"),
        "cells",
    )


def normalize_flight_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every distinct raw flight number in both master tables to its normalized forms."""
    return map_flights(_flight_spellings(spark, data_dir))


def placeholder_flight_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the raw flight numbers that each placeholder rule would drop, to help choose between the rules."""
    return flag_placeholders(_flight_spellings(spark, data_dir))


def normalize_departure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every distinct departure string in both master tables to its local time or the reason it is invalid."""
    bookings = read_input(spark, data_dir, "bookings")
    tickets = read_input(spark, data_dir, "agent_tickets")
    sources = (bookings, BOOKING.departures), (tickets, AGENT_TICKET.departures)
    return map_departures(count_spellings("raw_departure", *sources))


def recover_departure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently parse the ``bookings`` departures that fail strict parsing, so their legs can be repaired."""
    bookings = read_input(spark, data_dir, "bookings")
    return recover_departures(
        count_spellings("raw_departure", (bookings, BOOKING.departures))
    )


def _flight_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    bookings = read_input(spark, data_dir, "bookings")
    tickets = read_input(spark, data_dir, "agent_tickets")
    return count_spellings(
        "raw_flight", (bookings, BOOKING.flights), (tickets, AGENT_TICKET.flights)
    )
