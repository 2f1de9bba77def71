"""Cross-check the booking master table to suggest corrections, and apply those that are safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legwork.functions.airports import known_airport
from legwork.functions.flights import clean_agent_flight
from legwork.functions.lenient_times import certain_time
from legwork.functions.names import name_key, extract_titles
from legwork.functions.text import digits_only, is_blank
from legwork.layout import BOOKING, ROW_ID, conform_to_layout
from legwork.operators.joins import lookup_join
from legwork.operators.legs import clean_legs, with_known_airports
from legwork.operators.rows import with_columns_evaluated_once, union_by_name
from legwork.operators.trips import extract_deduped_legs
from legwork.plans.jobs import rebuild
from legwork.plans.trips import rebuild_trips
from legwork.rules import AGENT_RULES, BOOKING_RULES, TripRules
from legwork.sources.tables import resolve_input_name, read_input
from legwork.workspace import generate_table_name, stage


def reconcile_tickets(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compare the flights in the booking and agent tables for each ticket number and departure date."""
    flights_by_source = {
        "booking_flights": _ticket_flights(bookings, BOOKING_RULES, "eticket_no"),
        "agent_flights": _ticket_flights(tickets, AGENT_RULES, "ticket_number"),
    }
    flights = union_by_name(
        legs.withColumnRenamed("flight", column)
        for column, legs in flights_by_source.items()
    )
    agg_exprs = [
        F.sort_array(F.collect_set(column)).alias(column)
        for column in flights_by_source
    ]
    booking_flights, agent_flights = map(F.col, flights_by_source)
    outcome = (
        F.when(F.size(agent_flights) == 0, "booking_only")
        .when(F.size(booking_flights) == 0, "agent_only")
        .when(booking_flights == agent_flights, "same")
        .otherwise("different")
    )
    return (
        flights.groupBy("ticket", "departure_date")
        .agg(*agg_exprs)
        .withColumn("outcome", outcome)
    )


def suggest_airports(legs: DataFrame) -> DataFrame:
    """Impute each leg's unknown airports from its flight's most frequent route matching the known airport, if any."""
    join_keys = ["flight", "origin", "destination"]
    origin = F.col("origin")
    destination = F.col("destination")
    # A single aggregation keeps one row per incomplete leg and reduces complete legs to route counts.
    incomplete_leg = F.when(
        origin.isNull() | destination.isNull(), F.struct(ROW_ID, "slot")
    ).alias("leg")
    route_counts = stage(
        with_known_airports(legs)
        .groupBy(*join_keys, incomplete_leg)
        .agg(F.count("*").alias("support"))
    )

    route = F.struct(
        (-F.col("support")).alias("rank"), origin, destination, "support"
    ).alias("route")
    # Expand each route into three join keys to match legs with only an origin, only a destination, or neither.
    stack_expr = "stack(3, route.origin, null, null, route.destination, null, null) AS (origin, destination)"
    candidate_routes = (
        route_counts.where(origin != destination)
        .select("flight", route)
        .selectExpr("*", stack_expr)
    )
    top_routes = candidate_routes.groupBy(*join_keys).agg(F.min("route").alias("route"))

    return lookup_join(
        route_counts.where(F.col("leg").isNotNull()), top_routes, join_keys, "left"
    ).select(
        "leg.*",
        "flight",
        F.coalesce("route.origin", origin).alias("origin"),
        F.coalesce("route.destination", destination).alias("destination"),
        F.coalesce("route.support", F.lit(0)).alias("support"),
    )


def find_safe_name_corrections(bookings: DataFrame) -> DataFrame:
    """Map name variants that unambiguously identify the same passenger in a booking to a ``preferred_name``.

    Variants with the same name key all match if neither their titles nor their ticket numbers conflict.
    Otherwise only those with the same minimum ticket number match. The most frequent variant is preferred.
    """
    ticket_digits = digits_only("eticket_no")
    valid_ticket = F.when(ticket_digits.rlike(r"\A(?!0+\z)[0-9]{13}\z"), ticket_digits)
    valid_bookings = bookings.where(
        F.col("pax_name").isNotNull() & ~is_blank("booking_ref")
    )
    name_variants = valid_bookings.groupBy(*BOOKING.passenger).agg(
        F.count("*").alias("uses"),
        F.min(valid_ticket).alias("ticket"),
        F.max(valid_ticket).alias("last_ticket"),
    )
    name_variants = with_columns_evaluated_once(
        name_variants,
        name_key=name_key(F.col("pax_name")),
        title=extract_titles(F.col("pax_name")),
    )

    name_key_window = Window.partitionBy("booking_ref", "name_key")
    tickets_differ = F.min("ticket").over(name_key_window) != F.max("last_ticket").over(
        name_key_window
    )
    titles_differ = F.min("title").over(name_key_window) != F.max("title").over(
        name_key_window
    )
    traveller_key = F.when(
        tickets_differ | titles_differ, F.coalesce("ticket", "pax_name")
    )
    frequency_window = Window.partitionBy(
        "booking_ref", "name_key", "traveller"
    ).orderBy(F.desc("uses"), "pax_name")
    return (
        name_variants.where(F.col("name_key") != "")
        .withColumn("traveller", traveller_key)
        .select(
            *BOOKING.passenger,
            F.first("pax_name").over(frequency_window).alias("preferred_name"),
        )
        .where(F.col("pax_name") != F.col("preferred_name"))
    )


def repair_bookings(bookings: DataFrame) -> DataFrame:
    """Apply unambiguous corrections to booking rows so that fewer legs are dropped or split from their trip.

    Names are corrected using :func:`find_safe_name_corrections`, departures are parsed leniently where
    the result is unambiguous, and known airport codes are normalized.
    """
    rows = conform_to_layout(bookings, BOOKING)
    joined_rows = lookup_join(
        rows, stage(find_safe_name_corrections(rows)), BOOKING.passenger, "left"
    )
    raw_departures = F.array(*BOOKING.departures).cast("array<string>")
    repair_exprs = {
        "pax_name": F.coalesce("preferred_name", "pax_name"),
        **{
            column: F.col("times")[index]
            for index, column in enumerate(BOOKING.departures)
        },
        **{
            column: F.coalesce(known_airport(column), column)
            for column in BOOKING.airports
        },
    }
    return (
        with_columns_evaluated_once(
            joined_rows, times=F.transform(raw_departures, certain_time)
        )
        .withColumns(repair_exprs)
        .select(*rows.columns)
    )


def reconcile_ticket_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ``bookings`` against ``agent_tickets`` by ticket number and departure date."""
    return reconcile_tickets(
        read_input(spark, data_dir, "bookings"),
        read_input(spark, data_dir, "agent_tickets"),
    )


def fill_missing_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing airports for deduplicated legs based on each flight's most frequent routes."""
    return suggest_airports(
        extract_deduped_legs(read_input(spark, data_dir, "bookings"), BOOKING_RULES)
    )


def repaired_booking_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main trip job on a repaired copy of ``bookings`` with standardized names and recovered dates."""
    repaired_table = generate_table_name(spark, "repaired")
    rebuild(
        spark, resolve_input_name(data_dir, "bookings"), repaired_table, repair_bookings
    )
    return rebuild_trips(
        spark, repaired_table, generate_table_name(spark, "trips")
    ).table


def _ticket_flights(rows: DataFrame, rules: TripRules, ticket_column: str) -> DataFrame:
    ticketed_rows = with_columns_evaluated_once(
        conform_to_layout(rows, rules.source), ticket=digits_only(ticket_column)
    ).where(F.col("ticket") != "")
    departure_date = F.col("departure").cast("date").alias("departure_date")
    return clean_legs(ticketed_rows, rules).select(
        "ticket", departure_date, clean_agent_flight("flight").alias("flight")
    )
