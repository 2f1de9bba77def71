"""Travel agent jobs: purge voided tickets, build trips, and split them into single flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from legwork.functions.flights import is_void
from legwork.functions.sql import register_cleaning_rules
from legwork.functions.text import trim_upper, quoted
from legwork.functions.times import AGENT_YEARS, Years
from legwork.layout import (
    AGENT_TICKET,
    AGENT_TRIP,
    ROW_ID,
    conform_to_layout,
    resolve_column_name,
)
from legwork.operators.pivot import LEG_FIELDS
from legwork.operators.single_flights import split_connections
from legwork.operators.trips import build_trips, trip_legs
from legwork.plans.jobs import JobResult, rebuild
from legwork.plans.trips import rebuild_trips
from legwork.rules import AGENT_RULES
from legwork.sinks.tables import delete_where, replace_table
from legwork.sources.tables import (
    resolve_input_name,
    read_input,
    read_table,
    temporary_view,
)
from legwork.workspace import generate_table_name

FINAL_TABLE_LEGS = 2

_WORKBOOK_QUALITY_QUERY = """
    WITH cells AS (
        SELECT source_file, stack({slots}, {cells}) AS (raw_flight, raw_departure) FROM {tickets}
    ),
    legs AS (
        SELECT source_file, nullif(clean_agent_flight(raw_flight), '') AS flight, raw_departure FROM cells
    ),
    per_flight AS (
        SELECT source_file, flight, count(flight) AS legs,
               count_if(flight IS NOT NULL AND clean_departure(raw_departure, {first_year:d}, {last_year:d}) IS NULL)
                   AS bad_date_legs
        FROM legs
        GROUP BY source_file, flight
    )
    SELECT source_file,
           sum(legs) AS legs,
           sum(if(is_void(flight), legs, 0)) AS void_legs,
           sum(if(is_zero_flight(flight), legs, 0)) AS placeholder_legs,
           sum(bad_date_legs) AS bad_date_legs,
           count(flight) AS flights
    FROM per_flight
    GROUP BY source_file
"""


def is_voided(tickets: DataFrame) -> Column:
    """Return whether a ticket's first flight is a void marker, which cancels the whole ticket."""
    return is_void(
        trim_upper(quoted(resolve_column_name(tickets, AGENT_TICKET.flights[0])))
    )


def purge_voided(spark: SparkSession, master_table: str) -> DataFrame:
    """Delete voided tickets from ``master_table`` and return the updated table."""
    return delete_where(spark, master_table, is_voided(read_table(spark, master_table)))


def rebuild_final_table(
    spark: SparkSession,
    trips_table: str,
    target: str,
    max_legs: int | None = FINAL_TABLE_LEGS,
) -> JobResult:
    """Overwrite ``target`` with the agent trips in ``trips_table``, splitting connections into single flights.

    By default only the first two legs of a connecting trip are kept; ``max_legs=None`` keeps them all.
    """
    return rebuild(
        spark,
        trips_table,
        target,
        lambda df: split_connections(df, AGENT_TRIP, max_legs),
    )


def build_workbook_scorecard(
    tickets: DataFrame, years: Years = AGENT_YEARS
) -> DataFrame:
    """Count legs by data quality issue for each ``source_file``, using the SQL cleaning rules."""
    spark = tickets.sparkSession
    if not spark.catalog.functionExists("clean_departure"):
        register_cleaning_rules(spark)
    stack_args = ", ".join(
        f"{flight}, {departure}"
        for flight, departure in zip(AGENT_TICKET.flights, AGENT_TICKET.departures)
    )
    with temporary_view(conform_to_layout(tickets, AGENT_TICKET)) as view:
        year_bounds = {"first_year": years.first, "last_year": years.last}
        return spark.sql(
            _WORKBOOK_QUALITY_QUERY.format(
                slots=AGENT_TICKET.slots, cells=stack_args, tickets=view, **year_bounds
            )
        )


def agent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trips from ``agent_tickets`` in chronological order, excluding void segments."""
    return rebuild_trips(
        spark,
        resolve_input_name(data_dir, "agent_tickets"),
        generate_table_name(spark, "trips"),
        AGENT_RULES,
    ).table


def agent_final_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the agent trip table, then build the final table of single flights from it."""
    trips_table = generate_table_name(spark, "trips")
    rebuild_trips(
        spark, resolve_input_name(data_dir, "agent_tickets"), trips_table, AGENT_RULES
    )
    return rebuild_final_table(
        spark, trips_table, generate_table_name(spark, "final")
    ).table


def split_agent_trips_all_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split connecting agent trips into single flights, including legs three to six."""
    return split_connections(
        build_trips(read_input(spark, data_dir, "agent_tickets"), AGENT_RULES),
        AGENT_TRIP,
    )


def agent_trip_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agent trips in long format: each retained segment, numbered chronologically, with its ticket number."""
    columns = [*LEG_FIELDS, "ticket_number", ROW_ID, "slot"]
    legs = trip_legs(read_input(spark, data_dir, "agent_tickets"), AGENT_RULES, columns)
    return legs.rows().select(*AGENT_TICKET.passenger, "trip_no", "leg_no", *columns)


def purge_void_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy ``agent_tickets`` to a working table and delete voided tickets from the copy."""
    master_table = generate_table_name(spark, "master")
    replace_table(read_input(spark, data_dir, "agent_tickets"), master_table)
    return purge_voided(spark, master_table)


def sql_cleaning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per agent workbook with a SQL query that calls the registered cleaning rules."""
    return build_workbook_scorecard(read_input(spark, data_dir, "agent_tickets"))
