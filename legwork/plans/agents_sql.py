"""DuckDB SQL equivalents of :mod:`legwork.plans.agents`."""

from legwork.layout import AGENT_TICKET, AGENT_TRIP
from legwork.operators import trips_sql as sql


def split_connecting_trips(trips_query: str, slot_filter: str) -> str:
    """Return SQL that replaces each connecting agent trip with one row per slot matching ``slot_filter``."""
    return f"""
        WITH trips AS (SELECT *, (airport1 || airport2 || airport3) IS NOT NULL AS connects FROM ({trips_query}))
        SELECT * EXCLUDE (connects) FROM trips WHERE NOT connects
        UNION ALL BY NAME
        SELECT {", ".join(AGENT_TRIP.header)},
               raw_flight AS s1_flt_no, raw_departure AS s1_date, origin AS airport1, destination AS airport2
        FROM ({sql.slots("trips", AGENT_TRIP)}) WHERE connects AND {slot_filter}"""


def exclude_voided(tickets: str) -> str:
    return f"SELECT * FROM {tickets} WHERE regexp_full_match({sql.trim_upper('s1_flt_no')}, '[A-Z][A-Z]?') IS NOT TRUE"


AGENT_TRIPS_SQL = sql.pivot_agent_trips(sql.assign_agent_trip_numbers())

AGENT_FINAL_TABLE_SQL = split_connecting_trips(AGENT_TRIPS_SQL, "slot <= 2")

SPLIT_AGENT_TRIPS_ALL_LEGS_SQL = split_connecting_trips(
    AGENT_TRIPS_SQL, "raw_flight IS NOT NULL"
)

AGENT_TRIP_LEGS_SQL = f"""
    SELECT pnr_crs, pax_name, trip_no, leg_no, flight, departure, origin, destination, ticket_number, src_row, slot
    FROM ({sql.assign_agent_trip_numbers()})"""

PURGE_VOID_TICKETS_SQL = exclude_voided("agent_tickets")

SQL_CLEANING_RULES_SQL = f"""
    SELECT source_file,
           count(flight) AS legs,
           count(*) FILTER (regexp_full_match(flight, '[A-Z]{{1,2}}')) AS void_legs,
           count(*) FILTER (regexp_full_match(flight, '[A-Z]{{2,3}}0+')) AS placeholder_legs,
           count(flight) FILTER ({sql.null_outside_years(sql.try_parse_timestamp("raw_departure"), 2027)} IS NULL) AS bad_date_legs,
           count(DISTINCT flight) AS flights
    FROM (SELECT *, if({sql.blank("raw_flight")}, NULL, {sql.agent_flight("raw_flight")}) AS flight
          FROM ({sql.slots("agent_tickets", AGENT_TICKET)}))
    GROUP BY source_file"""
