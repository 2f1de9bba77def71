"""DuckDB SQL fragments for the cleaning and trip rules, used to build reference queries for the job tests.

This is an independent implementation that imports none of the rules' patterns or thresholds.
"""

from __future__ import annotations

from legwork.layout import AGENT_TICKET, AGENT_TRIP, BOOKING, Layout

BOOKING_HEADER = ", ".join(BOOKING.header)
DATE_PATTERN = "([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})"
TIME_OF_DAY_PATTERN = "([01]?[0-9]|2[0-3]):[0-5]?[0-9](:[0-5]?[0-9]([.][0-9]{1,6})?)?"


def blank(expr: str) -> str:
    return f"({expr} IS NULL OR trim({expr}, ' ') = '')"


def trim_upper(expr: str) -> str:
    return f"upper(replace(trim({expr}, ' '), 'ß', 'SS'))"


def strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def strip_flight_zeros(flight: str) -> str:
    return rf"regexp_replace({flight}, '^([A-Z]{{2,3}})0*([0-9]+)$', '\1\2')"


def normalize_booking_flight(raw_flight: str) -> str:
    return strip_flight_zeros(trim_upper(raw_flight))


def agent_flight(raw_flight: str) -> str:
    return rf"regexp_replace({trim_upper(raw_flight)}, '^([A-Z]{{2,3}})\s*0*([0-9]+)$', '\1\2')"


def try_parse_timestamp(expr: str) -> str:
    matches_format = f"regexp_full_match({expr}, '{DATE_PATTERN}([ T]{TIME_OF_DAY_PATTERN})?') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {matches_format} THEN TRY_CAST(replace({expr}, '/', '-') AS TIMESTAMP) END"


def null_outside_years(timestamp: str, max_year: int = 2100) -> str:
    return (
        f"CASE WHEN year({timestamp}) BETWEEN 1990 AND {max_year} THEN {timestamp} END"
    )


def airport(raw_airport: str) -> str:
    return f"CASE WHEN regexp_full_match({trim_upper(raw_airport)}, '[A-Z]{{3}}') THEN {trim_upper(raw_airport)} END"


def slots(source: str, layout: Layout = BOOKING, count: int | None = None) -> str:
    """Build a query that unpivots ``source`` into one row per slot, including empty slots."""
    count = count or layout.slots
    flights = layout.flights[:count]
    departures = layout.departures[:count]
    airports = layout.airports[: count + 1]
    return f"""
        SELECT * EXCLUDE ({", ".join(flights + departures + airports)}),
               unnest(range(1, {count + 1}))::INTEGER AS slot,
               unnest([{", ".join(flights)}]) AS raw_flight,
               unnest([{", ".join(departures)}]) AS raw_departure,
               unnest([{", ".join(airports[:-1])}]) AS origin,
               unnest([{", ".join(airports[1:])}]) AS destination
        FROM {source}"""


def read_legs(source: str = "bookings") -> str:
    """Build a query for all legs of a table in the booking layout, with raw and cleaned values."""
    return f"""
        SELECT *, {normalize_booking_flight("raw_flight")} AS flight, {null_outside_years(try_parse_timestamp("raw_departure"))} AS departure
        FROM ({slots(source)}) WHERE NOT {blank("raw_flight")}"""


def clean_legs(
    source: str = "bookings", placeholder: str = "flight LIKE '%000'"
) -> str:
    return f"SELECT * FROM ({read_legs(source)}) WHERE departure IS NOT NULL AND NOT {placeholder}"


def dedup_legs(
    legs: str,
    preference: str = "slot, src_row",
    passenger: str = "booking_ref, pax_name",
) -> str:
    return f"""
        SELECT *, count(*) OVER (PARTITION BY {passenger}, departure) AS copies FROM ({legs})
        QUALIFY row_number() OVER (PARTITION BY {passenger}, departure ORDER BY {preference}) = 1"""


def assign_trip_numbers(
    deduped_legs: str,
    order: str = "slot, src_row",
    passenger: str = "booking_ref, pax_name",
    hours: int = 36,
    backward_breaks: bool = True,
) -> str:
    """Build a query that adds ``previous_departure``, ``trip_no`` and ``leg_no`` to deduplicated legs."""
    continues_trip = f"departure <= previous_departure + INTERVAL {hours} HOUR"
    if backward_breaks:
        continues_trip += " AND departure >= previous_departure"
    window_spec = f"PARTITION BY {passenger} ORDER BY {order}"
    return f"""
        SELECT *, row_number() OVER (PARTITION BY {passenger}, trip_no ORDER BY {order}) AS leg_no
        FROM (SELECT *, count(*) FILTER (({continues_trip}) IS NOT TRUE) OVER ({window_spec}) AS trip_no
              FROM (SELECT *, lag(departure) OVER ({window_spec}) AS previous_departure FROM ({deduped_legs})))"""


def pivot_columns(layout: Layout, order: str, chained: bool = True) -> str:
    """Build aggregate expressions that pivot a group's legs, sorted by ``order``, into the slots of ``layout``."""
    fields = {
        "flight": layout.flights,
        "departure": layout.departures,
        "origin": layout.airports,
    }
    if chained:
        fields |= {"origin": layout.airports[:1], "destination": layout.airports[1:]}
    return ", ".join(
        f"list({field} ORDER BY {order})[:{layout.slots}][{position}] AS {name}"
        for field, names in fields.items()
        for position, name in enumerate(names, start=1)
    )


def first_values(*columns: str, skip_nulls: bool = True) -> str:
    agg_func = "arg_min" if skip_nulls else "arg_min_null"
    return ", ".join(f"{agg_func}({name}, leg_no) AS {name}" for name in columns)


def pivot_trips(numbered_legs: str, skip_nulls: bool = True) -> str:
    """Build a query that pivots numbered legs into trips in the booking layout."""
    return f"""
        SELECT pax_name, booking_ref, NULL::VARCHAR AS eticket_no,
               {first_values("client_code", "airline", "journey_type", skip_nulls=skip_nulls)},
               {pivot_columns(BOOKING, "leg_no")}
        FROM ({numbered_legs}) GROUP BY booking_ref, pax_name, trip_no"""


def clean_agent_legs(source: str = "agent_tickets") -> str:
    return f"""
        SELECT * FROM (SELECT *, {agent_flight("raw_flight")} AS flight,
                              {null_outside_years(try_parse_timestamp("raw_departure"), 2027)} AS departure
                       FROM ({slots(source, AGENT_TICKET)}))
        WHERE departure IS NOT NULL AND NOT regexp_full_match(flight, '[A-Z]{{0,2}}')"""


def assign_agent_trip_numbers(
    source: str = "agent_tickets", preference: str = "slot, src_row"
) -> str:
    passenger = "pnr_crs, pax_name"
    return assign_trip_numbers(
        dedup_legs(clean_agent_legs(source), preference, passenger),
        "departure",
        passenger,
    )


def pivot_agent_trips(numbered_legs: str) -> str:
    return f"""
        SELECT pax_name, pnr_crs, {first_values("pnr_airline", "airlines", "ticket_number")},
               {pivot_columns(AGENT_TRIP, "leg_no")}
        FROM ({numbered_legs}) GROUP BY pnr_crs, pax_name, trip_no"""


def normalize_airports(legs: str) -> str:
    return f"SELECT * REPLACE ({airport('origin')} AS origin, {airport('destination')} AS destination) FROM ({legs})"


CLEAN_LEGS = clean_legs()
DEDUPED_LEGS = dedup_legs(CLEAN_LEGS)
TRIP_LEGS = assign_trip_numbers(DEDUPED_LEGS)
