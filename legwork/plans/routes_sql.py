"""DuckDB SQL equivalents of the queries in :mod:`legwork.plans.routes`, using window functions instead of arrays."""

from legwork.layout import BOOKING
from legwork.operators import trips_sql as sql

_SLOTS = f"""
    SELECT *, {sql.trim_upper(sql.strip_whitespace("raw_flight"))} AS text,
           {sql.null_outside_years(sql.try_parse_timestamp("raw_departure"))} AS time
    FROM ({sql.slots("bookings")})"""


def _row_routes(legs_sql: str, same_route_condition: str) -> str:
    return f"""
        WITH stepped AS (SELECT *, lag(time) OVER (PARTITION BY src_row ORDER BY slot) AS before FROM ({legs_sql})),
        routed AS (
            SELECT *, count(*) FILTER (({same_route_condition}) IS NOT TRUE) OVER (PARTITION BY src_row ORDER BY slot) AS route
            FROM stepped),
        listed AS (
            SELECT *, time::DATE AS departure FROM routed WHERE time IS NOT NULL
            QUALIFY slot = min(slot) OVER (PARTITION BY src_row, route, flight, time))
        SELECT {sql.BOOKING_HEADER}, {sql.pivot_columns(BOOKING, "slot", chained=False)}
        FROM listed GROUP BY src_row, route, {sql.BOOKING_HEADER}"""


ROW_ROUTES_BY_CALENDAR_DAY_SQL = _row_routes(
    f"""SELECT * REPLACE (time::DATE AS time), {sql.strip_flight_zeros("text")} AS flight FROM ({_SLOTS})
        WHERE text <> '' AND text NOT LIKE '%000' AND time IS NOT NULL
        QUALIFY slot = min(slot) OVER (PARTITION BY src_row, text, raw_departure)""",
    "abs(time - before) <= 1",
)

ROW_ROUTES_BY_ELAPSED_TIME_SQL = _row_routes(
    f"""SELECT *, if(regexp_full_match(text, '[A-Z]{{2,3}}[0-9]+'), {sql.strip_flight_zeros("text")}, raw_flight) AS flight
        FROM ({_SLOTS}) WHERE raw_flight <> '' AND NOT regexp_full_match(text, '[A-Z]{{2,3}}0+')""",
    "time >= before - INTERVAL 24 HOUR AND time < before + INTERVAL 48 HOUR",
)


def _booking_routes(flight_expr: str) -> str:
    return f"""
        WITH legs AS (
            SELECT *, {flight_expr} AS flight, ({sql.try_parse_timestamp("raw_departure")})::DATE AS departure
            FROM ({sql.slots("bookings")}) WHERE raw_flight NOT LIKE '%000' AND departure IS NOT NULL),
        runs AS (
            SELECT *, departure - (dense_rank() OVER (PARTITION BY booking_ref ORDER BY departure))::INTEGER AS run
            FROM legs)
        SELECT {sql.BOOKING_HEADER}, {sql.pivot_columns(BOOKING, "departure, slot, src_row", chained=False)}
        FROM runs GROUP BY run, {sql.BOOKING_HEADER}"""


BOOKING_ROUTES_SQL = _booking_routes(sql.strip_flight_zeros("raw_flight"))

BOOKING_ROUTES_AS_WRITTEN_SQL = _booking_routes("raw_flight")
