"""DuckDB SQL equivalents of the queries in :mod:`legwork.plans.spellings`."""

from legwork.layout import AGENT_TICKET
from legwork.operators import trips_sql as sql


def _spellings(column: str) -> str:
    return f"""
        SELECT {column}, count(*) AS cells
        FROM (SELECT {column} FROM ({sql.slots("bookings")})
              UNION ALL SELECT {column} FROM ({sql.slots("agent_tickets", AGENT_TICKET)}))
        WHERE {column} IS NOT NULL GROUP BY ALL"""


NORMALIZE_FLIGHT_NUMBERS_SQL = f"""
    SELECT raw_flight, {sql.normalize_booking_flight("raw_flight")} AS flight, {sql.agent_flight("raw_flight")} AS agent_flight,
           cells
    FROM ({_spellings("raw_flight")})"""

PLACEHOLDER_FLIGHT_FLAGS_SQL = f"""
    SELECT raw_flight,
           regexp_full_match(flight, '[A-Z]{{2,3}}0+') AS zeros_only,
           flight LIKE '%000' AS suffix_clean,
           {sql.strip_whitespace("raw_flight")} LIKE '%000' AS suffix_trimmed,
           raw_flight LIKE '%000' AS suffix_raw,
           regexp_full_match(agent_flight, '[A-Z]{{1,2}}') AS is_void,
           cells
    FROM ({NORMALIZE_FLIGHT_NUMBERS_SQL})"""

NORMALIZE_DEPARTURE_TIMES_SQL = f"""
    SELECT raw_departure,
           CASE WHEN time IS NULL THEN 'unreadable' WHEN year(time) BETWEEN 1990 AND 2100 THEN 'valid'
                ELSE 'out_of_range' END AS verdict,
           {sql.null_outside_years("time")} AS departure,
           departure::DATE AS departure_date,
           {sql.null_outside_years("time", 2027)} AS agent_departure,
           cells
    FROM (SELECT *, {sql.try_parse_timestamp("raw_departure")} AS time FROM ({_spellings("raw_departure")}))"""

RECOVER_DEPARTURE_TIMES_SQL = rf"""
    WITH unreadable AS (
        SELECT raw_departure, {sql.strip_whitespace("raw_departure")} AS text, count(*) AS cells FROM ({sql.slots("bookings")})
        WHERE raw_departure IS NOT NULL AND {sql.try_parse_timestamp("raw_departure")} IS NULL GROUP BY ALL),
    cut AS (
        SELECT *,
               regexp_replace(text, '^(.*[ T][0-9]+:[0-9:.]+)(Z|[+-][0-9][0-9]:[0-9][0-9])$', '\1') AS unzoned,
               unnest(regexp_extract(text, '^([0-9][0-9]?)([/.])([0-9][0-9]?)([/.])([0-9]{{4}})( .*)?$',
                                     ['a', 'mark1', 'b', 'mark2', 'yyyy', 'clock']))
        FROM unreadable),
    rewritten AS (
        SELECT raw_departure, cells,
               regexp_replace(unzoned, '([.][0-9]{{6}})[0-9]+$', '\1') AS iso,
               if(text SIMILAR TO '[0-9]{{8}}', concat_ws('-', text[1:4], text[5:6], text[7:8]), NULL) AS compact,
               if(mark1 = mark2, concat(yyyy, '-', a, '-', b, clock), NULL) AS month_first,
               if(mark1 = mark2, concat(yyyy, '-', b, '-', a, clock), NULL) AS day_first
        FROM cut),
    read AS (
        SELECT raw_departure, cells,
               {sql.null_outside_years(sql.try_parse_timestamp("iso"))} AS as_iso,
               {sql.null_outside_years(sql.try_parse_timestamp("compact"))} AS as_compact,
               {sql.null_outside_years(sql.try_parse_timestamp("month_first"))} AS as_month_first,
               {sql.null_outside_years(sql.try_parse_timestamp("day_first"))} AS as_day_first
        FROM rewritten)
    SELECT raw_departure,
           CASE WHEN as_iso IS NOT NULL THEN 'iso' WHEN as_compact IS NOT NULL THEN 'compact'
                WHEN as_month_first IS NOT NULL THEN 'month_first' WHEN as_day_first IS NOT NULL THEN 'day_first'
           END AS layout,
           coalesce(as_iso, as_compact, as_month_first, as_day_first) AS departure,
           (as_month_first <> as_day_first) IS TRUE AS ambiguous,
           cells
    FROM read"""
