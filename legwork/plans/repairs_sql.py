"""DuckDB SQL equivalents of the queries in :mod:`legwork.plans.repairs`."""

from legwork.operators import trips_sql as sql
from legwork.plans.spellings_sql import RECOVER_DEPARTURE_TIMES_SQL


def _ticket_flights(legs_sql: str, ticket_column: str) -> str:
    return f"""
        SELECT regexp_replace({ticket_column}, '[^0-9]', '', 'g') AS ticket, departure::DATE AS departure_date,
               list_sort(list(DISTINCT {sql.agent_flight("raw_flight")})) AS flights
        FROM ({legs_sql}) WHERE ticket <> '' GROUP BY ALL"""


RECONCILE_TICKET_LEGS_SQL = f"""
    SELECT ticket, departure_date,
           coalesce(booked.flights, []) AS booking_flights, coalesce(sold.flights, []) AS agent_flights,
           CASE WHEN sold.flights IS NULL THEN 'booking_only' WHEN booked.flights IS NULL THEN 'agent_only'
                WHEN booked.flights = sold.flights THEN 'same' ELSE 'different' END AS outcome
    FROM ({_ticket_flights(sql.CLEAN_LEGS, "eticket_no")}) booked
    FULL JOIN ({_ticket_flights(sql.clean_agent_legs(), "ticket_number")}) sold USING (ticket, departure_date)"""

FILL_MISSING_AIRPORTS_SQL = f"""
    WITH legs AS ({sql.normalize_airports(sql.DEDUPED_LEGS)}),
    routes AS (
        SELECT flight, origin, destination, count(*) AS support FROM legs WHERE origin <> destination GROUP BY ALL)
    SELECT src_row, slot, legs.flight, coalesce(routes.origin, legs.origin) AS origin,
           coalesce(routes.destination, legs.destination) AS destination, coalesce(routes.support, 0) AS support
    FROM legs LEFT JOIN routes ON routes.flight = legs.flight
     AND (routes.origin = legs.origin) IS NOT FALSE AND (routes.destination = legs.destination) IS NOT FALSE
    WHERE legs.origin IS NULL OR legs.destination IS NULL
    QUALIFY row_number() OVER (PARTITION BY src_row, slot
                               ORDER BY routes.support DESC, routes.origin, routes.destination) = 1"""

_RESPELLINGS = f"""
    WITH ticketed AS (
        SELECT *, regexp_replace(eticket_no, '[^0-9]', '', 'g') AS digits,
               if(length(digits) = 13 AND trim(digits, '0') <> '', digits, NULL) AS number
        FROM bookings WHERE pax_name IS NOT NULL AND NOT {sql.blank("booking_ref")}),
    spelled AS (
        SELECT booking_ref, pax_name, count(*) AS uses, min(number) AS ticket, max(number) AS last_ticket,
               list_sort(regexp_split_to_array(nfc_normalize({sql.trim_upper("pax_name")}), '[ /,.]')) AS pieces,
               [word FOR word IN pieces IF word NOT IN ('', 'MR', 'MRS', 'MS', 'MISS', 'MSTR')] AS words,
               nullif([word FOR word IN pieces IF word IN ('MR', 'MRS', 'MS', 'MISS', 'MSTR')], []) AS titles
        FROM ticketed GROUP BY booking_ref, pax_name),
    told_apart AS (
        SELECT *, if(min(ticket) OVER name <> max(last_ticket) OVER name OR count(DISTINCT titles) OVER name > 1,
                     coalesce(ticket, pax_name), NULL) AS traveller
        FROM spelled WHERE len(words) > 0 WINDOW name AS (PARTITION BY booking_ref, words))
    SELECT booking_ref, pax_name,
           first(pax_name) OVER (PARTITION BY booking_ref, words, traveller ORDER BY uses DESC, pax_name)
               AS preferred_name
    FROM told_apart"""

_REPAIRED_LEGS = f"""
    SELECT * FROM (
        SELECT leg.* REPLACE (coalesce(preferred_name, leg.pax_name) AS pax_name,
                              coalesce(leg.departure, recovered.departure) AS departure,
                              coalesce({sql.airport("origin")}, origin) AS origin,
                              coalesce({sql.airport("destination")}, destination) AS destination)
        FROM ({sql.read_legs()}) leg
        LEFT JOIN ({_RESPELLINGS}) variant USING (booking_ref, pax_name)
        LEFT JOIN (SELECT * FROM ({RECOVER_DEPARTURE_TIMES_SQL}) WHERE NOT ambiguous) recovered USING (raw_departure))
    WHERE departure IS NOT NULL AND flight NOT LIKE '%000'"""

REPAIRED_BOOKING_TRIPS_SQL = sql.pivot_trips(
    sql.assign_trip_numbers(sql.dedup_legs(_REPAIRED_LEGS))
)
