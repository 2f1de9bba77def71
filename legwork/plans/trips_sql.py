"""DuckDB SQL equivalents of the queries in :mod:`legwork.plans.trips`."""

from legwork.layout import BOOKING
from legwork.operators import trips_sql as sql

BOOKING_TRIPS_SQL = sql.pivot_trips(sql.TRIP_LEGS)

_FORWARD_GAP_LEGS = sql.dedup_legs(
    sql.clean_legs(placeholder="regexp_full_match(flight, '[A-Z]{2,3}0+')")
)
BOOKING_TRIPS_FORWARD_GAP_SQL = sql.pivot_trips(
    sql.assign_trip_numbers(_FORWARD_GAP_LEGS, backward_breaks=False)
)

_ARCHIVE_LEGS = f"""
    SELECT * FROM (SELECT *, {sql.normalize_booking_flight(sql.strip_whitespace("raw_flight"))} AS flight, raw_departure AS departure
                   FROM ({sql.slots("booking_archive", count=5)}))
    WHERE year(departure) BETWEEN 1990 AND 2100 AND flight <> '' AND flight NOT LIKE '%000'"""
_ARCHIVE_DEDUPED_LEGS = sql.dedup_legs(
    _ARCHIVE_LEGS,
    "slot, flight, origin, destination, client_code, airline, journey_type",
)
ARCHIVE_TRIPS_TO_PARQUET_SQL = sql.pivot_trips(
    sql.assign_trip_numbers(_ARCHIVE_DEDUPED_LEGS, "slot, departure"), skip_nulls=False
)

_AGENT_SLOT_NAMES = ", ".join(
    f"s{slot}_flt_no AS flight_number{slot}, s{slot}_date AS departure_date_local{slot}"
    for slot in range(1, 7)
)
UNIFIED_TRIPS_SQL = f"""
    SELECT source_table, {", ".join(BOOKING.columns)} FROM (
        SELECT 'bookings' AS source_table, * FROM ({BOOKING_TRIPS_SQL})
        UNION ALL BY NAME
        SELECT 'booking_archive' AS source_table, * FROM ({ARCHIVE_TRIPS_TO_PARQUET_SQL})
        UNION ALL BY NAME
        SELECT 'agent_tickets' AS source_table,
               * RENAME (pnr_crs AS booking_ref, ticket_number AS eticket_no, airlines AS airline, {_AGENT_SLOT_NAMES})
        FROM ({sql.pivot_agent_trips(sql.assign_agent_trip_numbers())}))"""
