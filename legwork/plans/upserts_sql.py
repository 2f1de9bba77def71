"""DuckDB SQL equivalents of the queries in :mod:`legwork.plans.upserts`, as full recomputes over master and feed."""

from legwork.layout import BOOKING
from legwork.operators import trips_sql as sql
from legwork.plans.trips_sql import BOOKING_TRIPS_SQL

_ALL_ROWS = """(
    SELECT 'bookings' AS source_table, 1 AS source_no, * FROM bookings
    UNION ALL BY NAME
    SELECT DISTINCT 'booking_feed' AS source_table, 2 AS source_no, * FROM booking_feed)"""
_LEG_ORDER = "slot, source_no, src_row"

UPSERT_TRIPS_FROM_FEED_SQL = sql.pivot_trips(
    sql.assign_trip_numbers(
        sql.dedup_legs(sql.clean_legs(_ALL_ROWS), _LEG_ORDER), _LEG_ORDER
    )
)

_COMPARISON_COLUMNS = f"""
    booking_ref, pax_name, departure_date_local1, struct_pack({", ".join(BOOKING.slot_columns)}) AS cells,
    list_filter([{", ".join(BOOKING.flights)}], lambda flight: flight IS NOT NULL) AS flights"""

TRIP_CHANGES_FROM_FEED_SQL = f"""
    SELECT coalesce(was.booking_ref, now.booking_ref) AS booking_ref,
           coalesce(was.pax_name, now.pax_name) AS pax_name,
           coalesce(was.departure_date_local1, now.departure_date_local1) AS departure_date_local1,
           CASE WHEN was.flights IS NULL THEN 'added' WHEN now.flights IS NULL THEN 'removed' ELSE 'changed' END
               AS change_type,
           was.flights AS old_flights,
           now.flights AS new_flights
    FROM (SELECT {_COMPARISON_COLUMNS} FROM ({BOOKING_TRIPS_SQL})) was
    FULL JOIN (SELECT {_COMPARISON_COLUMNS} FROM ({UPSERT_TRIPS_FROM_FEED_SQL})) now
      ON was.booking_ref IS NOT DISTINCT FROM now.booking_ref AND was.pax_name IS NOT DISTINCT FROM now.pax_name
     AND was.departure_date_local1 = now.departure_date_local1
    WHERE was.cells IS DISTINCT FROM now.cells"""

UPSERT_LATEST_TICKETS_SQL = f"""
    SELECT {", ".join(BOOKING.columns)}, source_table, src_row,
           count(*) OVER (PARTITION BY booking_ref, pax_name, eticket_no) AS versions
    FROM {_ALL_ROWS}
    QUALIFY row_number() OVER (PARTITION BY booking_ref, pax_name, eticket_no
                               ORDER BY source_no DESC, sent_at DESC, src_row DESC) = 1"""
