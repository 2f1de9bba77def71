"""DuckDB SQL equivalents of :mod:`legwork.plans.legs`."""

from legwork.layout import BOOKING
from legwork.operators import trips_sql as sql

UNPIVOT_BOOKING_LEGS_SQL = f"""
    SELECT src_row, slot, {sql.BOOKING_HEADER}, raw_flight, raw_departure, origin, destination
    FROM ({sql.read_legs()})"""

CLEAN_BOOKING_LEGS_SQL = f"""
    SELECT src_row, slot, {sql.BOOKING_HEADER}, flight, departure, origin, destination FROM ({sql.CLEAN_LEGS})"""

DEDUP_BOOKING_LEGS_SQL = f"""
    SELECT booking_ref, pax_name, flight, departure, origin, destination, src_row, slot, copies
    FROM ({sql.DEDUPED_LEGS})"""

BOOKING_TRIP_LEGS_SQL = f"""
    SELECT booking_ref, pax_name, trip_no, leg_no, flight, departure, origin, destination, previous_departure,
           src_row, slot
    FROM ({sql.TRIP_LEGS})"""

NESTED_TRIPS_SQL = f"""
    SELECT booking_ref, pax_name, trip_no, count(*) AS leg_count,
           list(struct_pack(flight, departure, origin, destination) ORDER BY leg_no) AS legs
    FROM ({sql.TRIP_LEGS}) GROUP BY ALL"""

TRIPS_WITH_CONTINUATION_ROWS_SQL = f"""
    SELECT booking_ref, pax_name, trip_no, (leg_no + 6) // 7 AS piece_no, trip_legs,
           {sql.pivot_columns(BOOKING, "leg_no")}
    FROM (SELECT *, count(*) OVER (PARTITION BY booking_ref, pax_name, trip_no) AS trip_legs FROM ({sql.TRIP_LEGS}))
    GROUP BY ALL"""
