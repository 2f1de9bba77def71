"""DuckDB SQL that computes the final results of :mod:`legwork.streaming.legs` over the entire feed."""

from legwork.operators import trips_sql as sql

FEED_LEGS = sql.clean_legs("(SELECT DISTINCT * FROM booking_feed)")

STREAM_CLEAN_LEGS_SQL = f"""
    SELECT src_row, slot, sent_at, {sql.BOOKING_HEADER}, flight, departure, origin, destination FROM ({FEED_LEGS})"""

STREAM_DEDUP_LEGS_SQL = f"""
    SELECT booking_ref, pax_name, flight, departure, origin, destination, src_row, slot
    FROM ({sql.dedup_legs(FEED_LEGS)})"""

STREAM_RETIMED_LEGS_SQL = f"""
    SELECT * FROM (
        SELECT leg.src_row, leg.slot, booking_ref, pax_name, flight, leg.departure, held.departure AS held_departure,
               (epoch_us(leg.departure) - epoch_us(held.departure)) / 60e6 AS shift_minutes
        FROM ({FEED_LEGS}) leg JOIN ({sql.CLEAN_LEGS}) held USING (booking_ref, pax_name, flight)
        QUALIFY row_number() OVER (PARTITION BY leg.src_row, leg.slot ORDER BY abs(shift_minutes), held.departure) = 1)
    WHERE shift_minutes <> 0"""
