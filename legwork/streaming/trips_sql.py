"""DuckDB SQL that computes the final results of :mod:`legwork.streaming.trips` over the entire feed."""

from legwork.operators import trips_sql as sql
from legwork.streaming.legs_sql import FEED_LEGS

STREAM_TRIPS_UPSERT_SQL = sql.pivot_trips(
    sql.assign_trip_numbers(sql.dedup_legs(FEED_LEGS))
)

STREAM_TRIP_SESSIONS_SQL = f"""
    SELECT booking_ref, pax_name, min(departure) AS first_departure, max(departure) AS last_departure, count(*) AS legs
    FROM ({sql.assign_trip_numbers(sql.dedup_legs(FEED_LEGS), order="departure")})
    GROUP BY booking_ref, pax_name, trip_no"""
