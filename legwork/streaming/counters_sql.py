"""DuckDB SQL that computes the final results of :mod:`legwork.streaming.counters` over the whole feed."""

from legwork.operators import trips_sql as sql
from legwork.streaming.legs_sql import FEED_LEGS

STREAM_AIRPORT_DEPARTURES_SQL = f"""
    SELECT origin, departure::DATE AS departure_date, count(DISTINCT (booking_ref, pax_name, departure)) AS departures,
           max(sent_at) AS last_sent_at
    FROM ({sql.normalize_airports(FEED_LEGS)}) WHERE origin IS NOT NULL GROUP BY ALL"""

STREAM_FEED_METRICS_SQL = f"""
    WITH sent AS (SELECT *, count(*) AS deliveries FROM booking_feed GROUP BY ALL),
    graded AS (
        SELECT src_row, count(*) AS legs, count(*) FILTER (departure IS NULL) AS bad_date_legs,
               count(departure) FILTER (flight LIKE '%000') AS placeholder_legs
        FROM ({sql.read_legs("sent")}) GROUP BY src_row)
    SELECT date_trunc('hour', sent_at) AS sent_hour, sum(deliveries)::BIGINT AS deliveries, count(*) AS source_rows,
           coalesce(sum(legs), 0)::BIGINT AS legs,
           coalesce(sum(bad_date_legs), 0)::BIGINT AS bad_date_legs,
           coalesce(sum(placeholder_legs), 0)::BIGINT AS placeholder_legs
    FROM sent LEFT JOIN graded USING (src_row) GROUP BY sent_hour"""
