"""DuckDB SQL equivalents of the queries in :mod:`legwork.plans.publishing`."""

from legwork.operators import trips_sql as sql
from legwork.plans.trips_sql import BOOKING_TRIPS_SQL

PUBLISH_TRIPS_BY_MONTH_SQL = f"""
    SELECT strftime(start, '%Y-%m') AS departure_month, count(*) AS trips, sum(least(legs, 7))::BIGINT AS legs,
           min(start) AS first_start, max(start) AS last_start
    FROM (SELECT arg_min(departure, leg_no) AS start, count(*) AS legs FROM ({sql.TRIP_LEGS})
          GROUP BY booking_ref, pax_name, trip_no)
    GROUP BY departure_month"""

EXPORT_TRIP_PAGES_SQL = f"""
    SELECT row_number() OVER (ORDER BY departure_date_local1, booking_ref NULLS LAST, pax_name NULLS LAST) AS row_no,
           (row_no + 99999) // 100000 AS page_no, *
    FROM ({BOOKING_TRIPS_SQL})"""
