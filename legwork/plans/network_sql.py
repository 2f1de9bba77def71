"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`legwork.plans.network`."""

from legwork.operators import trips_sql as sql

ROUTE_NETWORK_SQL = f"""
    SELECT origin, destination, count(*) AS legs FROM ({sql.normalize_airports(sql.DEDUPED_LEGS)})
    WHERE origin <> destination GROUP BY ALL"""

FEWEST_LEGS_BETWEEN_AIRPORTS_SQL = f"""
    WITH RECURSIVE routes AS MATERIALIZED ({ROUTE_NETWORK_SQL}),
    reached(origin, destination, fewest_legs) USING KEY (origin, destination) AS (
        SELECT origin, destination, 1 FROM routes
        UNION ALL
        SELECT DISTINCT reached.origin, routes.destination, reached.fewest_legs + 1
        FROM reached JOIN routes ON routes.origin = reached.destination
        WHERE NOT EXISTS (SELECT 1 FROM recurring.reached known
                          WHERE known.origin = reached.origin AND known.destination = routes.destination))
    SELECT * FROM reached WHERE origin <> destination"""

ROUNDABOUT_TRIPS_SQL = f"""
    SELECT * FROM (SELECT booking_ref, pax_name, trip_no, first(departure ORDER BY leg_no) AS first_departure,
                          first(origin ORDER BY leg_no) AS origin, last(destination ORDER BY leg_no) AS destination,
                          count(*) AS legs
                   FROM ({sql.normalize_airports(sql.TRIP_LEGS)}) GROUP BY booking_ref, pax_name, trip_no) trips
    JOIN ({FEWEST_LEGS_BETWEEN_AIRPORTS_SQL}) shortest USING (origin, destination)
    WHERE legs > fewest_legs"""
