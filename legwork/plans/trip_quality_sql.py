"""DuckDB SQL equivalents of the queries in :mod:`legwork.plans.trip_quality`."""

from legwork.operators import trips_sql as sql


def _sorted_distinct_values(column: str) -> str:
    return f"list_sort(list_distinct(list({column})))"


AIRPORT_CHAIN_BREAKS_SQL = f"""
    SELECT *,
           CASE WHEN {sql.blank("previous_destination")} OR {sql.blank("origin")} THEN 'missing'
                WHEN {sql.trim_upper("previous_destination")} = {sql.trim_upper("origin")} THEN 'spelling'
                ELSE 'different' END AS kind
    FROM (SELECT booking_ref, pax_name, trip_no, leg_no,
                 lag(destination) OVER (PARTITION BY booking_ref, pax_name, trip_no ORDER BY leg_no)
                     AS previous_destination,
                 origin
          FROM ({sql.TRIP_LEGS}))
    WHERE leg_no > 1 AND previous_destination IS DISTINCT FROM origin"""

TRIP_LINEAGE_SQL = f"""
    SELECT booking_ref, pax_name, trip_no, count(DISTINCT src_row) AS source_rows, min(src_row) AS first_src_row,
           {_sorted_distinct_values("eticket_no")} AS tickets, {_sorted_distinct_values("client_code")} AS client_codes,
           {_sorted_distinct_values("airline")} AS airlines, {_sorted_distinct_values("journey_type")} AS journey_types,
           len(client_codes) > 1 OR len(airlines) > 1 OR len(journey_types) > 1 AS conflicting
    FROM ({sql.TRIP_LEGS}) GROUP BY booking_ref, pax_name, trip_no"""

JOURNEY_SHAPE_CHECK_SQL = f"""
    SELECT booking_ref, pax_name, len(starts) AS trips,
           CASE WHEN len(starts) = 1 THEN 'OneWay' WHEN len(starts) = 2 AND home = last_stop THEN 'Return'
                ELSE 'MultiStop' END AS shape,
           if(shape = 'Return', starts[2] - starts[1], NULL)::INTEGER AS days_until_return,
           declared,
           if({sql.blank("declared")}, NULL, lower(trim(declared, ' ')) = lower(shape)) AS agrees
    FROM (SELECT booking_ref, pax_name,
                 list(departure::DATE ORDER BY trip_no) FILTER (leg_no = 1) AS starts,
                 first(origin ORDER BY trip_no, leg_no) AS home,
                 last(destination ORDER BY trip_no, leg_no) AS last_stop,
                 first(journey_type ORDER BY trip_no, leg_no) AS declared
          FROM ({sql.normalize_airports(sql.TRIP_LEGS)}) GROUP BY ALL)"""

OVERLAPPING_TRIPS_SQL = f"""
    WITH spans AS (
        SELECT booking_ref, pax_name, trip_no, min(departure) AS first_departure, max(departure) AS last_departure
        FROM ({sql.TRIP_LEGS}) WHERE NOT {sql.blank("booking_ref")} AND NOT {sql.blank("pax_name")} GROUP BY ALL)
    SELECT * FROM spans own WHERE EXISTS (
        SELECT 1 FROM spans other
        WHERE other.pax_name = own.pax_name AND other.booking_ref <> own.booking_ref
          AND other.first_departure <= own.last_departure AND own.first_departure <= other.last_departure)"""
