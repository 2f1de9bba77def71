"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`legwork.plans.traffic`."""

from legwork.operators import trips_sql as sql

_TRIP_PARTITION = "PARTITION BY booking_ref, pax_name, trip_no"

ORIGIN_DESTINATION_DEMAND_SQL = f"""
    SELECT departure_month, origin, destination, count(*) AS trips, count(*) FILTER (legs = 1) AS nonstop_trips,
           avg(legs) AS mean_legs
    FROM (SELECT strftime(first(departure ORDER BY leg_no), '%Y-%m') AS departure_month,
                 first(origin ORDER BY leg_no) AS origin, last(destination ORDER BY leg_no) AS destination,
                 count(*) AS legs
          FROM ({sql.normalize_airports(sql.TRIP_LEGS)}) GROUP BY booking_ref, pax_name, trip_no)
    GROUP BY ALL"""

FLIGHT_PASSENGER_COUNTS_SQL = f"""
    SELECT flight, departure::DATE AS departure_date,
           count(DISTINCT (booking_ref, pax_name)) AS passengers,
           count(DISTINCT booking_ref) AS booking_refs,
           count(DISTINCT (booking_ref, pax_name)) FILTER (leg_no < legs) AS onward_passengers
    FROM (SELECT *, count(*) OVER ({_TRIP_PARTITION}) AS legs FROM ({sql.TRIP_LEGS})) GROUP BY ALL"""

TOP_ROUTES_PER_CARRIER_SQL = f"""
    WITH carried AS (
        SELECT origin, destination,
               CASE WHEN regexp_matches(flight, '^[A-Z]{{3}} *[0-9]') THEN flight[1:3]
                    WHEN regexp_matches(flight, '^[A-Z0-9]{{2}} *[0-9]') AND regexp_matches(flight[1:2], '[A-Z]')
                    THEN flight[1:2] END AS carrier
        FROM ({sql.normalize_airports(sql.DEDUPED_LEGS)}) WHERE origin <> destination)
    SELECT carrier,
           (row_number() OVER (PARTITION BY carrier ORDER BY legs DESC, origin, destination))::INTEGER AS route_rank,
           origin, destination, legs, legs / sum(legs) OVER (PARTITION BY carrier) AS share
    FROM (SELECT carrier, origin, destination, count(*) AS legs FROM carried WHERE carrier IS NOT NULL GROUP BY ALL)
    QUALIFY route_rank <= 10"""

CONNECTION_GAPS_BY_AIRPORT_SQL = f"""
    SELECT origin AS airport, count(*) AS connections, avg(minutes) AS mean_minutes,
           list(minutes ORDER BY minutes)[(count(*) + 1) // 2] AS median_minutes,
           list(minutes ORDER BY minutes)[(9 * count(*) + 9) // 10] AS p90_minutes
    FROM (SELECT origin, (epoch_us(departure) - epoch_us(previous_departure)) / 60e6 AS minutes
          FROM ({sql.normalize_airports(sql.TRIP_LEGS)})
          QUALIFY origin = lag(destination) OVER ({_TRIP_PARTITION} ORDER BY leg_no))
    GROUP BY origin"""
