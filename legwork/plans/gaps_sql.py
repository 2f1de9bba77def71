"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`legwork.plans.gaps`."""

from legwork.operators import trips_sql as sql
from legwork.plans.routes_sql import (
    BOOKING_ROUTES_SQL,
    ROW_ROUTES_BY_CALENDAR_DAY_SQL,
    ROW_ROUTES_BY_ELAPSED_TIME_SQL,
)
from legwork.plans.trips_sql import BOOKING_TRIPS_FORWARD_GAP_SQL, BOOKING_TRIPS_SQL

_OUTPUTS = {
    "main_trips": BOOKING_TRIPS_SQL,
    "forward_gap_trips": BOOKING_TRIPS_FORWARD_GAP_SQL,
    "calendar_day_routes": ROW_ROUTES_BY_CALENDAR_DAY_SQL,
    "elapsed_time_routes": ROW_ROUTES_BY_ELAPSED_TIME_SQL,
    "whole_booking_routes": BOOKING_ROUTES_SQL,
}
_OUTPUT_ROWS = " UNION ALL ".join(
    f"SELECT booking_ref, pax_name, '{job}' FROM ({query})"
    for job, query in _OUTPUTS.items()
)

TRIP_RULE_COMPARISON_SQL = f"""
    SELECT booking_ref, pax_name, {", ".join(f"count(*) FILTER (job = '{job}') AS {job}" for job in _OUTPUTS)},
           list_unique([{", ".join(_OUTPUTS)}]) = 1 AS all_agree
    FROM (SELECT booking_ref, pax_name, 'none' AS job FROM bookings UNION ALL {_OUTPUT_ROWS})
    GROUP BY booking_ref, pax_name"""

_SPLIT_RULES = {
    "forward_only": ("slot, src_row", False),
    "backward_breaks": ("slot, src_row", True),
    "time_order": ("departure", False),
}

GAP_THRESHOLD_SWEEP_SQL = f"WITH kept AS MATERIALIZED ({sql.DEDUPED_LEGS}) " + " UNION ALL ".join(
    f"""SELECT '{rule}' AS split_rule, {hours} AS gap_hours, count(*) AS trips,
               count(*) FILTER (legs = 1) AS single_leg_trips,
               coalesce(sum(greatest(legs - 7, 0)), 0)::BIGINT AS overflow_legs,
               coalesce(max(legs), 0) AS longest_trip
        FROM (SELECT count(*) AS legs FROM ({sql.assign_trip_numbers("kept", order, hours=hours, backward_breaks=backward)})
              GROUP BY booking_ref, pax_name, trip_no)"""
    for rule, (order, backward) in _SPLIT_RULES.items()
    for hours in (6, 12, 24, 36, 48, 72)
)

_EVENTS = "SELECT user_id, ts AS departure, min(event_id) AS event_id FROM events WHERE ts IS NOT NULL GROUP BY ALL"

EVENT_GAP_SESSIONS_SQL = f"""
    SELECT user_id, trip_no AS session_no, min(departure) AS first_ts, max(departure) AS last_ts,
           arg_min(event_id, leg_no) AS first_event_id, count(*) AS event_count
    FROM ({sql.assign_trip_numbers(_EVENTS, order="departure", passenger="user_id")}) GROUP BY ALL"""
