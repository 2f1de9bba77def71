"""DuckDB reference queries for :mod:`legwork.plans.accounting`."""

from legwork.operators import trips_sql as sql

_LEGS_WITH_REJECT_REASON = f"""
    SELECT leg.*,
           CASE WHEN {sql.blank("leg.raw_departure")} THEN 'missing_date'
                WHEN {sql.try_parse_timestamp("leg.raw_departure")} IS NULL THEN 'unreadable_date'
                WHEN leg.departure IS NULL THEN 'year_out_of_range'
                WHEN leg.flight LIKE '%000' THEN 'placeholder'
                WHEN kept.leg_no IS NULL THEN 'duplicate'
                WHEN kept.leg_no > 7 THEN 'overflow' END AS reason
    FROM ({sql.read_legs()}) leg LEFT JOIN ({sql.TRIP_LEGS}) kept USING (src_row, slot)"""

_DROPPED_COUNTS = """
    count(*) FILTER (reason IN ('missing_date', 'unreadable_date', 'year_out_of_range')) AS bad_date_legs,
    count(*) FILTER (reason = 'placeholder') AS placeholder_legs,
    count(*) FILTER (reason = 'duplicate') AS duplicate_legs"""

REJECTED_LEGS_SQL = f"""
    SELECT src_row, slot, booking_ref, pax_name, raw_flight, raw_departure, origin, destination, reason
    FROM ({_LEGS_WITH_REJECT_REASON}) WHERE reason IS NOT NULL"""

RUN_METRICS_SQL = f"""
    WITH trips AS (SELECT DISTINCT booking_ref, pax_name, trip_no FROM ({sql.TRIP_LEGS}))
    SELECT (SELECT count(*) FROM bookings) AS source_rows,
           (SELECT count(*) FROM bookings) - count(DISTINCT src_row) AS rows_without_legs,
           count(*) AS legs,
           {_DROPPED_COUNTS},
           count(*) FILTER (reason = 'overflow') AS overflow_legs,
           count(*) FILTER (reason IS NULL) AS written_legs,
           (SELECT count(*) FROM trips) AS trips,
           (SELECT count(*) FROM (SELECT DISTINCT booking_ref, pax_name FROM trips)) AS passengers
    FROM ({_LEGS_WITH_REJECT_REASON})"""

CLIENT_QUALITY_SCORECARD_SQL = f"""
    SELECT source.client_code,
           count(DISTINCT src_row) AS source_rows,
           count(slot) AS legs,
           count(*) FILTER (raw_flight <> flight) AS respelled_legs,
           {_DROPPED_COUNTS},
           (bad_date_legs + placeholder_legs + duplicate_legs) / nullif(legs, 0) AS dropped_share
    FROM bookings source LEFT JOIN ({_LEGS_WITH_REJECT_REASON}) USING (src_row)
    GROUP BY source.client_code"""

CONFLICTING_DUPLICATE_LEGS_SQL = f"""
    SELECT leg.src_row, leg.slot, leg.booking_ref, leg.pax_name, leg.flight, leg.departure, leg.origin, leg.destination,
           kept.src_row AS kept_src_row, kept.slot AS kept_slot, kept.flight AS kept_flight,
           kept.origin AS kept_origin, kept.destination AS kept_destination
    FROM ({sql.CLEAN_LEGS}) leg JOIN ({sql.DEDUPED_LEGS}) kept
      ON leg.booking_ref IS NOT DISTINCT FROM kept.booking_ref AND leg.pax_name IS NOT DISTINCT FROM kept.pax_name
     AND leg.departure = kept.departure
    WHERE leg.flight <> kept.flight OR leg.origin IS DISTINCT FROM kept.origin
       OR leg.destination IS DISTINCT FROM kept.destination"""
