"""DuckDB SQL equivalents of the queries in :mod:`legwork.plans.passengers`."""

from legwork.operators import trips_sql as sql

PASSENGER_NAME_VARIANTS_SQL = f"""
    WITH spelled AS (
        SELECT booking_ref, pax_name, count(*) AS uses,
               regexp_split_to_array(nfc_normalize({sql.trim_upper("pax_name")}), '[ /,.]') AS pieces,
               [word FOR word IN pieces IF word NOT IN ('', 'MR', 'MRS', 'MS', 'MISS', 'MSTR')] AS words
        FROM bookings WHERE pax_name IS NOT NULL AND NOT {sql.blank("booking_ref")} GROUP BY booking_ref, pax_name)
    SELECT booking_ref,
           array_to_string(list_sort(words), ' ') AS name_key,
           list(pax_name ORDER BY pax_name) AS spellings,
           sum(uses)::BIGINT AS source_rows,
           first(pax_name ORDER BY uses DESC, pax_name) AS preferred_name
    FROM spelled GROUP BY booking_ref, name_key HAVING name_key <> '' AND count(*) > 1"""

LINKED_BOOKINGS_SQL = f"""
    WITH RECURSIVE referenced AS (
        SELECT DISTINCT booking_ref, eticket_no FROM bookings WHERE NOT {sql.blank("booking_ref")}),
    links AS MATERIALIZED (
        SELECT DISTINCT one.booking_ref AS one, other.booking_ref AS other
        FROM referenced one JOIN referenced other USING (eticket_no)
        WHERE regexp_full_match(eticket_no, '[0-9]{{13}}')),
    relatives(booking_ref, relative) AS (
        SELECT booking_ref, booking_ref FROM referenced
        UNION SELECT booking_ref, other FROM relatives JOIN links ON one = relative)
    SELECT booking_ref, min(relative) AS family_ref, count(*) AS family_size FROM relatives GROUP BY booking_ref"""
