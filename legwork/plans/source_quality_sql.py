"""DuckDB SQL equivalents of the queries in :mod:`legwork.plans.source_quality`."""

from legwork.layout import AGENT_TICKET, BOOKING
from legwork.operators import trips_sql as sql

VALIDATE_BOOKING_ROWS_SQL = f"""
    WITH slots AS (SELECT *, NOT {sql.blank("raw_flight")} AS used FROM ({sql.slots("bookings")})),
    legs AS ({sql.CLEAN_LEGS})
    SELECT src_row, 'no_booking_ref' AS issue FROM bookings WHERE {sql.blank("booking_ref")}
    UNION SELECT src_row, 'no_pax_name' FROM bookings WHERE {sql.blank("pax_name")}
    UNION SELECT src_row, 'no_legs' FROM slots GROUP BY src_row HAVING NOT bool_or(used)
    UNION SELECT src_row, 'slot_hole' FROM slots low JOIN slots high USING (src_row)
          WHERE low.slot < high.slot AND high.used AND NOT low.used
    UNION SELECT src_row, 'date_without_flight' FROM slots WHERE NOT used AND NOT {sql.blank("raw_departure")}
    UNION SELECT src_row, 'missing_airport' FROM slots
          WHERE used AND ({sql.blank("origin")} OR {sql.blank("destination")})
    UNION SELECT src_row, 'backward_time' FROM legs low JOIN legs high USING (src_row)
          WHERE low.slot < high.slot AND high.departure < low.departure"""

_TEXT_COLUMNS = {
    "bookings": BOOKING.columns,
    "agent_tickets": [*AGENT_TICKET.columns, "source_file"],
}

SOURCE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_values,
               count({column}) FILTER ({sql.blank(column)}) AS blank_values,
               count(*) FILTER (NOT {sql.blank(column)} AND ({column} LIKE ' %' OR {column} LIKE '% '))
                   AS padded_values,
               count(DISTINCT {column}) AS distinct_values,
               max(length({column})) AS max_length
        FROM {table}"""
    for table, columns in _TEXT_COLUMNS.items()
    for column in columns
)

REPEATED_SOURCE_ROWS_SQL = f"""
    SELECT min(src_row) AS first_src_row, max(src_row) AS last_src_row, count(*) AS copies, booking_ref, pax_name
    FROM bookings GROUP BY {", ".join(BOOKING.columns)} HAVING copies > 1"""

HEAVY_BOOKING_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS key_column, {column} AS key_value, count(*) AS estimated_rows,
               (SELECT count(*) FROM bookings) AS total_rows
        FROM bookings GROUP BY {column} HAVING count(*) * 500 >= (SELECT count(*) FROM bookings)"""
    for column in BOOKING.passenger
)
