"""DuckDB SQL equivalents of :mod:`legwork.plans.masters`."""

from legwork.layout import BOOKING

_ARCHIVE_TIMES = ", ".join(
    f"replace(strftime({name}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS {name}"
    for name in BOOKING.departures[:5]
)

MERGE_BOOKING_EXTRACTS_SQL = f"""
    SELECT 'bookings' AS source_table, * FROM bookings
    UNION ALL BY NAME
    SELECT 'booking_archive' AS source_table, * REPLACE ({_ARCHIVE_TIMES}) FROM booking_archive
    UNION ALL BY NAME
    SELECT DISTINCT 'booking_feed' AS source_table, * EXCLUDE (sent_at) FROM booking_feed"""
