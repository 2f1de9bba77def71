"""DuckDB SQL equivalents of :mod:`legwork.plans.agent_files`."""

from legwork.layout import AGENT_EXPORT, AGENT_TICKET
from legwork.operators import trips_sql as sql
from legwork.plans.agents_sql import split_connecting_trips, exclude_voided
from legwork.sources.exports_sql import EXPORT_RECORDS_SQL

_TICKET_COLUMNS = ", ".join(
    f"nullif(fields[list_position(names, '{header}')], '') AS {column}"
    for header, column in zip(AGENT_EXPORT.columns, AGENT_TICKET.columns)
)
_MASTER = f"(SELECT {_TICKET_COLUMNS}, file_name AS source_file, line_id FROM ({EXPORT_RECORDS_SQL}))"

LOAD_AGENT_RECORDS_SQL = f"SELECT * EXCLUDE (line_id) FROM {_MASTER}"

_LEGS = sql.assign_agent_trip_numbers(
    f"({exclude_voided(_MASTER)})", "slot, source_file, line_id"
)
AGENT_FILES_TO_FINAL_SQL = split_connecting_trips(
    sql.pivot_agent_trips(_LEGS), "slot <= 2"
)
