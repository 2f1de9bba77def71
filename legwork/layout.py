"""Column layouts of the wide tables.

A wide row stores a journey in numbered slots: slot i is flight i, which goes from airport i to
airport i + 1 at departure time i.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from legwork.errors import MissingColumnsError

ROW_ID = "src_row"


@dataclass(frozen=True)
class Layout:
    """Column names of a wide table; ``passenger`` is the subset of ``header`` used as the trip grouping key."""

    header: tuple[str, ...]
    passenger: tuple[str, ...]
    flights: tuple[str, ...]
    departures: tuple[str, ...]
    airports: tuple[str, ...]

    @property
    def slots(self) -> int:
        return len(self.flights)

    @property
    def slot_columns(self) -> list[str]:
        return [*self.flights, *self.departures, *self.airports]

    @property
    def columns(self) -> list[str]:
        return [*self.header, *self.slot_columns]

    def schema(self, departure_type: DataType) -> StructType:
        """Build the schema in column order, using ``departure_type`` for departures and string for the rest."""
        return StructType(
            [
                StructField(
                    name, departure_type if name in self.departures else StringType()
                )
                for name in self.columns
            ]
        )


def numbered(template: str, last: int) -> tuple[str, ...]:
    """Format ``template`` with each number from 1 to ``last``, inclusive."""
    return tuple(template.format(number) for number in range(1, last + 1))


BOOKING = Layout(
    header=(
        "pax_name",
        "booking_ref",
        "eticket_no",
        "client_code",
        "airline",
        "journey_type",
    ),
    passenger=("booking_ref", "pax_name"),
    flights=numbered("flight_number{}", 7),
    departures=numbered("departure_date_local{}", 7),
    airports=numbered("airport{}", 8),
)
AGENT_TICKET = Layout(
    header=("pax_name", "pnr_crs", "pnr_airline", "airlines", "ticket_number"),
    passenger=("pnr_crs", "pax_name"),
    flights=numbered("s{}_flt_no", 6),
    departures=numbered("s{}_date", 6),
    airports=numbered("airport_{}", 7),
)
AGENT_TRIP = replace(AGENT_TICKET, airports=numbered("airport{}", 7))

# Header names used for the AGENT_TICKET columns in agent export files.
AGENT_EXPORT = Layout(
    header=("Pax Name", "PNR CRS", "PNR Airline", "Airlines", "Ticket Number"),
    passenger=("PNR CRS", "Pax Name"),
    flights=numbered("S{}FltNo", 6),
    departures=numbered("S{}Date", 6),
    airports=numbered("Airport {}", 7),
)


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` listing any ``required`` columns missing from ``df``."""
    existing_columns = set(df.columns)
    missing = [name for name in required if name not in existing_columns]
    if missing:
        raise MissingColumnsError(missing)


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Make ``names`` non-empty and case-insensitively unique, also avoiding collisions with ``taken``."""
    used_names = {name.lower() for name in taken}
    result = []
    for name in names:
        base_name = name or "column"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        result.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
        used_names.add(result[-1].lower())
    return result


def resolve_column_name(df: DataFrame, name: str) -> str:
    """Resolve ``name`` to the actual column name in ``df``, using the matching rules of :func:`conform_to_layout`."""
    matches = [
        column
        for column in df.columns
        if _normalize_column_name(column) == _normalize_column_name(name)
    ]
    if not matches:
        raise MissingColumnsError([name])
    return name if name in matches else matches[0]


def conform_to_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Rename, add and cast columns to match ``layout``, preserving any extra columns.

    Name matching ignores case, spaces and underscores, so ``PaxName`` and ``Pax Name`` both map to
    ``pax_name``. The header and the first slot are required; missing later slots are filled with nulls.
    Departures are cast to ``timestamp_ntz`` unless any is a string; all other layout columns are cast to string.
    """
    columns = df.columns
    missing = {
        _normalize_column_name(name): name
        for name in layout.columns
        if name not in columns
    }
    renames = {
        name: missing.pop(_normalize_column_name(name))
        for name in columns
        if _normalize_column_name(name) in missing
    }
    if renames:
        df = df.withColumnsRenamed(renames)
    require_columns(df, [*layout.header, layout.flights[0], layout.departures[0]])

    dtypes = dict(df.dtypes)
    time_type = (
        "string"
        if any(dtypes.get(name) == "string" for name in layout.departures)
        else "timestamp_ntz"
    )
    casts = {}
    for name in layout.columns:
        target_type = time_type if name in layout.departures else "string"
        if dtypes.get(name) != target_type:
            casts[name] = (F.col(name) if name in dtypes else F.lit(None)).cast(
                target_type
            )
    return df.withColumns(casts) if casts else df


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[ _]", "", name).lower()
