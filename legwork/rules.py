"""Rule sets that configure how wide rows are transformed into trips.

The trip jobs share one implementation and differ only in these values. To create a variant, use
``dataclasses.replace(BOOKING_RULES, gap=GapRule(hours=24))``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from legwork.errors import InvalidOptionError
from legwork.functions import flights
from legwork.functions.times import AGENT_YEARS, BOOKING_YEARS, Years, read_time
from legwork.layout import AGENT_TICKET, AGENT_TRIP, BOOKING, ROW_ID, Layout


@dataclass(frozen=True)
class GapRule:
    """Sessionization rule: a gap longer than ``hours`` or, optionally, any negative gap starts a new trip."""

    hours: float = 36
    backward_breaks: bool = True

    def __post_init__(self) -> None:
        if not self.hours >= 0:
            raise InvalidOptionError(f"a gap cannot be {self.hours} hours")

    def starts_trip(self, previous_departure: Column, departure: Column) -> Column:
        is_new_trip = previous_departure.isNull() | (
            departure - previous_departure > timedelta(hours=self.hours)
        )
        return (
            is_new_trip | (departure < previous_departure)
            if self.backward_breaks
            else is_new_trip
        )


@dataclass(frozen=True)
class TripRules:
    """Configuration for cleaning one type of source and splitting it into trips.

    Attributes:
        source: Layout of the input rows.
        target: Layout of the output trips.
        clean_flight: Normalizes a raw flight number.
        drops_flight: Predicate that is true if a normalized flight is a placeholder and should be dropped.
        years: Valid departure years; legs outside this range are dropped.
        preference: Sort order for deduplicating a passenger's legs by departure time; the first is kept.
        order: Sort order of a passenger's deduplicated legs; it must have no ties.
        gap: Rule for splitting the sorted legs into trips.
        carried: Header columns propagated from the legs to the trip; the others stay null.
        carry_from_first_leg: Take all carried columns from the first leg, including nulls, instead of
            using the first non-null value of each.
        read_time: Parses a departure string; ``lenient_times.certain_time`` accepts more formats.
    """

    source: Layout
    target: Layout
    clean_flight: Callable[[Column], Column]
    drops_flight: Callable[[Column], Column]
    years: Years
    preference: tuple[str, ...]
    order: tuple[str, ...]
    gap: GapRule
    carried: tuple[str, ...]
    carry_from_first_leg: bool = False
    read_time: Callable[[Column], Column] = read_time

    def fingerprint(self) -> str:
        """Return a short hash of the rules, stable across runs. Functions are hashed by the expression they build."""
        values = [
            value(F.col("cell")) if callable(value) else value
            for value in vars(self).values()
        ]
        # Strip the numeric suffixes from lambda variables, because Spark generates new ones each time.
        return hashlib.sha256(
            re.sub(r"\b([xyz])_\d+", r"\1", repr(values)).encode()
        ).hexdigest()[:12]

    def without_row_id(self) -> TripRules:
        """Return the rules for a source with no row ID, using column values as tiebreakers instead."""
        if ROW_ID not in self.preference:
            return self
        order = tuple("departure" if name == ROW_ID else name for name in self.order)
        return replace(
            self,
            preference=("slot", "flight", "origin", "destination", *self.carried),
            order=order,
        )


BOOKING_RULES = TripRules(
    source=BOOKING,
    target=BOOKING,
    clean_flight=flights.clean_flight,
    drops_flight=flights.has_placeholder_suffix,
    years=BOOKING_YEARS,
    preference=("slot", ROW_ID),
    order=("slot", ROW_ID),
    gap=GapRule(),
    carried=("client_code", "airline", "journey_type"),
)

FORWARD_GAP_RULES = replace(
    BOOKING_RULES,
    drops_flight=flights.is_zero_flight,
    gap=GapRule(backward_breaks=False),
)

EXTRACT_RULES = replace(
    BOOKING_RULES.without_row_id(),
    clean_flight=flights.clean_extract_flight,
    carry_from_first_leg=True,
)

AGENT_RULES = TripRules(
    source=AGENT_TICKET,
    target=AGENT_TRIP,
    clean_flight=flights.clean_agent_flight,
    drops_flight=flights.is_void,
    years=AGENT_YEARS,
    preference=("slot", ROW_ID),
    order=("departure",),
    gap=GapRule(),
    carried=("pnr_airline", "airlines", "ticket_number"),
)
