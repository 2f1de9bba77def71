"""Parsing, formatting and arithmetic for local departure times.

All times are ``timestamp_ntz``. These functions avoid the conversion to time-zone-aware timestamps
that ``date_format``, ``date_trunc`` and ``timestampdiff`` perform, so results do not depend on the
session time zone or its daylight-saving gaps.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Years(NamedTuple):
    """Inclusive range of valid departure years."""

    first: int
    last: int


BOOKING_YEARS = Years(1990, 2100)
AGENT_YEARS = Years(1990, 2027)

DATE_PATTERN = r"(?!0000)[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}"
TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9](?::[0-5]?[0-9](?:\.[0-9]{1,6})?)?"
TIMESTAMP_PATTERN = rf"\A{DATE_PATTERN}(?:[ T]{TIME_PATTERN})?\z"


def read_time(text: Column) -> Column:
    """Parse a string as a timestamp without checking the year range; null if it is invalid.

    Only year-month-day with an optional time is accepted. Spark's cast would also accept a
    bare year, a bare hour, surrounding whitespace and time zone suffixes; those are left to
    :mod:`legwork.functions.lenient_times`, which reports the format that matched.
    """
    normalized = F.replace(text, F.lit("/"), F.lit("-"))
    return F.when(text.rlike(TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ntz"))


def coerce_timestamp(
    column: Column, data_type: str, parser: Callable[[Column], Column] = read_time
) -> Column:
    """Convert a string, date or timestamp departure column to ``timestamp_ntz``."""
    return parser(column) if data_type == "string" else column.cast("timestamp_ntz")


def is_in_year_range(time: Column, years: Years) -> Column:
    return F.year(time).between(*years)


def nullify_outside_years(time: Column, years: Years) -> Column:
    """Return ``time`` if it falls within ``years``, otherwise null."""
    return F.when(is_in_year_range(time, years), time)


def time_as_text(time: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, followed by six fractional digits unless they are all zero."""
    text = time.cast("timestamp_ntz").cast("string")
    padded = F.concat_ws(
        ".",
        F.substring_index(text, ".", 1),
        F.rpad(F.substring_index(text, ".", -1), 6, "0"),
    )
    return F.when(text.contains("."), padded).otherwise(text)


def month_of(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring(time.cast("date").cast("string"), 1, 7)


def hour_of(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(time)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two local times, including fractions; negative if ``end`` is before ``start``."""
    return (end - start).cast("decimal(18, 6)").cast("double")
