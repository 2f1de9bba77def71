"""Normalise flight numbers and detect placeholder and void markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from legwork.functions.text import trim_upper, trim_white_space

# Group 1 is the carrier; the rest of the match is leading padding, always leaving at least one digit.
# Patterns end in \z because $ would also match before a final line break.
ZERO_PADDING = r"\A([A-Z]{2,3})(?=[0-9]++\z)0+(?=[0-9])"
SPACE_AND_ZERO_PADDING = r"\A([A-Z]{2,3})[ \t\n\r\f]*+(?=[0-9]++\z)0*(?=[0-9])"

# Markers for surface segments (two conventions) and for voided segments.
PLACEHOLDER_SUFFIX = "000"
ZERO_FLIGHT = r"\A[A-Z]{2,3}0+\z"
VOID_MARKER = r"\A[A-Z]{1,2}\z"

_PLAIN_FLIGHT = r"\A[A-Z]{2,3}[0-9]+\z"
_CARRIER = r"\A([A-Z]{3}|[A-Z][A-Z0-9]|[0-9][A-Z]) *[0-9]"


def strip_zero_padding(flight: Column) -> Column:
    """Strip leading zeros from a plain flight number, keeping at least one digit; other values are unchanged."""
    return F.regexp_replace(flight, ZERO_PADDING, "$1")


def clean_flight(raw: Column | str) -> Column:
    """Trim spaces, upper-case, and drop leading zeros after a two- or three-letter carrier code.

    ``' qx007'`` becomes ``QX7`` and ``QX000`` becomes ``QX0``; ``7Q007`` and ``QX 007`` are unchanged.
    """
    return strip_zero_padding(trim_upper(raw))


def clean_agent_flight(raw: Column | str) -> Column:
    """Like :func:`clean_flight`, but also remove whitespace after the carrier: ``QX 007`` becomes ``QX7``."""
    return F.regexp_replace(trim_upper(raw), SPACE_AND_ZERO_PADDING, "$1")


def clean_extract_flight(raw: Column | str) -> Column:
    """Like :func:`clean_flight`, but also trim tabs, line breaks and other whitespace."""
    return clean_flight(trim_white_space(raw))


def is_plain_flight(flight: Column) -> Column:
    """Return whether a trimmed, upper-case flight number is two or three letters followed by digits."""
    return flight.rlike(_PLAIN_FLIGHT)


def has_placeholder_suffix(flight: Column) -> Column:
    """Return whether a flight number ends in 000; false for null.

    On cleaned values this matches the real flight ``QX1000`` and misses ``QX000``, which has become ``QX0``.
    Use :func:`is_zero_flight` to distinguish them.
    """
    return F.coalesce(flight.endswith(PLACEHOLDER_SUFFIX), F.lit(False))


def is_zero_flight(flight: Column) -> Column:
    """Return whether a trimmed, upper-case flight number is a carrier followed only by zeros; false for null."""
    return F.coalesce(flight.rlike(ZERO_FLIGHT), F.lit(False))


def is_void(flight: Column) -> Column:
    """Return whether a trimmed, upper-case flight number is just one or two letters; false for null."""
    return F.coalesce(flight.rlike(VOID_MARKER), F.lit(False))


def carrier(flight: Column | str) -> Column:
    """Extract the carrier code from a cleaned flight number; null if there is none."""
    return F.nullif(F.regexp_extract(flight, _CARRIER, 1), F.lit(""))
