"""Lenient parsing of departure time strings that the strict parser rejects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from legwork.functions.text import is_blank, trim_white_space
from legwork.functions.times import TIME_PATTERN, read_time

_TIMEZONE_SUFFIX = r"(:[0-9]{1,2}(?:\.[0-9]++)?)(?:Z|[+-][0-9]{2}:[0-9]{2})\z"
_LONG_FRACTION = r"(\.[0-9]{6})[0-9]++\z"
_COMPACT_DATE = r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z"
_YEAR_LAST = (
    rf"\A([0-9]{{1,2}})([/.])([0-9]{{1,2}})\2([0-9]{{4}})((?: {TIME_PATTERN})?)\z"
)


def parse_time_candidates(raw: Column) -> dict[str, Column]:
    """Return the parsed timestamp, or null, for each supported format in order of preference.

    ``iso`` allows surrounding whitespace, a time zone suffix (dropped without conversion) and extra fractional digits.
    ``compact`` is ``yyyymmdd``. The other two are ``a/b/yyyy`` or ``a.b.yyyy`` with an optional time.
    """
    text = trim_white_space(raw)

    def parse_format(pattern: str, iso_replacement: str) -> Column:
        return F.when(
            text.rlike(pattern),
            read_time(F.regexp_replace(text, pattern, iso_replacement)),
        )

    return {
        "iso": read_time(
            F.regexp_replace(
                F.regexp_replace(text, _TIMEZONE_SUFFIX, "$1"), _LONG_FRACTION, "$1"
            )
        ),
        "compact": parse_format(_COMPACT_DATE, "$1-$2-$3"),
        "month_first": parse_format(_YEAR_LAST, "$4-$1-$3$5"),
        "day_first": parse_format(_YEAR_LAST, "$4-$3-$1$5"),
    }


def certain_time(raw: Column) -> Column:
    """Parse a timestamp strictly, falling back to lenient formats; null if the day/month order is ambiguous."""
    candidates = parse_time_candidates(raw)
    is_ambiguous = candidates["month_first"] != candidates["day_first"]
    lenient_time = F.when(is_blank(raw) | is_ambiguous, None).otherwise(
        F.coalesce(*candidates.values())
    )
    return F.coalesce(read_time(raw), lenient_time)
