"""Split delimited text into records and fields, and infer field types.

Spark's CSV reader uses one delimiter and schema for a whole scan, drops whitespace-only
lines, and infers numeric types for codes with leading zeros. These expressions avoid those limitations.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from legwork.functions.times import DATE_PATTERN, read_time

DELIMITERS = (",", ";", "\t", "|")

# In order of preference. Type i corresponds to bit i in the result of compatible_type_mask.
FIELD_TYPES = ("boolean", "bigint", "double", "date", "timestamp", "string")

_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]{0,17})"


def commonest_delimiter(header: Column) -> Column:
    """Return the most frequent delimiter in a header line, breaking ties by the order of :data:`DELIMITERS`."""
    counts = F.array(
        *[
            F.regexp_count(header, F.lit(re.escape(delimiter)))
            for delimiter in DELIMITERS
        ]
    )
    return F.element_at(
        F.lit(list(DELIMITERS)),
        F.array_position(counts, F.array_max(counts)).cast("int"),
    )


def split_records(text: Column, delimiter: Column) -> Column:
    """Split a file's contents into non-empty records on LF or CRLF, except inside an open quoted field."""

    def extract_records(sep: str) -> Column:
        field_pattern = rf"(?:{_QUOTED_FIELD}?)?+(?:[^{sep}\r\n]++|\r(?!\n))*+"
        return F.regexp_extract_all(
            text, F.lit(rf"({field_pattern}(?:{sep}{field_pattern})*+)(?:\r?\n|\z)")
        )

    return F.array_remove(_dispatch_on_delimiter(delimiter, extract_records), "")


def has_closed_quotes(record: Column, delimiter: Column) -> Column:
    """Return whether every field that starts with a quote ends with its closing quote; other quotes are literal."""

    def matches(sep: str) -> Column:
        field_pattern = f'(?:{_QUOTED_FIELD}|(?!")[^{sep}]*+)'
        return record.rlike(rf"\A{field_pattern}(?:{sep}{field_pattern})*+\z")

    return _dispatch_on_delimiter(delimiter, matches)


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into fields and unquote them without trimming; fields with malformed quoting are unchanged."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED_FIELD}\z"), unescaped).otherwise(field)

    def extract_raw_fields(sep: str) -> Column:
        return F.regexp_extract_all(
            F.concat(line, delimiter), F.lit(f"({_QUOTED_FIELD}|[^{sep}]*+){sep}")
        )

    fields = F.transform(_dispatch_on_delimiter(delimiter, extract_raw_fields), unquote)
    return F.when(line.contains('"'), fields).otherwise(
        _dispatch_on_delimiter(delimiter, lambda sep: F.split(line, sep))
    )


def is_well_quoted(line: Column, delimiter: Column) -> Column:
    """Return whether quotes appear only around whole fields, or escaped by doubling inside quoted fields."""

    def matches(sep: str) -> Column:
        field_pattern = f'(?:{_QUOTED_FIELD}|[^"{sep}]*+)'
        return line.rlike(rf"\A{field_pattern}(?:{sep}{field_pattern})*+\z")

    return ~line.contains('"') | _dispatch_on_delimiter(delimiter, matches)


def compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of the :data:`FIELD_TYPES` compatible with a field.

    Aggregate with ``bit_and`` to get the types compatible with a whole column.
    """

    def build_mask(*type_names: str) -> int:
        return sum(1 << FIELD_TYPES.index(name) for name in (*type_names, "string"))

    time_mask = F.when(
        field.rlike(rf"\A{DATE_PATTERN}\z"), build_mask("date", "timestamp")
    ).otherwise(build_mask("timestamp"))
    return (
        F.when(field.rlike(r"\A(?i:true|false)\z"), build_mask("boolean"))
        .when(field.rlike(rf"\A{_INTEGER_PATTERN}\z"), build_mask("bigint", "double"))
        .when(field.rlike(rf"\A{_INTEGER_PATTERN}\.[0-9]+\z"), build_mask("double"))
        .when(read_time(field).isNotNull(), time_mask)
        .otherwise(build_mask())
    )


def preferred_type(type_mask: Column) -> Column:
    """Return the name of the highest-priority type in ``type_mask``, or ``string`` if the mask is null."""
    candidates = [
        F.when(F.getbit(type_mask, F.lit(bit)) == 1, name)
        for bit, name in enumerate(FIELD_TYPES)
    ]
    return F.coalesce(*candidates, F.lit("string"))


def cast_field(field: Column, type_name: str) -> Column:
    """Cast a field to one of :data:`FIELD_TYPES`, which must be compatible; timestamps have no time zone."""
    if type_name == "timestamp":
        return read_time(field)
    return (read_time(field) if type_name == "date" else field).cast(type_name)


def _dispatch_on_delimiter(
    delimiter: Column, build_expr: Callable[[str], Column]
) -> Column:
    """Branch on ``delimiter``, passing each option to ``build_expr`` as a literal so its regexes compile only once."""
    return F.coalesce(
        *[F.when(delimiter == sep, build_expr(re.escape(sep))) for sep in DELIMITERS]
    )
