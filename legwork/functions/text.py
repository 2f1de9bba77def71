"""Blank checks, trimming and Unicode normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
_WHITE_SPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
]
_WHITE_SPACE_CODE_POINTS += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))

# Spark has no normalisation function, but it ships ICU, whose static methods SQL can call.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so that ``name`` may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_blank(text: Column | str) -> Column:
    """Return whether a string is null, empty or only spaces (U+0020). The result is never null."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def upper(text: Column) -> Column:
    """Upper-case using Unicode rules. Without a collation, Spark uses the JVM locale (Turkish i becomes İ)."""
    return F.upper(text.cast("string collate UNICODE")).cast("string")


def trim_upper(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020) and convert to upper case."""
    return upper(F.trim(text))


def trim_white_space(text: Column | str) -> Column:
    """Trim all leading and trailing Unicode whitespace, including tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def digits_only(text: Column | str) -> Column:
    """Remove everything except ASCII digits, preserving leading zeros."""
    return F.regexp_replace(text, "[^0-9]+", "")


def is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def compose(text: Column) -> Column:
    """Normalise to Unicode NFC; null becomes an empty string."""
    return _normalize(text, "compose")


def strip_accents(text: Column) -> Column:
    """Remove combining marks after Unicode decomposition; null becomes an empty string."""
    return F.regexp_replace(_normalize(text, "decompose"), r"\p{M}+", "")


def _normalize(text: Column, method: str) -> Column:
    return F.java_method(
        F.lit(_ICU_NORMALIZER), F.lit(method), F.coalesce(text, F.lit("")), F.lit(False)
    )
