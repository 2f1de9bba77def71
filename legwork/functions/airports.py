"""Airport code normalisation and format validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from legwork.functions.text import trim_upper


def known_airport(raw: Column | str) -> Column:
    """Return the trimmed, upper-case code if it is three letters A-Z, otherwise null."""
    code = trim_upper(raw)
    return F.when(code.rlike(r"\A[A-Z]{3}\z"), code)
