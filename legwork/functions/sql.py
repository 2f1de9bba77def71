"""Cleaning rules as SQL functions. Catalyst inlines them, so they cost no more than the Column expressions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from legwork.functions import flights
from legwork.functions.times import BOOKING_YEARS, TIMESTAMP_PATTERN, Years

_TRIM_UPPER_SQL = "CAST(upper(CAST(trim(raw) AS STRING COLLATE UNICODE)) AS STRING)"


def register_cleaning_rules(spark: SparkSession, years: Years = BOOKING_YEARS) -> None:
    """Register the cleaning rules as temporary SQL functions in this session, replacing existing definitions.

    ``clean_flight``, ``clean_agent_flight`` and ``clean_departure`` return null for null input.
    ``is_zero_flight``, ``has_placeholder_suffix`` and ``is_void`` return false for null input.
    ``clean_departure(text [, first_year, last_year])`` uses ``years`` as its default valid range.
    """
    definitions = [
        f"""clean_flight(raw STRING) RETURNS STRING
            RETURN regexp_replace({_TRIM_UPPER_SQL}, r'{flights.ZERO_PADDING}', '$1')""",
        f"""clean_agent_flight(raw STRING) RETURNS STRING
            RETURN regexp_replace({_TRIM_UPPER_SQL}, r'{flights.SPACE_AND_ZERO_PADDING}', '$1')""",
        f"""clean_departure(raw STRING, first_year INT DEFAULT {years.first:d}, last_year INT DEFAULT {years.last:d})
            RETURNS TIMESTAMP_NTZ
            RETURN CASE WHEN raw RLIKE r'{TIMESTAMP_PATTERN}'
                         AND try_cast(left(raw, 4) AS INT) BETWEEN first_year AND last_year
                        THEN try_cast(replace(raw, '/', '-') AS TIMESTAMP_NTZ) END""",
        f"""is_zero_flight(raw STRING) RETURNS BOOLEAN
            RETURN coalesce({_TRIM_UPPER_SQL} RLIKE r'{flights.ZERO_FLIGHT}', false)""",
        f"""has_placeholder_suffix(raw STRING) RETURNS BOOLEAN
            RETURN coalesce(endswith(raw, '{flights.PLACEHOLDER_SUFFIX}'), false)""",
        f"""is_void(raw STRING) RETURNS BOOLEAN
            RETURN coalesce({_TRIM_UPPER_SQL} RLIKE r'{flights.VOID_MARKER}', false)""",
    ]
    for definition in definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
