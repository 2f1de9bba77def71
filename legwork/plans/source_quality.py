"""Data quality checks and profiling for the raw tables, to run before a trip job."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.text import is_blank, quoted
from legwork.layout import BOOKING, ROW_ID, require_columns
from legwork.operators.legs import is_usable, leg_array, slot_array
from legwork.operators.rows import with_columns_evaluated_once, union_by_name
from legwork.rules import BOOKING_RULES, TripRules
from legwork.sources.tables import read_input

HEAVY_HITTER_SHARE = Fraction(1, 500)


def find_row_issues(rows: DataFrame, rules: TripRules = BOOKING_RULES) -> DataFrame:
    """Return one row per source row and key or slot ``issue``, without a shuffle. Raise if a column is missing."""
    layout = rules.source
    require_columns(rows, [ROW_ID, *layout.columns])
    slots = slot_array(layout)
    parsed_rows = with_columns_evaluated_once(
        rows,
        used=F.filter(slots, lambda slot: ~is_blank(slot.flight)),
        times=F.filter(
            leg_array(rows, rules), lambda leg: is_usable(rules, leg)
        ).departure,
    )
    used_slots = F.col("used")
    issue_conditions = {
        **{f"no_{key}": is_blank(key) for key in layout.passenger},
        "no_legs": F.size(used_slots) == 0,
        "slot_hole": F.array_max(used_slots.slot) > F.size(used_slots),
        "date_without_flight": F.exists(
            slots, lambda slot: is_blank(slot.flight) & ~is_blank(slot.departure)
        ),
        "missing_airport": F.exists(
            used_slots, lambda slot: is_blank(slot.origin) | is_blank(slot.destination)
        ),
        "backward_time": F.col("times") != F.sort_array("times"),
    }
    issues = F.array_compact(
        F.array(
            *[F.when(condition, issue) for issue, condition in issue_conditions.items()]
        )
    )
    return parsed_rows.select(ROW_ID, F.explode(issues).alias("issue"))


def profile_text_columns(rows: DataFrame) -> DataFrame:
    """Profile the completeness, cardinality and maximum length of each string column.

    A single aggregation computes value counts for all columns, avoiding a distinct count per column.
    """
    string_columns = [name for name, data_type in rows.dtypes if data_type == "string"]
    value_counts = _count_values(rows, string_columns)
    # Add zero-count rows so every column appears in the output even if the table is empty.
    zero_counts = rows.sparkSession.range(
        len(string_columns), numPartitions=1
    ).selectExpr("int(id) AS number", "0L AS cells")

    value = F.col("value")
    is_blank_value = F.trim(value) == ""
    metric_conditions = {
        "row_count": F.lit(True),
        "null_values": value.isNull(),
        "blank_values": is_blank_value,
        "padded_values": ~is_blank_value & (F.trim(value) != value),
    }
    return (
        union_by_name([value_counts, zero_counts])
        .groupBy(F.lit(string_columns)[F.col("number")].alias("column_name"))
        .agg(
            *[
                F.sum(F.when(condition, F.col("cells")).otherwise(0)).alias(name)
                for name, condition in metric_conditions.items()
            ],
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).cast("bigint").alias("max_length"),
        )
    )


def find_duplicate_rows(rows: DataFrame, output_columns: Sequence[str]) -> DataFrame:
    """Summarize each group of rows that are identical except for their row ID, including its ``output_columns``."""
    groups = rows.groupBy(
        *[quoted(column) for column in rows.columns if column != ROW_ID]
    ).agg(
        F.min(ROW_ID).alias("first_src_row"),
        F.max(ROW_ID).alias("last_src_row"),
        F.count("*").alias("copies"),
    )
    return groups.where(F.col("copies") > 1).select(
        "first_src_row", "last_src_row", "copies", *output_columns
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], min_support: Fraction = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return exact counts of values in the string ``columns``, including null, found in at least ``min_support`` of rows.

    A mergeable sketch of 2 / ``min_support`` hashes per column selects the candidates, and only those are counted.
    """
    total_rows = rows.count()
    hashes = rows.select(
        *(
            F.xxhash64(quoted(column)).alias(f"hash{index}")
            for index, column in enumerate(columns)
        )
    )
    candidate_hashes = [
        value
        for values in hashes.freqItems(hashes.columns, float(min_support / 2)).first()
        for value in values
    ]
    candidate_counts = _count_values(rows, columns).where(
        F.xxhash64("value").isin(candidate_hashes)
    )
    return candidate_counts.where(
        F.col("cells") >= math.ceil(total_rows * min_support)
    ).select(
        F.lit(list(columns))[F.col("number")].alias("key_column"),
        F.col("value").alias("key_value"),
        F.col("cells").alias("estimated_rows"),
        F.lit(total_rows).cast("bigint").alias("total_rows"),
    )


def validate_booking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ``bookings`` rows with missing keys or an invalid slot structure."""
    return find_row_issues(read_input(spark, data_dir, "bookings"))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column in ``bookings`` and ``agent_tickets``."""
    return union_by_name(
        profile_text_columns(read_input(spark, data_dir, table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in ("bookings", "agent_tickets")
    )


def repeated_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ``bookings`` rows that were loaded more than once and would produce duplicates in the route jobs."""
    return find_duplicate_rows(
        read_input(spark, data_dir, "bookings"), BOOKING.passenger
    )


def heavy_booking_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booking references and names frequent enough to indicate group bookings or placeholders."""
    return find_heavy_hitters(
        read_input(spark, data_dir, "bookings"), BOOKING.passenger
    )


def _count_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences (``cells``) of each ``value`` per column; ``number`` is the zero-based column index."""
    unpivoted = rows.select(
        F.posexplode(F.array(*map(quoted, columns))).alias("number", "value")
    )
    return unpivoted.groupBy("number", "value").agg(F.count("*").alias("cells"))
