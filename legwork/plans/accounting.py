"""Reconciliation and data quality reports covering every source row and leg of the main job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.text import is_blank
from legwork.functions.times import read_time
from legwork.layout import ROW_ID, conform_to_layout
from legwork.operators.groups import SkewAwareGroups
from legwork.operators.legs import is_usable, read_legs
from legwork.operators.pivot import LEG_FIELDS
from legwork.operators.rows import merge_counts
from legwork.operators.running import running_max, lag_value
from legwork.operators.sessions import sessionize
from legwork.operators.trips import group_by_passenger, group_legs_by_passenger
from legwork.plans.jobs import JobResult, rebuild
from legwork.rules import BOOKING_RULES, TripRules
from legwork.sources.tables import resolve_input_name, read_input
from legwork.workspace import generate_table_name

_RAW_FIELDS = ("raw_flight", "raw_departure", "origin", "destination")


def classify_legs(
    rows: DataFrame, rules: TripRules, *columns: Column | str
) -> SkewAwareGroups:
    """Return every leg with ``columns`` and a status in ``fate``: ``bad_date``, ``placeholder``, ``duplicate`` or ``kept``."""
    departure_time = F.col("time")
    status = (
        F.when(F.col("departure").isNull(), "bad_date")
        .when(departure_time.isNull(), "placeholder")
        .when(departure_time == F.col("time_before"), "duplicate")
        .otherwise("kept")
    )
    usable_time = F.when(is_usable(rules), F.col("departure")).alias("time")
    return (
        group_by_passenger(rows, rules)
        .transform(read_legs, rules)
        .select(
            *dict.fromkeys([*rules.preference, *rules.order, "departure"]),
            usable_time,
            carry=columns,
        )
        .order_by("time", *rules.preference)
        .scan(time_before=lag_value("time"))
        .transform(
            lambda legs: legs.withColumn("fate", status).drop("time", "time_before")
        )
    )


def classify_legs_with_overflow(
    rows: DataFrame, rules: TripRules, *columns: Column | str
) -> DataFrame:
    """Like :func:`classify_legs`, but split the ``kept`` status into ``written`` and ``overflow``.

    Kept legs also get ``trip_no`` and ``leg_no``. A passenger's dropped legs sort after the kept
    ones, so they pass through the same shuffle and windows without affecting any trip.
    """
    is_kept = F.col("fate") == "kept"
    classified = classify_legs(rows, rules, *columns).transform(
        lambda legs: legs.withColumn("dropped", ~is_kept)
    )
    legs = (
        sessionize(classified.order_by("dropped", *rules.order), "departure", rules.gap)
        .unpack()
        .rows()
    )
    write_status = F.when(F.col("leg_no") > rules.target.slots, "overflow").otherwise(
        "written"
    )
    numbering_exprs = {
        name: F.when(is_kept, F.col(name)) for name in ("trip_no", "leg_no")
    }
    return legs.withColumns(
        {
            **numbering_exprs,
            "fate": F.when(is_kept, write_status).otherwise(F.col("fate")),
        }
    )


def compute_run_metrics(rows: DataFrame, rules: TripRules = BOOKING_RULES) -> DataFrame:
    """Return one row of run metrics, in which the five status counts sum to the total leg count."""
    has_no_legs = is_blank(F.concat_ws("", *rules.source.flights))
    row_counts = conform_to_layout(rows, rules.source).agg(
        F.count("*").alias("source_rows"),
        F.count_if(has_no_legs).alias("rows_without_legs"),
    )
    starts_trip = F.col("leg_no") == 1
    leg_counts = classify_legs_with_overflow(rows, rules).agg(
        F.count("*").alias("legs"),
        *_count_by_status(
            "bad_date", "placeholder", "duplicate", "overflow", "written"
        ),
        F.count_if(starts_trip).alias("trips"),
        F.count_if(starts_trip & (F.col("trip_no") == 1)).alias("passengers"),
    )
    return merge_counts([row_counts, leg_counts], [])


def find_rejected_legs(rows: DataFrame, rules: TripRules = BOOKING_RULES) -> DataFrame:
    """Return the legs excluded from the trip table, with their raw values and rejection ``reason``."""
    departure_text = F.col("raw_departure").cast("string")
    reason = (
        F.when(F.col("fate") != "bad_date", F.col("fate"))
        .when(is_blank(departure_text), "missing_date")
        .when(read_time(departure_text).isNull(), "unreadable_date")
        .otherwise("year_out_of_range")
    )
    rejected = classify_legs_with_overflow(rows, rules, *_RAW_FIELDS).where(
        F.col("fate") != "written"
    )
    return rejected.select(
        ROW_ID, "slot", *rules.source.passenger, *_RAW_FIELDS, reason.alias("reason")
    )


def rebuild_quarantine(
    spark: SparkSession, source: str, target: str, rules: TripRules = BOOKING_RULES
) -> JobResult:
    """Overwrite ``target`` with the legs from ``source`` that the trip job rejects."""
    return rebuild(spark, source, target, lambda rows: find_rejected_legs(rows, rules))


def build_seller_scorecard(
    rows: DataFrame, seller_col: str, rules: TripRules = BOOKING_RULES
) -> DataFrame:
    """For each seller, count legs whose flight number changed during normalization, and dropped legs by reason."""
    flight_changed = (F.col("raw_flight") != F.col("flight")).alias("respelled")
    legs = classify_legs(rows, rules, seller_col, flight_changed).unpack().rows()
    leg_counts = legs.groupBy(seller_col).agg(
        F.count("*").alias("legs"),
        F.count_if("respelled").alias("respelled_legs"),
        *_count_by_status("bad_date", "placeholder", "duplicate"),
    )
    row_counts = (
        conform_to_layout(rows, rules.source)
        .groupBy(seller_col)
        .agg(F.count("*").alias("source_rows"))
    )
    dropped_count = (
        F.col("bad_date_legs") + F.col("placeholder_legs") + F.col("duplicate_legs")
    )
    return merge_counts([row_counts, leg_counts], [seller_col]).withColumn(
        "dropped_share", F.try_divide(dropped_count, F.col("legs"))
    )


def find_conflicting_duplicates(
    rows: DataFrame, rules: TripRules = BOOKING_RULES
) -> DataFrame:
    """Return dropped duplicates whose flight or airports differ from the kept leg, along with that leg's values."""
    compare_cols = ("flight", "origin", "destination")
    is_kept = ~F.col("departure").eqNullSafe(F.col("departure_before"))
    legs = (
        group_legs_by_passenger(rows, rules)
        .select("departure", "slot", ROW_ID, F.struct(*compare_cols).alias("content"))
        .order_by("departure", *rules.preference)
        .scan(departure_before=lag_value("departure"))
        .scan(
            kept=running_max(
                F.when(is_kept, F.struct("departure", ROW_ID, "slot", "content"))
            )
        )
        .rows()
    )
    kept_leg = F.col("kept")
    kept_cols = [kept_leg[name].alias(f"kept_{name}") for name in (ROW_ID, "slot")]
    kept_cols += [kept_leg.content[name].alias(f"kept_{name}") for name in compare_cols]
    conflicting = legs.where(F.col("content") != kept_leg.content).select(
        "*", "content.*"
    )
    return conflicting.select(
        ROW_ID, "slot", *rules.source.passenger, *LEG_FIELDS, *kept_cols
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and leg counts for a run of the main job."""
    return compute_run_metrics(read_input(spark, data_dir, "bookings"))


def rejected_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main job's quarantine table, listing every dropped leg with its rejection reason."""
    return rebuild_quarantine(
        spark,
        resolve_input_name(data_dir, "bookings"),
        generate_table_name(spark, "quarantine"),
    ).table


def client_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of corrected and dropped legs for each selling client."""
    return build_seller_scorecard(
        read_input(spark, data_dir, "bookings"), "client_code"
    )


def conflicting_duplicate_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicates dropped by the main job that conflict with the kept leg."""
    return find_conflicting_duplicates(read_input(spark, data_dir, "bookings"))


def _count_by_status(*statuses: str) -> list[Column]:
    return [
        F.count_if(F.col("fate") == status).alias(f"{status}_legs")
        for status in statuses
    ]
