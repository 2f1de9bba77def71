"""Analyses for choosing a trip-splitting rule: rule comparisons and departure gap distributions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.layout import BOOKING
from legwork.operators.groups import SkewAwareGroups
from legwork.operators.legs import is_usable, read_legs
from legwork.operators.routes import count_routes
from legwork.operators.rows import merge_counts, union_by_name
from legwork.operators.running import running_max, row_number, lag_value
from legwork.operators.sessions import aggregate_sessions
from legwork.operators.trips import (
    group_by_passenger,
    compute_departure_gaps,
    group_legs_by_passenger,
)
from legwork.rules import AGENT_RULES, BOOKING_RULES, FORWARD_GAP_RULES, GapRule
from legwork.sources.tables import read_input

SWEEP_HOURS = (6, 12, 24, 36, 48, 72)
PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def compare_trip_rules(bookings: DataFrame) -> DataFrame:
    """Count the output rows per passenger for each of the five booking jobs."""
    counts = merge_counts(
        [_count_trips(bookings), count_routes(bookings)], BOOKING.passenger
    )
    count_columns = counts.drop(*BOOKING.passenger).columns
    return counts.withColumn(
        "all_agree", F.least(*count_columns) == F.greatest(*count_columns)
    )


def sweep_gap_thresholds(
    bookings: DataFrame, threshold_hours: Sequence[int] = SWEEP_HOURS
) -> DataFrame:
    """Compute trip counts and lengths for each gap threshold under each of three splitting rules.

    Rules that share a leg ordering are evaluated together in a single pass.
    """
    departures = group_legs_by_passenger(bookings, BOOKING_RULES).select(
        "departure", *BOOKING_RULES.order
    )
    legs = departures.keep_first("departure", BOOKING_RULES.preference)
    slot_order_rules = {"forward_only": False, "backward_breaks": True}
    return union_by_name(
        _sweep(
            legs.order_by(*order),
            [
                (name, GapRule(hours, backward))
                for name, backward in rules.items()
                for hours in threshold_hours
            ],
        )
        for order, rules in (
            (BOOKING_RULES.order, slot_order_rules),
            (["departure"], {"time_order": False}),
        )
    )


def estimate_gap_percentiles(
    gaps: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate ``gap_hours`` percentiles with a mergeable sketch, and include the exact count as ``gaps``."""
    estimates = F.percentile_approx(
        "gap_hours", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    summary = gaps.agg(F.count("*").alias("gaps"), estimates.alias("gap_hours")).where(
        F.col("gaps") > 0
    )
    labeled_df = summary.withColumn("pct", F.lit(list(percentiles)))
    return labeled_df.select("gaps", F.inline(F.arrays_zip("pct", "gap_hours"))).select(
        "pct", "gaps", "gap_hours"
    )


def trip_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips or routes that each booking job produces per passenger."""
    return compare_trip_rules(read_input(spark, data_dir, "bookings"))


def gap_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the gap threshold and leg ordering affect the trips built from ``bookings``."""
    return sweep_gap_thresholds(read_input(spark, data_dir, "bookings"))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of gaps between a passenger's departures in both master tables."""
    return union_by_name(
        estimate_gap_percentiles(
            compute_departure_gaps(read_input(spark, data_dir, table), rules)
        ).select(F.lit(table).alias("source_table"), "*")
        for table, rules in (
            ("bookings", BOOKING_RULES),
            ("agent_tickets", AGENT_RULES),
        )
    )


def event_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the long-format ``events`` table per user, reusing the 36-hour trip-splitting rule."""
    events = read_input(spark, data_dir, "events").select(
        "user_id", "event_id", F.col("ts").cast("timestamp_ntz")
    )
    agg_exprs = [
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("event_id", "ts").alias("first_event_id"),
        F.count("*").alias("event_count"),
    ]
    return aggregate_sessions(
        events, ["user_id"], "ts", GapRule(), agg_exprs, prefer=["event_id"]
    )


def _sweep(legs: SkewAwareGroups, variants: Sequence[tuple[str, GapRule]]) -> DataFrame:
    """Aggregate ordered legs into one row of trip metrics per named gap rule."""
    position = F.col("place")
    trip_starts = {
        f"start{index}": running_max(
            F.when(rule.starts_trip(F.col("before"), F.col("departure")), position)
        )
        for index, (_, rule) in enumerate(variants)
    }
    windowed_df = (
        legs.scan(before=lag_value("departure"), place=row_number())
        .scan(**trip_starts)
        .rows()
    )
    metrics = [
        _trip_metrics(name, rule, position - F.col(start) + 1)
        for start, (name, rule) in zip(trip_starts, variants)
    ]
    return windowed_df.agg(F.array(*metrics).alias("figures")).select(
        F.inline("figures")
    )


def _trip_metrics(split_rule: str, gap_rule: GapRule, leg_no: Column) -> Column:
    trip_count = F.count_if(leg_no == 1)
    return F.struct(
        F.lit(split_rule).alias("split_rule"),
        F.lit(gap_rule.hours).alias("gap_hours"),
        trip_count.alias("trips"),
        (trip_count - F.count_if(leg_no == 2)).alias("single_leg_trips"),
        F.count_if(leg_no > BOOKING.slots).alias("overflow_legs"),
        F.coalesce(F.max(leg_no), F.lit(0)).alias("longest_trip"),
    )


def _count_trips(bookings: DataFrame) -> DataFrame:
    """Count trips for both trip jobs in one shuffle, since they read and order legs the same way."""
    rules_by_job = {"main_trips": BOOKING_RULES, "forward_gap_trips": FORWARD_GAP_RULES}
    job = F.col("job")
    matching_jobs = F.array_compact(
        F.array(
            *(F.when(is_usable(rules), name) for name, rules in rules_by_job.items())
        )
    )
    legs = group_by_passenger(bookings, BOOKING_RULES).transform(
        read_legs, BOOKING_RULES
    )
    legs = replace(
        legs.select(
            F.explode(matching_jobs).alias("job"), "departure", *BOOKING_RULES.order
        ),
        keys=(*legs.keys, "job"),
    )
    legs = legs.keep_first("departure", BOOKING_RULES.preference).order_by(
        *BOOKING_RULES.order
    )
    trip_counts = [
        F.count_if(
            (job == name) & rules.gap.starts_trip(F.col("before"), F.col("departure"))
        ).alias(name)
        for name, rules in rules_by_job.items()
    ]
    return (
        legs.scan(before=lag_value("departure")).aggregate([], *trip_counts).drop("job")
    )
