"""Demand and traffic metrics computed from the rebuilt trips."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.airports import known_airport
from legwork.functions.flights import carrier
from legwork.functions.times import month_of, seconds_between
from legwork.layout import BOOKING
from legwork.operators.legs import clean_legs, filter_known_routes
from legwork.operators.quantiles import describe_values
from legwork.operators.rows import with_columns_evaluated_once, top_n_per_key
from legwork.operators.running import following, lag_value
from legwork.operators.trips import extract_deduped_legs, get_trip_endpoints, trip_legs
from legwork.rules import BOOKING_RULES, TripRules
from legwork.sources.tables import read_input

# Sketches of 2^14 registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def count_demand(df: DataFrame, rules: TripRules = BOOKING_RULES) -> DataFrame:
    """Count trips by month, first origin and final destination. Unknown airports are null."""
    month = month_of(F.col("first_departure")).alias("departure_month")
    return (
        get_trip_endpoints(df, rules)
        .groupBy(month, "origin", "destination")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("legs") == 1).alias("nonstop_trips"),
            F.avg("legs").alias("mean_legs"),
        )
    )


def count_flight_passengers(bookings: DataFrame) -> DataFrame:
    """Count passengers, booking references and passengers connecting onward per flight and day."""
    legs = (
        trip_legs(bookings, BOOKING_RULES, ["flight"])
        .scan(next_leg_no=following("leg_no"))
        .rows()
    )
    departure_date = F.col("departure").cast("date").alias("departure_date")
    flight_passengers = legs.groupBy("flight", departure_date, *BOOKING.passenger).agg(
        F.bool_or(F.col("next_leg_no") > 1).alias("onward")
    )
    return flight_passengers.groupBy("flight", "departure_date").agg(
        F.count("*").alias("passengers"),
        F.count_distinct("booking_ref").alias("booking_refs"),
        F.count_if("onward").alias("onward_passengers"),
    )


def rank_carrier_routes(legs: DataFrame, limit: int = 10) -> DataFrame:
    """Return each carrier's top ``limit`` routes by leg count, with their ``share`` of its total legs."""
    carrier_legs = with_columns_evaluated_once(
        filter_known_routes(legs), carrier=carrier("flight")
    ).where(F.col("carrier").isNotNull())
    route_counts = carrier_legs.groupBy("carrier", "origin", "destination").agg(
        F.count("*").alias("legs")
    )
    # Safe to broadcast: carrier codes have two or three characters, so there are fewer than 20,000 totals.
    carrier_totals = F.broadcast(
        route_counts.groupBy("carrier").agg(F.sum("legs").alias("all_legs"))
    )
    top_routes = top_n_per_key(
        route_counts,
        ["carrier"],
        [F.desc("legs"), "origin", "destination"],
        limit,
        "route_rank",
    )
    share = (F.col("legs") / F.col("all_legs")).alias("share")
    return top_routes.join(carrier_totals, "carrier").select(
        "carrier", "route_rank", "origin", "destination", "legs", share
    )


def compute_connection_metrics(
    df: DataFrame, rules: TripRules = BOOKING_RULES
) -> DataFrame:
    """Count connections per airport and summarize the minutes between consecutive departures."""
    legs = (
        trip_legs(df, rules, ["origin", "destination"])
        .scan(arrived=lag_value("destination"))
        .rows()
    )
    connections = legs.where(F.col("leg_no") > 1).select(
        F.when(
            known_airport("origin") == known_airport("arrived"), known_airport("origin")
        ).alias("airport"),
        (seconds_between(F.col("previous_departure"), F.col("departure")) / 60).alias(
            "minutes"
        ),
    )
    quantiles = {"median_minutes": Fraction(1, 2), "p90_minutes": Fraction(9, 10)}
    stats = describe_values(
        connections.where(F.col("airport").isNotNull()),
        ["airport"],
        "minutes",
        quantiles,
    )
    return stats.withColumnsRenamed({"count": "connections", "mean": "mean_minutes"})


def estimate_travellers(legs: DataFrame) -> DataFrame:
    """Count legs and estimate distinct passenger names per origin, by year and overall (``period`` "all").

    Builds one HyperLogLog sketch per origin and year, then merges the sketches for the overall estimate.
    """
    valid_legs = with_columns_evaluated_once(
        legs, airport=known_airport("origin")
    ).dropna(subset=["airport", "pax_name"])
    # Hash the names first because the sketch ignores empty strings.
    yearly_sketches = valid_legs.groupBy(
        F.col("airport").alias("origin"), F.year("departure").alias("year")
    ).agg(
        F.count("*").alias("legs"),
        F.hll_sketch_agg(F.xxhash64("pax_name"), _HLL_LG_CONFIG_K).alias("names"),
    )
    period_sketches = yearly_sketches.withColumn(
        "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    )
    travellers = F.hll_sketch_estimate(F.hll_union_agg("names"))
    return period_sketches.groupBy("origin", "period").agg(
        F.sum("legs").alias("legs"), travellers.alias("travellers")
    )


def origin_destination_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the main job's trips by true origin, final destination and month."""
    return count_demand(read_input(spark, data_dir, "bookings"))


def flight_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booked passengers per flight and day."""
    return count_flight_passengers(read_input(spark, data_dir, "bookings"))


def top_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's top ten routes by booked legs."""
    return rank_carrier_routes(
        extract_deduped_legs(read_input(spark, data_dir, "bookings"), BOOKING_RULES)
    )


def connection_gaps_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connection counts and connection time statistics per airport."""
    return compute_connection_metrics(read_input(spark, data_dir, "bookings"))


def approx_passengers_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct passengers departing each airport, per year and overall."""
    return estimate_travellers(
        clean_legs(read_input(spark, data_dir, "bookings"), BOOKING_RULES)
    )
