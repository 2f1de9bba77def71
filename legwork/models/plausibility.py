"""Rank trips by anomaly score using a frequency model fitted to all trips.

Each leg yields a few facts, such as "this flight goes from A to B". The model is each fact's
frequency conditional on its subject. A fact's surprisal is the negative log of that frequency,
minus the subject's entropy, so a flight with many routes is not penalised for any one of them.

Facts are scored once per distinct combination of their attributes. The scores are then joined to
the legs as columns, so each leg remains one row regardless of the number of facts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.flights import clean_agent_flight
from legwork.functions.times import seconds_between
from legwork.operators.joins import lookup_join
from legwork.operators.legs import with_known_airports
from legwork.operators.running import number_rows, lag_value
from legwork.operators.trips import trip_legs
from legwork.rules import BOOKING_RULES, TripRules
from legwork.sources.tables import read_input
from legwork.workspace import stage

# Ignore facts less than ten times rarer than usual, so trip length alone does not raise the score.
MIN_SURPRISE = 2.3


def rank_trips(
    rows: DataFrame,
    rules: TripRules = BOOKING_RULES,
    min_surprise: float = MIN_SURPRISE,
) -> DataFrame:
    """Return every trip with its anomaly ``score`` and 1-based ``review_rank``.

    The score sums the surprisals of at least ``min_surprise``. Ties are broken by
    ``total_surprise``, which also includes the small and negative values. ``reason`` and
    ``reason_leg_no`` identify the fact with the highest surprisal; they are null for a score of 0.
    """
    trip_keys = [*rules.source.passenger, "trip_no"]
    legs = (
        trip_legs(rows, rules)
        .transform(with_known_airports)
        .scan(arrived=lag_value("destination"))
        .rows()
    )
    legs = stage(
        legs.select(
            *trip_keys,
            "leg_no",
            "departure",
            *[expr.alias(name) for name, expr in _leg_attributes().items()],
        )
    )

    scored_legs, reasons = legs, []
    for attributes, facts in _define_facts().items():
        scored_legs = lookup_join(
            scored_legs,
            _score_attribute_combinations(legs, attributes, facts),
            attributes,
        )
        reasons += facts
    surprisals = [F.col(reason) for reason in reasons]
    thresholded = [
        F.when(surprisal >= min_surprise, surprisal) for surprisal in surprisals
    ]
    anomalies = [
        F.struct(score.alias("surprise"), "leg_no", F.lit(i).alias("kind"))
        for i, score in enumerate(thresholded)
    ]
    top_anomaly = F.max(
        F.when(F.greatest(*thresholded).isNotNull(), F.greatest(*anomalies))
    )
    scored_trips = scored_legs.groupBy(*trip_keys).agg(
        F.min("departure").alias("first_departure"),
        F.count("departure").alias("legs"),
        F.round(
            F.sum(sum(F.coalesce(surprisal, F.lit(0.0)) for surprisal in thresholded)),
            6,
        ).alias("score"),
        F.round(F.sum(sum(surprisals)), 6).alias("total_surprise"),
        F.get(F.lit(reasons), top_anomaly.kind).alias("reason"),
        top_anomaly.leg_no.alias("reason_leg_no"),
    )
    order = [F.desc("score"), F.desc("total_surprise"), *trip_keys]
    return number_rows(scored_trips, order, "review_rank").select(
        "review_rank", *scored_trips.columns
    )


def score_implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the main job's trips for review by how unusual their flights, airports and gaps are."""
    return rank_trips(read_input(spark, data_dir, "bookings"))


def _leg_attributes() -> dict[str, Column]:
    """Return expressions for the leg attributes from which facts are built."""
    departure = F.col("departure")
    is_connection = F.col("leg_no") > 1
    gap_minutes = seconds_between(F.col("previous_departure"), departure) / 60
    return {
        "flight": clean_agent_flight("flight"),
        "origin": F.coalesce("origin", F.lit("?")),
        "destination": F.coalesce("destination", F.lit("?")),
        "hour": F.hour(departure),
        "connects": is_connection,
        "same_airport": F.when(
            is_connection, (F.col("origin") == F.col("arrived")).cast("string")
        ),
        "gap": F.when(
            is_connection, F.floor(F.log2(F.greatest(gap_minutes, F.lit(1))))
        ),
        "year": F.year(departure),
    }


def _define_facts() -> dict[tuple[str, ...], dict[str, Column]]:
    """Return facts by attribute set and reason, each as a struct of hashed ``subject`` and ``claim``.

    The two sets vary independently, so merging them would greatly increase the number of combinations.
    """
    fact_specs = {
        ("flight", "origin", "destination", "hour"): {
            "route_unusual_for_flight": (["flight"], ["origin", "destination"]),
            "flight_unusual_for_route": (["origin", "destination"], ["flight"]),
            "destination_unusual_for_origin": (["origin"], ["destination"]),
            "hour_unusual_for_flight": (["flight"], ["hour"]),
        },
        ("connects", "same_airport", "gap", "year"): {
            "airport_change": (["connects"], ["same_airport"]),
            "unusual_gap": (["connects"], ["gap"]),
            "unusual_year": ([], ["year"]),
        },
    }
    return {
        attributes: {
            reason: F.struct(
                F.xxhash64(F.lit(reason), *subject).alias("subject"),
                F.xxhash64(*claim).alias("claim"),
            )
            for reason, (subject, claim) in facts.items()
        }
        for attributes, facts in fact_specs.items()
    }


def _score_attribute_combinations(
    legs: DataFrame, attributes: Sequence[str], facts: Mapping[str, Column]
) -> DataFrame:
    """Return each distinct combination of ``attributes`` in ``legs``, with one surprisal column per fact."""
    combinations = stage(legs.groupBy(*attributes).count())
    facts_df = combinations.select(
        "*", F.posexplode(F.array(*facts.values())).alias("kind", "fact")
    )
    facts_df = facts_df.select("*", "fact.*").drop("fact")
    columns = [
        F.max(F.when(F.col("kind") == i, F.col("surprise"))).alias(name)
        for i, name in enumerate(facts)
    ]
    return stage(
        lookup_join(facts_df, _compute_surprisal(facts_df), ["subject", "claim"])
        .groupBy(*attributes)
        .agg(*columns)
    )


def _compute_surprisal(facts_df: DataFrame) -> DataFrame:
    """Compute each fact's ``surprise`` score, weighting the rows of ``facts_df`` by their leg ``count``."""
    count, total = F.col("count"), F.col("total")
    counts = stage(
        facts_df.groupBy("subject", "claim").agg(F.sum(count).alias("count"))
    )
    entropy = F.ln(F.sum(count)) - F.sum(count * F.ln(count)) / F.sum(count)
    subject_stats = counts.groupBy("subject").agg(
        F.sum(count).alias("total"), entropy.alias("usual")
    )
    surprisal = (F.ln(total / count) - F.col("usual")).alias("surprise")
    return stage(
        lookup_join(counts, subject_stats, ["subject"]).select(
            "subject", "claim", surprisal
        )
    )
