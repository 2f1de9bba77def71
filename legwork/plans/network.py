"""Graph analysis of the route network formed by booked legs."""

from __future__ import annotations

import itertools
import json
import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.operators.joins import lookup_join
from legwork.operators.legs import filter_known_routes
from legwork.operators.rows import merge_counts, union_by_name
from legwork.operators.trips import extract_deduped_legs, get_trip_endpoints
from legwork.rules import BOOKING_RULES, TripRules
from legwork.sources.tables import read_input, create_local_df
from legwork.workspace import stage

DAMPING = 0.85

_ROUTE_ENDS = (("origin", "out"), ("destination", "in"))


def build_route_network(legs: DataFrame) -> DataFrame:
    """Count ``legs`` per directed route and materialize the result for iterative algorithms."""
    return stage(
        filter_known_routes(legs)
        .groupBy("origin", "destination")
        .agg(F.count("*").alias("legs"))
    )


def rank_airports(
    routes: DataFrame, damping: float = DAMPING, tolerance: float = 1e-12
) -> DataFrame:
    """Compute each airport's outbound and inbound leg counts and its weighted PageRank ``score``.

    The score vector fits on the driver because three-letter codes allow only 17,576 airports.
    Iteration stops when the L1 norm of the change in scores falls below ``tolerance``.
    """
    endpoint_counts = [
        routes.selectExpr(f"{endpoint} AS airport", f"legs AS legs_{direction}")
        for endpoint, direction in _ROUTE_ENDS
    ]
    airports = sorted(merge_counts(endpoint_counts, ["airport"]).collect())
    legs_out = np.array([airport.legs_out for airport in airports], dtype=float)
    scores = np.ones(len(airports)) / max(len(airports), 1)

    with _score_propagator(
        routes, [airport.airport for airport in airports]
    ) as propagate_scores:
        while airports:
            contributions = propagate_scores(scores / np.maximum(legs_out, 1))
            base_score = (1 - damping + damping * scores[legs_out == 0].sum()) / len(
                airports
            )
            previous_scores, scores = scores, base_score + damping * contributions
            if np.abs(scores - previous_scores).sum() < tolerance:
                break
    scored_rows = [(*airport, float(score)) for airport, score in zip(airports, scores)]
    return create_local_df(
        routes.sparkSession,
        scored_rows,
        "airport string, legs_out bigint, legs_in bigint, score double",
    )


def compute_shortest_path_lengths(routes: DataFrame) -> DataFrame:
    """Compute ``fewest_legs`` for every ordered pair of distinct airports connected by a path.

    Runs a multi-source breadth-first search. Origins with the same two-letter prefix are packed
    into one integer bitmask, so each row tracks up to 26 origins. Each iteration expands only the
    frontier: the origins that first reached an airport in the previous iteration.
    """
    origin_bit = F.expr("shiftleft(1, ascii(right(origin, 1)) - ascii('A'))")
    key_columns = [
        F.col("origin").alias("airport"),
        F.substring("origin", 1, 2).alias("stem"),
    ]
    visited = routes.select(
        *key_columns, origin_bit.alias("seen"), origin_bit.alias("fresh")
    ).distinct()
    frontiers = []
    for depth in itertools.count(1):
        visited = stage(_expand_frontier(visited, routes))
        frontiers.append(
            visited.where(F.col("fresh") != 0).withColumn("fewest_legs", F.lit(depth))
        )
        if frontiers[-1].isEmpty():
            break
    letters = F.posexplode(F.split(F.lit(string.ascii_uppercase), "")).alias(
        "bit", "letter"
    )
    pairs = (
        union_by_name(frontiers)
        .select("*", letters)
        .where(F.getbit("fresh", "bit") == 1)
    )
    return pairs.selectExpr(
        "stem || letter AS origin", "airport AS destination", "fewest_legs"
    )


def find_roundabout_trips(df: DataFrame, rules: TripRules = BOOKING_RULES) -> DataFrame:
    """Return trips with more legs than the shortest path between their endpoints over booked routes."""
    shortest_paths = stage(
        compute_shortest_path_lengths(
            build_route_network(extract_deduped_legs(df, rules))
        )
    )
    connecting_trips = stage(
        get_trip_endpoints(df, rules).where(
            (F.col("legs") > 1) & (F.col("origin") != F.col("destination"))
        )
    )
    return lookup_join(
        connecting_trips, shortest_paths, ["origin", "destination"]
    ).where(F.col("legs") > F.col("fewest_legs"))


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by weighted PageRank over the network of booked legs."""
    return rank_airports(
        build_route_network(
            extract_deduped_legs(read_input(spark, data_dir, "bookings"), BOOKING_RULES)
        )
    )


def fewest_legs_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest path lengths over booked routes, as a baseline for detecting roundabout trips."""
    return compute_shortest_path_lengths(
        build_route_network(
            extract_deduped_legs(read_input(spark, data_dir, "bookings"), BOOKING_RULES)
        )
    )


def roundabout_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's trips with more legs than needed: detours, or separate journeys that were merged."""
    return find_roundabout_trips(read_input(spark, data_dir, "bookings"))


@contextmanager
def _score_propagator(routes: DataFrame, airports: list[str]) -> Iterator[Callable]:
    """Yield a function that takes each airport's score per outbound leg and sums contributions by destination.

    The routes stay distributed, and each call runs one aggregation over them.
    """
    edges = routes
    for endpoint, _ in _ROUTE_ENDS:
        airport_ids = create_local_df(
            routes.sparkSession,
            enumerate(airports),
            f"{endpoint}_no int, {endpoint} string",
        )
        edges = edges.join(F.broadcast(airport_ids), endpoint)
    edges = edges.select("origin_no", "destination_no", "legs")

    def propagate_scores(scores_per_leg: np.ndarray) -> np.ndarray:
        # Pass the array as a single JSON literal; a list would be sent to the JVM one element at a time.
        contribution = F.from_json(
            F.lit(json.dumps(scores_per_leg.tolist())), "array<double>"
        )[F.col("origin_no")]
        sums = edges.groupBy("destination_no").agg(F.sum(contribution * F.col("legs")))
        return np.bincount(*map(np.asarray, sums.toArrow().columns), len(airports))

    edges.persist()
    try:
        yield propagate_scores
    finally:
        edges.unpersist()


def _expand_frontier(visited: DataFrame, routes: DataFrame) -> DataFrame:
    outbound_edges = visited.where(F.col("fresh") != 0).join(
        routes, F.col("airport") == F.col("origin")
    )
    neighbors = outbound_edges.select(
        F.col("destination").alias("airport"), "stem", F.col("fresh").alias("arriving")
    )
    seen_mask, incoming_mask = (
        F.coalesce(F.bit_or(name), F.lit(0)) for name in ("seen", "arriving")
    )
    return (
        union_by_name([visited, neighbors])
        .groupBy("airport", "stem")
        .agg(
            seen_mask.bitwiseOR(incoming_mask).alias("seen"),
            incoming_mask.bitwiseAND(F.bitwise_not(seen_mask)).alias("fresh"),
        )
    )
