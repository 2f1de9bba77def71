"""Tests that compare sketch estimates and iterative algorithms with exact results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from legwork.operators import trips_sql as sql
from legwork.plans import gaps, network, traffic
from legwork.plans.network_sql import ROUTE_NETWORK_SQL
from legwork.sources.tables import create_local_df
from tests.support import compute_exact_gaps, run_sql, collect_sorted_tuples

ROUTE_SCHEMA = "origin string, destination string, legs bigint"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_is_page_rank(ranked_df, routes: list[tuple], damping: float) -> None:
    """Assert that leg counts match the routes and scores match the solution of the PageRank linear system."""
    airports = sorted({airport for route in routes for airport in route[:2]})
    size = len(airports)
    adjacency = np.zeros((size, size))
    for origin, destination, count in routes:
        adjacency[airports.index(origin), airports.index(destination)] = count
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(size, 1 / size) for row in adjacency]
    )
    scores = np.linalg.solve(
        np.eye(size) - damping * transition_matrix.T,
        np.full(size, (1 - damping) / size),
    )
    assert collect_sorted_tuples(ranked_df, "airport", "legs_out", "legs_in") == list(
        zip(airports, adjacency.sum(axis=1), adjacency.sum(axis=0))
    )
    assert [
        score for _, score in collect_sorted_tuples(ranked_df, "airport", "score")
    ] == pytest.approx(scores, abs=1e-10)


def test_airport_importance_matches_exact_page_rank(spark, data_dir):
    assert_is_page_rank(
        network.airport_importance(spark, data_dir),
        collect_sorted_tuples(run_sql(data_dir, ROUTE_NETWORK_SQL)),
        0.85,
    )


def test_page_rank_handles_dangling_nodes(spark):
    routes = [
        ("AAA", "BBB", 3),
        ("AAA", "END", 1),
        ("BBB", "AAA", 2),
        ("ZZZ", "AAA", 5),
    ]
    ranked_df = network.rank_airports(
        create_local_df(spark, routes, ROUTE_SCHEMA), damping=0.3
    )
    assert_is_page_rank(ranked_df, routes, 0.3)


def test_shortest_path_lengths_on_long_directed_chain(spark):
    airports = ["AAA", "AAZ", "ZZZ", "ABA", "ZZA", "AAB", "MMM", "QQZ", "AAC"]
    routes_df = create_local_df(
        spark, [(*pair, 1) for pair in zip(airports, airports[1:])], ROUTE_SCHEMA
    )
    expected = [
        (airports[i], airports[j], j - i)
        for j in range(len(airports))
        for i in range(j)
    ]
    assert collect_sorted_tuples(
        network.compute_shortest_path_lengths(routes_df)
    ) == sorted(expected)


def test_approx_passenger_counts_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT origin, coalesce(year::VARCHAR, 'all'), count(*), count(DISTINCT pax_name)
        FROM (SELECT *, year(departure) AS year FROM ({sql.normalize_airports(sql.CLEAN_LEGS)}))
        WHERE origin IS NOT NULL AND pax_name IS NOT NULL GROUP BY origin, ROLLUP (year)"""
    estimates = collect_sorted_tuples(
        traffic.approx_passengers_per_airport(spark, data_dir)
    )
    for estimate, exact in zip(
        estimates, collect_sorted_tuples(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3] >= 1 and estimate[3] == pytest.approx(
            exact[3], rel=0.05, abs=2
        )


@pytest.mark.usefixtures("both_paths")
def test_approx_gap_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_gaps = {
        table: compute_exact_gaps(data_dir, table)
        for table in ("agent_tickets", "bookings")
    }
    estimates = collect_sorted_tuples(gaps.approx_gap_quantiles(spark, data_dir))
    expected_counts = [
        (table, percentile, len(exact_gaps[table]))
        for table in exact_gaps
        for percentile in gaps.PERCENTS
    ]
    assert [row[:3] for row in estimates] == expected_counts
    for table, percentile, count, hours in estimates:
        min_rank = max(math.floor(count * (percentile - 0.5) / 100), 1)
        max_rank = min(math.ceil(count * (percentile + 0.5) / 100), count)
        assert (
            exact_gaps[table][min_rank - 1] <= hours <= exact_gaps[table][max_rank - 1]
        )
