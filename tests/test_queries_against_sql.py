"""Compare exact query results with DuckDB reference SQL on sample, edge-case (hot keys split) and empty tables."""

from __future__ import annotations

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from legwork.catalogue import find_queries
from legwork.operators.skew import MIN_HOT_ROWS_SETTING
from legwork.plans.agent_files_sql import LOAD_AGENT_RECORDS_SQL
from legwork.plans.trips_sql import BOOKING_TRIPS_SQL
from tests.support import assert_same_rows, run_sql

QUERIES = find_queries()

# Approximate and model-based queries are tested separately.
WITHOUT_SQL = {
    "airport_importance",
    "approx_gap_quantiles",
    "approx_passengers_per_airport",
    "forecast_airport_departures",
    "learn_trip_gap",
    "predict_journey_type",
    "resolve_passenger_identities",
    "sample_whole_bookings",
    "score_implausible_trips",
}
# These queries parse whole files and are tested on files with explicit expected rows.
UPLOAD_QUERIES = {"load_agent_workbooks", "load_multiline_exports"}
# Alternative implementations of another query reuse its reference SQL.
SHARED_SQL = {
    "booking_trips_resumable": BOOKING_TRIPS_SQL,
    "stream_agent_files": LOAD_AGENT_RECORDS_SQL,
}


def assert_query_matches_sql(session: SparkSession, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    sql = SHARED_SQL.get(name) or getattr(
        importlib.import_module(f"{query.__module__}_sql"), f"{name.upper()}_SQL"
    )
    assert_same_rows(query(session, data_dir), run_sql(data_dir, sql))


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently in separate Spark sessions, as no single query saturates the cores."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_equals_its_sql
    ]

    def run_comparison(name: str, tables: str) -> None:
        session = spark.newSession()
        if tables == "awkward":
            session.conf.set(MIN_HOT_ROWS_SETTING, "3")
        assert_query_matches_sql(session, name, data_dirs[tables])

    # PySpark starts its callback server on the first foreachBatch call. Trigger it here to avoid a race between threads.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_comparison, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - WITHOUT_SQL - UPLOAD_QUERIES))
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_equals_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL - {"learn_trip_gap"}))
def test_approximate_queries_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
