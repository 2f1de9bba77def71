"""Tests for the physical plans and skew handling that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from legwork.layout import AGENT_TICKET, BOOKING
from legwork.models import plausibility
from legwork.operators.joins import lookup_join
from legwork.operators.legs import clean_legs
from legwork.operators.routes import (
    calendar_day_routes,
    elapsed_time_routes,
    whole_booking_routes,
)
from legwork.operators.single_flights import split_connections
from legwork.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    find_keys_to_salt,
    find_hot_keys,
)
from legwork.operators.trips import (
    build_trips,
    compute_departure_gaps,
    extract_deduped_legs,
    trip_legs,
)
from legwork.plans.accounting import find_conflicting_duplicates, find_rejected_legs
from legwork.plans.legs import nest_trips, trips_in_pieces
from legwork.plans.source_quality import find_row_issues
from legwork.plans.trip_quality import (
    check_journey_shapes,
    find_chain_breaks,
    trace_trips,
)
from legwork.rules import BOOKING_RULES
from legwork.session import session_settings
from legwork.sources.tables import read_input
from tests.support import get_executed_plan, count_shuffled_rows, collect_sorted_tuples

NUM_ROWS = 90_000


@pytest.fixture
def bookings(spark, data_root):
    return read_input(spark, str(data_root / "sf0.001"), "bookings")


@pytest.fixture
def skewed(spark):
    """Return synthetic bookings where a third of the rows belong to one passenger's single trip."""
    return spark.range(NUM_ROWS).selectExpr(
        "id AS src_row",
        "if(id % 3 = 0, 'GRP001', string(id)) AS booking_ref",
        *[f"'x' AS {name}" for name in BOOKING.header if name != "booking_ref"],
        "'QX1' AS flight_number1",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, id) AS departure_date_local1",
    )


def compute_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "build",
    [
        lambda df: build_trips(df, BOOKING_RULES),
        whole_booking_routes,
        nest_trips,
        trips_in_pieces,
        find_rejected_legs,
        find_conflicting_duplicates,
        find_chain_breaks,
        trace_trips,
        check_journey_shapes,
    ],
)
def test_per_passenger_transforms_use_one_scan_and_one_shuffle(bookings, build):
    plan = get_executed_plan(build(bookings))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "Python" not in plan


@pytest.mark.parametrize(
    "build", [calendar_day_routes, elapsed_time_routes, find_row_issues]
)
def test_row_level_transforms_do_not_shuffle(bookings, build):
    assert "Exchange" not in get_executed_plan(build(bookings))


def test_split_connections_uses_one_scan_and_no_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        split_connections(read_input(spark, sample_dir, "agent_tickets"), AGENT_TICKET)
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)


def test_cleaning_expressions_appear_once_in_plan(bookings):
    plan = get_executed_plan(clean_legs(bookings, BOOKING_RULES))
    assert (plan.count("regexp_replace"), plan.count("RLIKE")) == (1, 1)


def test_unused_columns_are_pruned(spark, bookings):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        (read_schema,) = re.findall(
            r"ReadSchema: struct<(.*)>",
            get_executed_plan(compute_departure_gaps(bookings, BOOKING_RULES)),
        )
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "src_row",
        *BOOKING.passenger,
        *BOOKING.flights,
        *BOOKING.departures,
    }


def test_partial_deduplication_runs_before_shuffle(bookings):
    plan = get_executed_plan(extract_deduped_legs(bookings, BOOKING_RULES))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_find_hot_keys_flags_only_skewed_keys(spark, bookings, skewed):
    assert find_hot_keys(bookings, BOOKING.passenger) is None
    hot_df = skewed.where(find_hot_keys(skewed, ["booking_ref"]))
    assert collect_sorted_tuples(hot_df.select("booking_ref").distinct()) == [
        ("GRP001",)
    ]
    with session_settings(spark, {MIN_HOT_ROWS_SETTING: "3"}):
        assert (
            find_hot_keys(spark.range(1000).selectExpr("id % 100 AS key"), ["key"])
            is None
        )


@pytest.mark.parametrize("size", [3_000, 3_000_000])
def test_find_keys_to_salt_uses_row_fraction_at_any_size(spark, size):
    df = spark.range(size).selectExpr("id", "if(id % 3 = 0, null, id % 100) AS key")
    assert collect_sorted_tuples(
        df.where(find_keys_to_salt(df, ["key"])).select("key").distinct()
    ) == [(None,)]
    assert find_keys_to_salt(df, ["id"]) is None
    assert find_keys_to_salt(df.limit(0), ["key"]) is None


def test_hot_passenger_is_spread_across_partitions_without_splitting_trip(skewed):
    legs = (
        trip_legs(skewed, BOOKING_RULES)
        .rows()
        .where("booking_ref = 'GRP001' AND trip_no = 1")
    )
    assert compute_max_partition_fraction(legs) < 0.2
    assert legs.where("leg_no = src_row / 3 + 1").count() == NUM_ROWS // 3


@pytest.mark.parametrize("size", [NUM_ROWS // 10, NUM_ROWS])
def test_hot_join_key_is_spread_across_partitions(spark, skewed, size):
    skewed = skewed.where(F.col("src_row") < size)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, {**settings, "spark.sql.shuffle.partitions": "32"}):
        joined = lookup_join(
            skewed, skewed.groupBy("booking_ref").count(), ["booking_ref"]
        )
        assert compute_max_partition_fraction(joined) < 0.1
        assert joined.count() == size


def test_trip_scoring_shuffles_at_most_three_rows_per_leg(spark, bookings, monkeypatch):
    monkeypatch.setattr(
        plausibility,
        "number_rows",
        lambda df, order, name: df.withColumn(name, F.lit(0)),
    )
    num_legs = extract_deduped_legs(bookings, BOOKING_RULES).count()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored = plausibility.rank_trips(bookings)
        assert num_legs <= count_shuffled_rows(scored, "trip_no") <= 3 * num_legs
