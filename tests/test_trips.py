"""Tests for building trips and routes from hand-written rows. All passengers are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from legwork.errors import InvalidOptionError, MissingColumnsError
from legwork.layout import (
    AGENT_EXPORT,
    AGENT_TICKET,
    AGENT_TRIP,
    BOOKING,
    deduplicate_column_names,
)
from legwork.operators.routes import (
    calendar_day_routes,
    elapsed_time_routes,
    whole_booking_routes,
)
from legwork.operators.rows import hash_bucket, union_by_name
from legwork.operators.single_flights import split_connections
from legwork.operators.trips import build_trips
from legwork.plans.source_quality import find_row_issues
from legwork.rules import (
    AGENT_RULES,
    BOOKING_RULES,
    EXTRACT_RULES,
    FORWARD_GAP_RULES,
    GapRule,
)
from legwork.session import session_settings
from legwork.sources.tables import read_input
from tests.support import (
    assert_same_rows,
    at,
    collect_flights_per_row,
    records,
    collect_sorted_tuples,
    wide_row,
    create_wide_df,
)


def after(hours: float, microseconds: int = 0) -> str:
    return str(
        at("2024-03-09 12:00") + timedelta(hours=hours, microseconds=microseconds)
    )


def test_builds_trip_with_expected_columns_and_values(spark):
    legs = (
        (" qx007", "2024/3/9 8:00", "AAA", "BBB"),
        None,
        ("ZT2", "2024-03-09T12:00:00", "CCC", "ddd"),
    )
    row = wide_row(*legs, eticket_no="0010000000001", client_code="00042")
    (trip,) = records(build_trips(create_wide_df(spark, row), BOOKING_RULES))
    assert list(trip) == BOOKING.columns
    assert {name: value for name, value in trip.items() if value is not None} == {
        "pax_name": "DOE/ALEX",
        "booking_ref": "REF001",
        "client_code": "00042",
        "flight_number1": "QX7",
        "flight_number2": "ZT2",
        "departure_date_local1": at("2024-03-09 08:00"),
        "departure_date_local2": at("2024-03-09 12:00"),
        "airport1": "AAA",
        "airport2": "BBB",
        "airport3": "ddd",
    }


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (BOOKING_RULES, [["QX1", "QX2"], ["QX3"], ["QX4", "QX0"]]),
        (FORWARD_GAP_RULES, [["QX1", "QX2"], ["QX3", "QX4", "QX1000"]]),
        (
            replace(BOOKING_RULES, gap=GapRule(hours=24)),
            [["QX1"], ["QX2"], ["QX3"], ["QX4", "QX0"]],
        ),
    ],
)
def test_rules_handle_gaps_out_of_order_legs_and_placeholder_flights(
    spark, rules, expected
):
    legs = [
        ("QX1", after(0)),
        ("QX2", after(36)),
        ("QX3", after(72, 1)),
        ("QX4", after(70)),
    ]
    row = wide_row(*legs, ("QX000", after(71)), ("QX1000", after(73)))
    assert (
        collect_flights_per_row(build_trips(create_wide_df(spark, row), rules))
        == expected
    )


def test_departure_deduplication_prefers_lowest_slot_then_earliest_row(spark):
    rows = (
        wide_row(None, ("QX1", after(0))),
        wide_row(("QX2", after(0))),
        wide_row(("QX3", after(0))),
    )
    assert collect_flights_per_row(
        build_trips(create_wide_df(spark, *rows), BOOKING_RULES)
    ) == [["QX2"]]


def test_key_comparison_is_null_safe_and_exact(spark):
    names = [None, None, "", "doe/alex", "DOE/ALEX"]
    rows = [
        wide_row((f"QX{n + 1}", after(n)), booking_ref=None, pax_name=name)
        for n, name in enumerate(names)
    ]
    trips_df = build_trips(create_wide_df(spark, *rows), BOOKING_RULES)
    assert collect_flights_per_row(trips_df) == [
        ["QX1", "QX2"],
        ["QX3"],
        ["QX4"],
        ["QX5"],
    ]


@pytest.mark.usefixtures("both_paths")
def test_legs_beyond_seventh_are_dropped_but_contribute_header_values(spark):
    rows = [
        wide_row((f"QX{n}", after(n)), airline="QX" if n == 20 else None)
        for n in range(1, 21)
    ]
    trips_df = build_trips(create_wide_df(spark, *rows), BOOKING_RULES)
    assert collect_sorted_tuples(
        trips_df, "flight_number1", "flight_number7", "airline"
    ) == [("QX1", "QX7", "QX")]
    assert collect_sorted_tuples(
        build_trips(create_wide_df(spark, *rows), EXTRACT_RULES), "airline"
    ) == [(None,)]


def test_agent_trips_sort_by_departure_and_skip_voided_legs(spark):
    legs = (
        ("QX 002", after(5)),
        ("VO", after(3)),
        ("QX 1000", after(0)),
        ("QX9", "2028-01-01"),
    )
    tickets_df = create_wide_df(
        spark, wide_row(*legs, layout=AGENT_TICKET), layout=AGENT_TICKET
    )
    assert collect_flights_per_row(
        build_trips(tickets_df, AGENT_RULES), AGENT_TRIP
    ) == [["QX1000", "QX2"]]


def test_connecting_trips_split_into_single_flights(spark):
    connecting_legs = [
        ("QX1", after(0), "AAA", ""),
        ("QX2", after(1), "", "CCC"),
        ("QX3", after(2)),
    ]
    incomplete_legs = [("ZT1", after(0), "AAA", None), ("ZT2", after(1), None, "CCC")]
    rows = [
        wide_row(*legs, layout=AGENT_TRIP)
        for legs in (connecting_legs, incomplete_legs)
    ]
    trips_df = create_wide_df(spark, *rows, layout=AGENT_TRIP)
    columns = "s1_flt_no", "s2_flt_no", "airport1", "airport2", "airport3"
    first_two_flights = [("QX1", None, "AAA", "", None), ("QX2", None, "", "CCC", None)]
    unsplit_trip = [("ZT1", "ZT2", "AAA", None, "CCC")]
    assert (
        collect_sorted_tuples(
            split_connections(trips_df, AGENT_TRIP, max_legs=2), *columns
        )
        == first_two_flights + unsplit_trip
    )
    third_flight = [("QX3", None, "CCC", None, None)]
    assert (
        collect_sorted_tuples(split_connections(trips_df, AGENT_TRIP), *columns)
        == first_two_flights + third_flight + unsplit_trip
    )


def test_calendar_day_routes_deduplicate_slots_before_splitting(spark):
    first_leg = ("QX1", "2024-03-01 23:00", "AAA")
    later_leg = ("QX5", "2024-03-09")
    unnormalized_duplicate = ("qx01\t", "2024-03-01")
    next_day_leg = ("QX2", "2024-03-02 23:59", "BBB")
    row = wide_row(
        first_leg,
        unnormalized_duplicate,
        next_day_leg,
        later_leg,
        first_leg,
        ("QX6", "2024-03-08"),
    )
    routes_df = calendar_day_routes(create_wide_df(spark, row, row))
    assert (
        collect_flights_per_row(routes_df)
        == [["QX1", "QX2"]] * 2 + [["QX5", "QX6"]] * 2
    )
    assert collect_sorted_tuples(
        routes_df, "departure_date_local2", "airport1", "airport2"
    )[0] == (date(2024, 3, 2), "AAA", "BBB")


def test_elapsed_time_routes_use_asymmetric_thresholds_and_split_at_invalid_dates(
    spark,
):
    departures = after(0), after(48, -1), after(24, -1), after(0, -2), after(48, -2)
    boundary_legs = [
        (f"QX{n}", departure) for n, departure in enumerate(departures, start=1)
    ]
    malformed_legs = [
        (" zt 1", after(0)),
        ("ZT00", None),
        (" ", after(1)),
        ("ZT3", "soon"),
        ("zt04", after(2)),
    ]
    routes_df = elapsed_time_routes(
        create_wide_df(spark, wide_row(*boundary_legs), wide_row(*malformed_legs))
    )
    assert collect_flights_per_row(routes_df) == [
        [" zt 1", " "],
        ["QX1", "QX2", "QX3"],
        ["QX4"],
        ["QX5"],
        ["ZT4"],
    ]


def test_whole_booking_routes_compute_date_gaps_across_passengers(spark):
    passenger_row = wide_row(
        ("QX02", "2024-03-03"), ("qx01", "2024-03-01"), ("QX3", "1899-01-01")
    )
    companion_row = wide_row(("ZT1", "2024-03-02"), pax_name="ROE/SAM")
    assert collect_flights_per_row(
        whole_booking_routes(create_wide_df(spark, passenger_row))
    ) == [["QX2"], ["QX3"], ["qx01"]]
    assert collect_flights_per_row(
        whole_booking_routes(create_wide_df(spark, passenger_row, companion_row))
    ) == [["QX3"], ["ZT1"], ["qx01", "QX2"]]


@pytest.mark.parametrize(
    "build",
    [
        calendar_day_routes,
        elapsed_time_routes,
        whole_booking_routes,
        lambda df: build_trips(df, BOOKING_RULES),
    ],
)
def test_accepts_column_name_variants_and_missing_slots_and_row_ids(spark, build):
    df = create_wide_df(
        spark,
        wide_row(
            ("QX1", "2024-03-09", "AAA", "BBB"),
            ("QX2", "2024-03-10 02:30", "BBB", "CCC"),
        ),
    )
    variant_df = df.select(
        *BOOKING.header,
        *BOOKING.flights[:2],
        *BOOKING.departures[:2],
        *BOOKING.airports[:3],
    )
    column_types = zip(BOOKING.departures, ["date", "timestamp_ntz"])
    variant_df = variant_df.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in column_types}
    )
    assert_same_rows(
        build(
            variant_df.toDF(
                *[name.title().replace("_", "") for name in variant_df.columns]
            )
        ),
        build(df),
    )


def test_agent_trips_accept_export_column_names(spark, awkward_dir):
    tickets_df = read_input(spark, awkward_dir, "agent_tickets")
    renamed_df = tickets_df.withColumnsRenamed(
        dict(zip(AGENT_TICKET.columns, AGENT_EXPORT.columns))
    )
    assert_same_rows(
        build_trips(renamed_df, AGENT_RULES), build_trips(tickets_df, AGENT_RULES)
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="pax_name, flight_number1"):
        build_trips(
            create_wide_df(spark).drop("pax_name", "flight_number1"), BOOKING_RULES
        )
    with pytest.raises(MissingColumnsError, match="src_row, airport8"):
        find_row_issues(create_wide_df(spark).drop("airport8", "src_row"))


def test_gap_rule_rejects_negative_hours():
    with pytest.raises(InvalidOptionError):
        GapRule(hours=-5)


def test_deduplicates_column_names():
    assert deduplicate_column_names(["a", "A", "", "a_2", "b"], taken=["B"]) == [
        "a",
        "A_2",
        "column",
        "a_2_2",
        "b_2",
    ]


@pytest.fixture(scope="module")
def bookings(spark, data_root):
    return read_input(spark, str(data_root / "sf0.001"), "bookings")


@pytest.fixture(scope="module")
def their_trips(bookings):
    return build_trips(bookings, BOOKING_RULES).toArrow()


def test_trips_are_unaffected_by_row_order_partitioning_and_settings(
    spark, bookings, their_trips
):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, {**settings, "spark.sql.ansi.enabled": "false"}):
        assert_same_rows(
            build_trips(bookings.orderBy(F.rand(1)).repartition(5), BOOKING_RULES),
            their_trips,
        )


def test_trips_are_unaffected_by_duplicate_rows(bookings, their_trips):
    duplicates_df = bookings.withColumn("src_row", F.col("src_row") + 2**40)
    assert_same_rows(
        build_trips(bookings.union(duplicates_df), BOOKING_RULES), their_trips
    )


def test_trips_are_unaffected_by_bucketing_on_passenger(bookings, their_trips):
    bucket_dfs = [
        bookings.where(hash_bucket(BOOKING.passenger, 3) == bucket)
        for bucket in range(3)
    ]
    assert_same_rows(
        union_by_name(build_trips(df, BOOKING_RULES) for df in bucket_dfs), their_trips
    )
