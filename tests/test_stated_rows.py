"""Test reports on small inputs with hand-computed results, covering reason codes, ties, nulls and boundaries."""

from __future__ import annotations

from datetime import date

import pytest

from legwork.catalogue import find_queries
from legwork.layout import AGENT_TICKET
from tests.awkward_tables import write_tables
from tests.support import at, get_executed_plan, collect_sorted_tuples, wide_row

QUERIES = find_queries()
ALEX = "REF001", "DOE/ALEX"
TICKETS = [f"001000000000{number}" for number in range(4)]


def leg(
    flight: str, hour: int, origin: str | None = "AAA", destination: str | None = "BBB"
) -> tuple:
    """Return a leg that departs ``hour`` hours after the start of 1 March 2024."""
    return (
        flight,
        f"2024-03-{1 + hour // 24:02} {hour % 24:02}:00:00",
        origin,
        destination,
    )


def build_long_trip_rows() -> list[dict]:
    """Build one trip of nine hourly legs, QX1 to QX9, with the last three all in slot 7."""
    overflow_rows = [
        wide_row(*[None] * 6, leg(f"QX{hour}", hour, "CCC", "DDD")) for hour in (8, 9)
    ]
    return [wide_row(*(leg(f"QX{hour}", hour) for hour in range(1, 8))), *overflow_rows]


def build_rows_with_all_drop_reasons() -> list[dict]:
    """Build the long trip, another client's row with one leg per remaining drop reason, and a row with no legs."""
    legs = (
        ("QX000", " "),
        ("QX1", "soon"),
        ("QX1", "1989-12-31"),
        leg("QX1000", 1),
        leg("qx01", 2),
        (" ", "2024-03-01"),
    )
    return [
        *build_long_trip_rows(),
        wide_row(*legs, client_code="C"),
        wide_row(client_code=""),
    ]


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query on the given bookings (numbered from 1) and any other tables."""

    def run_query(name: str, bookings: list[dict] = (), **tables):
        numbered = [
            {"src_row": src_row} | row for src_row, row in enumerate(bookings, start=1)
        ]
        return QUERIES[name](spark, write_tables(tmp_path, bookings=numbered, **tables))

    return run_query


def test_rejected_legs(query):
    assert collect_sorted_tuples(
        query("rejected_legs", build_rows_with_all_drop_reasons()),
        "src_row",
        "slot",
        "raw_flight",
        "reason",
    ) == [
        (2, 7, "QX8", "overflow"),
        (3, 7, "QX9", "overflow"),
        (4, 1, "QX000", "missing_date"),
        (4, 2, "QX1", "unreadable_date"),
        (4, 3, "QX1", "year_out_of_range"),
        (4, 4, "QX1000", "placeholder"),
        (4, 5, "qx01", "duplicate"),
    ]


def test_run_metrics(query):
    assert collect_sorted_tuples(
        query("run_metrics", build_rows_with_all_drop_reasons())
    ) == [(5, 1, 14, 3, 1, 1, 2, 7, 1, 1)]


def test_client_quality_scorecard(query):
    expected = [
        ("", 1, 0, 0, 0, 0, 0, None),
        ("C", 1, 5, 2, 3, 1, 1, 1.0),
        (None, 3, 9, 0, 0, 0, 0, 0.0),
    ]
    assert (
        collect_sorted_tuples(
            query("client_quality_scorecard", build_rows_with_all_drop_reasons())
        )
        == expected
    )


def test_conflicting_duplicate_legs(query):
    legs = (
        leg("QX1", 1),
        leg("qx01", 1),
        leg("QX2", 1),
        leg("QX1", 1, "aaa"),
        leg("QX1", 1, "AAA", None),
        leg("QX3", 2),
    )
    conflicts = query("conflicting_duplicate_legs", map(wide_row, legs))
    assert collect_sorted_tuples(
        conflicts, "src_row", "kept_src_row", "kept_flight"
    ) == [(3, 1, "QX1"), (4, 1, "QX1"), (5, 1, "QX1")]


def test_nested_trips(query):
    long_trip, short_trip = collect_sorted_tuples(
        query(
            "nested_trips",
            [*build_long_trip_rows(), wide_row(leg("ZT1", 0, None), pax_name=None)],
        )
    )
    assert long_trip[:4] == (*ALEX, 1, 9) and [
        trip_leg["flight"] for trip_leg in long_trip[4]
    ] == [f"QX{n}" for n in range(1, 10)]
    expected_leg = {
        "flight": "ZT1",
        "departure": at("2024-03-01"),
        "origin": None,
        "destination": "BBB",
    }
    assert short_trip == ("REF001", None, 1, 1, [expected_leg])


def test_trips_with_continuation_rows(query):
    columns = (
        "piece_no",
        "trip_legs",
        "flight_number1",
        "flight_number3",
        "airport1",
        "airport3",
    )
    expected = [(1, 9, "QX1", "QX3", "AAA", "AAA"), (2, 9, "QX8", None, "CCC", "DDD")]
    assert (
        collect_sorted_tuples(
            query("trips_with_continuation_rows", build_long_trip_rows()), *columns
        )
        == expected
    )


def test_merge_booking_extracts(query):
    archive_row = {
        "departure_date_local1": at("1899-01-02 03:04:05.6"),
        "departure_date_local2": at("2021-01-01"),
    }
    feed_row = wide_row(("QX1", " soon"), src_row=1, sent_at=at("2025-11-01"))
    merged = query(
        "merge_booking_extracts",
        [wide_row()],
        booking_archive=[archive_row] * 2,
        booking_feed=[feed_row] * 2,
    )
    assert collect_sorted_tuples(
        merged,
        "source_table",
        "src_row",
        "departure_date_local1",
        "departure_date_local2",
    ) == [
        *[
            (
                "booking_archive",
                None,
                "1899-01-02 03:04:05.600000",
                "2021-01-01 00:00:00",
            )
        ]
        * 2,
        ("booking_feed", 1, " soon", None),
        ("bookings", 1, None, None),
    ]


def test_unified_trips(query):
    ticket = wide_row(
        leg("QX 01", 1),
        layout=AGENT_TICKET,
        src_row=1,
        source_file="a",
        ticket_number="7",
        airlines="QX",
    )
    archive_row = wide_row(("QX1", at("2024-03-01 01:00")), eticket_no="7")
    trips = query(
        "unified_trips",
        [wide_row(leg("QX1", 1))],
        booking_archive=[archive_row],
        agent_tickets=[ticket],
    )
    assert collect_sorted_tuples(
        trips, "source_table", "booking_ref", "eticket_no", "airline", "flight_number1"
    ) == [
        ("agent_tickets", "REF001", "7", "QX", "QX1"),
        ("booking_archive", "REF001", None, None, "QX1"),
        ("bookings", "REF001", None, None, "QX1"),
    ]


def test_validate_booking_rows(query):
    rows = [
        wide_row(leg("QX1", 1), leg("QX2", 1)),
        wide_row(booking_ref=" ", pax_name=None),
        wide_row(("", "2024-03-01"), leg("QX1", 1, "AAA", " ")),
        wide_row(leg("QX1", 2), ("QX2", "soon", "AAA", "BBB"), leg("QX3", 1)),
        wide_row(leg("QX1000", 2), leg("QX3", 1)),
    ]
    issues = {
        2: "no_booking_ref no_legs no_pax_name",
        3: "date_without_flight missing_airport slot_hole",
        4: "backward_time",
    }
    assert collect_sorted_tuples(query("validate_booking_rows", rows)) == [
        (n, issue) for n in issues for issue in issues[n].split()
    ]


def test_source_column_profile(query):
    profile = query(
        "source_column_profile",
        [{"pax_name": name} for name in (None, "", "  ", " a", "A", "A", "\té😀")],
    )
    assert collect_sorted_tuples(profile.where("column_name = 'pax_name'")) == [
        ("agent_tickets", "pax_name", 0, 0, 0, 0, 0, None),
        ("bookings", "pax_name", 7, 1, 2, 1, 5, 3),
    ]


def test_repeated_source_rows(query):
    rows = [wide_row(), {}, wide_row(airline=""), wide_row(), {}, {}]
    assert collect_sorted_tuples(query("repeated_source_rows", rows)) == [
        (1, 4, 2, *ALEX),
        (2, 6, 3, None, None),
    ]


def test_heavy_booking_keys_filters_rare_keys_before_shuffle(query):
    rows = [
        {
            "booking_ref": str(n) if n % 500 else "GRP",
            "pax_name": str(n) if n % 4 else None,
        }
        for n in range(5000)
    ]
    heavy_hitters = query("heavy_booking_keys", rows)
    assert collect_sorted_tuples(heavy_hitters) == [
        ("booking_ref", "GRP", 10, 5000),
        ("pax_name", None, 1250, 5000),
    ]
    assert "xxhash64" in get_executed_plan(heavy_hitters).rpartition("Exchange")[2]


def test_airport_chain_breaks(query):
    airport_pairs = [
        ("AAA", "BBB"),
        (" bbb", "CCC"),
        ("DDD", None),
        (None, "EEE"),
        ("", "FFF"),
        ("GGG", "HHH"),
    ]
    rows = [
        wide_row(leg("QX1", hour, *pair))
        for hour, pair in zip((1, 2, 3, 4, 5, 99), airport_pairs)
    ]
    expected = [
        (1, 2, "BBB", " bbb", "spelling"),
        (1, 3, "CCC", "DDD", "different"),
        (1, 5, "EEE", "", "missing"),
    ]
    assert collect_sorted_tuples(query("airport_chain_breaks", rows)) == [
        (*ALEX, *row) for row in expected
    ]


def test_trip_rule_comparison(query):
    rows = [
        wide_row(leg("QX1", 30), leg("QX2", 29), leg("QX3", 73), leg("QX1000", 200)),
        wide_row(pax_name=None),
    ]
    counts = query(
        "trip_rule_comparison", [*rows, wide_row(leg("QX4", 50), pax_name="ROE/SAM")]
    )
    assert collect_sorted_tuples(counts) == [
        (*ALEX, 3, 3, 2, 2, 1, False),
        ("REF001", "ROE/SAM", 1, 1, 1, 1, 1, True),
        ("REF001", None, 0, 0, 0, 0, 0, True),
    ]
    assert (
        sum(
            "FileScan" in line and "flight_number1" in line
            for line in get_executed_plan(counts).splitlines()
        )
        == 1
    )


def test_gap_threshold_sweep(query):
    sweep = query(
        "gap_threshold_sweep", [wide_row(leg("QX1", 12), leg("QX2", 0), leg("QX3", 36))]
    )
    assert collect_sorted_tuples(sweep.where("gap_hours IN (24, 36)")) == [
        ("backward_breaks", 24, 3, 3, 0, 1),
        ("backward_breaks", 36, 2, 1, 0, 2),
        ("forward_only", 24, 2, 1, 0, 2),
        ("forward_only", 36, 1, 0, 0, 3),
        ("time_order", 24, 1, 0, 0, 3),
        ("time_order", 36, 1, 0, 0, 3),
    ]


def test_event_gap_sessions(query):
    times = {
        5: at("2024-03-01"),
        4: at("2024-03-01"),
        3: at("2024-03-02 12:00"),
        2: at("2024-03-04 00:00:01"),
        1: None,
    }
    sessions = query(
        "event_gap_sessions",
        events=[{"event_id": event_id, "ts": time} for event_id, time in times.items()],
    )
    assert collect_sorted_tuples(sessions) == [
        (None, 1, times[4], times[3], 4, 2),
        (None, 2, times[2], times[2], 2, 1),
    ]


def test_passenger_name_variants(query):
    names = (
        "DOE/ALEX MR",
        "alex doe",
        "alex doe",
        "Doe, Alex",
        "Doe, Alex",
        "DOÉ/ALEX",
        "MR",
        "MRS",
        None,
    )
    rows = [
        wide_row(pax_name=name, booking_ref=reference)
        for name in names
        for reference in ("REF001", " ")
    ]
    spellings = ["DOE/ALEX MR", "Doe, Alex", "alex doe"]
    assert collect_sorted_tuples(query("passenger_name_variants", rows)) == [
        ("REF001", "ALEX DOE", spellings, 5, "Doe, Alex")
    ]


def test_trip_lineage(query):
    rows = [
        wide_row(leg("QX1", 1), leg("QX2", 99), eticket_no="2", airline="QX"),
        wide_row(leg("QX1", 1), eticket_no="dropped", client_code="dropped"),
        wide_row(leg("QX3", 2), eticket_no="1", airline="qx"),
    ]
    assert collect_sorted_tuples(query("trip_lineage", rows)) == [
        (*ALEX, 1, 2, 1, ["1", "2"], [], ["QX", "qx"], [], True),
        (*ALEX, 2, 1, 1, ["2"], [], ["QX"], [], False),
    ]


def test_journey_shape_check(query):
    rows = [
        wide_row(leg("QX1", 1), pax_name="A", journey_type=" oneway"),
        wide_row(
            leg("QX1", 50),
            leg("QX2", 1, "BBB", "aaa "),
            pax_name="B",
            journey_type="OneWay",
        ),
        wide_row(
            leg("QX1", 1, "???"),
            leg("QX2", 99, "BBB", "???"),
            pax_name="C",
            journey_type=" ",
        ),
    ]
    assert collect_sorted_tuples(
        query("journey_shape_check", rows).drop("booking_ref", "declared")
    ) == [
        ("A", 1, "OneWay", None, True),
        ("B", 2, "Return", -2, False),
        ("C", 2, "MultiStop", None, None),
    ]


def test_reconcile_ticket_legs(query):
    bookings = [
        wide_row(leg("QX1", 1), leg("QX2", 25), leg("QX3", 49), eticket_no=number)
        for number in ("012", "N/A")
    ]
    legs = leg("QX 01", 9), leg("QX9", 25), leg("VO", 49), leg("QX4", 73)
    ticket = wide_row(
        *legs, layout=AGENT_TICKET, src_row=1, source_file="a", ticket_number="0-12"
    )
    assert collect_sorted_tuples(
        query("reconcile_ticket_legs", bookings, agent_tickets=[ticket])
    ) == [
        ("012", date(2024, 3, 1), ["QX1"], ["QX1"], "same"),
        ("012", date(2024, 3, 2), ["QX2"], ["QX9"], "different"),
        ("012", date(2024, 3, 3), ["QX3"], [], "booking_only"),
        ("012", date(2024, 3, 4), [], ["QX4"], "agent_only"),
    ]


def test_fill_missing_airports(query):
    airport_pairs = [
        (None, "?"),
        ("aaa", None),
        ("ZZZ", ""),
        *[("CCC", "DDD")] * 2,
        ("AAA", "EEE"),
        ("AAA", "BBB"),
        ("ZZZ", "ZZZ"),
    ]
    filled = query(
        "fill_missing_airports",
        [wide_row(leg("QX1", hour, *pair)) for hour, pair in enumerate(airport_pairs)],
    )
    assert collect_sorted_tuples(filled.drop("slot", "flight")) == [
        (1, "CCC", "DDD", 2),
        (2, "AAA", "BBB", 1),
        (3, "ZZZ", None, 0),
    ]


def test_origin_destination_demand(query):
    trips = (
        [leg("QX1", 1, "aaa"), leg("QX2", 2, "BBB", "CCC")],
        [leg("QX3", 1, "AAA", "CCC")],
        [leg("QX4", 1, "???")],
    )
    demand = query(
        "origin_destination_demand",
        [wide_row(*legs, pax_name=str(n)) for n, legs in enumerate(trips)],
    )
    assert collect_sorted_tuples(demand) == [
        ("2024-03", "AAA", "CCC", 2, 1, 1.5),
        ("2024-03", None, "BBB", 1, 1, 1.0),
    ]


def test_flight_passenger_counts(query):
    rows = [
        wide_row(leg("QX1", 1), leg("QX1", 5)),
        wide_row(leg("QX1", 1), booking_ref=None),
    ]
    counts = query(
        "flight_passenger_counts", [*rows, wide_row(leg("QX1", 24), pax_name=None)]
    )
    assert collect_sorted_tuples(counts) == [
        ("QX1", date(2024, 3, 1), 2, 1, 1),
        ("QX1", date(2024, 3, 2), 1, 1, 0),
    ]


def test_top_routes_per_carrier(query):
    flights = [
        *(("4Q 1", f"BB{letter}") for letter in "KKJIHGFEDCBA"),
        ("4Q1", "AAA"),
        ("441", "BBB"),
        ("RNK1", "BBB"),
    ]
    rows = [
        wide_row(leg(flight, hour, "AAA", destination))
        for hour, (flight, destination) in enumerate(flights)
    ]
    assert collect_sorted_tuples(
        query("top_routes_per_carrier", rows).drop("origin")
    ) == [
        ("4Q", 1, "BBK", 2, 2 / 12),
        *(
            ("4Q", rank, f"BB{letter}", 1, 1 / 12)
            for rank, letter in enumerate("ABCDEFGHI", start=2)
        ),
        ("RNK", 1, "BBB", 1, 1.0),
    ]


def test_booking_routes_as_written(query):
    routes = query(
        "booking_routes_as_written",
        [wide_row(leg("QX007", 25), leg(" qx01", 1), leg("QX000", 49), leg("QX2", 73))],
    )
    assert collect_sorted_tuples(
        routes, "flight_number1", "flight_number2", "departure_date_local1"
    ) == [
        (" qx01", "QX007", date(2024, 3, 1)),
        ("QX2", None, date(2024, 3, 4)),
    ]


def test_roundabout_trips(query):
    rows = [
        wide_row(leg("QX1", 1), leg("QX2", 2, "BBB", destination), pax_name=destination)
        for destination in ("AAA", "CCC", "DDD")
    ]
    trips = query("roundabout_trips", [*rows, wide_row(leg("QX3", 1, "AAA", "CCC"))])
    assert collect_sorted_tuples(trips, "pax_name", "legs", "fewest_legs") == [
        ("CCC", 2, 1)
    ]


def test_repaired_booking_trips_merges_name_variants_but_not_distinct_travellers(query):
    parties = {
        "FAMILY": {
            "SMITH/ALEX MR": TICKETS[0],
            "SMITH/ALEX MRS": TICKETS[1],
            "SMITH/ALEX MSTR": TICKETS[2],
        },
        "MIXED": {
            "SMITH/ALEX MR": TICKETS[0],
            "Smith, Alex": TICKETS[0],
            "SMITH/ALEX MRS": TICKETS[1],
        },
        "PLAIN": {"SMITH/ALEX MR": TICKETS[3], "alex smith": None},
        "SWAPPED": {"LEE/MORGAN": TICKETS[0], "MORGAN/LEE": TICKETS[1]},
        "TITLES": {"SMITH/ALEX MR": "N/A", "SMITH/ALEX MRS": "N/A"},
    }
    rows = [
        wide_row(
            ("QX1", "31/03/2024", " aaa"),
            booking_ref=reference,
            pax_name=name,
            eticket_no=ticket,
        )
        for reference, party in parties.items()
        for name, ticket in party.items()
    ]
    trips = collect_sorted_tuples(
        query("repaired_booking_trips", rows),
        "booking_ref",
        "pax_name",
        "departure_date_local1",
        "airport1",
    )
    travellers = [
        (reference, name)
        for reference, party in parties.items()
        for name in party
        if name.isupper()
    ]
    assert trips == [(*traveller, at("2024-03-31"), "AAA") for traveller in travellers]
