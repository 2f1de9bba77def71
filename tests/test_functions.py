"""Tests for the column functions, using hand-picked values. All names and malformed strings are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from legwork.functions import delimited, flights, names, text, times
from legwork.functions.airports import known_airport
from legwork.functions.sql import register_cleaning_rules
from legwork.plans.spellings import flag_placeholders, recover_departures
from legwork.sources.tables import create_local_df
from tests.awkward_tables import FLIGHTS, ODD_FLIGHTS, ODD_TIMESTAMPS
from tests.support import at, evaluate_column_function, records, collect_sorted_tuples


def test_white_space_matches_unicode_property():
    all_characters = "".join(map(chr, range(0x110000)))
    assert text.WHITE_SPACE == "".join(
        regex.findall(r"\p{White_Space}", all_characters)
    )


def test_clean_flight_strips_leading_zeros_only_in_standard_format(spark):
    expected = {
        " qx007": "QX7",
        "QX000": "QX0",
        "XBG0100": "XBG100",
        "QX00" + "9" * 40: "QX" + "9" * 40,
        "7Q007": "7Q007",
        "QX 007": "QX 007",
        "QX007A": "QX007A",
        "QX007\n": "QX007\n",
        "\tqx07": "\tQX07",
        "  ": "",
        None: None,
    }
    assert evaluate_column_function(spark, flights.clean_flight, expected) == expected


def test_clean_agent_flight_also_removes_whitespace_after_carrier(spark):
    expected = {
        "QX 007": "QX7",
        "qx\t\r\n\f 70": "QX70",
        "QX 000": "QX0",
        "7Q 007": "7Q 007",
        "QX\v7": "QX\v7",
    }
    assert (
        evaluate_column_function(spark, flights.clean_agent_flight, expected)
        == expected
    )


@pytest.mark.parametrize(
    "clean",
    [flights.clean_flight, flights.clean_agent_flight, flights.clean_extract_flight],
)
def test_flight_cleaning_is_idempotent(spark, clean):
    assert evaluate_column_function(
        spark, lambda raw: clean(clean(raw)), ODD_FLIGHTS
    ) == evaluate_column_function(spark, clean, ODD_FLIGHTS)


def test_placeholder_rules_differ_as_documented(spark):
    expected = {
        "QX000": {"zeros_only", "suffix_trimmed", "suffix_raw"},
        "QX1000": {"suffix_clean", "suffix_trimmed", "suffix_raw"},
        "QX1000\t": {"suffix_trimmed"},
        " vo ": {"is_void"},
        "VO\t": set(),
    }
    flags_df = flag_placeholders(
        create_local_df(
            spark, [(raw, 2) for raw in expected], "raw_flight string, cells bigint"
        )
    )
    assert {
        row["raw_flight"]: {name for name in row if row[name] is True}
        for row in records(flags_df)
    } == expected


def test_extracts_carrier_code(spark):
    expected = {
        "XBG1": "XBG",
        "QX  1A": "QX",
        "7Q12": "7Q",
        "Q712": "Q7",
        "7712": None,
        "ABCD1": None,
        "VO": None,
    }
    assert evaluate_column_function(spark, flights.carrier, expected) == expected


def test_normalizes_and_validates_airport_codes(spark):
    expected = {
        " aaa ": "AAA",
        "AAA\n": None,
        "???": None,
        "AAAA": None,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, known_airport, expected) == expected


def test_parses_valid_timestamps(spark):
    expected = {
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "2024/3-9T1:2:3.5": at("2024-03-09 01:02:03.5"),
        "2024-02-29": at("2024-02-29"),
        "0001-01-01": at("0001-01-01"),
    }
    assert evaluate_column_function(spark, times.read_time, expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    values = [
        "2024",
        "2024-03-10 02",
        "2023-02-29",
        "2024-03-10 24:00",
        "0000-01-01",
        " 2024-03-10",
        "2024-03-10\n",
    ]
    values += [
        "2024-03-10 02:30Z",
        "2024-03-10 02:30:00.1234567",
        "10/03/2024",
        "",
        None,
    ]
    assert evaluate_column_function(spark, times.read_time, values) == dict.fromkeys(
        values
    )


def test_time_helpers_ignore_daylight_saving_gap(spark):
    timestamp = at("2024-03-10 02:30:00.25")

    def evaluate(function):
        return evaluate_column_function(spark, function, [timestamp], "timestamp_ntz")[
            timestamp
        ]

    assert evaluate(times.time_as_text) == "2024-03-10 02:30:00.250000"
    assert evaluate(times.hour_of) == at("2024-03-10 02:00")
    assert evaluate(times.month_of) == "2024-03"
    assert (
        evaluate(
            lambda value: times.seconds_between(
                value, F.expr("TIMESTAMP_NTZ '2024-03-10 04:00'")
            )
        )
        == 5399.75
    )


def test_lenient_timestamp_parsing(spark):
    expected = [
        (
            " 2024-03-10T02:30:00.1234567+03:00\n",
            "iso",
            at("2024-03-10 02:30:00.123456"),
            False,
        ),
        ("03.03.2024 7:05", "month_first", at("2024-03-03 07:05"), False),
        ("03/10.2024", None, None, False),
        ("03/10/1889", None, None, False),
        ("03/10/2024", "month_first", at("2024-03-10"), True),
        ("2024-03-10Z", None, None, False),
        ("20240310", "compact", at("2024-03-10"), False),
        ("25/03/2024", "day_first", at("2024-03-25"), False),
    ]
    input_rows = [(row[0], 1) for row in expected] + [("2024-03-10", 1)]
    recovered_df = recover_departures(
        create_local_df(spark, input_rows, "raw_departure string, cells bigint")
    )
    assert collect_sorted_tuples(recovered_df.drop("cells")) == expected


def test_name_key_preserves_accents_and_duplicate_tokens(spark):
    expected = {
        "DOE/ALEX MR": "ALEX DOE",
        "mrs. doe,doe": "DOE DOE",
        "mu\N{COMBINING DIAERESIS}ller": "M\N{LATIN CAPITAL LETTER U WITH DIAERESIS}LLER",
        "MR": "",
    }
    assert evaluate_column_function(spark, names.name_key, expected) == expected


def test_plain_name_words_normalizes_variants_and_drops_non_name_tokens(spark):
    name_variants = [
        "ZHUKOV/ALEX",
        "Mr Alex Zhukov",
        "ЖУКОВ / ALEX MR",
        "zhükóv, alex",
        'ZHUKOV/ALEX "AL"',
        "ZHUKOV/ALEX MR WINDOW SEAT PLEASE",
        "ZHUKOV/ALEX " + "long remark " * 500,
    ]
    assert evaluate_column_function(
        spark, names.plain_name_words, name_variants
    ) == dict.fromkeys(name_variants, ["ALEX", "ZHUKOV"])
    missing_names = [None, "", "TBA/TBA", "n/a", "MR"]
    assert evaluate_column_function(
        spark, names.plain_name_words, missing_names
    ) == dict.fromkeys(missing_names, [])


@pytest.mark.parametrize("mark", delimited.DELIMITERS)
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.lists(st.text('a ,;\t|"\\é', max_size=5), min_size=2, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_fields_round_trip_through_csv_writer(spark, mark, rows):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=mark, lineterminator="\n").writerows(rows)
    expected = dict(zip(buffer.getvalue().split("\n"), rows))
    assert (
        evaluate_column_function(
            spark, lambda line: delimited.split_fields(line, F.lit(mark)), expected
        )
        == expected
    )
    assert all(
        evaluate_column_function(
            spark, lambda line: delimited.is_well_quoted(line, F.lit(mark)), expected
        ).values()
    )


def test_detects_malformed_quoting(spark):
    lines = ['"open,b', '"closed"early,b', 'in"side,b', 'a,"']
    assert not any(
        evaluate_column_function(
            spark, lambda line: delimited.is_well_quoted(line, F.lit(",")), lines
        ).values()
    )


def test_splits_line_with_very_long_quoted_field(spark):
    line = '"' + 'x""' * 100_000 + '",end'
    fields = evaluate_column_function(
        spark, lambda value: delimited.split_fields(value, F.lit(",")), [line]
    )[line]
    assert fields == ['x"' * 100_000, "end"]


def test_detects_most_frequent_delimiter(spark):
    expected = {"a;b;c,d": ";", "a|b\tc": "\t", "a|b": "|", "single": ","}
    assert (
        evaluate_column_function(spark, delimited.commonest_delimiter, expected)
        == expected
    )


def test_infers_and_casts_field_types(spark):
    expected = {
        "TRUE": "boolean",
        "-0": "bigint",
        "9" * 18: "bigint",
        "9" * 19: "string",
        "007": "string",
        " 7": "string",
        "-1.50": "double",
        ".5": "string",
        "1e3": "string",
        "1899/1/1": "date",
        "2024-01-01T00:00": "timestamp",
        "2024-02-30": "string",
    }
    assert (
        evaluate_column_function(
            spark,
            lambda field: delimited.preferred_type(
                delimited.compatible_type_mask(field)
            ),
            expected,
        )
        == expected
    )
    expected_dates = {"1899/1/1": date(1899, 1, 1)}
    assert (
        evaluate_column_function(
            spark, lambda field: delimited.cast_field(field, "date"), expected_dates
        )
        == expected_dates
    )


@pytest.mark.parametrize(
    ("name", "column_form"),
    [
        ("clean_flight", flights.clean_flight),
        ("clean_agent_flight", flights.clean_agent_flight),
        (
            "clean_departure",
            lambda raw: times.nullify_outside_years(
                times.read_time(raw), times.BOOKING_YEARS
            ),
        ),
        ("is_zero_flight", lambda raw: flights.is_zero_flight(text.trim_upper(raw))),
        ("has_placeholder_suffix", flights.has_placeholder_suffix),
        ("is_void", lambda raw: flights.is_void(text.trim_upper(raw))),
    ],
)
def test_sql_functions_match_column_functions(spark, name, column_form):
    register_cleaning_rules(spark)
    values = FLIGHTS + ODD_FLIGHTS + ODD_TIMESTAMPS
    assert evaluate_column_function(
        spark, lambda _: F.expr(f"{name}(value)"), values
    ) == evaluate_column_function(spark, column_form, values)


def test_reregistering_rules_replaces_default_year_range(spark):
    query = "SELECT clean_departure('2030-01-01') IS NULL, clean_departure('2030-01-01', 2030, 2030) IS NULL"
    register_cleaning_rules(spark, times.AGENT_YEARS)
    assert spark.sql(query).first() == (True, False)
    register_cleaning_rules(spark, times.BOOKING_YEARS)
    assert spark.sql(query).first() == (False, False)
