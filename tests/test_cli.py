"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import shutil

import pytest

from legwork.cli import main
from legwork.plans import (
    accounting_sql,
    agents_sql,
    publishing_sql,
    routes_sql,
    trips_sql,
    upserts_sql,
)
from legwork.sources.tables import resolve_input_name
from legwork.streaming import counters_sql, legs_sql
from tests.support import (
    assert_same_rows,
    collect_flights_per_row,
    read_target,
    run_sql,
    collect_sorted_tuples,
    wide_row,
    create_wide_df,
)

TRIPS_COMMAND = "trips {bookings} {work}/trips"


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a function that runs a command, substituting paths for its table and ``{work}`` placeholders."""
    tables = "bookings", "booking_archive", "booking_feed", "agent_tickets"
    paths = {table: resolve_input_name(awkward_dir, table) for table in tables} | {
        "data": awkward_dir,
        "work": tmp_path,
    }
    (tmp_path / "inbox").mkdir()
    shutil.copy(paths["booking_feed"], tmp_path / "inbox")
    return lambda command: main([arg.format(**paths) for arg in command.split()])


@pytest.mark.parametrize(
    ("lines", "sql"),
    [
        (
            [
                "trips {agent_tickets} {work}/trips --rules agent",
                "final-table {work}/trips {work}/out --all-legs",
            ],
            agents_sql.SPLIT_AGENT_TRIPS_ALL_LEGS_SQL,
        ),
        (
            [
                "batched-trips {bookings} {work}/out {work}/progress --batches 2 --max-batches 1",
                "batched-trips {bookings} {work}/out {work}/progress --resume",
            ],
            trips_sql.BOOKING_TRIPS_SQL,
        ),
        (
            ["unified-trips {bookings} {booking_archive} {agent_tickets} {work}/out"],
            trips_sql.UNIFIED_TRIPS_SQL,
        ),
        (
            ["routes {bookings} {work}/out --rule elapsed_time"],
            routes_sql.ROW_ROUTES_BY_ELAPSED_TIME_SQL,
        ),
        (["quarantine {bookings} {work}/out"], accounting_sql.REJECTED_LEGS_SQL),
        (
            [
                "start-table tickets {bookings} {work}/out",
                "apply-feed tickets {bookings} {booking_feed} {work}/out",
            ],
            upserts_sql.UPSERT_LATEST_TICKETS_SQL,
        ),
        (
            [TRIPS_COMMAND, "publish-months {work}/trips {work}/out"],
            trips_sql.BOOKING_TRIPS_SQL,
        ),
        (
            [TRIPS_COMMAND, "export-pages {work}/trips {work}/out"],
            publishing_sql.EXPORT_TRIP_PAGES_SQL,
        ),
        (
            ["follow-feed metrics {work}/inbox {work}/out {work}/checkpoint"],
            counters_sql.STREAM_FEED_METRICS_SQL,
        ),
        (
            ["watch-retimings {bookings} {work}/inbox {work}/out {work}/checkpoint"],
            legs_sql.STREAM_RETIMED_LEGS_SQL,
        ),
        (
            ["query booking_routes {data} --target {work}/out"],
            routes_sql.BOOKING_ROUTES_SQL,
        ),
    ],
    ids=lambda value: value[-1].split()[0] if isinstance(value, list) else "sql",
)
def test_commands_write_expected_table(spark, run, awkward_dir, tmp_path, lines, sql):
    assert [run(command) for command in lines] == [0] * len(lines)
    expected = run_sql(awkward_dir, sql)
    output_df = read_target(spark, f"{tmp_path}/out").select(*expected.column_names)
    assert_same_rows(output_df.toArrow().cast(expected.schema), expected)


def test_commands_process_drop_folder(spark, run, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "desk.csv").write_text(
        "Pax Name,S1FltNo,S1Date\nA,QX 01,2024-03-09\nB,VO,2024-03-09\n"
    )
    commands = [
        "load-agent-files {work}/drop {work}/purged",
        "purge-void {work}/purged",
        "agent-chain {work}/drop {work}/records {work}/trips {work}/final",
        "watch-agent-files {work}/drop {work}/watched {work}/checkpoint",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    flights = [
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/{name}"), "s1_flt_no")
        for name in ("purged", "final", "watched")
    ]
    assert flights == [[("QX 01",)], [("QX1",)], [("QX 01",), ("VO",)]]


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("routes {work}/absent {work}/out", "table not found"),
        ("trips {agent_tickets} {work}/out", "missing required columns: booking_ref"),
        ("trips {bookings} {work}/out --gap-hours -5", "a gap cannot be"),
        ("trips {bookings} {work}/inbox", "is not replaced"),
        (
            "apply-feed trips {bookings} {booking_feed} {work}/out",
            "holds no table keyed by",
        ),
    ],
)
def test_invalid_commands_log_error_and_write_nothing(
    run, tmp_path, caplog, line, message
):
    assert run(line) == 1
    assert message in caplog.text
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "booking_feed.parquet",
        "inbox",
    ]


def test_year_range_and_date_parser_are_configurable(spark, run, tmp_path):
    legs = ("QX1", "2020-03-09"), ("QX2", "2024-03-09T08:00:00Z"), ("QX3", "2150-03-09")
    create_wide_df(spark, wide_row(*legs)).write.parquet(f"{tmp_path}/rows")
    assert (
        run(
            "trips {work}/rows {work}/out --first-year 2021 --last-year 2200 --dates lenient"
        )
        == 0
    )
    assert collect_flights_per_row(read_target(spark, f"{tmp_path}/out")) == [
        ["QX2"],
        ["QX3"],
    ]


def test_snapshot_exports_compacted_table_as_plain_parquet(
    spark, run, awkward_dir, tmp_path, capsys
):
    commands = (
        "start-table trips {bookings} {work}/live",
        "compact {work}/live",
        "snapshot {work}/live {work}/copy",
    )
    assert [run(command) for command in commands] == [0, 0, 0]
    assert capsys.readouterr().out.count("_segments") == 1
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/copy"),
        run_sql(awkward_dir, trips_sql.BOOKING_TRIPS_SQL),
    )
