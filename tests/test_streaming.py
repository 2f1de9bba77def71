"""Streaming jobs match their batch results regardless of micro-batch boundaries or replays."""

from __future__ import annotations

import logging
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from legwork.sinks.batches import write_batch
from legwork.sources.feed import FEED_SCHEMA, read_feed_stream
from legwork.sources.tables import resolve_input_name, read_input
from legwork.streaming import (
    agent_files,
    counters,
    counters_sql,
    legs,
    legs_sql,
    trips,
    trips_sql,
)
from legwork.streaming.agent_files import append_agent_files, read_agent_master
from legwork.streaming.runner import run_stream
from legwork.workspace import get_shared_dir
from tests.support import (
    assert_same_rows,
    at,
    count_rows_read,
    read_target,
    run_sql,
    collect_sorted_tuples,
    wide_row,
    create_wide_df,
)

NUM_BUCKETS = 3


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def replay_reversed_with_crash(spark, data_dir: str, work_dir: Path, job) -> None:
    feed = pq.read_table(resolve_input_name(data_dir, "booking_feed"))
    input_dir = work_dir / "inbox"
    checkpoint_dir = work_dir / "checkpoint"
    input_dir.mkdir()
    pq.write_table(feed.slice(60), input_dir / "later.parquet")
    run_stream(spark, job(read_feed_stream(spark, str(input_dir))), str(checkpoint_dir))
    delete_last_commit(checkpoint_dir)
    pq.write_table(feed.slice(0, 60), input_dir / "earlier.parquet")
    run_stream(spark, job(read_feed_stream(spark, str(input_dir))), str(checkpoint_dir))


def assert_table_matches_sql(spark, table: str, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert_same_rows(read_target(spark, table).select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (
            lambda feed_df, target, _: legs.append_clean_legs(feed_df, target),
            legs_sql.STREAM_CLEAN_LEGS_SQL,
        ),
        (legs.keep_distinct_legs, legs_sql.STREAM_DEDUP_LEGS_SQL),
        (trips.keep_trips, trips_sql.STREAM_TRIPS_UPSERT_SQL),
        (trips.keep_sessions, trips_sql.STREAM_TRIP_SESSIONS_SQL),
        (counters.keep_departure_counts, counters_sql.STREAM_AIRPORT_DEPARTURES_SQL),
        (counters.keep_feed_metrics, counters_sql.STREAM_FEED_METRICS_SQL),
    ],
    ids=["clean legs", "distinct legs", "trips", "sessions", "departures", "metrics"],
)
def test_feed_jobs_recover_from_crash(spark, awkward_dir, tmp_path, job, sql):
    target = f"{tmp_path}/target"
    replay_reversed_with_crash(
        spark, awkward_dir, tmp_path, lambda feed_df: job(feed_df, target, NUM_BUCKETS)
    )
    assert_table_matches_sql(spark, target, awkward_dir, sql)


def test_alerts_recover_from_crash(spark, awkward_dir, tmp_path):
    booked_df = legs.get_booked_departures(read_input(spark, awkward_dir, "bookings"))
    target = f"{tmp_path}/alerts"
    job = partial(legs.alert_on_retimed_legs, held=booked_df, target=target)
    replay_reversed_with_crash(spark, awkward_dir, tmp_path, job)
    assert_table_matches_sql(
        spark, target, awkward_dir, legs_sql.STREAM_RETIMED_LEGS_SQL
    )


def test_stages_booked_legs_only_for_passengers_in_micro_batch(spark, monkeypatch):
    # These bookings are synthetic.
    itinerary = ("QX1", "2024-03-09 08:00"), ("QX2", "2024-03-09 12:00")
    bookings_df = create_wide_df(
        spark, *[wide_row(*itinerary, booking_ref=f"REF{i:03d}") for i in range(500)]
    )
    incoming_df = legs.extract_feed_legs(
        create_wide_df(spark, wide_row(("QX1", "2024-03-09 08:30")), schema=FEED_SCHEMA)
    )
    staged_rows_read = count_rows_read(spark, monkeypatch, get_shared_dir(spark))
    alerts_df = legs.find_retimed_legs(
        incoming_df, legs.get_booked_departures(bookings_df)
    )
    assert collect_sorted_tuples(
        alerts_df, "booking_ref", "flight", "shift_minutes"
    ) == [("REF001", "QX1", 30.0)]
    assert 0 < staged_rows_read.value <= 2 * len(itinerary)


@pytest.mark.usefixtures("both_paths")
def test_alerts_handle_null_keys_duplicate_ids_and_empty_rows(spark, tmp_path):
    # These passengers and flights are synthetic.
    passengers = [{}, {"pax_name": ""}, {"pax_name": None}, {"booking_ref": None}]
    booked_legs = (
        (" qx001", "2024-03-09 08:00"),
        ("QX1", "2024-03-09 10:00"),
        ("QX2", "2024-03-10"),
        ("QX3", "soon"),
    )
    feed_legs = (
        ("QX1", "2024-03-09 09:00"),
        ("QX2", "2024/3/10"),
        ("QX3", "2024-03-11"),
        (None, "2024-03-12"),
    )
    booking_rows, incoming_rows = (
        [wide_row(), *(wide_row(*itinerary, **passenger) for passenger in passengers)]
        for itinerary in (booked_legs, feed_legs)
    )
    feed_rows = [
        row | {"src_row": row_id, "sent_at": at("2025-11-01")}
        for row_id, row in enumerate(incoming_rows)
    ]
    pq.write_table(
        create_wide_df(spark, *booking_rows * 2).toArrow(),
        tmp_path / "bookings.parquet",
    )
    pq.write_table(
        create_wide_df(spark, *feed_rows * 2, schema=FEED_SCHEMA).toArrow(),
        tmp_path / "booking_feed.parquet",
    )
    alerts_df = legs.stream_retimed_legs(spark, str(tmp_path))
    assert collect_sorted_tuples(alerts_df, "src_row", "slot", "shift_minutes") == [
        (1, 1, 60.0),
        (2, 1, 60.0),
    ]
    assert_same_rows(
        alerts_df, run_sql(str(tmp_path), legs_sql.STREAM_RETIMED_LEGS_SQL)
    )


def test_trip_upsert_logs_each_micro_batch(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, trips.log.name):
        trips_df = trips.stream_trips_upsert(spark, awkward_dir)
    _, batch_ids, input_counts, table_counts = zip(
        *(record.args for record in caplog.records if record.name == trips.log.name)
    )
    assert batch_ids == (0, 1, 2)
    assert sum(input_counts) == read_input(spark, awkward_dir, "booking_feed").count()
    assert table_counts[-1] == trips_df.count()


def test_landing_files_are_loaded_once_and_only_when_complete(spark, tmp_path):
    landing_dir = tmp_path / "drop (new) 50%"
    master_path = f"{tmp_path}/master"
    checkpoint_dir = tmp_path / "checkpoint"
    landing_dir.mkdir()

    def ingest_and_collect() -> list[tuple]:
        run_stream(
            spark,
            append_agent_files(spark, str(landing_dir), master_path),
            str(checkpoint_dir),
        )
        return collect_sorted_tuples(
            read_agent_master(spark, master_path), "pax_name", "source_file"
        )

    assert ingest_and_collect() == []
    (landing_dir / "one.csv").write_text("Pax Name,Fare\nA,1\nA,1\n")
    (landing_dir / "two.csv.part").write_text("Bags;Pax Name\n2;B\n")
    assert ingest_and_collect() == [("A", "one.csv")] * 2
    delete_last_commit(checkpoint_dir)
    (landing_dir / "two.csv.part").rename(landing_dir / "two.csv")
    assert ingest_and_collect() == [("A", "one.csv")] * 2 + [("B", "two.csv")]
    assert {"Fare", "Bags"} < set(
        spark.read.parquet(master_path, mergeSchema=True).columns
    )


def test_hidden_files_are_loaded_once_across_restarts(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "drop"
    master_path = f"{tmp_path}/master"
    landing_dir.mkdir()

    def add_files_and_ingest(*file_names: str) -> None:
        for file_name in file_names:
            (landing_dir / file_name).write_text("Pax Name\nA\n")
        run_stream(
            spark,
            append_agent_files(spark, str(landing_dir), master_path),
            f"{tmp_path}/checkpoint",
        )

    def write_then_fail(*args) -> None:
        write_batch(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(agent_files, "write_batch", write_then_fail)
        add_files_and_ingest("a.csv", "_b.csv")
    add_files_and_ingest(".c.csv")
    add_files_and_ingest("_d.csv")
    add_files_and_ingest()
    assert collect_sorted_tuples(
        read_agent_master(spark, master_path), "source_file"
    ) == [(".c.csv",), ("_b.csv",), ("_d.csv",), ("a.csv",)]
