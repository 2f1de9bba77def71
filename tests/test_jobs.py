"""Tests for the operational behavior of jobs that write tables: reruns, recovery, upserts and file layout."""

from __future__ import annotations

from dataclasses import replace
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from legwork.errors import InvalidOptionError, MissingInputError, TargetMismatchError
from legwork.functions.sql import register_cleaning_rules
from legwork.functions.times import Years
from legwork.operators.trips import build_trips
from legwork.plans import agents, publishing, upserts
from legwork.plans.masters import sample_by_key, sample_whole_bookings
from legwork.plans.resumable import BatchedTripJob
from legwork.plans.trips import TRIP_SCHEMA, rebuild_trips
from legwork.plans.trips_sql import BOOKING_TRIPS_SQL
from legwork.plans.upserts_sql import (
    UPSERT_LATEST_TICKETS_SQL,
    UPSERT_TRIPS_FROM_FEED_SQL,
)
from legwork.rules import BOOKING_RULES, EXTRACT_RULES
from legwork.sinks.tables import append_by_name, replace_table
from legwork.sources.feed import FEED_SCHEMA
from legwork.sources.tables import resolve_input_name, read_input, read_table
from tests.support import (
    assert_same_rows,
    at,
    count_rows_read,
    list_parquet_files,
    read_target,
    run_sql,
    collect_sorted_tuples,
    wide_row,
    create_wide_df,
)


@pytest.fixture
def bookings(awkward_dir) -> str:
    return resolve_input_name(awkward_dir, "bookings")


@pytest.fixture(scope="module")
def expected_trips(awkward_dir):
    return run_sql(awkward_dir, BOOKING_TRIPS_SQL)


@pytest.fixture
def deliveries(spark, awkward_dir, tmp_path) -> list[str]:
    """Split the feed into two overlapping batches and return their paths, replaying the first at the end."""
    feed_df = read_input(spark, awkward_dir, "booking_feed")
    for excluded_bucket in (0, 1):
        replace_table(
            feed_df.where(F.pmod("src_row", F.lit(3)) != excluded_bucket),
            f"{tmp_path}/feed{excluded_bucket}",
        )
    return [f"{tmp_path}/feed{batch_id}" for batch_id in (0, 1, 0)]


def test_rebuild_is_idempotent_and_reports_row_counts(
    spark, bookings, expected_trips, table_name
):
    rebuild_trips(spark, bookings, table_name)
    result = rebuild_trips(spark, bookings, table_name)
    assert (result.source_rows, result.target_rows) == (
        pq.read_metadata(bookings).num_rows,
        len(expected_trips),
    )
    assert_same_rows(read_table(spark, table_name), expected_trips)


def test_missing_source_raises_and_writes_nothing(spark, tmp_path):
    with pytest.raises(MissingInputError):
        rebuild_trips(spark, f"{tmp_path}/absent", f"{tmp_path}/trips", EXTRACT_RULES)
    assert not list(tmp_path.iterdir())


def test_no_valid_legs_writes_empty_table_with_trip_schema(spark, tmp_path):
    replace_table(
        create_wide_df(spark, wide_row(("QX1", "soon"))), f"{tmp_path}/source"
    )
    assert (
        rebuild_trips(
            spark, f"{tmp_path}/source", f"{tmp_path}/trips", EXTRACT_RULES
        ).target_rows
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/trips").schema == TRIP_SCHEMA


def test_purge_voided_is_idempotent(spark, awkward_dir, table_name):
    tickets_df = read_input(spark, awkward_dir, "agent_tickets").withColumnRenamed(
        "s1_flt_no", "S1FltNo"
    )
    replace_table(tickets_df, table_name)
    first_result = agents.purge_voided(spark, table_name).toArrow()
    assert (
        0 < len(first_result) < tickets_df.count()
        and first_result.column_names == tickets_df.columns
    )
    assert_same_rows(agents.purge_voided(spark, table_name), first_result)


def test_batched_job_recovers_from_crash_between_write_and_checkpoint(
    spark, bookings, expected_trips, table_name, monkeypatch
):
    job = BatchedTripJob(spark, bookings, table_name, f"{table_name}_progress")
    job.start(batches=5)
    assert not job.resume(max_batches=1).finished
    first_batch_files = set(job.trips().inputFiles())

    def simulate_crash(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BatchedTripJob, "_record", simulate_crash)
        job.resume()
    assert job.trips().count() > job.last_progress().total_rows

    assert job.resume().finished
    assert_same_rows(job.trips(), expected_trips)
    assert first_batch_files < set(job.trips().inputFiles())
    batch_numbers, rows_added, running_totals = zip(
        *collect_sorted_tuples(
            read_table(spark, job.progress), "batch_no", "rows_added", "total_rows"
        )
    )
    assert batch_numbers == (0, 1, 2, 3, 4, 5) and sum(rows_added) == max(
        running_totals
    ) == len(expected_trips)

    job.start()
    assert job.trips().count() == 0 and job.last_progress().batches == 3


def test_batched_job_rejects_resume_when_rules_or_source_change(spark, tmp_path):
    source_df = create_wide_df(spark, wide_row(("QX1", "2024-03-09")))
    job = BatchedTripJob(
        spark, *(f"{tmp_path}/{name}" for name in ("source", "trips", "progress"))
    )
    replace_table(source_df, job.source)
    job.start()
    with pytest.raises(TargetMismatchError, match="afresh"):
        replace(job, rules=EXTRACT_RULES).resume()
    append_by_name(source_df, job.source)
    with pytest.raises(TargetMismatchError, match="afresh"):
        job.resume()


def test_trip_upsert_handles_overlapping_and_replayed_batches(
    spark, awkward_dir, bookings, deliveries, tmp_path
):
    upserts.create_trip_table(spark, bookings, f"{tmp_path}/trips")
    for feed_path in deliveries:
        trips_df = upserts.upsert_trips(spark, bookings, feed_path, f"{tmp_path}/trips")
    assert_same_rows(trips_df, run_sql(awkward_dir, UPSERT_TRIPS_FROM_FEED_SQL))
    assert read_target(spark, f"{tmp_path}/trips").count() == trips_df.count()


def test_ticket_upsert_handles_overlapping_and_replayed_batches(
    spark, awkward_dir, bookings, deliveries, tmp_path
):
    upserts.create_ticket_table(spark, bookings, f"{tmp_path}/tickets")
    for feed_path in deliveries:
        tickets_df = upserts.upsert_tickets(spark, feed_path, f"{tmp_path}/tickets")
    expected = run_sql(awkward_dir, UPSERT_LATEST_TICKETS_SQL)
    assert_same_rows(tickets_df.select(*expected.column_names), expected)


@pytest.mark.usefixtures("no_broadcast_joins")
def test_trip_upsert_scans_master_once_and_existing_trips_twice(
    spark, awkward_dir, bookings, expected_trips, tmp_path, monkeypatch
):
    upserts.create_trip_table(spark, bookings, str(tmp_path))
    (base_segment,) = (tmp_path / "_segments").iterdir()
    master_rows_read, base_rows_read = (
        count_rows_read(spark, monkeypatch, path) for path in (bookings, base_segment)
    )
    trips_df = upserts.upsert_trips(
        spark, bookings, resolve_input_name(awkward_dir, "booking_feed"), str(tmp_path)
    )
    assert_same_rows(trips_df, run_sql(awkward_dir, UPSERT_TRIPS_FROM_FEED_SQL))
    assert master_rows_read.value == pq.read_metadata(bookings).num_rows
    assert base_rows_read.value == 2 * expected_trips.num_rows


@pytest.mark.usefixtures("no_broadcast_joins")
def test_ticket_upsert_computes_feed_keys_once(
    spark, awkward_dir, bookings, tmp_path, monkeypatch
):
    feed_path = resolve_input_name(awkward_dir, "booking_feed")
    upserts.create_ticket_table(spark, bookings, str(tmp_path))
    feed_rows_read = count_rows_read(spark, monkeypatch, feed_path)
    expected = run_sql(awkward_dir, UPSERT_LATEST_TICKETS_SQL)
    for upsert_count in (1, 2):
        tickets_df = upserts.upsert_tickets(spark, feed_path, str(tmp_path))
        assert_same_rows(tickets_df.select(*expected.column_names), expected)
        # Each upsert scans the feed three times: for the keys, the row IDs and the full rows.
        assert (
            feed_rows_read.value
            == upsert_count * 3 * pq.read_metadata(feed_path).num_rows
        )


@pytest.mark.usefixtures("no_broadcast_joins")
@pytest.mark.parametrize("copies", [0, 2], ids=["empty feed", "feed sent twice"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (upserts.upsert_trips_from_feed, UPSERT_TRIPS_FROM_FEED_SQL),
        (upserts.upsert_latest_tickets, UPSERT_LATEST_TICKETS_SQL),
    ],
    ids=["trips", "tickets"],
)
def test_upserts_handle_null_keys_duplicate_ids_and_empty_rows(
    spark, tmp_path, query, sql, copies
):
    # These passengers and flights are synthetic test data.
    passengers = [
        {},
        {"pax_name": None},
        {"pax_name": ""},
        {"booking_ref": None, "pax_name": None},
    ]
    master_rows = [
        wide_row(("QX1", "2024-03-09 08:00"), **passenger)
        for passenger in [*passengers, {"booking_ref": None}]
    ]
    updates = [
        *(
            wide_row(("QX2", "2024-03-09 12:00"), **passenger)
            for passenger in passengers
        ),
        wide_row(booking_ref="NOLEGS"),
    ]
    feed_rows = [
        row | {"src_row": row_id, "sent_at": at("2025-11-01")}
        for row_id, row in enumerate(updates)
    ]
    pq.write_table(
        create_wide_df(spark, *master_rows).toArrow(), tmp_path / "bookings.parquet"
    )
    pq.write_table(
        create_wide_df(spark, *feed_rows * copies, schema=FEED_SCHEMA).toArrow(),
        tmp_path / "booking_feed.parquet",
    )
    assert_same_rows(query(spark, str(tmp_path)), run_sql(str(tmp_path), sql))


def test_feed_of_existing_rows_produces_no_trip_changes(spark, bookings):
    master_df = read_table(spark, bookings)
    assert (
        upserts.compute_trip_changes(
            master_df, master_df.withColumn("src_row", F.bitwise_not("src_row"))
        ).count()
        == 0
    )


def test_month_overwrite_leaves_other_partitions_unchanged(
    spark, expected_trips, tmp_path
):
    trips_df = spark.createDataFrame(expected_trips, TRIP_SCHEMA)
    publishing.write_month_partitions(trips_df, str(tmp_path))
    files_before = list_parquet_files(tmp_path)
    publishing.overwrite_month_partition(trips_df, str(tmp_path), "2024-03")
    assert {
        file.parent.name for file in files_before ^ list_parquet_files(tmp_path)
    } == {"departure_month=2024-03"}
    assert_same_rows(
        publishing.read_month_partitions(spark, str(tmp_path)).drop(publishing.MONTH),
        expected_trips,
    )
    with pytest.raises(InvalidOptionError):
        publishing.overwrite_month_partition(trips_df, str(tmp_path), "2024-3")


def test_writes_one_sorted_file_per_page(spark, expected_trips, tmp_path):
    publishing.write_pages(
        spark.createDataFrame(expected_trips, TRIP_SCHEMA), str(tmp_path), page_rows=100
    )
    row_numbers = list(range(1, len(expected_trips) + 1))
    for page, offset in enumerate(range(0, len(row_numbers), 100), start=1):
        (file,) = list_parquet_files(tmp_path / f"page_no={page}")
        assert (
            pq.read_table(file)["row_no"].to_pylist()
            == row_numbers[offset : offset + 100]
        )
    page = publishing.read_page(spark, str(tmp_path), offset=98, limit=3)
    assert [(row.row_no, row.page_no) for row in page.collect()] == [
        (99, 1),
        (100, 1),
        (101, 2),
    ]


def test_sample_contains_complete_bookings_at_expected_fraction(spark, sample_dir):
    bookings_df = read_input(spark, sample_dir, "bookings")
    sample_df = sample_whole_bookings(spark, sample_dir)
    source_counts, sample_counts = (
        dict(df.groupBy("booking_ref").count().collect())
        for df in (bookings_df, sample_df)
    )
    assert sample_counts.items() <= source_counts.items()
    assert (
        abs(len(sample_counts) - 0.05 * len(source_counts))
        <= 1 + len(source_counts) ** 0.5
    )
    sampled_trips_df = sample_by_key(
        build_trips(bookings_df, BOOKING_RULES), "booking_ref", 0.05, seed=42
    )
    assert_same_rows(build_trips(sample_df, BOOKING_RULES), sampled_trips_df)
    assert collect_sorted_tuples(
        sample_by_key(bookings_df, "booking_ref", 0.05, seed=43), "src_row"
    ) != collect_sorted_tuples(sample_df, "src_row")


def test_batches_run_concurrently(spark, bookings, tmp_path, monkeypatch):
    job = BatchedTripJob(spark, bookings, f"{tmp_path}/trips", f"{tmp_path}/progress")
    barrier = Barrier(3)
    monkeypatch.setattr(
        BatchedTripJob, "_write_batch", lambda *_: barrier.wait(timeout=60)
    )
    job.start(batches=3)
    assert job.resume().finished


@pytest.mark.usefixtures("spark")
def test_fingerprint_distinguishes_functions_by_expression():
    def compute_fingerprint(literal: str) -> str:
        return replace(
            BOOKING_RULES,
            drops_flight=lambda flight: F.exists(
                F.array(flight), lambda x: x == literal
            ),
        ).fingerprint()

    assert (
        compute_fingerprint("A") == compute_fingerprint("A") != compute_fingerprint("B")
    )


def test_sql_cleaning_query_preserves_rules_registered_in_session(spark, awkward_dir):
    session = spark.newSession()
    register_cleaning_rules(session, Years(2000, 2001))
    agents.sql_cleaning_rules(session, awkward_dir)
    assert session.sql("SELECT clean_departure('2024-03-09')").first()[0] is None
