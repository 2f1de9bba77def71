"""Check that jobs return the same rows when shuffle output is lost mid-run, as happens on executor failure."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from legwork.plans import (
    publishing,
    publishing_sql,
    trip_quality,
    trip_quality_sql,
    upserts,
    upserts_sql,
)
from tests.support import assert_same_rows, run_sql


@contextmanager
def losing_shuffle_output(spark) -> Iterator[list[int]]:
    """Unregister all map output whenever a stage starts a shuffle read, and yield the affected stage IDs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_stage_ids = []

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            for job in map(tracker.getJobInfo, tracker.getActiveJobsIds()):
                last_stage = max(job.stageIds, default=None)
                if len(job.stageIds) > 1 and last_stage not in affected_stage_ids:
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
                    affected_stage_ids.append(last_stage)

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield affected_stage_ids
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.usefixtures("split_hot_keys")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (publishing.export_trip_pages, publishing_sql.EXPORT_TRIP_PAGES_SQL),
        (trip_quality.overlapping_trips, trip_quality_sql.OVERLAPPING_TRIPS_SQL),
        (upserts.upsert_latest_tickets, upserts_sql.UPSERT_LATEST_TICKETS_SQL),
    ],
    ids=["numbered pages", "block scans", "update in place"],
)
def test_query_recovers_from_lost_shuffle_output(spark, awkward_dir, query, sql):
    with losing_shuffle_output(spark) as affected_stage_ids:
        result = query(spark, awkward_dir).toArrow()
    stages = map(spark.sparkContext.statusTracker().getStageInfo, affected_stage_ids)
    assert any(stage.currentAttemptId > 0 for stage in stages)
    assert_same_rows(result, run_sql(awkward_dir, sql))
