"""Build the trip table in batches so that an interrupted run can be resumed."""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from legwork.errors import InvalidOptionError, MissingInputError, TargetMismatchError
from legwork.layout import conform_to_layout
from legwork.operators.rows import hash_bucket
from legwork.operators.trips import build_trips
from legwork.rules import BOOKING_RULES, TripRules
from legwork.session import session_settings
from legwork.sinks.batches import BATCH, read_batches, write_batch
from legwork.sinks.tables import (
    REPLACE_WRITTEN_PARTITIONS,
    append_rows,
    create_empty_table,
)
from legwork.sources.tables import resolve_input_name, read_table, create_local_df
from legwork.workspace import create_working_dir, short_lived_folders, stage

log = logging.getLogger(__name__)

ROWS_PER_BATCH = 500_000
MIN_BATCHES = 3
PARALLEL_BATCHES = 4

_PROGRESS_SCHEMA = (
    "batch_no int, batches int, rows_added bigint, total_rows bigint, batches_done int, "
    "source_rows bigint, rules string"
)


class Progress(NamedTuple):
    """A row of the progress table. Batch 0 marks the start of the run; other batches can complete in any order."""

    batch_no: int
    batches: int
    rows_added: int
    total_rows: int
    batches_done: int
    source_rows: int
    rules: str

    @property
    def finished(self) -> bool:
        return self.batches_done == self.batches

    def after(self, batch_no: int, rows_added: int) -> Progress:
        totals = {
            "total_rows": self.total_rows + rows_added,
            "batches_done": self.batches_done + 1,
        }
        return self._replace(batch_no=batch_no, rows_added=rows_added, **totals)


@dataclass(frozen=True)
class BatchedTripJob:
    """A resumable trip job from ``source`` to ``target`` that stores all its state in the ``progress`` table.

    Batches are hash buckets of the passenger key, so no trip spans batches. Each batch is one target
    partition and is recorded only after it is written. Writes are idempotent: a batch that was written
    but not recorded is overwritten on restart, never duplicated.
    """

    spark: SparkSession
    source: str
    target: str
    progress: str
    rules: TripRules = BOOKING_RULES

    def start(self, batches: int | None = None) -> None:
        """Start a new run with an empty target; defaults to one batch per 500,000 source rows."""
        source_row_count = self._source().count()
        if batches is None:
            batches = max(MIN_BATCHES, math.ceil(source_row_count / ROWS_PER_BATCH))
        if batches < 1:
            raise InvalidOptionError("there must be at least one batch")
        # Reset progress first so an interruption cannot leave it listing batches that are missing from the target.
        create_empty_table(self.spark, self.progress, _PROGRESS_SCHEMA)
        create_empty_table(
            self.spark, self.target, self._schema().add(BATCH, "integer"), [BATCH]
        )
        self._record(
            Progress(0, batches, 0, 0, 0, source_row_count, self.rules.fingerprint())
        )

    @short_lived_folders()
    def resume(
        self, max_batches: int | None = None, parallelism: int = PARALLEL_BATCHES
    ) -> Progress:
        """Write all pending batches, or only the next ``max_batches``, running ``parallelism`` at a time."""
        progress = self.last_progress()
        completed_batches = {
            row[BATCH]
            for row in read_table(self.spark, self.progress).select(BATCH).collect()
        }
        pending_batches = [
            batch_no
            for batch_no in range(1, progress.batches + 1)
            if batch_no not in completed_batches
        ][:max_batches]
        if not pending_batches:
            return progress
        rows = self._source()
        if (rows.count(), self.rules.fingerprint()) != (
            progress.source_rows,
            progress.rules,
        ):
            raise TargetMismatchError(
                f"{self.target} was begun with other source rows or rules; start it afresh"
            )

        batched_rows = rows.withColumn(
            BATCH, hash_bucket(self.rules.source.passenger, progress.batches) + 1
        )
        batched_rows = stage(
            batched_rows.where(F.col(BATCH).isin(pending_batches)).hint(
                "rebalance", BATCH
            ),
            [BATCH],
        )

        @inheritable_thread_target(self.spark)
        def process_batch(batch_no: int) -> tuple[int, int]:
            return batch_no, self._write_batch(
                batched_rows.where(F.col(BATCH) == batch_no), batch_no
            )

        # Partition overwrite mode is a session config for catalog tables, so keep it set until all threads finish.
        with session_settings(
            self.spark, REPLACE_WRITTEN_PARTITIONS
        ), ThreadPoolExecutor(parallelism) as pool:
            try:
                for future in as_completed(
                    [
                        pool.submit(process_batch, batch_no)
                        for batch_no in pending_batches
                    ]
                ):
                    progress = progress.after(*future.result())
                    self._record(progress)
            finally:
                pool.shutdown(cancel_futures=True)
        return progress

    def last_progress(self) -> Progress:
        """Return the run's latest progress record."""
        latest_row = (
            read_table(self.spark, self.progress)
            .orderBy(F.desc("batches_done"))
            .first()
        )
        if latest_row is None:
            raise MissingInputError(f"{self.progress} records no run; start one")
        return Progress(*latest_row)

    def trips(self) -> DataFrame:
        """Return the trips written so far."""
        return read_batches(self.spark, self.target, self._schema())

    def _source(self) -> DataFrame:
        return conform_to_layout(read_table(self.spark, self.source), self.rules.source)

    def _schema(self) -> StructType:
        return self.rules.target.schema(TimestampNTZType())

    @short_lived_folders()
    def _write_batch(self, rows: DataFrame, batch_no: int) -> int:
        write_batch(build_trips(rows, self.rules), self.target, batch_no)
        return read_batches(self.spark, self.target, self._schema(), batch_no).count()

    def _record(self, progress: Progress) -> None:
        append_rows(
            create_local_df(self.spark, [progress], _PROGRESS_SCHEMA), self.progress
        )
        log.info(
            "%s: batch %d of %d added %d rows, %d in all", self.target, *progress[:4]
        )


def booking_trips_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main trip job in batches, stopping after the first batch and then resuming, and return the trips."""
    working_dir = create_working_dir(spark, "batches")
    table_names = (
        resolve_input_name(data_dir, "bookings"),
        f"{working_dir}/trips",
        f"{working_dir}/progress",
    )
    first_run = BatchedTripJob(spark, *table_names)
    first_run.start()
    first_run.resume(max_batches=1)

    second_run = BatchedTripJob(spark, *table_names)
    second_run.resume()
    return second_run.trips()
