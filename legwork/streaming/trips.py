"""Streaming jobs that incrementally maintain trip tables from the booking feed.

A late leg can extend, split or merge trips of any age, so each target stores its passengers' legs in a
hidden table under its own directory and recomputes the passengers affected by each micro-batch. Keyed
state would put all of a passenger's legs in one task; a table lets a hot key be split across tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from legwork.layout import BOOKING, ROW_ID
from legwork.operators.groups import SkewAwareGroups
from legwork.operators.pivot import LEG_FIELDS
from legwork.operators.sessions import aggregate_sessions
from legwork.operators.trips import assemble_trips
from legwork.plans.trips import TRIP_SCHEMA
from legwork.rules import BOOKING_RULES
from legwork.sinks.keyed import KeyedTable
from legwork.sources.tables import resolve_input_name
from legwork.streaming.legs import extract_feed_legs, upsert_legs
from legwork.streaming.runner import for_each_batch, replay_into_table
from legwork.workspace import stage

log = logging.getLogger(__name__)

_SESSION_SCHEMA = "booking_ref string, pax_name string, first_departure timestamp_ntz, last_departure timestamp_ntz, legs bigint"


def keep_trips(feed: DataFrame, target: str, buckets: int) -> DataStreamWriter:
    """Maintain the wide trip table in the ``target`` directory, matching the batch job over all rows so far."""

    def build_trips(legs: DataFrame) -> DataFrame:
        return assemble_trips(
            SkewAwareGroups.of(legs, BOOKING.passenger), BOOKING_RULES
        )

    columns = [*LEG_FIELDS, *BOOKING_RULES.carried]
    return _rebuild_affected_passengers(
        feed, target, buckets, columns, build_trips, TRIP_SCHEMA
    )


def keep_sessions(feed: DataFrame, target: str, buckets: int) -> DataStreamWriter:
    """Maintain each passenger's trip intervals, sessionized by departure time, in the ``target`` directory."""

    def build_sessions(legs: DataFrame) -> DataFrame:
        aggregations = [
            F.min("departure").alias("first_departure"),
            F.max("departure").alias("last_departure"),
            F.count("*").alias("legs"),
        ]
        return aggregate_sessions(
            legs, BOOKING.passenger, "departure", BOOKING_RULES.gap, aggregations
        )

    schema = StructType.fromDDL(_SESSION_SCHEMA)
    return _rebuild_affected_passengers(
        feed, target, buckets, ["departure"], build_sessions, schema
    )


def stream_trips_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``booking_feed`` and return the resulting wide trip table."""
    return replay_into_table(
        spark,
        resolve_input_name(data_dir, "booking_feed"),
        keep_trips,
        BOOKING.passenger,
    )


def stream_trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``booking_feed`` and return its trips, sessionized by departure time."""
    return replay_into_table(
        spark,
        resolve_input_name(data_dir, "booking_feed"),
        keep_sessions,
        BOOKING.passenger,
    )


def _rebuild_affected_passengers(
    feed: DataFrame,
    target: str,
    buckets: int,
    leg_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    schema: StructType,
) -> DataStreamWriter:
    """Upsert each micro-batch's legs and replace its passengers' rows with ``transform`` applied to all their legs."""
    spark, keys = feed.sparkSession, BOOKING.passenger

    def extract_legs(df: DataFrame) -> DataFrame:
        return extract_feed_legs(df).select(*keys, *leg_columns, ROW_ID, "slot")

    result_table = KeyedTable.open_or_start(spark, target, keys, schema, buckets)
    history_table = result_table.history(extract_legs(feed).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_legs = upsert_legs(history_table, stage(extract_legs(batch_df)))
        result_table.replace_keys(
            affected_legs.select(*keys).distinct(), transform(affected_legs)
        )
        row_counts = batch_df.count(), result_table.count()
        log.info(
            "%s: delivery %d had %d rows, the table now has %d",
            target,
            batch_id,
            *row_counts,
        )

    return for_each_batch(feed, process_batch)
