"""Streaming jobs that build leg tables and retiming alerts from the booking feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from legwork.filesystem import FileSystem
from legwork.functions.times import seconds_between
from legwork.layout import BOOKING, ROW_ID, conform_to_layout
from legwork.operators.intervals import with_nearest_time
from legwork.operators.joins import split_by_bloom_filter
from legwork.operators.legs import clean_legs
from legwork.operators.pivot import LEG_FIELDS
from legwork.operators.trips import dedup_legs
from legwork.rules import BOOKING_RULES
from legwork.sinks.batches import read_batches, write_batch
from legwork.sinks.keyed import KeyedTable
from legwork.sources.feed import dedup_feed
from legwork.sources.tables import resolve_input_name, read_input, read_table
from legwork.streaming.runner import for_each_batch, replay_feed, replay_into_table
from legwork.workspace import generate_table_name, stage

_PASSENGER_FLIGHT_KEY = (*BOOKING.passenger, "flight")
_ALERT_SCHEMA = (
    "src_row bigint, slot int, booking_ref string, pax_name string, flight string, "
    "departure timestamp_ntz, held_departure timestamp_ntz, shift_minutes double"
)


def extract_feed_legs(feed: DataFrame) -> DataFrame:
    """Extract the valid, cleaned legs from feed rows."""
    return clean_legs(feed, BOOKING_RULES).select(
        ROW_ID, "slot", "sent_at", *BOOKING.header, *LEG_FIELDS
    )


def append_clean_legs(feed: DataFrame, target: str) -> DataStreamWriter:
    """Append each valid leg to the ``target`` directory exactly once, even if its row is redelivered."""
    return (
        extract_feed_legs(dedup_feed(feed))
        .writeStream.format("parquet")
        .options(path=target, compression="zstd")
    )


def upsert_legs(table: KeyedTable, legs: DataFrame) -> DataFrame:
    """Upsert staged ``legs`` by passenger and departure, and return all legs of the affected passengers.

    Deduplication picks the same leg regardless of arrival order, so the merge is idempotent.
    """
    return table.merge(legs, lambda df: dedup_legs(df, BOOKING_RULES))


def keep_distinct_legs(feed: DataFrame, target: str, buckets: int) -> DataStreamWriter:
    """Maintain one leg per passenger and departure in the ``target`` directory; a late row can replace it."""
    legs = extract_feed_legs(feed).select(
        *BOOKING.passenger, *LEG_FIELDS, ROW_ID, "slot"
    )
    table = KeyedTable.open_or_start(
        feed.sparkSession, target, BOOKING.passenger, legs.schema, buckets
    )
    return for_each_batch(legs, lambda batch_df, _: upsert_legs(table, stage(batch_df)))


def get_booked_departures(bookings: DataFrame) -> DataFrame:
    """Return the flights and departures of ``bookings`` with a non-null passenger key, in wide format.

    Every micro-batch reads the result, so stage it if ``bookings`` may change while a stream runs.
    """
    valid_bookings = conform_to_layout(bookings, BOOKING).dropna(
        subset=BOOKING.passenger
    )
    return valid_bookings.select(*BOOKING.header, *BOOKING.flights, *BOOKING.departures)


def find_retimed_legs(legs: DataFrame, held: DataFrame) -> DataFrame:
    """Return staged ``legs`` whose flight the passenger booked only at other times, with the nearest booked time.

    ``held`` is scanned once without a shuffle: a Bloom filter on the passenger key prunes it before unpivoting.
    The remaining legs are partitioned by flight and time, so even a placeholder passenger does not cause skew.
    """
    candidates, _ = split_by_bloom_filter(held, legs, BOOKING.passenger)
    booked_legs = stage(
        clean_legs(candidates, BOOKING_RULES)
        .select(*_PASSENGER_FLIGHT_KEY, "departure")
        .distinct()
    )
    matched = with_nearest_time(
        legs, booked_legs, _PASSENGER_FLIGHT_KEY, "departure", "held_departure"
    )
    shift_minutes = seconds_between(F.col("held_departure"), F.col("departure")) / 60
    return matched.where(F.col("held_departure") != F.col("departure")).withColumn(
        "shift_minutes", shift_minutes
    )


def alert_on_retimed_legs(
    feed: DataFrame, held: DataFrame, target: str
) -> DataStreamWriter:
    """Write exactly one alert to the ``target`` directory for each incoming leg that retimes a ``held`` departure."""
    target = FileSystem(feed.sparkSession, target).absolute(target)
    legs = (
        extract_feed_legs(dedup_feed(feed))
        .select(ROW_ID, "slot", *_PASSENGER_FLIGHT_KEY, "departure")
        .dropna()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(find_retimed_legs(stage(batch_df), held), target, batch_id)

    return for_each_batch(legs, process_batch)


def stream_clean_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``booking_feed`` and return the resulting table of cleaned legs."""
    feed = resolve_input_name(data_dir, "booking_feed")
    target = generate_table_name(spark, "legs")
    replay_feed(spark, feed, lambda stream: append_clean_legs(stream, target))
    return read_table(spark, target, extract_feed_legs(read_table(spark, feed)).schema)


def stream_dedup_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``booking_feed`` and return its legs, deduplicated by passenger and departure."""
    return replay_into_table(
        spark,
        resolve_input_name(data_dir, "booking_feed"),
        keep_distinct_legs,
        BOOKING.passenger,
    )


def stream_retimed_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``booking_feed`` against ``bookings`` and return all retiming alerts."""
    held = get_booked_departures(read_input(spark, data_dir, "bookings"))
    target = generate_table_name(spark, "alerts")
    replay_feed(
        spark,
        resolve_input_name(data_dir, "booking_feed"),
        lambda stream: alert_on_retimed_legs(stream, held, target),
    )
    return read_batches(spark, target, StructType.fromDDL(_ALERT_SCHEMA))
