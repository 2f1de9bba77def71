"""Running counts over the booking feed, held in streaming state and upserted into a table.

Each count is a simple sum over two branches of the stream: all rows and deduplicated rows. This avoids
storing a set of IDs per group and distributes the deduplication state across all state partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from legwork.functions.times import hour_of
from legwork.layout import BOOKING, ROW_ID
from legwork.operators.legs import is_usable, leg_array, with_known_airports
from legwork.operators.rows import (
    merge_counts,
    with_columns_evaluated_once,
    union_by_name,
)
from legwork.rules import BOOKING_RULES
from legwork.sinks.keyed import KeyedTable
from legwork.sources.feed import dedup_feed
from legwork.sources.tables import resolve_input_name
from legwork.streaming.legs import extract_feed_legs
from legwork.streaming.runner import for_each_batch, replay_into_table
from legwork.workspace import stage

AIRPORT_DAY_KEY = ("origin", "departure_date")
SENT_HOUR_KEY = ("sent_hour",)


def count_departures(feed: DataFrame) -> DataFrame:
    """Count distinct passenger departures per airport and day, with each group's latest ``sent_at``."""
    legs_df = with_known_airports(extract_feed_legs(feed)).where(
        F.col("origin").isNotNull()
    )
    distinct_df = (
        legs_df.select("origin", "departure", *BOOKING.passenger)
        .distinct()
        .withColumn("is_new", F.lit(True))
    )
    events_df = union_by_name(
        [legs_df.select("origin", "departure", "sent_at"), distinct_df]
    )
    return events_df.groupBy(
        "origin", F.col("departure").cast("date").alias("departure_date")
    ).agg(F.count("is_new").alias("departures"), F.max("sent_at").alias("last_sent_at"))


def compute_feed_metrics(feed: DataFrame) -> DataFrame:
    """Count deliveries, distinct rows and those rows' legs by data quality issue, per ``sent_at`` hour."""
    sent_hour = hour_of(F.col("sent_at")).alias("sent_hour")
    legs = F.col("leg_list")
    valid_date_count = F.size(F.array_compact(legs.departure))
    row_metrics_df = with_columns_evaluated_once(
        feed, leg_list=leg_array(feed, BOOKING_RULES)
    ).select(
        ROW_ID,
        sent_hour,
        F.lit(1).alias("source_rows"),
        F.size(legs).alias("legs"),
        (F.size(legs) - valid_date_count).alias("bad_date_legs"),
        (
            valid_date_count
            - F.size(F.filter(legs, lambda leg: is_usable(BOOKING_RULES, leg)))
        ).alias("placeholder_legs"),
    )
    deliveries_df = feed.select(sent_hour, F.lit(1).alias("deliveries"))
    return merge_counts(
        [deliveries_df, dedup_feed(row_metrics_df).drop(ROW_ID)], SENT_HOUR_KEY
    )


def keep_departure_counts(
    feed: DataFrame, target: str, buckets: int
) -> DataStreamWriter:
    """Return a writer that upserts the results of :func:`count_departures` into the table at ``target``."""
    return _upsert_aggregate(count_departures(feed), AIRPORT_DAY_KEY, target, buckets)


def keep_feed_metrics(feed: DataFrame, target: str, buckets: int) -> DataStreamWriter:
    """Return a writer that upserts the results of :func:`compute_feed_metrics` into the table at ``target``."""
    return _upsert_aggregate(compute_feed_metrics(feed), SENT_HOUR_KEY, target, buckets)


def stream_airport_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``booking_feed`` as a stream and return the booked departures per airport and day."""
    return replay_into_table(
        spark,
        resolve_input_name(data_dir, "booking_feed"),
        keep_departure_counts,
        AIRPORT_DAY_KEY,
    )


def stream_feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``booking_feed`` as a stream and return its volume and quality metrics per ``sent_at`` hour."""
    return replay_into_table(
        spark,
        resolve_input_name(data_dir, "booking_feed"),
        keep_feed_metrics,
        SENT_HOUR_KEY,
    )


def _upsert_aggregate(
    agg_df: DataFrame, keys: Sequence[str], target: str, buckets: int
) -> DataStreamWriter:
    """Return a writer that upserts only the groups changed by each micro-batch into a keyed table."""
    table = KeyedTable.open_or_start(
        agg_df.sparkSession, target, keys, agg_df.schema, buckets
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = stage(batch_df)
        table.replace_keys(updates_df.select(*keys), updates_df)

    return for_each_batch(agg_df, upsert_batch).outputMode("update")
