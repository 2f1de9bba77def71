"""Incrementally upsert feed batches into tables without a full rebuild.

Each target stores a history of ingested feed rows under its own folder, hidden from readers. Batches
can therefore overlap, arrive out of order or be replayed, even after a partially completed run.
Targets are keyed tables (:mod:`legwork.sinks.keyed`), so a batch writes only the rows for the keys
it contains.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from legwork.layout import BOOKING, ROW_ID, conform_to_layout, require_columns
from legwork.operators.joins import bloom_lookup_join
from legwork.operators.rows import union_by_name
from legwork.operators.trips import build_trips
from legwork.rules import BOOKING_RULES
from legwork.sinks.keyed import KeyedTable, choose_bucket_count
from legwork.sources.feed import FEED_SCHEMA
from legwork.sources.tables import resolve_input_name, read_input, read_table
from legwork.workspace import generate_table_name, short_lived_folders, stage

TICKET_KEY = (*BOOKING.passenger, "eticket_no")

_MASTER_SCHEMA = StructType([field for field in FEED_SCHEMA if field.name != "sent_at"])

# Treat every feed row as newer than every master row.
_MASTER_THEN_FEED = ("slot", "from_feed", ROW_ID)
_WITH_FEED_RULES = replace(
    BOOKING_RULES, preference=_MASTER_THEN_FEED, order=_MASTER_THEN_FEED
)


@short_lived_folders()
def create_trip_table(spark: SparkSession, master: str, target: str) -> DataFrame:
    """Write the trips from ``master`` to the folder ``target`` as the initial load for :func:`upsert_trips`."""
    master_df = read_table(spark, master)
    trips = build_trips(master_df, BOOKING_RULES)
    return KeyedTable.create(
        trips, target, BOOKING.passenger, choose_bucket_count(master_df.count())
    ).read()


def upsert_trips(spark: SparkSession, master: str, feed: str, target: str) -> DataFrame:
    """Rebuild trips for the passengers in ``feed`` from their full history. Other passengers are unchanged."""
    trip_table = KeyedTable.open(spark, target, BOOKING.passenger)
    batch_df = _conform_to_schema(read_table(spark, feed))
    with short_lived_folders():
        affected_keys = trip_table.keys_in(batch_df)
        feed_history = trip_table.history(batch_df.schema).merge(
            batch_df, lambda df: df.distinct(), affected_keys
        )
        affected_rows = _get_affected_rows(
            affected_keys, read_table(spark, master), feed_history
        )
        trip_table.replace_keys(
            affected_keys, build_trips(affected_rows, _WITH_FEED_RULES)
        )
    return trip_table.read()


def compute_trip_changes(master: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the trips that ``feed`` adds, removes or changes, with their old and new flights."""
    affected_rows = _get_affected_rows(
        conform_to_layout(feed, BOOKING).select(*BOOKING.passenger).distinct(),
        master,
        feed,
    )
    versions = {
        "old": build_trips(affected_rows.where(~F.col("from_feed")), BOOKING_RULES),
        "new": build_trips(affected_rows, _WITH_FEED_RULES),
    }
    trip_key = [*BOOKING.passenger, BOOKING.departures[0]]
    combined_df = union_by_name(
        trips.select(*trip_key, F.struct(*BOOKING.slot_columns).alias(version))
        for version, trips in versions.items()
    )
    comparison_df = combined_df.groupBy(*trip_key).agg(
        *[F.any_value(version, ignoreNulls=True).alias(version) for version in versions]
    )

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return comparison_df.where(~old.eqNullSafe(new)).select(
        *trip_key,
        change_type.alias("change_type"),
        _trip_flights(old).alias("old_flights"),
        _trip_flights(new).alias("new_flights"),
    )


def create_ticket_table(spark: SparkSession, master: str, target: str) -> DataFrame:
    """Write each ticket's latest ``master`` row to the folder ``target`` as the initial load for :func:`upsert_tickets`."""
    master_df = read_table(spark, master)
    version_counts = {"master_versions": F.lit(1), "feed_versions": F.lit(0)}
    versions = _conform_to_schema(master_df).withColumns(
        {
            "source_table": F.lit("bookings"),
            "sent_at": F.lit(None).cast("timestamp_ntz"),
            **version_counts,
        }
    )
    return KeyedTable.create(
        _get_latest_versions(versions),
        target,
        TICKET_KEY,
        choose_bucket_count(master_df.count()),
    ).read()


def upsert_tickets(spark: SparkSession, feed: str, target: str) -> DataFrame:
    """Upsert tickets from ``feed``. Feed rows take precedence over master rows, and the latest ``sent_at`` wins."""
    ticket_table = KeyedTable.open(spark, target, TICKET_KEY)
    batch_df = _conform_to_schema(read_table(spark, feed), FEED_SCHEMA).withColumn(
        "source_table", F.lit("booking_feed")
    )
    row_ids = batch_df.select(*TICKET_KEY, ROW_ID)
    with short_lived_folders():
        affected_keys = ticket_table.keys_in(batch_df)
        feed_history = ticket_table.history(row_ids.schema).merge(
            row_ids, lambda df: df.distinct(), affected_keys
        )
        versions = union_by_name(
            [
                batch_df,
                feed_history.select(*TICKET_KEY, F.lit(1).alias("feed_versions")),
            ]
        )
        ticket_table.merge(versions, _get_latest_versions, affected_keys)
    return ticket_table.read()


def upsert_trips_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip table from ``bookings``, upsert ``booking_feed`` into it and return the result."""
    master = resolve_input_name(data_dir, "bookings")
    target = generate_table_name(spark, "trips")
    create_trip_table(spark, master, target)
    return upsert_trips(
        spark, master, resolve_input_name(data_dir, "booking_feed"), target
    )


def trip_changes_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes ``booking_feed`` makes to the trips from ``bookings``, for downstream consumers."""
    return compute_trip_changes(
        read_input(spark, data_dir, "bookings"),
        read_input(spark, data_dir, "booking_feed"),
    )


def upsert_latest_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every ticket in ``bookings`` and ``booking_feed``."""
    target = generate_table_name(spark, "tickets")
    create_ticket_table(spark, resolve_input_name(data_dir, "bookings"), target)
    tickets = upsert_tickets(
        spark, resolve_input_name(data_dir, "booking_feed"), target
    )
    return tickets.select(*BOOKING.columns, "source_table", ROW_ID, "versions")


def _conform_to_schema(df: DataFrame, schema: StructType = _MASTER_SCHEMA) -> DataFrame:
    """Cast ``df`` to ``schema``, with departures as strings, so that differently typed sources can be unioned."""
    df = conform_to_layout(df, BOOKING)
    require_columns(df, schema.names)
    return df.to(schema)


def _get_affected_rows(
    passenger_keys: DataFrame, master: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return all feed rows plus the master rows that match the feed's distinct ``passenger_keys``."""
    sources = (master, False), (feed, True)
    combined_df = union_by_name(
        _conform_to_schema(source).withColumn("from_feed", F.lit(from_feed))
        for source, from_feed in sources
    )
    matched_master_df = bloom_lookup_join(
        combined_df.where(~F.col("from_feed")),
        passenger_keys,
        BOOKING.passenger,
        "semi",
    )
    return stage(union_by_name([matched_master_df, combined_df.where("from_feed")]))


def _trip_flights(trip: Column) -> Column:
    return F.when(
        trip.isNotNull(),
        F.array_compact(F.array(*[trip[name] for name in BOOKING.flights])),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each ticket's latest version and version count. Rows without a row ID only contribute to the counts."""
    value_columns = [
        name
        for name in (*BOOKING.columns, "source_table", ROW_ID, "sent_at")
        if name not in TICKET_KEY
    ]
    ordering_key = F.struct(F.col("source_table") == "booking_feed", "sent_at", ROW_ID)
    master_count, feed_count = (
        F.coalesce(F.sum(name), F.lit(0))
        for name in ("master_versions", "feed_versions")
    )
    latest_df = versions.groupBy(*TICKET_KEY).agg(
        F.max_by(F.struct(*value_columns), ordering_key).alias("latest"),
        master_count.alias("master_versions"),
        (master_count + feed_count).alias("versions"),
    )
    return latest_df.select(*TICKET_KEY, "latest.*", "master_versions", "versions")
