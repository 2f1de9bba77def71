"""Build raw master tables by unioning extracts, and sample them for trial runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.times import time_as_text
from legwork.layout import BOOKING, ROW_ID, conform_to_layout
from legwork.operators.legs import departure_type
from legwork.operators.rows import union_by_name
from legwork.sinks.tables import replace_table
from legwork.sources.feed import dedup_feed
from legwork.sources.tables import read_input
from legwork.workspace import generate_table_name


def union_extracts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the booking extracts as strings, recording each extract's name in ``source_table``.

    Missing slots and row ids are null, and typed departures are formatted at full precision.
    """
    return union_by_name(
        _cast_to_strings(df).select(F.lit(name).alias("source_table"), "*")
        for name, df in extracts.items()
    )


def rebuild_master(extracts: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Overwrite ``target`` with the union of ``extracts`` and return it."""
    return replace_table(union_extracts(extracts), target)


def sample_by_key(df: DataFrame, key: str, share: float, seed: int) -> DataFrame:
    """Sample a ``share`` of the keys with all their rows. Depends only on key and seed, and needs no shuffle."""
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(
        2**53
    )
    return df.where(normalized_hash < share)


def merge_booking_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bookings, archive and deduplicated feed into one raw master table, preserving all values."""
    extracts = {
        "bookings": read_input(spark, data_dir, "bookings"),
        "booking_archive": read_input(spark, data_dir, "booking_archive"),
        "booking_feed": dedup_feed(read_input(spark, data_dir, "booking_feed")),
    }
    return rebuild_master(extracts, generate_table_name(spark, "master"))


def sample_whole_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of ``bookings`` that includes all rows of each sampled booking."""
    return sample_by_key(
        read_input(spark, data_dir, "bookings"), "booking_ref", share=0.05, seed=42
    )


def _cast_to_strings(extract: DataFrame) -> DataFrame:
    df = conform_to_layout(extract, BOOKING)
    if departure_type(df, BOOKING) != "string":
        df = df.withColumns(
            {name: time_as_text(F.col(name)) for name in BOOKING.departures}
        )
    row_id = F.col(ROW_ID) if ROW_ID in df.columns else F.lit(None)
    return df.select(row_id.cast("bigint").alias(ROW_ID), *BOOKING.columns)
