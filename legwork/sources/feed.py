"""Read the booking feed: rows delivered after the initial master load, including late arrivals and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from legwork.filesystem import escape_glob
from legwork.layout import BOOKING, ROW_ID

FEED_SCHEMA = StructType(
    [
        StructField(ROW_ID, LongType()),
        StructField("sent_at", TimestampNTZType()),
        *BOOKING.schema(StringType()),
    ]
)


def read_feed_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir`` or its subdirectories."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(
        escape_glob(input_dir), recursiveFileLookup=True
    )


def dedup_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, assuming rows with the same ID are exact duplicates.

    A stream keeps every ID in state, without a watermark, because a duplicate can arrive at any time.
    """
    return feed.dropDuplicates([ROW_ID]) if feed.isStreaming else feed.distinct()
