"""Run streaming jobs, and replay a stored feed through them.

A streaming job here is a function that returns a ``DataStreamWriter``. Jobs do not use watermarks,
because late-arriving rows must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from legwork.filesystem import FileSystem
from legwork.session import session_settings
from legwork.sinks.keyed import KeyedTable, choose_bucket_count
from legwork.sources.feed import FEED_SCHEMA, read_feed_stream
from legwork.sources.tables import read_table
from legwork.workspace import (
    create_working_dir,
    generate_table_name,
    short_lived_folders,
)

# State never expires, so it must be stored off-heap. Explicit session settings override these defaults.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``process_batch(batch_df, batch_id)`` per micro-batch. The same batch is replayed after a failure."""
    return stream.writeStream.foreachBatch(short_lived_folders()(process_batch))


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Resume from ``checkpoint`` and stop after all available data, or keep triggering at ``interval`` if given."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    defaults = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, defaults):
        query = (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_feed(
    spark: SparkSession,
    feed_table: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay ``feed_table`` through ``job`` in consecutive micro-batches, restarting the query for each."""
    work_dir = create_working_dir(spark, "replay")
    _split_into_micro_batches(
        read_table(spark, feed_table), num_batches, f"{work_dir}/waiting"
    )
    fs = FileSystem(spark, work_dir)
    input_dir = f"{work_dir}/inbox"
    fs.make_folder(input_dir)
    for batch_index in range(num_batches):
        pending_dir = f"{work_dir}/waiting/delivery={batch_index}"
        if fs.exists(pending_dir):
            fs.move(pending_dir, f"{input_dir}/delivery-{batch_index}")
        run_stream(
            spark, job(read_feed_stream(spark, input_dir)), f"{work_dir}/checkpoint"
        )


def replay_into_table(
    spark: SparkSession,
    feed_table: str,
    job: Callable[[DataFrame, str, int], DataStreamWriter],
    keys: Sequence[str],
) -> DataFrame:
    """Replay ``feed_table`` through ``job(stream, target, buckets)`` and return the temporary keyed table it writes."""
    target = generate_table_name(spark, "live")
    buckets = choose_bucket_count(read_table(spark, feed_table).count())
    replay_feed(spark, feed_table, lambda stream: job(stream, target, buckets))
    return KeyedTable.open(spark, target, keys).read()


def _split_into_micro_batches(
    feed: DataFrame, num_batches: int, output_dir: str
) -> None:
    """Write consecutive row ranges of the feed's files to ``output_dir/delivery=<n>``."""
    indexed_df = feed.select(
        *FEED_SCHEMA.names, F.col("_metadata.row_index").alias("place")
    )
    (max_row_index,) = indexed_df.agg(F.max("place")).first()
    batch_index = F.expr(f"place * {num_batches:d} div {(max_row_index or 0) + 1:d}")
    indexed_df.withColumn("delivery", batch_index).drop("place").write.partitionBy(
        "delivery"
    ).parquet(output_dir)
