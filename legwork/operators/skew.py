"""Detect skewed (hot) keys that have too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_HOT_ROWS_SETTING = "spark.legwork.hotKey.minRows"
_DEFAULT_MIN_HOT_ROWS = 20_000
_MIN_SALTING_ROWS = 500

# Expected number of rows sampled from the smallest hot key when estimating key sizes.
_SAMPLES_PER_HOT_KEY = 200


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_hot_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a key can justify extra shuffles."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys, or ``None`` if there are none.

    A key is hot when it would fill half an average shuffle partition and has at least
    ``spark.legwork.hotKey.minRows`` rows. There are therefore at most twice as many hot keys as
    shuffle partitions, and only their 64-bit hashes are collected. Runs one job over the key columns.

    Key sizes are estimates. They only select between two exact execution strategies, so neither
    an inaccurate estimate nor a hash collision can change the result.
    """
    return _find_skewed_keys(df, keys, min_hot_rows(df.sparkSession))


def find_keys_to_salt(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Like :func:`find_hot_keys`, but with a lower threshold for mitigations that add no shuffle, such as salting.

    Above a few hundred rows, only a key's share of the total matters. The input is counted first,
    so the sample stays at about 400 rows per shuffle partition regardless of table size.
    """
    spark, total_rows = df.sparkSession, df.count()
    min_rows = max(
        total_rows // (2 * shuffle_partitions(spark)),
        min(min_hot_rows(spark), _MIN_SALTING_ROWS),
    )
    return _find_skewed_keys(df, keys, min_rows) if total_rows >= min_rows else None


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> Column | None:
    max_hot_keys = 2 * shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    key_hash = F.xxhash64(*keys)

    key_counts = (
        df.select(key_hash.alias("key")).sample(fraction, seed=0).rollup("key").count()
    )
    top_counts = dict(
        key_counts.where(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    sample_size = top_counts.pop(None, 0)
    hot_hashes = [
        key for key, count in top_counts.items() if count * max_hot_keys >= sample_size
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
