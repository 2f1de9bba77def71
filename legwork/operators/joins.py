"""Null-safe joins with salting for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.operators.skew import find_keys_to_salt, shuffle_partitions
from legwork.workspace import stage

_SALT = "_salt"

# The Bloom filter has at most 2**20 64-bit words. With ten million keys its false positive rate is about 5%.
_WORD_BITS = 20
_BITS_PER_KEY = 3
_WORD, _MASK = "_word", "_mask"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe, skew-aware join of ``df`` to a ``lookup_df`` with one row per key.

    A ``lookup_df`` within the session's broadcast threshold is left for Spark to broadcast. Otherwise
    hot keys are salted across all partitions, and only their rows in ``lookup_df`` are replicated
    for each salt. ``df`` is counted and sampled to detect hot keys, so it should be a table scan
    or staged.
    """
    is_hot = (
        None if _within_broadcast_threshold(lookup_df) else find_keys_to_salt(df, keys)
    )
    if is_hot is None:
        return null_safe_join(df, lookup_df, keys, how)

    num_salts = shuffle_partitions(df.sparkSession)
    salt = F.pmod(
        F.xxhash64(*df.columns, F.spark_partition_id()), F.lit(num_salts)
    ).cast("int")
    salted_df = df.withColumn(_SALT, F.when(is_hot, salt).otherwise(0))
    replicated_df = lookup_df.withColumn(
        _SALT,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return null_safe_join(salted_df, replicated_df, [*keys, _SALT], how).drop(_SALT)


def bloom_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup_join`, shuffling only candidate matches. Use when most rows of ``df`` have no match.

    The join resolves any false positives from :func:`split_by_bloom_filter`. Candidates are staged so
    that hot key detection reads only those rows. ``df`` is read once, or twice for a left or anti join.
    """
    if _within_broadcast_threshold(lookup_df):
        return lookup_join(df, lookup_df, keys, how)

    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, keys)
    joined_df = lookup_join(stage(candidates_df), lookup_df, keys, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined_df
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against ``lookup_df``, without shuffling it.

    Uses a broadcast Bloom filter of bounded size. The join keys must have the same types on
    both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 64 - _WORD_BITS)
    key_mask = F.lit(0)
    for i in range(1, _BITS_PER_KEY + 1):
        bit_index = F.shiftright(key_hash, 8 * i).bitwiseAND(63).cast("int")
        key_mask = key_mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    bloom_filter = lookup_df.groupBy(word_index.alias(_WORD)).agg(
        F.bit_or(key_mask).alias(_MASK)
    )
    joined_df = df.join(F.broadcast(bloom_filter), word_index == F.col(_WORD), "left")
    might_match = F.col(_MASK).bitwiseAND(key_mask).eqNullSafe(key_mask)
    return joined_df.where(might_match).drop(_WORD, _MASK), joined_df.where(
        ~might_match
    ).drop(_WORD, _MASK)


def _within_broadcast_threshold(df: DataFrame) -> bool:
    """The planner's own test: the size that ``explain("cost")`` shows against ``autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )
