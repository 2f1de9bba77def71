"""Ordered per-key operations that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.operators.rows import keep_first
from legwork.operators.running import (
    BLOCK,
    KEY_NO,
    WindowFunction,
    range_partition_into_blocks,
    scan,
    scan_blocks,
)
from legwork.operators.skew import find_hot_keys, shuffle_partitions

_PAYLOAD_COLUMN = "_carried"


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by ``keys`` and split into two DataFrames, with every operation applied to both.

    The ``ordinary`` part is shuffled by key once, and all later windows and aggregates reuse that
    partitioning. The ``hot`` part, if any, is never shuffled by key alone: it is range-partitioned
    into blocks by sort order and scanned block by block. Both paths produce the same results.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None
    order: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> SkewAwareGroups:
        """Group ``df``, treating nulls as equal. It is read more than once, so pass a table scan or stage it."""
        is_hot = find_hot_keys(df, keys)
        if is_hot is None:
            return cls(tuple(keys), df.repartition(*keys))
        # Without an explicit partition count, Spark would coalesce the ordinary part onto only its share of the cores.
        ordinary_df = df.where(~is_hot).repartition(
            shuffle_partitions(df.sparkSession), *keys
        )
        return cls(tuple(keys), ordinary_df, df.where(is_hot))

    def transform(self, func: Callable[..., DataFrame], *args) -> SkewAwareGroups:
        """Apply ``func(df, *args)``, which must preserve the key columns and process each key independently."""
        hot_df = None if self.hot is None else func(self.hot, *args)
        return replace(self, ordinary=func(self.ordinary, *args), hot=hot_df)

    def select(
        self, *columns: Column | str, carry: Sequence[Column | str] = ()
    ) -> SkewAwareGroups:
        """Select the keys and ``columns``, packing the ``carry`` columns into a struct until :meth:`unpack`.

        Sorts and windows rebuild every string column of every row but copy a struct as a whole, so
        packing pass-through columns makes them about a third faster.
        """
        payload = [F.struct(*carry).alias(_PAYLOAD_COLUMN)] if carry else []
        return self.transform(lambda df: df.select(*self.keys, *columns, *payload))

    def unpack(self) -> SkewAwareGroups:
        """Flatten the payload struct back into top-level columns."""
        if _PAYLOAD_COLUMN not in self.ordinary.columns:
            return self
        return self.transform(
            lambda df: df.select("*", f"{_PAYLOAD_COLUMN}.*").drop(_PAYLOAD_COLUMN)
        )

    def keep_first(self, dedup_col: str, order: Sequence[str]) -> SkewAwareGroups:
        """Deduplicate by the keys and ``dedup_col``, keeping the first row in ``order``."""
        # Sort each part by its most selective columns first.
        hot_df = (
            None
            if self.hot is None
            else keep_first(self.hot, [dedup_col, *self.keys], order)
        )
        return replace(
            self,
            ordinary=keep_first(self.ordinary, [*self.keys, dedup_col], order),
            hot=hot_df,
        )

    def order_by(self, *order: str) -> SkewAwareGroups:
        """Set the ascending sort order that :meth:`scan` uses within each key."""
        hot_df = (
            None
            if self.hot is None
            else range_partition_into_blocks(self.hot, self.keys, order)
        )
        return replace(self, hot=hot_df, order=order)

    def scan(self, **columns: WindowFunction) -> SkewAwareGroups:
        """Add window function columns, such as ``lag_value("departure")``."""
        if not self.order:
            raise ValueError("call order_by before scan")
        hot_df = (
            None if self.hot is None else scan_blocks(self.hot, self.order, columns)
        )
        return replace(
            self,
            ordinary=scan(self.ordinary, self.keys, self.order, columns),
            hot=hot_df,
        )

    def aggregate(
        self, extra_keys: Sequence[Column | str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate by the keys and ``extra_keys``; only partial aggregates of hot keys are shuffled."""
        return self.transform(
            lambda df: df.groupBy(*self.keys, *extra_keys).agg(*aggregates)
        ).rows()

    def rows(self) -> DataFrame:
        """Union the ordinary and hot parts into one DataFrame."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(BLOCK, KEY_NO))
        )
