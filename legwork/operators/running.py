"""Ordered window functions, evaluated in a single window or block by block for skewed keys.

The blockwise form is a two-level prefix scan. Each block computes its local values and emits one
summary row; a window over the summaries then computes each block's carry-in from the other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from legwork.operators.joins import null_safe_join
from legwork.operators.skew import shuffle_partitions
from legwork.workspace import stage

BLOCK = "_block"
KEY_NO = "_key_no"


@dataclass(frozen=True)
class OffsetFunction:
    """A lag or lead within a key; null when there is no adjacent row."""

    value: Column | str
    shift: Callable[[Column], Column]
    edge: Callable[[Column, Column], Column]

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        return self.shift(self.value).over(_window(keys, order))

    def summary(self, order: Sequence[str]) -> Column:
        return self.edge(self.value, F.struct(*order))

    def inherited(self, summary: Column, keys: Sequence[str]) -> Column:
        return self.shift(summary).over(_window(keys, [BLOCK]))

    def over_block(
        self, keys: Sequence[str], order: Sequence[str], inherited: Column
    ) -> Column:
        is_block_boundary = self.shift(F.col(BLOCK)).over(_window(keys, order)).isNull()
        return F.when(is_block_boundary, inherited).otherwise(self.over(keys, order))


@dataclass(frozen=True)
class CumulativeAggregate:
    """An aggregate over the current and all preceding rows of a key (following rows if ``backward``)."""

    value: Column | str
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    backward: bool = False

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        cumulative_window = _window(keys, order, self.backward).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self.aggregate(self.value).over(cumulative_window)

    def summary(self, order: Sequence[str]) -> Column:
        return self.aggregate(self.value)

    def inherited(self, summary: Column, keys: Sequence[str]) -> Column:
        preceding_blocks = _window(keys, [BLOCK], self.backward).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self.aggregate(summary).over(preceding_blocks)

    def over_block(
        self, keys: Sequence[str], order: Sequence[str], inherited: Column
    ) -> Column:
        return self.merge(self.over(keys, order), inherited)


WindowFunction = OffsetFunction | CumulativeAggregate


def lag_value(value: Column | str) -> WindowFunction:
    return OffsetFunction(value, F.lag, F.max_by)


def following(value: Column | str) -> WindowFunction:
    return OffsetFunction(value, F.lead, F.min_by)


def running_sum(value: Column | str) -> WindowFunction:
    """Return the cumulative sum of ``value``, which must not be null."""
    return CumulativeAggregate(value, F.sum, _add_offset)


def reverse_running_sum(value: Column | str) -> WindowFunction:
    return CumulativeAggregate(value, F.sum, _add_offset, backward=True)


def row_number() -> WindowFunction:
    """Return the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> WindowFunction:
    return CumulativeAggregate(value, F.max, F.greatest)


def reverse_running_min(value: Column | str) -> WindowFunction:
    return CumulativeAggregate(value, F.min, F.least, backward=True)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_funcs: Mapping[str, WindowFunction],
) -> DataFrame:
    """Add one column per window function. Each key's rows must fit in a single task."""
    return rows.withColumns(
        {name: func.over(keys, order) for name, func in window_funcs.items()}
    )


def range_partition_into_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition the rows of a few hot keys by key and ``order``, one block per shuffle partition.

    The input is staged first so that range sampling does not re-read the source. Range boundaries
    are nondeterministic, so the result is also staged to keep them stable. Each key gets a numeric
    ID through a broadcast join with one row per key; otherwise, sorting a block would be dominated
    by comparisons of identical strings.
    """
    num_blocks = shuffle_partitions(rows.sparkSession)
    id_exprs = {BLOCK: F.spark_partition_id(), KEY_NO: F.monotonically_increasing_id()}
    staged = stage(
        stage(rows).repartitionByRange(num_blocks, *keys, *order).withColumns(id_exprs)
    )
    key_ids = staged.groupBy(*keys).agg(F.min(KEY_NO).alias(KEY_NO))
    return null_safe_join(
        staged.drop(KEY_NO), F.broadcast(key_ids), keys
    ).repartitionById(num_blocks, BLOCK)


def scan_blocks(
    blocks: DataFrame, order: Sequence[str], window_funcs: Mapping[str, WindowFunction]
) -> DataFrame:
    """Compute the same result as :func:`scan` on the output of :func:`range_partition_into_blocks`.

    No window is larger than a block. Blocks are contiguous ranges, so the broadcast summaries have
    fewer rows than the number of keys plus the number of blocks.
    """
    block_keys = [BLOCK, KEY_NO]
    summary_exprs = {}
    carry_exprs = {}
    result_exprs = {}
    for name, func in window_funcs.items():
        carry_col = f"_inherited_{name}"
        summary_exprs[carry_col] = func.summary(order).alias(carry_col)
        carry_exprs[carry_col] = func.inherited(F.col(carry_col), [KEY_NO])
        result_exprs[name] = func.over_block(block_keys, order, F.col(carry_col))
    carry_values = (
        blocks.groupBy(*block_keys)
        .agg(*summary_exprs.values())
        .withColumns(carry_exprs)
    )
    return (
        null_safe_join(blocks, F.broadcast(carry_values), block_keys)
        .withColumns(result_exprs)
        .drop(*summary_exprs)
    )


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign global 1-based row numbers with one range shuffle. ``order`` must have no ties.

    Each sorted partition is staged with row IDs that are consecutive within the partition. A
    broadcast offset per partition then converts those IDs to the final row numbers.
    """
    id_exprs = {
        BLOCK: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    partitioned = stage(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(id_exprs)
    )
    partition_stats = partitioned.groupBy(BLOCK).agg(
        F.count("*").alias("rows"), F.max(output_col).alias("last_id")
    )
    offsets = partition_stats.select(
        BLOCK,
        (running_sum("rows").over([], [BLOCK]) - F.col("last_id")).alias("_shift"),
    )
    return (
        partitioned.join(F.broadcast(offsets), BLOCK)
        .withColumn(output_col, F.col(output_col) + F.col("_shift"))
        .drop(BLOCK, "_shift")
    )


def _add_offset(own: Column, inherited: Column) -> Column:
    return own + F.coalesce(inherited, F.lit(0))


def _window(
    keys: Sequence[str], order: Sequence[str], descending: bool = False
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *(map(F.desc, order) if descending else order)
    )
