"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, so each
    predicate on a parsed date would parse it again. Generator outputs are not inlined.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number in ``rank_col``.

    Column names in ``order`` sort ascending, nulls last. Spark applies the limit on both sides of
    the shuffle (``WindowGroupLimit``), so each task shuffles at most ``limit`` rows per key.
    """
    sort_exprs = [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in order
    ]
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_exprs))
    )
    return ranked.where(F.col(rank_col) <= limit)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``. Null keys compare equal."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_counts(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum the count columns of ``dfs`` per key. Null keys compare equal and missing counts default to 0."""
    combined = union_by_name(dfs)
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in combined.columns
        if name not in keys
    ]
    return combined.groupBy(*keys).agg(*totals)


def hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Hash ``keys`` to a bucket from 0 to ``num_buckets`` - 1, so rows with the same key share a bucket."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
