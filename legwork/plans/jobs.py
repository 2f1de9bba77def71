"""Shared helpers for table-to-table jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from legwork.sinks.tables import replace_table
from legwork.sources.tables import read_table
from legwork.workspace import short_lived_folders

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output table and its source and target row counts."""

    table: DataFrame
    source_rows: int
    target_rows: int


@short_lived_folders()
def rebuild(
    spark: SparkSession,
    source: str,
    target: str,
    build: Callable[[DataFrame], DataFrame],
) -> JobResult:
    """Overwrite ``target`` with ``build(source)`` and report both row counts.

    A missing source or column fails before anything is written, and no working table is left
    behind. For Parquet, the counts come from the file footers and need no extra scan.
    """
    source_df = read_table(spark, source)
    source_rows = source_df.count()
    target_df = replace_table(build(source_df), target)
    result = JobResult(target_df, source_rows, target_df.count())
    log.info(
        "read %d rows from %s, wrote %d rows to %s",
        result.source_rows,
        source,
        result.target_rows,
        target,
    )
    return result
