"""Write tables as zstd Parquet to a path or the catalog. Columns are always resolved by name."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from legwork.errors import TargetMismatchError
from legwork.filesystem import FileEntry, FileSystem, escape_glob, strip_scheme
from legwork.functions.text import quoted
from legwork.session import session_settings
from legwork.sources.tables import is_path, read_table, create_local_df

log = logging.getLogger(__name__)

REPLACE_WRITTEN_PARTITIONS = {"spark.sql.sources.partitionOverwriteMode": "DYNAMIC"}

# Entries Spark writes to a table directory: data files, partition directories, markers and checksums.
_TABLE_ENTRY = re.compile(r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*")


def create_table(rows: DataFrame, name: str) -> DataFrame:
    """Create a table from ``rows`` and return it, failing if it already exists."""
    return _write(rows, name, "errorifexists")


def replace_table(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite a table and return it.

    A target directory is rejected if it contains non-table files or any input files of ``rows``.
    """
    if is_path(name):
        _check_replaceable(rows, name)
    return _write(rows, name, "overwrite", partition_by)


def create_empty_table(
    spark: SparkSession,
    name: str,
    schema: StructType | str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create or overwrite ``name`` as an empty table with the given schema."""
    replace_table(create_local_df(spark, [], schema), name, partition_by)


def append_by_name(rows: DataFrame, name: str) -> DataFrame:
    """Append to an unpartitioned table and return it. Missing columns become null; extra columns raise an error."""
    schema = read_table(rows.sparkSession, _escape_if_path(name)).schema
    extra_columns = [column for column in rows.columns if column not in schema.names]
    if extra_columns:
        raise TargetMismatchError(f"{name} has no columns {', '.join(extra_columns)}")
    return _write(rows.to(schema), name, "append")


def append_rows(rows: DataFrame, name: str) -> None:
    """Append rows that already match the table's schema, without listing or reading the table."""
    writer = rows.write.format("parquet").mode("append").options(compression="zstd")
    (writer.save if is_path(name) else writer.saveAsTable)(name)


def replace_partitions(rows: DataFrame, name: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite.

    New files are committed only after every task has succeeded, so ``rows`` may be read from the
    target table. The write is idempotent.
    """
    spark = rows.sparkSession
    if is_path(name):
        writer = rows.write.options(
            compression="zstd", partitionOverwriteMode="DYNAMIC"
        )
        writer.parquet(name, mode="overwrite", partitionBy=list(partition_by))
        return
    aligned_df = rows.select(*map(quoted, spark.table(name).columns))
    with session_settings(spark, REPLACE_WRITTEN_PARTITIONS):
        aligned_df.write.insertInto(name, overwrite=True)


def delete_where(spark: SparkSession, name: str, condition: Column) -> DataFrame:
    """Delete rows where ``condition`` is true (not null) from an unpartitioned table and return the table.

    The remaining rows are written to a staging table, which is then swapped in by renaming. The previous
    version is backed up as ``<name>_before_<random>`` for the owner to drop, so a failure cannot lose data.
    """
    df = read_table(spark, _escape_if_path(name))
    if is_path(name):
        _check_table_folder(spark, name)
    if df.where(condition).isEmpty():
        return df
    name, run_id = name.rstrip("/"), uuid.uuid4().hex[:12]
    staging_name, backup_name = (
        re.sub("(`?)$", rf"_{suffix}_{run_id}\1", name, count=1)
        for suffix in ("draft", "before")
    )
    create_table(df.where(~F.coalesce(condition, F.lit(False))), staging_name)
    log.info("the rows of %s before this delete are kept in %s", name, backup_name)
    _rename(spark, name, backup_name)
    try:
        _rename(spark, staging_name, name)
    except BaseException:
        _rename(spark, backup_name, name)
        raise
    return read_table(spark, _escape_if_path(name), df.schema)


def _rename(spark: SparkSession, name: str, new_name: str) -> None:
    if is_path(name):
        FileSystem(spark, name).move(name, new_name)
    else:
        spark.sql(f"ALTER TABLE {name} RENAME TO {new_name}")


def _write(
    rows: DataFrame, name: str, mode: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    writer = rows.write.format("parquet").mode(mode).options(compression="zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if is_path(name):
        writer.save(name, partitionOverwriteMode="STATIC")
    else:
        writer.saveAsTable(name)
    return read_table(
        rows.sparkSession, _escape_if_path(name), rows.schema.toNullable()
    )


def _escape_if_path(name: str) -> str:
    return escape_glob(name) if is_path(name) else name


def _check_table_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """Validate that ``folder`` contains only table files and return its entries."""
    entries = FileSystem(spark, folder).entries(folder)
    unexpected = [
        entry.name for entry in entries if not _TABLE_ENTRY.fullmatch(entry.name)
    ]
    if unexpected:
        raise TargetMismatchError(
            f"{folder} is not a table's folder and is not replaced: it holds {unexpected[0]}"
        )
    return entries


def _check_replaceable(rows: DataFrame, folder: str) -> None:
    fs = FileSystem(rows.sparkSession, folder)
    entries = _check_table_folder(rows.sparkSession, folder)
    prefix = strip_scheme(fs.absolute(folder)) + "/"
    if entries and any(
        unquote(strip_scheme(path)).startswith(prefix) for path in rows.inputFiles()
    ):
        raise TargetMismatchError(
            f"{folder} cannot be replaced by rows that are read from it"
        )
