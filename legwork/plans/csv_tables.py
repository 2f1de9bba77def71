"""Load each CSV file in a folder into its own table with an inferred schema."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.delimited import compatible_type_mask, preferred_type, cast_field
from legwork.layout import deduplicate_column_names
from legwork.sinks.tables import create_table
from legwork.sources.drop_archive import restore_drop_folder
from legwork.sources.exports import EXTENSION, Exports, list_exports
from legwork.sources.tables import create_local_df
from legwork.workspace import short_lived_folders, working_namespace

log = logging.getLogger(__name__)

# Writing small files sequentially would underutilize the cluster.
_PARALLEL_LOADS = 8

_LOAD_SCHEMA = "file_name string, table_name string, outcome string, row_count bigint, column_names array<string>"
_COLUMN_SCHEMA = "file_name string, column_no int, column_name string, inferred_type string, null_values bigint"


class CsvColumn(NamedTuple):
    name: str
    inferred_type: str
    null_values: int


class FileLoad(NamedTuple):
    file_name: str
    table_name: str
    outcome: str
    row_count: int | None = None
    column_names: Sequence[str] | None = None


def table_name_for(file_name: str) -> str:
    """Strip the file extension and sanitize the name to an identifier of ASCII letters, digits and underscores."""
    name = re.sub(r"\W", "_", file_name.removesuffix(EXTENSION), flags=re.ASCII)
    return re.sub(r"^(?=\d)", "_", name)


def infer_columns(exports: Exports) -> dict[str, list[CsvColumn]]:
    """Infer the schema of each well-formed export from all of its values.

    A single aggregation covers all files and returns one row per header column. Malformed lines are
    grouped under a null column index.
    """
    fields = F.posexplode_outer(F.when(F.col("well_formed"), F.col("fields"))).alias(
        "number", "field"
    )
    field = F.col("field")
    summary = (
        exports.records()
        .select("source_file", fields)
        .groupBy("source_file", "number")
        .agg(
            preferred_type(F.bit_and(F.when(field != "", compatible_type_mask(field)))),
            F.count_if(field == ""),
        )
    )
    column_stats = {
        (file_name, index): stats for file_name, index, *stats in summary.collect()
    }
    return {
        file_name: [
            CsvColumn(name, *column_stats.get((file_name, i), ("string", 0)))
            for i, name in enumerate(header.columns)
        ]
        for file_name, header in exports.headers.items()
        if header.well_quoted and (file_name, None) not in column_stats
    }


@short_lived_folders()
def describe_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Describe the schemas of the tables that :func:`load_csv_tables` would create in an empty namespace."""
    report_rows = []
    if list_exports(spark, folder):
        schemas = infer_columns(Exports.read(spark, folder))
        for file_name, *_ in _group_by_table(sorted(schemas)):
            report_rows += [
                (file_name, column_no, *column)
                for column_no, column in enumerate(schemas[file_name], start=1)
            ]
    return create_local_df(spark, report_rows, _COLUMN_SCHEMA)


@short_lived_folders()
def load_csv_tables(spark: SparkSession, folder: str, namespace: str) -> DataFrame:
    """Create a table in ``namespace`` for each CSV file in ``folder`` and return a per-file load report.

    The ``outcome`` is ``loaded`` or the reason the file was skipped: ``no_header``, ``malformed``
    (invalid quoting or wrong field count), ``name_taken`` (existing tables are never overwritten) or
    ``failed`` (write error). A skipped file creates no table and does not block other files.
    """
    file_names = list_exports(spark, folder)
    if not file_names:
        log.warning("no %s file in %s", EXTENSION, folder)
        return create_local_df(spark, [], _LOAD_SCHEMA)
    exports = Exports.read(spark, folder)
    schemas = infer_columns(exports)
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [namespace])

    @inheritable_thread_target(spark)
    def load_sequentially(table_files: list[str]) -> list[FileLoad]:
        return [
            _load_file(exports, file_name, schemas.get(file_name), namespace)
            for file_name in table_files
        ]

    with ThreadPoolExecutor(_PARALLEL_LOADS) as pool:
        loads = [
            load
            for group in pool.map(load_sequentially, _group_by_table(file_names))
            for load in group
        ]
    for load in loads:
        log.log(
            logging.INFO if load.outcome == "loaded" else logging.WARNING,
            "%s: %s",
            load.file_name,
            load.outcome,
        )
    return create_local_df(spark, loads, _LOAD_SCHEMA)


def load_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the drop folder, load each CSV file into a table, and return a per-file load report."""
    with working_namespace(spark, "exports") as namespace:
        return load_csv_tables(spark, restore_drop_folder(spark, data_dir), namespace)


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the drop folder and return the inferred schema of every loadable CSV file."""
    return describe_csv_folder(spark, restore_drop_folder(spark, data_dir))


def _group_by_table(file_names: Sequence[str]) -> list[list[str]]:
    """Group files by case-insensitive target table name, preserving their order."""
    groups = defaultdict(list)
    for file_name in file_names:
        groups[table_name_for(file_name).lower()].append(file_name)
    return list(groups.values())


def _load_file(
    exports: Exports, file_name: str, columns: list[CsvColumn] | None, namespace: str
) -> FileLoad:
    table_name = table_name_for(file_name)
    if file_name not in exports.headers:
        return FileLoad(file_name, table_name, "no_header")
    if columns is None:
        return FileLoad(file_name, table_name, "malformed")
    target = f"{namespace}.`{table_name}`"
    try:
        if exports.lines.sparkSession.catalog.tableExists(target):
            return FileLoad(file_name, table_name, "name_taken")
        table = create_table(_cast_records(exports.only(file_name), columns), target)
    except (PySparkException, Py4JJavaError):
        log.exception("could not load %s", file_name)
        return FileLoad(file_name, table_name, "failed")
    return FileLoad(
        file_name,
        table_name,
        "loaded",
        table.count(),
        [column.name for column in columns],
    )


def _cast_records(export: Exports, columns: list[CsvColumn]) -> DataFrame:
    cast_exprs = [
        cast_field(F.expr(f"nullif(fields[{i}], '')"), column.inferred_type)
        for i, column in enumerate(columns)
    ]
    return (
        export.records()
        .select(*cast_exprs)
        .toDF(*deduplicate_column_names(column.name for column in columns))
    )
