"""Load agent uploads that cannot be read line by line: workbooks and multiline CSV (quoted line breaks).

Uploads are a DataFrame with ``file_id``, ``file_name`` and ``content``; :func:`read_upload_folder` builds
one from a folder. Each file is parsed into records by a single task, because neither zip archives nor
multiline CSV are splittable. All downstream processing is parallelized across records.
"""

from __future__ import annotations

import logging
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from lzma import LZMAError
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from legwork.errors import InvalidOptionError, MissingInputError
from legwork.filesystem import FileSystem, escape_glob, strip_scheme
from legwork.functions.delimited import (
    commonest_delimiter,
    has_closed_quotes,
    split_fields,
    split_records,
)
from legwork.layout import AGENT_EXPORT, AGENT_TICKET, deduplicate_column_names
from legwork.operators.joins import lookup_join
from legwork.operators.rows import with_columns_evaluated_once, union_by_name
from legwork.operators.skew import shuffle_partitions
from legwork.plans.agent_files import RECORD_COLUMNS
from legwork.shipping import ship_package
from legwork.sinks.tables import replace_table
from legwork.sources.exports import ensure_readable_path
from legwork.sources.tables import read_input, create_local_df
from legwork.sources.workbooks import read_first_sheet
from legwork.workspace import (
    create_working_dir,
    generate_table_name,
    short_lived_folders,
    stage,
)

log = logging.getLogger(__name__)

MAX_COLUMNS = 2000

_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    zlib.error,
    LZMAError,
    OSError,
    EOFError,
    RuntimeError,
)
_CORRUPT_CONTENT_ERRORS = (
    ParseError,
    LookupError,
    ValueError,
    TypeError,
    ArithmeticError,
    AttributeError,
)
_SHEET_ROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "source_file": pa.string(),
        "row_no": pa.int64(),
        "header": pa.list_(pa.string()),
        "fields": pa.list_(pa.string()),
        "failure": pa.string(),
    }
)


@dataclass(frozen=True)
class ExportLoad:
    """The target and quarantine tables written by :func:`load_exports`."""

    loaded: DataFrame
    quarantined: DataFrame

    def records(self) -> DataFrame:
        """Return the union of both tables, with each record's ``outcome``."""
        return union_by_name(
            [self.loaded.withColumn("outcome", F.lit("loaded")), self.quarantined]
        )

    def report(self) -> DataFrame:
        """Count ``loaded`` and ``broken`` records per file. Files with no records are omitted."""
        is_loaded = F.col("outcome") == "loaded"
        counts = F.count_if(is_loaded).alias("loaded"), F.count_if(~is_loaded).alias(
            "broken"
        )
        return self.records().groupBy("source_file", "file_id").agg(*counts)


def read_upload_folder(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read the files in ``folder`` with the given ``extension`` as uploads, numbered in file name order."""
    entries = [
        entry
        for entry in FileSystem(spark, folder).entries(folder)
        if not entry.is_folder
    ]
    names_by_path = {
        ensure_readable_path(spark, entry): entry.name
        for entry in entries
        if entry.name.endswith(extension)
    }
    if not names_by_path:
        raise MissingInputError(f"no {extension} file in {folder}")
    file_metadata = [
        (strip_scheme(path), file_id, name)
        for file_id, (path, name) in enumerate(names_by_path.items(), start=1)
    ]
    files = spark.read.format("binaryFile").load(
        [escape_glob(path) for path in names_by_path]
    )
    contents = files.select(
        F.regexp_replace("path", "^[a-z][a-z0-9+.-]*:(//[^/]*)?", "").alias("path"),
        "content",
    )
    uploads = create_local_df(
        spark, file_metadata, "path string, file_id bigint, file_name string"
    ).join(contents, "path", "left")
    return uploads.select(
        "file_id", "file_name", F.coalesce("content", F.lit(b"")).alias("content")
    )


@short_lived_folders()
def load_workbooks(uploads: DataFrame, target: str) -> DataFrame:
    """Overwrite ``target`` with the first sheet of each ``.xlsx`` upload, read as strings, and return the table.

    Row 1 is the header, and every later row with a non-empty cell is loaded. Unreadable workbooks are
    logged and skipped entirely.
    """
    spark = uploads.sparkSession
    ship_package(spark)
    files = _filter_by_extension(uploads, ".xlsx").repartition(
        shuffle_partitions(spark), "file_id"
    )
    sheet_rows = stage(
        files.mapInArrow(_read_sheets, from_arrow_schema(_SHEET_ROW_SCHEMA))
    )
    failures = stage(
        sheet_rows.where(F.col("failure").isNotNull()).select(
            "source_file", "file_id", "failure"
        )
    )
    for failure in failures.toLocalIterator():
        log.warning("%s (upload %d) is no readable workbook: %s", *failure)
    sheet_rows = lookup_join(sheet_rows, failures, ["file_id"], "anti")
    return replace_table(
        _map_columns_by_header(
            sheet_rows.where("row_no > 1"), sheet_rows.where("row_no = 1"), "row_no"
        ),
        target,
    )


@short_lived_folders()
def load_exports(uploads: DataFrame, target: str, quarantine: str) -> ExportLoad:
    """Parse ``.csv`` uploads as strings, overwriting ``target`` with valid records and ``quarantine`` with the rest.

    A quarantined record keeps its ``raw_text``. Its ``outcome`` is ``broken_quoting`` (text after a
    closing quote, or no closing quote) or ``field_count`` (field count differs from the header).
    """
    text = F.regexp_replace(
        F.make_valid_utf8(F.col("content").cast("string")), "\\A\N{BYTE ORDER MARK}", ""
    )
    files = with_columns_evaluated_once(
        _filter_by_extension(uploads, ".csv"), text=text
    )
    files = with_columns_evaluated_once(
        files, delimiter=commonest_delimiter(F.substring_index("text", "\n", 1))
    )
    delimiter = F.col("delimiter")
    raw_text = F.col("raw_text")
    exploded_records = F.posexplode(split_records(F.col("text"), delimiter)).alias(
        "record_no", "raw_text"
    )
    records = files.select(
        "file_id", "source_file", "delimiter", exploded_records
    ).repartition("file_id", "record_no")
    records = stage(
        records.withColumns(
            {
                "record_no": F.col("record_no").cast("long"),
                "fields": split_fields(raw_text, delimiter),
            }
        )
    )

    headers = stage(
        records.where("record_no = 0").select(
            "file_id", F.col("fields").alias("header")
        )
    )
    outcome = F.when(~has_closed_quotes(raw_text, delimiter), "broken_quoting")
    outcome = outcome.when(F.size("fields") != F.size("header"), "field_count")
    classified_records = lookup_join(
        records.where("record_no > 0"), headers, ["file_id"]
    ).withColumn("outcome", outcome)
    malformed_records = classified_records.where("outcome IS NOT NULL").select(
        "file_id", "record_no", "source_file", "outcome", "raw_text"
    )
    valid_records = _map_columns_by_header(
        classified_records.where("outcome IS NULL"), headers, "record_no"
    )
    result = ExportLoad(
        replace_table(valid_records, target),
        replace_table(malformed_records, quarantine),
    )
    for counts in result.report().toLocalIterator():
        log.log(
            logging.WARNING if counts.broken else logging.INFO,
            "%s (upload %d): %d loaded, %d broken",
            *counts,
        )
    return result


def load_agent_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first sheet of every workbook in ``agent_workbooks`` into one table, reading cells as strings."""
    table = load_workbooks(
        read_input(spark, data_dir, "agent_workbooks"),
        generate_table_name(spark, "workbooks"),
    )
    return table.select("file_id", "row_no", *RECORD_COLUMNS)


def load_multiline_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files in ``agent_exports`` and return both the loaded and the quarantined records."""
    working_dir = create_working_dir(spark, "exports")
    result = load_exports(
        read_input(spark, data_dir, "agent_exports"),
        f"{working_dir}/records",
        f"{working_dir}/quarantine",
    )
    return result.records().select("file_id", "record_no", "outcome", *RECORD_COLUMNS)


def _filter_by_extension(uploads: DataFrame, extension: str) -> DataFrame:
    files = uploads.where(F.col("file_name").endswith(extension))
    if files.isEmpty():
        raise MissingInputError(f"no {extension} file among the uploads")
    return files.select("file_id", F.col("file_name").alias("source_file"), "content")


def _map_columns_by_header(
    records: DataFrame, headers: DataFrame, row_number_column: str
) -> DataFrame:
    """Map fields to the ticket columns, then to any extra header columns. Duplicate names use the first occurrence."""
    distinct_names = (
        headers.select(F.explode("header").alias("name"))
        .distinct()
        .orderBy("name")
        .take(MAX_COLUMNS + 1)
    )
    if len(distinct_names) > MAX_COLUMNS:
        raise InvalidOptionError(
            f"the headers name more than {MAX_COLUMNS} different columns"
        )
    extra_names = [
        row.name for row in distinct_names if row.name not in AGENT_EXPORT.columns
    ]
    ticket_columns, extra_columns = (
        [
            F.nullif(
                F.get("fields", F.array_position("header", name).cast("int") - 1),
                F.lit(""),
            )
            for name in names
        ]
        for names in (AGENT_EXPORT.columns, extra_names)
    )
    names = ["file_id", row_number_column, *AGENT_TICKET.columns, "source_file"]
    table = records.select(
        "file_id", row_number_column, *ticket_columns, "source_file", *extra_columns
    )
    return table.toDF(
        *names,
        *deduplicate_column_names(extra_names, taken=[*names, "outcome", "raw_text"]),
    )


def _read_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uploads = (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for rows in batched(
        (
            upload | row
            for upload in uploads
            for row in _read_sheet_rows(upload["content"])
        ),
        2000,
    ):
        yield pa.RecordBatch.from_pylist(list(rows), _SHEET_ROW_SCHEMA)


def _read_sheet_rows(content: bytes) -> Iterator[dict]:
    """Yield the non-empty rows of the first sheet, ending with a ``failure`` row if the workbook is corrupt."""
    header = {}
    try:
        for row_no, cells in read_first_sheet(content):
            header = cells if row_no == 1 else header
            if cells:
                yield {
                    "row_no": row_no,
                    "header": list(header.values()),
                    "fields": list(map(cells.get, header)),
                }
    except _CORRUPT_ARCHIVE_ERRORS + _CORRUPT_CONTENT_ERRORS as error:
        yield {"failure": repr(error)}
