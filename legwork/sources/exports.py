"""Read a directory of CSV exports in which every file has its own header and delimiter.

An export is a file named ``*.csv`` or, if it is too large for one writer, a directory of that name
containing part files ordered by name. All exports are read in one splittable scan.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from legwork.errors import MissingInputError
from legwork.filesystem import (
    FileEntry,
    FileSystem,
    escape_glob,
    is_hidden,
    strip_scheme,
)
from legwork.functions.delimited import (
    commonest_delimiter,
    is_well_quoted,
    split_fields,
)
from legwork.operators.joins import lookup_join
from legwork.operators.rows import with_columns_evaluated_once
from legwork.sources.tables import create_local_df
from legwork.workspace import create_working_dir, stage

EXTENSION = ".csv"

_PART_SCHEMA = (
    "path string, source_file string, part int, header_place struct<split:bigint,line:bigint>, "
    "delimiter string, width int, picks array<int>"
)


@dataclass(frozen=True)
class Header:
    """An export's parsed header line and the paths of its part files."""

    columns: tuple[str, ...]
    delimiter: str
    well_quoted: bool
    place: tuple[int, int]
    paths: tuple[str, ...]


@dataclass(frozen=True)
class Exports:
    """A snapshot of the exports' lines, with their ``headers`` (where present) keyed by file name."""

    lines: DataFrame
    headers: Mapping[str, Header]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        input_dir: str,
        file_names: Collection[str] | None = None,
    ) -> Exports:
        """Read the exports in ``input_dir``, optionally filtered to ``file_names``. Raise if none are found.

        The lines are staged with their positions. This keeps the header's position stable and gives
        every later pass the same data even if the directory changes.
        """
        entries = [
            entry
            for entry in _export_entries(spark, input_dir)
            if file_names is None or entry.name in file_names
        ]
        if not entries:
            raise MissingInputError(f"no {EXTENSION} file in {input_dir}")
        names_by_uri = {
            ensure_readable_path(spark, entry): entry.name for entry in entries
        }

        line = F.col("value")
        path = F.col("_metadata.file_path")
        split_offset = F.col("_metadata.file_block_start").alias("split")
        lines_df = spark.read.text(
            [escape_glob(uri) for uri in names_by_uri], lineSep="\n"
        ).select(
            path.alias("path"),
            F.struct(split_offset, F.monotonically_increasing_id().alias("line")).alias(
                "place"
            ),
            F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
            .otherwise(line)
            .alias("text"),
            F.xxhash64(path).alias("path_key"),
        )
        staged_df = stage(lines_df, ["path_key"])
        return cls(staged_df, _read_headers(staged_df, names_by_uri))

    def only(self, file_name: str) -> Exports:
        """Select a single export, using partition pruning to skip the others."""
        header = self.headers[file_name]
        path_keys = [F.xxhash64(F.lit(path)) for path in header.paths]
        return Exports(
            self.lines.where(F.col("path_key").isin(path_keys)), {file_name: header}
        )

    def records(self, columns: Sequence[str] = ()) -> DataFrame:
        """Parse the non-empty lines after the headers into records.

        Each record has its ``source_file``, a ``source_line`` that sorts in file order, its ``fields``
        and a ``well_formed`` flag. ``picks`` holds the field index of each name in ``columns``
        (-1 if it is missing from the header).
        """
        text = F.col("text")
        delimiter = F.col("delimiter")
        lines_df = self._with_headers(columns).where(
            (text != "") & ~F.col("place").eqNullSafe(F.col("header_place"))
        )
        is_well_formed = (F.size("fields") == F.col("width")) & is_well_quoted(
            text, delimiter
        )
        return with_columns_evaluated_once(
            lines_df, fields=split_fields(text, delimiter)
        ).select(
            "source_file",
            F.struct("part", "place.split", "place.line").alias("source_line"),
            "fields",
            is_well_formed.alias("well_formed"),
            "picks",
        )

    def _with_headers(self, columns: Sequence[str]) -> DataFrame:
        part_metadata = []
        for name, header in self.headers.items():
            field_indices = [
                header.columns.index(column) if column in header.columns else -1
                for column in columns
            ]
            for part_index, path in enumerate(header.paths):
                header_position = header.place if part_index == 0 else None
                part_metadata.append(
                    (
                        path,
                        name,
                        part_index,
                        header_position,
                        header.delimiter,
                        len(header.columns),
                        field_indices,
                    )
                )
        return lookup_join(
            self.lines,
            create_local_df(self.lines.sparkSession, part_metadata, _PART_SCHEMA),
            ["path"],
        )


def list_exports(spark: SparkSession, input_dir: str) -> list[str]:
    """List the names of the exports in ``input_dir``, in code point order."""
    return [entry.name for entry in _export_entries(spark, input_dir)]


def _export_entries(spark: SparkSession, input_dir: str) -> list[FileEntry]:
    fs = FileSystem(spark, input_dir)
    if not fs.exists(input_dir):
        raise MissingInputError(f"folder not found: {input_dir}")
    return [entry for entry in fs.entries(input_dir) if entry.name.endswith(EXTENSION)]


def ensure_readable_path(spark: SparkSession, export: FileEntry) -> str:
    """Return the export's path. If Spark would skip it as a hidden file, copy it and return the copy's path."""
    if export.is_folder or not is_hidden(export.name):
        return export.path
    work_dir = create_working_dir(spark, "export")
    work_fs = FileSystem(spark, work_dir)
    FileSystem(spark, export.path).copy(export.path, work_fs, f"{work_dir}/copy")
    return work_fs.absolute(f"{work_dir}/copy")


def _read_headers(
    lines_df: DataFrame, names_by_uri: Mapping[str, str]
) -> dict[str, Header]:
    """Parse headers from the first line of each file's first split, collecting only one row per file."""
    names_by_path = {strip_scheme(uri): name for uri, name in names_by_uri.items()}

    def get_export_name(row: Row) -> str:
        path = unquote(strip_scheme(row.path))
        return names_by_path.get(path) or names_by_path[path.rpartition("/")[0]]

    text = F.col("first.text")
    first_lines_df = (
        lines_df.where("place.split = 0")
        .groupBy("path")
        .agg(F.min(F.struct("place", "text")).alias("first"))
    )
    parsed_df = first_lines_df.withColumn(
        "delimiter", commonest_delimiter(text)
    ).select(
        "path",
        "first.place",
        (text != "").alias("has_header"),
        "delimiter",
        split_fields(text, F.col("delimiter")).alias("columns"),
        is_well_quoted(text, F.col("delimiter")).alias("well_quoted"),
    )
    headers = {}
    for name, group in groupby(
        sorted(parsed_df.collect(), key=lambda row: (get_export_name(row), row.path)),
        get_export_name,
    ):
        first, *rest = group
        if first.has_header:
            paths = tuple(part.path for part in (first, *rest))
            headers[name] = Header(
                tuple(first.columns),
                first.delimiter,
                first.well_quoted,
                tuple(first.place),
                paths,
            )
    return headers
