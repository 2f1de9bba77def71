"""Restore the agents' drop folder from its archive, which consists of a files table and a lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.filesystem import FileSystem, is_hidden
from legwork.operators.rows import union_by_name
from legwork.sources.tables import read_input
from legwork.workspace import create_working_dir


def restore_files(files_df: DataFrame, lines_df: DataFrame) -> str:
    """Write the archived files to a new working directory and return its path.

    ``files_df`` has ``file_name`` and ``header_line`` (null for an empty file), and ``lines_df`` has
    ``file_name``, ``line_id`` and ``line_text``. Regardless of size or name, each archived file is sorted
    and written by one task as a single plain file; different files are written in parallel.
    """
    spark = files_df.sparkSession
    work_dir = create_working_dir(spark, "drop")
    file_key = F.xxhash64("file_name").alias("file_key")
    headers_df = files_df.select(
        file_key, F.coalesce("header_line", F.lit("")).alias("line_text")
    )
    partitioned_df = union_by_name(
        [lines_df.select(file_key, "line_id", "line_text"), headers_df]
    ).repartition("file_key")
    sorted_df = partitioned_df.sortWithinPartitions("file_key", "line_id")
    sorted_df.select("file_key", "line_text").write.partitionBy("file_key").text(
        f"{work_dir}/parts"
    )

    output_dir = f"{work_dir}/files"
    fs = FileSystem(spark, work_dir)
    fs.make_folder(output_dir)
    for name, key, is_empty in files_df.select(
        "file_name", file_key, F.col("header_line").isNull()
    ).collect():
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"not a file name: {name!r}")
        if is_empty:
            fs.make_empty_file(f"{output_dir}/{name}")
            continue
        (part_path,) = (
            entry.path
            for entry in fs.entries(f"{work_dir}/parts/file_key={key}")
            if not is_hidden(entry.name)
        )
        fs.move(part_path, f"{output_dir}/{name}")
    return output_dir


def restore_drop_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the drop folder from ``drop_files`` and ``drop_lines`` in ``data_dir`` and return its path."""
    return restore_files(
        read_input(spark, data_dir, "drop_files"),
        read_input(spark, data_dir, "drop_lines"),
    )
