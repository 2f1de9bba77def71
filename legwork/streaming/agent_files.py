"""Incrementally ingest files from the agents' drop folder.

Spark's file source skips names that begin with ``_`` or ``.``. This stream therefore polls the
directory with the batch loader's file listing on each trigger, and the master keeps a manifest of
the files in each batch. In-progress uploads must use an extension other than ``.csv``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType

from legwork.filesystem import FileSystem
from legwork.layout import AGENT_TICKET
from legwork.plans.agent_files import combine_agent_records
from legwork.sinks.batches import read_batches, write_batch
from legwork.sources.drop_archive import restore_drop_folder
from legwork.sources.exports import Exports, list_exports
from legwork.streaming.runner import for_each_batch, run_stream
from legwork.workspace import create_working_dir

_WAVES = 2


def append_agent_files(
    spark: SparkSession, folder: str, target: str
) -> DataStreamWriter:
    """Return a writer that appends each export in ``folder`` exactly once to the string-typed master at ``target``.

    A batch's manifest is published before the write and marked as loaded afterwards, so a restart
    replays the same batch. Columns outside the ticket schema are preserved; read the master with
    ``mergeSchema`` to see them all.
    """
    fs = FileSystem(spark, target)
    target = fs.absolute(target)
    loaded_batches: list[list[str]] = []

    def ingest_new_files(*_) -> None:
        while pending_files := sorted(
            set(list_exports(spark, folder)).difference(*loaded_batches)
        ):
            if not fs.exists(f"{target}/_files/{len(loaded_batches)}.json"):
                fs.publish(
                    f"{target}/_files/{len(loaded_batches)}.json",
                    json.dumps(pending_files).encode(),
                )
            while fs.exists(
                manifest_path := f"{target}/_files/{len(loaded_batches)}.json"
            ):
                file_names = json.loads(fs.read(manifest_path))
                if not fs.exists(f"{manifest_path}.loaded"):
                    records_df = combine_agent_records(
                        Exports.read(spark, folder, set(file_names))
                    )
                    write_batch(
                        records_df.drop("source_line"), target, len(loaded_batches)
                    )
                    fs.make_empty_file(f"{manifest_path}.loaded")
                loaded_batches.append(file_names)

    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return for_each_batch(trigger_stream, ingest_new_files)


def read_agent_master(spark: SparkSession, target: str) -> DataFrame:
    """Read the ticket columns and ``source_file`` from the master written by :func:`append_agent_files`."""
    return read_batches(
        spark, target, AGENT_TICKET.schema(StringType()).add("source_file", "string")
    )


def stream_agent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived files in two runs, restarting the stream between them, and return the master."""
    restored_dir = restore_drop_folder(spark, data_dir)
    work_dir = create_working_dir(spark, "watch")
    input_dir = f"{work_dir}/drop"
    master_dir = f"{work_dir}/master"
    fs = FileSystem(spark, work_dir)
    fs.make_folder(input_dir)
    pending_files = fs.entries(restored_dir)
    for run_index in range(_WAVES):
        for entry in pending_files[run_index::_WAVES]:
            fs.move(entry.path, f"{input_dir}/{entry.name}")
        run_stream(
            spark,
            append_agent_files(spark, input_dir, master_dir),
            f"{work_dir}/checkpoint",
        )
    return read_agent_master(spark, master_dir)
