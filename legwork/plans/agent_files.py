"""Load agent export files into the master table and build the final table from it."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from legwork.layout import AGENT_EXPORT, AGENT_TICKET, deduplicate_column_names
from legwork.operators.trips import build_trips
from legwork.plans.agents import is_voided, rebuild_final_table
from legwork.rules import AGENT_RULES
from legwork.sinks.tables import replace_table
from legwork.sources.drop_archive import restore_drop_folder
from legwork.sources.exports import Exports
from legwork.workspace import (
    create_working_dir,
    generate_table_name,
    short_lived_folders,
)

log = logging.getLogger(__name__)

RECORD_COLUMNS = (*AGENT_TICKET.columns, "source_file")

# Export files have no row id, so break ties by file name and then by line.
_FILE_RULES = replace(AGENT_RULES, preference=("slot", "source_file", "source_line"))


@dataclass(frozen=True)
class PipelineResult:
    """The final table and the row count after each pipeline stage."""

    table: DataFrame
    loaded_rows: int
    unvoided_rows: int
    trip_rows: int
    final_rows: int


def combine_agent_records(
    exports: Exports, observation: Observation | None = None
) -> DataFrame:
    """Combine all export records as strings, matching columns by header name rather than position.

    The ticket columns come first, then ``source_file`` and ``source_line``, then any extra columns
    found in the files. Empty fields and columns missing from a file or a short record are null.
    If given, ``observation`` collects the malformed line count as ``broken_lines``.
    """
    header_columns = dict.fromkeys(
        column for header in exports.headers.values() for column in header.columns
    )
    extra_columns = [
        column for column in header_columns if column not in AGENT_EXPORT.columns
    ]
    all_columns = [*AGENT_EXPORT.columns, *extra_columns]
    field_exprs = [
        f"nullif(get(fields, picks[{index}]), '')" for index in range(len(all_columns))
    ]
    num_known = len(AGENT_EXPORT.columns)
    base_columns = [*RECORD_COLUMNS, "source_line"]
    records = exports.records(all_columns)
    if observation is not None:
        records = records.observe(
            observation, F.count_if(~F.col("well_formed")).alias("broken_lines")
        )
    records = records.selectExpr(
        *field_exprs[:num_known], "source_file", "source_line", *field_exprs[num_known:]
    )
    return records.toDF(
        *base_columns, *deduplicate_column_names(extra_columns, taken=base_columns)
    )


@short_lived_folders()
def load_agent_master(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Overwrite ``target`` with the exports in ``folder`` as string columns; fail if there are none.

    Each line is parsed as one record, and the number of malformed lines is logged. For files with
    multiline quoted fields, use :func:`legwork.plans.uploads.load_exports`.
    """
    observation = Observation()
    master = replace_table(
        combine_agent_records(Exports.read(spark, folder), observation).drop(
            "source_line"
        ),
        target,
    )
    if malformed_count := observation.get.get("broken_lines"):
        log.warning(
            "%s: %d lines have broken quoting or another number of fields than their header",
            folder,
            malformed_count,
        )
    return master


@short_lived_folders()
def run_agent_chain(
    spark: SparkSession, folder: str, master: str, trips: str, final: str
) -> PipelineResult:
    """Load ``folder``, filter out voided tickets, then build and split trips, overwriting all three tables.

    The master table retains voided tickets as an audit trail of what was loaded.
    """
    master_df = replace_table(
        combine_agent_records(Exports.read(spark, folder)), master
    )
    unvoided_df = master_df.where(~is_voided(master_df))
    replace_table(build_trips(unvoided_df, _FILE_RULES), trips)
    final_result = rebuild_final_table(spark, trips, final)
    counts = (
        master_df.count(),
        unvoided_df.count(),
        final_result.source_rows,
        final_result.target_rows,
    )
    log.info(
        "%s: %d rows loaded, %d not voided, %d trips, %d final rows", folder, *counts
    )
    return PipelineResult(final_result.table, *counts)


def load_agent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the drop folder and combine its exports into one table of string columns."""
    master = load_agent_master(
        spark,
        restore_drop_folder(spark, data_dir),
        generate_table_name(spark, "master"),
    )
    return master.select(*RECORD_COLUMNS)


def agent_files_to_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the drop folder and run the full agent pipeline on it."""
    working_dir = create_working_dir(spark, "agents")
    table_paths = [f"{working_dir}/{name}" for name in ("master", "trips", "final")]
    return run_agent_chain(
        spark, restore_drop_folder(spark, data_dir), *table_paths
    ).table
