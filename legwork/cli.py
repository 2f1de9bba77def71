"""Turn wide booking rows into clean legs, trips and routes.

A table name containing a slash is treated as a Parquet directory; any other name refers to a catalog table.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from legwork.catalogue import find_queries
from legwork.errors import JobError
from legwork.functions.lenient_times import certain_time
from legwork.functions.times import Years, read_time
from legwork.plans import (
    accounting,
    agent_files,
    agents,
    csv_tables,
    publishing,
    uploads,
    upserts,
)
from legwork.plans.resumable import BatchedTripJob
from legwork.plans.routes import ROUTE_RULES, rebuild_routes
from legwork.plans.trips import rebuild_trips, rebuild_unified_trips
from legwork.rules import AGENT_RULES, BOOKING_RULES, EXTRACT_RULES, FORWARD_GAP_RULES
from legwork.session import get_session
from legwork.sinks.keyed import KeyedTable
from legwork.sinks.tables import replace_table
from legwork.sources.feed import read_feed_stream
from legwork.sources.tables import read_table
from legwork.streaming import counters
from legwork.streaming.agent_files import append_agent_files
from legwork.streaming.legs import (
    alert_on_retimed_legs,
    append_clean_legs,
    get_booked_departures,
    keep_distinct_legs,
)
from legwork.streaming.runner import run_stream
from legwork.streaming.trips import keep_sessions, keep_trips
from legwork.workspace import stage

log = logging.getLogger("legwork")

_TRIP_RULES = {
    "booking": BOOKING_RULES,
    "forward_gap": FORWARD_GAP_RULES,
    "extract": EXTRACT_RULES,
    "agent": AGENT_RULES,
}
_DATE_PARSERS = {"strict": read_time, "lenient": certain_time}
_FEED_JOBS = {
    "clean_legs": lambda feed, target, _: append_clean_legs(feed, target),
    "distinct_legs": keep_distinct_legs,
    "trips": keep_trips,
    "sessions": keep_sessions,
    "departures": counters.keep_departure_counts,
    "metrics": counters.keep_feed_metrics,
}
_COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a subcommand. Parameters with defaults become options; the rest are positional."""
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def trips(
    spark: SparkSession,
    source: str,
    target: str,
    rules: Literal[*_TRIP_RULES] = "booking",
    gap_hours: float = 36,
    first_year: int | None = None,
    last_year: int | None = None,
    dates: Literal[*_DATE_PARSERS] = "strict",
) -> None:
    """Overwrite TARGET with trips built from the wide rows in SOURCE."""
    base_rules = _TRIP_RULES[rules]
    gap = replace(base_rules.gap, hours=gap_hours)
    years = Years(
        first_year or base_rules.years.first, last_year or base_rules.years.last
    )
    rebuild_trips(
        spark,
        source,
        target,
        replace(base_rules, gap=gap, years=years, read_time=_DATE_PARSERS[dates]),
    )


@command
def batched_trips(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    rules: Literal[*_TRIP_RULES] = "booking",
    batches: int | None = None,
    max_batches: int | None = None,
    resume: bool = False,
) -> None:
    """Build the trip table in batches tracked in PROGRESS; --resume continues an interrupted run."""
    job = BatchedTripJob(spark, source, target, progress, _TRIP_RULES[rules])
    if not resume:
        job.start(batches)
    log.info(
        "the run is %s",
        (
            "complete"
            if job.resume(max_batches).finished
            else "not complete; use --resume"
        ),
    )


@command
def unified_trips(
    spark: SparkSession, bookings: str, archive: str, tickets: str, target: str
) -> None:
    """Overwrite TARGET with trips from all three sources, in the booking layout."""
    rebuild_unified_trips(spark, bookings, archive, tickets, target)


@command
def routes(
    spark: SparkSession,
    source: str,
    target: str,
    rule: Literal[*ROUTE_RULES] = "calendar_day",
) -> None:
    """Overwrite TARGET with routes built from the wide rows in SOURCE."""
    rebuild_routes(spark, source, target, rule)


@command
def quarantine(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite TARGET with the legs in SOURCE that the trip job drops."""
    accounting.rebuild_quarantine(spark, source, target)


@command
def purge_void(spark: SparkSession, tickets: str) -> None:
    """Delete voided tickets from the agent master table TICKETS."""
    _log_row_count(tickets, agents.purge_voided(spark, tickets))


@command
def final_table(
    spark: SparkSession, source: str, target: str, all_legs: bool = False
) -> None:
    """Overwrite TARGET with the agent trips in SOURCE, split into individual flights."""
    agents.rebuild_final_table(
        spark, source, target, None if all_legs else agents.FINAL_TABLE_LEGS
    )


@command
def load_csv(spark: SparkSession, folder: str, namespace: str) -> None:
    """Load each CSV file in FOLDER into a new table in NAMESPACE."""
    report = csv_tables.load_csv_tables(spark, folder, namespace)
    report.show(report.count(), truncate=60)


@command
def load_agent_files(spark: SparkSession, folder: str, target: str) -> None:
    """Overwrite TARGET with the combined agent CSV files in FOLDER, loading all columns as strings."""
    _log_row_count(target, agent_files.load_agent_master(spark, folder, target))


@command
def load_multiline_files(
    spark: SparkSession, folder: str, target: str, quarantine: str
) -> None:
    """Like load-agent-files, but allow multiline quoted fields and overwrite QUARANTINE with malformed records."""
    _log_row_count(
        target,
        uploads.load_exports(
            uploads.read_upload_folder(spark, folder, ".csv"), target, quarantine
        ).loaded,
    )


@command
def load_workbooks(spark: SparkSession, folder: str, target: str) -> None:
    """Overwrite TARGET with the first sheet of each .xlsx file in FOLDER, loading all columns as strings."""
    _log_row_count(
        target,
        uploads.load_workbooks(
            uploads.read_upload_folder(spark, folder, ".xlsx"), target
        ),
    )


@command
def agent_chain(
    spark: SparkSession, folder: str, records: str, trip_table: str, final: str
) -> None:
    """Load the agent files in FOLDER and overwrite the agent master, trip and final tables."""
    agent_files.run_agent_chain(spark, folder, records, trip_table, final)


@command
def start_table(
    spark: SparkSession, kind: Literal["trips", "tickets"], bookings: str, target: str
) -> None:
    """Initialise the directory TARGET with the trips or current tickets from BOOKINGS, ready for apply-feed."""
    create_table = (
        upserts.create_trip_table if kind == "trips" else upserts.create_ticket_table
    )
    _log_row_count(target, create_table(spark, bookings, target))


@command
def apply_feed(
    spark: SparkSession,
    kind: Literal["trips", "tickets"],
    bookings: str,
    feed: str,
    target: str,
) -> None:
    """Upsert FEED into the table that start-table created from BOOKINGS."""
    if kind == "trips":
        _log_row_count(target, upserts.upsert_trips(spark, bookings, feed, target))
    else:
        _log_row_count(target, upserts.upsert_tickets(spark, feed, target))


@command
def snapshot(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite TARGET with the current rows of SOURCE, a table maintained by apply-feed or follow-feed."""
    _log_row_count(target, replace_table(KeyedTable.open(spark, source).read(), target))


@command
def compact(spark: SparkSession, table: str) -> None:
    """Compact all updates to the keyed table TABLE into its base, and list its unused directories."""
    keyed_table = KeyedTable.open(spark, table)
    keyed_table.compact()
    print(*keyed_table.unused_folders(), sep="\n")


@command
def publish_months(
    spark: SparkSession, source: str, target: str, month: str | None = None
) -> None:
    """Write the trip table SOURCE partitioned by month, or overwrite only the given yyyy-MM partition."""
    if month is None:
        publishing.write_month_partitions(read_table(spark, source), target)
    else:
        publishing.overwrite_month_partition(read_table(spark, source), target, month)
    _log_row_count(target, publishing.read_month_partitions(spark, target))


@command
def export_pages(
    spark: SparkSession, source: str, target: str, page_rows: int = publishing.PAGE_ROWS
) -> None:
    """Number the trips in SOURCE and write them in pages."""
    _log_row_count(
        target, publishing.write_pages(read_table(spark, source), target, page_rows)
    )


@command
def follow_feed(
    spark: SparkSession,
    job: Literal[*_FEED_JOBS],
    inbox: str,
    target: str,
    checkpoint: str,
    buckets: int = 64,
    every: str | None = None,
) -> None:
    """Ingest new deliveries from INBOX into the directory TARGET; use --every "1 minute" to keep polling."""
    run_stream(
        spark,
        _FEED_JOBS[job](read_feed_stream(spark, inbox), target, buckets),
        checkpoint,
        every,
    )


@command
def watch_retimings(
    spark: SparkSession,
    bookings: str,
    inbox: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Append an alert to the directory TARGET for each leg in INBOX that reschedules a flight in BOOKINGS."""
    booked_df = stage(get_booked_departures(read_table(spark, bookings)))
    run_stream(
        spark,
        alert_on_retimed_legs(read_feed_stream(spark, inbox), booked_df, target),
        checkpoint,
        every,
    )


@command
def watch_agent_files(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Append each new CSV file in FOLDER to the all-string master table in the directory TARGET."""
    run_stream(spark, append_agent_files(spark, folder, target), checkpoint, every)


@command
def query(
    spark: SparkSession,
    name: Literal[*find_queries()],
    data_dir: str,
    target: str | None = None,
) -> None:
    """Run a named job or report on the standard tables in DATA_DIR; show its first rows or write it to --target."""
    result = find_queries()[name](spark, data_dir)
    if target is None:
        result.show()
    else:
        _log_row_count(target, replace_table(result, target))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On a :class:`JobError`, log the message without a traceback and return exit code 1."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _COMMANDS[options.pop("command")](get_session(options.pop("master")), **options)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def _log_row_count(name: str, table: DataFrame) -> None:
    log.info("%s now has %d rows", name, table.count())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="legwork", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if not that of the Spark configuration"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(
            inspect.signature(function, eval_str=True).parameters.values()
        )[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    type_args = typing.get_args(parameter.annotation)
    if annotation is bool:
        kwargs = {"action": "store_true"}
    elif typing.get_origin(annotation) is Literal:
        kwargs = {
            "choices": type_args,
            "metavar": parameter.name.upper(),
            "help": ", ".join(type_args),
        }
    else:
        kwargs = {
            "type": type_args[0] if type_args else annotation,
            "metavar": parameter.name.upper(),
        }
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", default=parameter.default, **kwargs
        )
