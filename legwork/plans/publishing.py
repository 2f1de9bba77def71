"""Hand the trip table out: one folder per month, or numbered pages."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from legwork.errors import InvalidOptionError
from legwork.functions.times import month_of
from legwork.layout import BOOKING
from legwork.operators.running import number_rows
from legwork.operators.trips import build_trips
from legwork.plans.trips import TRIP_SCHEMA
from legwork.rules import BOOKING_RULES
from legwork.sinks.tables import replace_partitions, replace_table
from legwork.sources.tables import read_input, read_table
from legwork.workspace import generate_table_name, short_lived_folders

MONTH = "departure_month"
PAGE_ROWS = 100_000

_START = BOOKING.departures[0]
_MONTHS_SCHEMA = StructType([*TRIP_SCHEMA, StructField(MONTH, StringType())])
_PAGES_SCHEMA = StructType(
    [
        StructField("row_no", LongType()),
        StructField("page_no", LongType()),
        *TRIP_SCHEMA,
    ]
)


def write_month_partitions(trips: DataFrame, target: str) -> DataFrame:
    """Overwrite ``target`` with ``trips``, partitioned by month of first departure, and return the written table."""
    return replace_table(_with_month(trips).hint("rebalance", MONTH), target, [MONTH])


def overwrite_month_partition(trips: DataFrame, target: str, month: str) -> None:
    """Overwrite one ``yyyy-MM`` partition with the ``trips`` starting that month; keep it as is if there are none."""
    if not re.fullmatch("[0-9]{4}-[0-9]{2}", month):
        raise InvalidOptionError(f"{month} is not a month of the form yyyy-MM")
    replace_partitions(
        _with_month(trips).where(F.col(MONTH) == month).hint("rebalance", MONTH),
        target,
        [MONTH],
    )


def read_month_partitions(spark: SparkSession, target: str) -> DataFrame:
    """Read the published trips; filtering on ``departure_month`` enables partition pruning."""
    return read_table(spark, target, _MONTHS_SCHEMA)


def compute_monthly_metrics(published_trips: DataFrame) -> DataFrame:
    """Return the trip count, written leg count, and earliest and latest trip start for each published month."""
    leg_count = sum(F.count(column) for column in BOOKING.flights)
    return published_trips.groupBy(MONTH).agg(
        F.count("*").alias("trips"),
        leg_count.alias("legs"),
        F.min(_START).alias("first_start"),
        F.max(_START).alias("last_start"),
    )


@short_lived_folders()
def write_pages(trips: DataFrame, target: str, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Number ``trips`` by start time, booking reference and name (nulls last) and write one sorted file per page."""
    if page_rows < 1:
        raise InvalidOptionError("a page must have at least one row")
    numbered_trips = number_rows(
        trips,
        [F.asc_nulls_last(column) for column in (_START, *BOOKING.passenger)],
        "row_no",
    )
    paginated_trips = numbered_trips.select(
        "row_no",
        F.expr(f"(row_no - 1) div {page_rows:d} + 1 AS page_no"),
        *BOOKING.columns,
    )
    return replace_table(
        paginated_trips.repartition("page_no").sortWithinPartitions(
            "page_no", "row_no"
        ),
        target,
        ["page_no"],
    )


def read_page(spark: SparkSession, target: str, offset: int, limit: int) -> DataFrame:
    """Read up to ``limit`` trips after the first ``offset``, in order; files outside that range are skipped."""
    pages = read_table(spark, target, _PAGES_SCHEMA)
    return pages.where(F.col("row_no").between(offset + 1, offset + limit)).orderBy(
        "row_no"
    )


def publish_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trips partitioned by month, rewrite the largest partition, and return monthly metrics."""
    target = generate_table_name(spark, "months")
    published_trips = write_month_partitions(
        build_trips(read_input(spark, data_dir, "bookings"), BOOKING_RULES), target
    )
    busiest_month = (
        published_trips.groupBy(MONTH).count().orderBy(F.desc("count"), MONTH).first()
    )
    if busiest_month is not None:
        overwrite_month_partition(
            published_trips.where(F.col(MONTH) == busiest_month[MONTH]),
            target,
            busiest_month[MONTH],
        )
    return compute_monthly_metrics(read_month_partitions(spark, target))


def export_trip_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all trips in a deterministic order and export them in pages of 100,000 rows."""
    return write_pages(
        build_trips(read_input(spark, data_dir, "bookings"), BOOKING_RULES),
        generate_table_name(spark, "pages"),
    )


def _with_month(trips: DataFrame) -> DataFrame:
    return trips.select(*BOOKING.columns, month_of(F.col(_START)).alias(MONTH))
