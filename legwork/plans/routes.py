"""Build the route tables: wide rows with dates, ticket numbers and each leg's origin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legwork.operators.routes import (
    calendar_day_routes,
    elapsed_time_routes,
    whole_booking_routes,
)
from legwork.plans.jobs import JobResult, rebuild
from legwork.sources.tables import resolve_input_name
from legwork.workspace import generate_table_name

ROUTE_RULES = {
    "calendar_day": calendar_day_routes,
    "elapsed_time": elapsed_time_routes,
    "whole_booking": whole_booking_routes,
    "as_written": lambda rows: whole_booking_routes(rows, drop_padding=False),
}


def rebuild_routes(
    spark: SparkSession, source: str, target: str, rule_name: str
) -> JobResult:
    """Overwrite ``target`` with routes built from ``source`` using one of :data:`ROUTE_RULES`."""
    return rebuild(spark, source, target, ROUTE_RULES[rule_name])


def row_routes_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ``bookings`` row independently into routes where legs are more than one calendar day apart."""
    return rebuild_routes(
        spark,
        resolve_input_name(data_dir, "bookings"),
        generate_table_name(spark, "routes"),
        "calendar_day",
    ).table


def row_routes_by_elapsed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ``bookings`` row independently into routes by whole days elapsed between legs and at invalid dates."""
    return rebuild_routes(
        spark,
        resolve_input_name(data_dir, "bookings"),
        generate_table_name(spark, "routes"),
        "elapsed_time",
    ).table


def booking_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each ticket's legs in date order into one route per run of consecutive travel days in its booking."""
    return rebuild_routes(
        spark,
        resolve_input_name(data_dir, "bookings"),
        generate_table_name(spark, "routes"),
        "whole_booking",
    ).table


def booking_routes_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build booking-level routes with the raw source flight numbers, including zero padding."""
    return rebuild_routes(
        spark,
        resolve_input_name(data_dir, "bookings"),
        generate_table_name(spark, "routes"),
        "as_written",
    ).table
