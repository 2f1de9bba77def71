"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from legwork.layout import BOOKING, Layout
from legwork.operators import trips_sql as sql
from legwork.sinks.keyed import KeyedTable
from legwork.sources.tables import create_local_df


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def wide_row(*legs: tuple, layout: Layout = BOOKING, **cells) -> dict:
    """Build a wide row from legs ``(flight, departure[, origin, destination])``; ``None`` leaves a slot unused."""
    row = {layout.passenger[0]: "REF001", "pax_name": "DOE/ALEX"}
    for slot, leg in enumerate(legs):
        columns = (
            layout.flights[slot],
            layout.departures[slot],
            layout.airports[slot],
            layout.airports[slot + 1],
        )
        row.update(zip(columns, leg or ()))
    return row | cells


def build_source_schema(layout: Layout = BOOKING) -> StructType:
    return StructType(
        [StructField("src_row", LongType()), *layout.schema(StringType())]
    )


def create_wide_df(
    spark: SparkSession,
    *rows: dict,
    layout: Layout = BOOKING,
    schema: StructType | None = None,
) -> DataFrame:
    """Create a DataFrame from wide rows. ``src_row`` defaults to the row's 1-based position."""
    schema = schema or build_source_schema(layout)
    rows_with_ids = [
        {"src_row": row_id} | row for row_id, row in enumerate(rows, start=1)
    ]
    return create_local_df(
        spark,
        [[row.get(name) for name in schema.names] for row in rows_with_ids],
        schema,
    )


def records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def collect_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = [tuple(row[name] for name in columns or row) for row in records(table)]
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column function and return a mapping from each input value to its result."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return {
        row["value"]: row["result"]
        for row in records(df.withColumn("result", function(df.value)))
    }


def collect_flights_per_row(df: DataFrame, layout: Layout = BOOKING) -> list[list[str]]:
    """Collect the non-null flights of each wide row in slot order, then sort the rows."""
    return sorted(
        [flight for flight in row if flight is not None]
        for row in collect_sorted_tuples(df, *layout.flights)
    )


def list_parquet_files(directory: Path) -> set[Path]:
    """List the Parquet files under a directory recursively. Every write generates new file names."""
    return set(directory.rglob("part-*.parquet"))


def read_target(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's output directory as either a keyed table or plain Parquet."""
    return (
        KeyedTable.open(spark, path).read()
        if Path(path, "_versions").exists()
        else spark.read.parquet(path)
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def compute_exact_gaps(data_dir: str, table_name: str) -> list[float]:
    """Return the sorted gaps, in hours, between each passenger's departures in ``bookings`` or ``agent_tickets``."""
    legs = (
        sql.assign_trip_numbers(sql.DEDUPED_LEGS, "departure")
        if table_name == "bookings"
        else sql.assign_agent_trip_numbers()
    )
    hours_expr = "(epoch_us(departure) - epoch_us(previous_departure)) / 1e6 / 3600"
    gaps = run_sql(
        data_dir,
        f"SELECT {hours_expr} AS hours FROM ({legs}) WHERE previous_departure IS NOT NULL",
    )
    return sorted(gaps["hours"].to_pylist())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    for got, wanted in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"\n     got {got}\nexpected {wanted}"
    assert actual.num_rows == expected.num_rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the records written by shuffles whose schema includes ``column``."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def count_rows_read(
    spark: SparkSession, monkeypatch, root_path: str | Path
) -> Accumulator:
    """Count rows read, including rescans, from Parquet tables at or under ``root_path`` opened after this call."""
    rows_read = spark.sparkContext.accumulator(0)
    original_parquet = DataFrameReader.parquet

    def count_row() -> bool:
        rows_read.add(1)
        return True

    def read_and_count(reader: DataFrameReader, path: str, **options) -> DataFrame:
        df = original_parquet(reader, path, **options)
        return (
            df.where(F.udf(count_row, "boolean").asNondeterministic()())
            if str(root_path) in path
            else df
        )

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count)
    return rows_read


def _is_close(got, wanted) -> bool:
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return (
        math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else got == wanted
    )


def _sort_key(value) -> tuple:
    if value is None:
        return (True,)
    if isinstance(value, float):
        return False, round(value, 6)
    return False, repr(value) if isinstance(value, list | dict) else value


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "nested" if pa.types.is_nested(field.type) else str(field.type))
        for field in table.schema
    ]
