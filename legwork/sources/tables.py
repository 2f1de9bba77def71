"""Read tables by name. A name containing a slash is a Parquet path; any other is a catalog table."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from legwork.errors import MissingInputError


def is_path(name: str) -> bool:
    return "/" in name


def read_table(
    spark: SparkSession, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the table ``name``. Passing ``schema`` selects its columns and skips schema inference."""
    try:
        if is_path(name):
            df = (spark.read if schema is None else spark.read.schema(schema)).parquet(
                name
            )
        else:
            df = spark.table(name)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise MissingInputError(f"table not found: {name}") from error
        raise
    return df if schema is None or df.columns == schema.names else df.to(schema)


def resolve_input_name(data_dir: str, table_name: str) -> str:
    """Return the path of a standard input table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard input table from ``data_dir``."""
    return read_table(spark, resolve_input_name(data_dir, table_name))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local tuples, using Arrow to avoid starting Python workers on the executors."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def temporary_view(rows: DataFrame) -> Iterator[str]:
    """Register ``rows`` as a temporary view, yield its name and drop it on exit."""
    view_name = f"legwork_view_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)
