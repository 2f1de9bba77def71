"""A table partitioned by batch ID, where idempotent writes store each batch exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from legwork.filesystem import FileSystem
from legwork.sinks.tables import replace_partitions
from legwork.sources.tables import is_path, read_table, create_local_df

BATCH = "batch_no"


def write_batch(df: DataFrame, name: str, batch_id: int) -> None:
    """Write ``df`` to the table's partition for ``batch_id``, overwriting it if it already exists."""
    replace_partitions(df.withColumn(BATCH, F.lit(batch_id)), name, [BATCH])


def read_batches(
    spark: SparkSession, name: str, schema: StructType, batch_id: int | None = None
) -> DataFrame:
    """Read all batches, or only ``batch_id`` without listing the others. The result is empty before the first write."""
    if not is_path(name):
        df = read_table(spark, name)
        return (df if batch_id is None else df.where(F.col(BATCH) == batch_id)).to(
            schema
        )
    path = name if batch_id is None else f"{name}/{BATCH}={batch_id:d}"
    return (
        read_table(spark, path, schema)
        if FileSystem(spark, name).exists(path)
        else create_local_df(spark, [], schema)
    )
