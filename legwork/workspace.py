"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there and not held on executors, so losing an executor costs only
its running tasks. Every folder made here is new and lasts at most until the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from legwork.filesystem import FileSystem, TemporaryFolder
from legwork.session import session_settings

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_LOW_RESOURCE_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_scoped_temp_dirs: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    parent_dir = Path(tempfile.gettempdir()).resolve().as_uri()
    sc.setCheckpointDir(
        FileSystem(spark, parent_dir).make_temporary_folder(parent_dir, "legwork").path
    )
    return sc.getCheckpointDir()


def create_working_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty working directory and return its path."""
    parent_dir = get_shared_dir(spark)
    temp_dir = FileSystem(spark, parent_dir).make_temporary_folder(
        parent_dir, f"legwork-{purpose}"
    )
    _scoped_temp_dirs.get([]).append(temp_dir)
    return temp_dir.path


@contextmanager
def short_lived_folders() -> Iterator[None]:
    """On exit, remove the working directories created in a block or function. Its result must not read them."""
    temp_dirs: list[TemporaryFolder] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def generate_table_name(spark: SparkSession, purpose: str) -> str:
    """Return an unused path for a temporary table."""
    return f"{create_working_dir(spark, purpose)}/table"


@contextmanager
def working_namespace(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield an empty catalog namespace in a working directory, and drop it with its tables on exit."""
    namespace = f"legwork_{purpose}_{uuid.uuid4().hex}"
    work_dir = create_working_dir(spark, purpose)
    location = FileSystem(spark, work_dir).absolute(work_dir).replace("'", r"\'")
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{location}'")
    try:
        yield namespace
    finally:
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` to a temporary table and read it back, truncating the lineage."""
    spark = df.sparkSession
    table_path = generate_table_name(spark, "stage")
    df.write.partitionBy(*partition_by).parquet(table_path)
    return spark.read.schema(df.schema).parquet(table_path)


def staged_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to stage its result and release all other temporary storage.

    Shuffle files are deleted after each step, and the job's intermediate tables when the job
    ends, so a pipeline needs only as much disk as its largest job. Python workers receive rows
    in small Arrow batches.
    """

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        table_path = generate_table_name(spark, "result")
        with short_lived_folders(), session_settings(spark, _LOW_RESOURCE_CONFIG):
            result = job(df, *args, **kwargs)
            result.write.parquet(table_path)
        return spark.read.schema(result.schema).parquet(table_path)

    return wrapper
