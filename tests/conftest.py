"""Fixtures shared by all tests."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from legwork.operators.skew import MIN_HOT_ROWS_SETTING
from legwork.session import local_session, session_settings
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session with a DST time zone and Turkish locale to expose time zone or locale dependencies."""
    settings = {
        "spark.driver.extraJavaOptions": "-Duser.language=tr -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["folder", "catalog"])
def table_name(request, tmp_path) -> str:
    """Return an unused table name, parametrized over path-based and catalog tables."""
    return (
        f"{tmp_path}/table"
        if request.param == "folder"
        else f"table_{uuid.uuid4().hex}"
    )


@pytest.fixture
def split_hot_keys(spark):
    """Lower the hot key threshold so that small inputs exercise the blockwise and salted code paths."""
    with session_settings(spark, {MIN_HOT_ROWS_SETTING: "3"}):
        yield


@pytest.fixture
def no_broadcast_joins(spark):
    """Disable automatic broadcast joins so that small inputs use the same join strategies as large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def both_paths(request):
    """Run a test once with each key in a single task and once with hot keys split across tasks."""
    if request.param == "split keys":
        request.getfixturevalue("split_hot_keys")
