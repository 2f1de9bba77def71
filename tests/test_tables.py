"""Tests for table reads, writes and updates, and for the staging workspace."""

from __future__ import annotations

import itertools
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from legwork import workspace
from legwork.errors import MissingInputError, TargetMismatchError
from legwork.filesystem import FileSystem, strip_scheme
from legwork.session import session_settings
from legwork.sinks import keyed, tables
from legwork.sinks.batches import BATCH, read_batches, write_batch
from legwork.sinks.keyed import KeyedTable
from legwork.sinks.tables import (
    append_by_name,
    create_empty_table,
    create_table,
    delete_where,
    replace_table,
)
from legwork.sources.tables import read_table, create_local_df, temporary_view
from tests.support import list_parquet_files, count_shuffled_rows, collect_sorted_tuples

SCHEMA = "key string, value bigint"


@pytest.fixture
def rows(spark):
    return create_local_df(spark, [("a", 1), ("b", 2), (None, None)], SCHEMA)


def test_replace_table_overwrites_existing_rows(spark, rows, table_name):
    replace_table(rows, table_name)
    assert collect_sorted_tuples(
        replace_table(rows.where("value = 1"), table_name)
    ) == [("a", 1)]
    assert collect_sorted_tuples(read_table(spark, table_name)) == [("a", 1)]


def test_create_table_never_overwrites(spark, rows, table_name):
    create_table(rows, table_name)
    with pytest.raises(AnalysisException):
        create_table(rows.limit(0), table_name)
    assert read_table(spark, table_name).count() == 3


def test_append_resolves_columns_by_name(spark, table_name):
    create_empty_table(spark, table_name, "first string, second string, third bigint")
    assert collect_sorted_tuples(
        append_by_name(spark.sql("SELECT 3 AS third, '1' AS first"), table_name)
    ) == [("1", None, 3)]
    with pytest.raises(TargetMismatchError, match="fourth"):
        append_by_name(spark.sql("SELECT 4 AS fourth"), table_name)


def test_delete_keeps_rows_where_predicate_is_null(spark, rows, table_name):
    replace_table(rows, table_name)
    assert collect_sorted_tuples(
        delete_where(spark, table_name, F.col("value") == 1)
    ) == [("b", 2), (None, None)]


def test_rewriting_batch_overwrites_its_partition(spark, rows, table_name):
    create_empty_table(spark, table_name, f"{SCHEMA}, {BATCH} int", [BATCH])
    for batch_id, key in [(1, "a"), (2, "a"), (2, "b")]:
        write_batch(
            rows.where(F.col("key") == key).select("value", "key"), table_name, batch_id
        )
    assert collect_sorted_tuples(read_batches(spark, table_name, rows.schema)) == [
        ("a", 1),
        ("b", 2),
    ]
    assert [
        read_batches(spark, table_name, rows.schema, batch_id).count()
        for batch_id in (2, 3)
    ] == [1, 0]


def test_reading_missing_table_raises(spark, table_name):
    with pytest.raises(MissingInputError, match="not found"):
        read_table(spark, table_name)


def test_files_use_zstd_compression(rows, tmp_path):
    replace_table(rows.coalesce(1), f"{tmp_path}/table")
    (file,) = list_parquet_files(tmp_path)
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_replace_table_rejects_non_table_paths(rows, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(TargetMismatchError, match="notes.txt"):
            replace_table(rows, str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_replace_table_rejects_overwriting_its_source(rows, tmp_path):
    table_path = f"{tmp_path}/my table"
    source_df = replace_table(rows, table_path)
    with pytest.raises(TargetMismatchError, match="read from it"):
        replace_table(source_df.where("value = 1"), table_path)
    assert source_df.count() == 3


def inject_failure_at_step(patch, step: int, *methods: tuple[object, str]) -> None:
    """Patch ``methods`` to raise InterruptedError on call ``step``, counted from zero across all of them."""
    call_counter = itertools.count()

    def wrap_with_failure(original):
        def wrapper(*args, **kwargs):
            if next(call_counter) == step:
                raise InterruptedError
            return original(*args, **kwargs)

        return wrapper

    for owner, name in methods:
        patch.setattr(owner, name, wrap_with_failure(getattr(owner, name)))


def test_failed_delete_preserves_all_rows(spark, rows, table_name, monkeypatch):
    replace_table(rows, table_name)
    for step in range(3):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_failure_at_step(patch, step, (tables, "_write"), (tables, "_rename"))
            delete_where(spark, table_name, F.col("value") == 1)
        assert collect_sorted_tuples(
            read_table(spark, table_name)
        ) == collect_sorted_tuples(rows)


def test_delete_backs_up_previous_version(spark, rows, tmp_path):
    replace_table(rows, f"{tmp_path}/table")
    delete_where(spark, f"{tmp_path}/table", F.lit(True))
    (backup_path,) = tmp_path.glob("table_before_*")
    assert collect_sorted_tuples(
        read_table(spark, str(backup_path))
    ) == collect_sorted_tuples(rows)


def test_keyed_update_writes_only_affected_rows(spark, tmp_path):
    df = spark.range(10_000).selectExpr("nullif(string(id), '0') AS key", "id AS value")
    KeyedTable.create(df, str(tmp_path), ["key"], buckets=64)
    files_before = list_parquet_files(tmp_path)

    table = KeyedTable.open(spark, str(tmp_path), ["key"])
    affected_df = df.where("value < 300")
    table.replace_keys(
        affected_df.select("key"),
        affected_df.where("value < 299").withColumn("value", F.lit(-1)),
    )
    assert files_before < list_parquet_files(tmp_path)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(tmp_path) - files_before
        )
        == 300 + 299
    )
    assert collect_sorted_tuples(table.read(), "value") == [
        (value,) for value in (*[-1] * 299, *range(300, 10_000))
    ]
    assert collect_sorted_tuples(
        table.rows_of(df.where("value IN (0, 299, 300)").select("key"))
    ) == [("300", 300), (None, -1)]


def test_update_too_large_to_broadcast_does_not_shuffle_unaffected_rows(
    spark, tmp_path
):
    df = spark.range(10_000).selectExpr("nullif(string(id), '0') AS key", "id AS value")
    table = KeyedTable.create(df, str(tmp_path), ["key"], buckets=2)
    affected_df = df.where("value < 300")
    table.replace_keys(
        affected_df.select("key"),
        affected_df.where("value < 299").withColumn("value", F.lit(-1)),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        full_df = table.read()
        lookup_df = table.rows_of(df.where("value <= 300").select("key"))
        assert collect_sorted_tuples(full_df, "value") == [
            (value,) for value in (*[-1] * 299, *range(300, 10_000))
        ]
        assert collect_sorted_tuples(lookup_df, "value") == [*[(-1,)] * 299, (300,)]
        assert 0 < count_shuffled_rows(full_df, "value") < 400
        assert 0 < count_shuffled_rows(lookup_df, "value") < 700


def test_merge_does_not_stage_keys_or_result(spark, rows, tmp_path):
    table = KeyedTable.create(rows, str(tmp_path), ["key"], buckets=2)
    updates_df = create_local_df(
        spark, [("a", 5), ("a", 5), (None, 6), ("", 7)], SCHEMA
    )
    keys = table.keys_in(updates_df)
    shared_dir = Path(strip_scheme(workspace.get_shared_dir(spark)))
    files_before = list_parquet_files(shared_dir)
    merged_df = table.merge(
        updates_df, lambda combined_df: combined_df.distinct(), keys
    )
    assert list_parquet_files(shared_dir) == files_before
    assert collect_sorted_tuples(merged_df) == [
        ("", 7),
        ("a", 1),
        ("a", 5),
        (None, 6),
        (None, None),
    ]
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        merged_df.union(rows.where("key = 'b'"))
    )


@pytest.mark.usefixtures("no_broadcast_joins")
def test_lookup_matches_keys_of_narrower_type(spark, rows, tmp_path):
    table = KeyedTable.create(rows, str(tmp_path), ["value"], buckets=1)
    assert collect_sorted_tuples(
        table.rows_of(create_local_df(spark, [(2,), (None,)], "value int"))
    ) == [("b", 2), (None, None)]


def test_keyed_table_loses_no_data_on_failure_at_any_step(
    spark, rows, tmp_path, monkeypatch
):
    updates_df = create_local_df(spark, [("a", 5), ("c", 6)], SCHEMA)
    table_path = str(tmp_path)
    updated_rows = [("a", 5), ("b", 2), ("c", 6), (None, None)]

    def open_table() -> KeyedTable:
        return KeyedTable.open_or_start(
            spark, table_path, ["key"], rows.schema, buckets=2
        )

    operations = [
        (open_table, 2, None, []),
        (
            lambda: KeyedTable.create(rows, table_path, ["key"], buckets=2),
            3,
            [],
            collect_sorted_tuples(rows),
        ),
        (
            lambda: open_table().replace_keys(updates_df.select("key"), updates_df),
            4,
            collect_sorted_tuples(rows),
            updated_rows,
        ),
        (lambda: open_table().compact(), 3, updated_rows, updated_rows),
    ]
    for operation, num_steps, rows_before, rows_after in operations:
        for step in range(num_steps):
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                inject_failure_at_step(
                    patch,
                    step,
                    (DataFrameWriter, "parquet"),
                    (FileSystem, "write"),
                    (FileSystem, "move"),
                )
                operation()
            assert (
                rows_before is None
                or collect_sorted_tuples(open_table().read()) == rows_before
            )
        operation()
        assert collect_sorted_tuples(open_table().read()) == rows_after


def test_compacts_small_segments_without_rewriting_base(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_SEGMENTS", 3)
    df = spark.range(20_000).selectExpr("string(id) AS key", "id AS value")
    table = KeyedTable.create(df, str(tmp_path), ["key"], buckets=1)
    base_files = set(table.read().inputFiles())
    for i in range(5):
        affected_df = df.where(F.col("value").between(i, i + 1))
        table.replace_keys(
            affected_df.select("key"), affected_df.where(F.col("value") > i)
        )
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= 5
        and table.unused_folders()
    )
    assert collect_sorted_tuples(table.read(), "value") == [
        (value,) for value in range(5, 20_000)
    ]


def test_working_namespace_is_dropped_on_exit(spark, rows):
    with workspace.working_namespace(spark, "test") as namespace:
        create_table(rows, f"{namespace}.kept")
    assert not spark.catalog.databaseExists(namespace)


def test_empty_keyed_table_preserves_schema_and_bucket_count(spark, rows, tmp_path):
    KeyedTable.create(rows.limit(0), str(tmp_path), ["key"], buckets=7)
    assert KeyedTable.open(spark, str(tmp_path), ["key"]).read().schema == rows.schema
    assert (
        KeyedTable.open_or_start(
            spark, str(tmp_path), ["key"], rows.schema, buckets=3
        ).buckets
        == 7
    )


def test_keyed_table_rejects_incompatible_target(spark, rows, tmp_path):
    plain_path = f"{tmp_path}/plain"
    keyed_path = f"{tmp_path}/keyed"
    replace_table(rows, plain_path)
    KeyedTable.create(rows, keyed_path, ["key"], buckets=2)
    files_before = list_parquet_files(tmp_path)
    for table_path, key_columns, df in [
        (plain_path, ["key"], rows),
        (keyed_path, ["value"], rows),
        (keyed_path, ["key"], rows.drop("value")),
    ]:
        with pytest.raises(TargetMismatchError):
            KeyedTable.open_or_start(
                spark, table_path, key_columns, df.schema, buckets=2
            )
    assert list_parquet_files(tmp_path) == files_before


def test_temporary_view_is_dropped_on_exit(spark, rows):
    with temporary_view(rows) as view_name:
        count_df = spark.sql(f"SELECT count(*) FROM {view_name}")
    assert not spark.catalog.tableExists(view_name)
    assert count_df.first()[0] == 3


def test_staging_uses_shared_dir_and_cleans_up_short_lived_tables(spark, rows):
    retained_file = Path(strip_scheme(workspace.stage(rows).inputFiles()[0]))
    with workspace.short_lived_folders():
        temp_file = Path(strip_scheme(workspace.stage(rows).inputFiles()[0]))
        assert temp_file.exists()
    assert retained_file.exists() and not temp_file.exists()
    assert retained_file.is_relative_to(strip_scheme(workspace.get_shared_dir(spark)))


def test_cluster_requires_configured_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
    settings = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        workspace.get_shared_dir(
            SimpleNamespace(sparkContext=spark_context, conf=settings)
        )
        == "hdfs:///shared"
    )
