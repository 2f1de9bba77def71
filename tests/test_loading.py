"""Tests for ingesting directories of files from disk. The data is synthetic, and some is deliberately malformed."""

from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path

import pytest

from legwork.errors import MissingInputError
from legwork.filesystem import strip_scheme
from legwork.plans import csv_tables
from legwork.plans.agent_files import load_agent_master, run_agent_chain
from legwork.session import session_settings
from legwork.sources import exports
from legwork.sources.drop_archive import restore_files
from legwork.sources.tables import create_local_df
from tests.support import at, collect_sorted_tuples


@pytest.fixture
def drop(tmp_path):
    """Return a function that writes files to a directory named with special characters and returns its path."""
    input_dir = tmp_path / "drop [1] 50%"
    input_dir.mkdir()

    def write_files(files: dict[str, str]) -> str:
        for name, content in files.items():
            (input_dir / name).parent.mkdir(exist_ok=True)
            (input_dir / name).write_text(content, encoding="utf-8", newline="")
        return str(input_dir)

    return write_files


@pytest.fixture
def namespace() -> str:
    return f"loaded_{uuid.uuid4().hex}"


def read_ordered_lines(spark, input_dir: str) -> list[str]:
    return [
        row.fields[0]
        for row in exports.Exports.read(spark, input_dir)
        .records()
        .orderBy("source_line")
        .collect()
    ]


def test_sanitizes_table_names():
    file_names = ["1st desk.csv", "hill.branch.v2.csv", "büro (1).csv"]
    assert [csv_tables.table_name_for(name) for name in file_names] == [
        "_1st_desk",
        "hill_branch_v2",
        "b_ro__1_",
    ]


def test_loads_tables_with_inferred_schema(spark, drop, namespace):
    header = "\N{BYTE ORDER MARK}Paid;Bags;Fare;Issue Date;At;Branch;branch\r\n"
    lines = [
        'TRUE;2;3;2024/3/9;2024-03-10 02:30;007;"a;""b"""',
        "",
        ";;1.5;;2024-03-10;7; ",
    ]
    input_dir = drop({"typed.csv": header + "\r\n".join(lines)})
    csv_tables.load_csv_tables(spark, input_dir, namespace)
    df = spark.table(f"{namespace}.typed")
    assert df.columns == [
        "Paid",
        "Bags",
        "Fare",
        "Issue Date",
        "At",
        "Branch",
        "branch_2",
    ]
    assert collect_sorted_tuples(df) == [
        (True, 2, 3.0, date(2024, 3, 9), at("2024-03-10 02:30"), "007", 'a;"b"'),
        (None, None, 1.5, None, at("2024-03-10"), "7", " "),
    ]


def test_skipped_files_create_no_table_and_do_not_block_other_files(
    spark, drop, namespace
):
    files = {
        "A.csv": "x,y\n1\n",
        "a.csv": "x\n1\n",
        "empty.csv": "",
        "quote.csv": 'x\n"1\n',
    }
    files |= {"other.txt": "x\n", ".csv": "x\n"}
    report_df = csv_tables.load_csv_tables(spark, drop(files), namespace)
    assert collect_sorted_tuples(report_df, "file_name", "outcome", "row_count") == [
        (".csv", "failed", None),
        ("A.csv", "malformed", None),
        ("a.csv", "loaded", 1),
        ("empty.csv", "no_header", None),
        ("quote.csv", "malformed", None),
    ]
    assert [table.name for table in spark.catalog.listTables(namespace)] == ["a"]


def test_existing_table_is_never_overwritten(spark, drop, namespace):
    csv_tables.load_csv_tables(spark, drop({"desk.csv": "x\nold\n"}), namespace)
    report_df = csv_tables.load_csv_tables(
        spark, drop({"desk.csv": "x\nnew\n"}), namespace
    )
    assert collect_sorted_tuples(report_df, "outcome") == [("name_taken",)]
    assert collect_sorted_tuples(spark.table(f"{namespace}.desk")) == [("old",)]


def test_directory_without_csv_files(spark, drop, namespace, tmp_path, caplog):
    input_dir = drop({"desk.csv.bak": "x\n1\n"})
    assert csv_tables.load_csv_tables(spark, input_dir, namespace).count() == 0
    assert "no .csv file" in caplog.text
    with pytest.raises(MissingInputError):
        load_agent_master(spark, input_dir, f"{tmp_path}/master")


@pytest.mark.parametrize("broadcast_limit", ["-1", "1m"])
def test_agent_master_unions_by_name_and_keeps_extra_columns(
    spark, drop, table_name, caplog, broadcast_limit
):
    files = {
        "one.csv": "Pax Name,Fare,Pax Name\n A ,01,B,extra\nC\n",
        "_two.csv": "pax_name|Pax Name\nlower|D\n",
    }
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        master_df = load_agent_master(spark, drop(files), table_name)
    assert "2 lines have broken quoting or another number of fields" in caplog.text
    assert {data_type for _, data_type in master_df.dtypes} == {"string"}
    assert collect_sorted_tuples(
        master_df, "pax_name", "Fare", "pax_name_2", "source_file"
    ) == [
        (" A ", "01", None, "one.csv"),
        ("C", None, None, "one.csv"),
        ("D", None, "lower", "_two.csv"),
    ]


def test_preserves_header_and_line_order_across_input_splits(spark, drop):
    lines = ["id", *map(str, range(3000, 0, -1))]
    input_dir = drop({"large.csv": "\n".join(["id", *lines])})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert read_ordered_lines(spark, input_dir) == lines


def test_reads_part_files_as_single_export(spark, drop):
    input_dir = drop({"large.csv/part-1": "b\nid\n", "large.csv/part-0": "id\nc\n"})
    assert read_ordered_lines(spark, input_dir) == ["c", "b", "id"]


def test_restored_files_match_archived_bytes(spark):
    files_df = create_local_df(
        spark,
        [("a b.csv", "x;y"), ("none.csv", None)],
        "file_name string, header_line string",
    )
    lines = [
        (7, "a b.csv", " é "),
        (-1, "a b.csv", ""),
        (3, "a b.csv", '"1";2'),
        (4, "unlisted.csv", "z"),
    ]
    lines = create_local_df(
        spark, lines, "line_id bigint, file_name string, line_text string"
    )
    restored_dir = Path(strip_scheme(restore_files(files_df, lines)))
    restored_contents = {
        file.name: file.read_bytes().decode() for file in restored_dir.glob("*.csv")
    }
    assert restored_contents == {"a b.csv": 'x;y\n\n"1";2\n é \n', "none.csv": ""}


def test_restores_lines_from_multiple_partitions_as_single_file(spark):
    files_df = create_local_df(
        spark, [("_large.csv", "id")], "file_name string, header_line string"
    )
    lines_df = spark.range(2000).selectExpr(
        "-id AS line_id", "'_large.csv' AS file_name", "string(id) AS line_text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        restored_dir = restore_files(files_df, lines_df)
    assert Path(strip_scheme(restored_dir), "_large.csv").is_file()
    assert read_ordered_lines(spark, restored_dir) == [
        str(number) for number in reversed(range(2000))
    ]


def test_restore_rejects_path_traversal(spark):
    files_df = create_local_df(
        spark, [("../outside.csv", "x")], "file_name string, header_line string"
    )
    with pytest.raises(ValueError, match="not a file name"):
        restore_files(
            files_df,
            create_local_df(
                spark, [], "line_id bigint, file_name string, line_text string"
            ),
        )


def test_agent_chain_reports_stage_counts_and_is_idempotent(spark, drop, tmp_path):
    header = "Pax Name,S1FltNo,S1Date,S2FltNo,S2Date,Airport 1,Airport 2,Airport 3\n"
    connecting_line = (
        "DOE/ALEX,QX 01,2024-03-09 08:00,QX 02,2024-03-09 12:00,AAA,BBB,CCC\n"
    )
    voided_line = "ROE/SAM,VO,2024-03-09,QX3,2024-03-10,AAA,BBB,CCC\n"
    input_dir = drop(
        {
            "a.csv": header + connecting_line + voided_line,
            "b.csv": header + connecting_line.replace("QX", "ZT"),
        }
    )
    for _ in range(2):
        result = run_agent_chain(
            spark,
            input_dir,
            *(f"{tmp_path}/{name}" for name in ("master", "trips", "final")),
        )
        assert (
            result.loaded_rows,
            result.unvoided_rows,
            result.trip_rows,
            result.final_rows,
        ) == (3, 2, 1, 2)
    assert collect_sorted_tuples(result.table, "s1_flt_no", "airport1", "airport2") == [
        ("QX1", "AAA", "BBB"),
        ("QX2", "BBB", "CCC"),
    ]
