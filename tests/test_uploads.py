"""Tests for loading workbooks and multi-line CSV files. The data is synthetic, and some is deliberately malformed."""

from __future__ import annotations

import csv
import io
from zipfile import ZIP_BZIP2, ZIP_DEFLATED, ZIP_LZMA, ZipFile

import pytest

from legwork.errors import MissingInputError
from legwork.plans import uploads
from legwork.sources.tables import read_input, create_local_df
from legwork.sources.workbooks import read_first_sheet
from tests.support import records, collect_sorted_tuples

HEADER_ROW_XML = '<row r="1"><c r="B1" t="s"><v>0</v></c><c t="str"><v>Fare</v></c><c t="s"><v>0</v></c></row>'


def workbook(rows_xml: str, workbook_properties: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet is stored second in the archive."""
    relationships = {"a": ("worksheet", "one.xml"), "b": ("worksheet", "/xl/two.xml")}
    relationships |= {
        "c": ("sharedStrings", "strings.xml"),
        "d": ("styles", "styles.xml"),
    }
    parts = {
        "workbook.xml": f'<workbookPr {workbook_properties}/><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets>',
        "_rels/workbook.xml.rels": "".join(
            f'<Relationship Id="{rel_id}" Type="types/{rel_type}" Target="{path}"/>'
            for rel_id, (rel_type, path) in relationships.items()
        ),
        "one.xml": '<sheetData><row r="2"><c><v>1</v></c></row></sheetData>',
        "two.xml": f"<sheetData>{rows_xml}</sheetData>",
        "strings.xml": "<si><t>Pax Name</t></si><si><r><t> A_x000D_\n</t></r><r><t>B</t></r><rPh><t>x</t></rPh></si>",
        "styles.xml": '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, body in parts.items():
            archive.writestr(
                f"xl/{name}", f'<root xmlns="main" xmlns:r="links">{body}</root>'
            )
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("cell", "settings", "text"),
    [
        ('<c t="s"><v>1</v></c>', "", " A\r\nB"),
        ('<c t="inlineStr"><is><t>007</t></is></c>', "", "007"),
        ('<c s="1"><v>45360.333333</v></c>', "", "2024-03-09 08:00:00"),
        ('<c s="2"><v>43898</v></c>', 'date1904="1"', "2024-03-09 00:00:00"),
        ('<c s="2"><v>59</v></c>', "", "1900-02-28 00:00:00"),
        ('<c s="3"><v>1.234567890123E12</v></c>', "", "1234567890123"),
        ("<c><f>1/10</f><v>0.10000000000000001</v></c>", "", "0.1"),
        ('<c t="b"><v>0</v></c>', "", "False"),
        ('<c t="e"><v>#N/A</v></c>', "", None),
        ('<c s="1"/>', "", None),
    ],
)
def test_reads_cells_as_text(cell, settings, text):
    ((row_number, cells),) = read_first_sheet(workbook(f"<row>{cell}</row>", settings))
    assert (row_number, cells.get(1)) == (1, text)


def test_combines_workbooks_and_logs_corrupt_files(spark, tmp_path, table_name, caplog):
    rows_xml = '<row r="3"><c r="B3"><v>1</v></c><c><v>2</v></c><c><v>3</v></c></row><row/><row><c><v>4</v></c></row>'
    files = {
        "_a b.xlsx": workbook(HEADER_ROW_XML + rows_xml),
        "cut.xlsx": workbook(f"{HEADER_ROW_XML}{rows_xml * 999}<row>"),
        "~$lock.xlsx": b"",
    }
    for name, content in (files | {"other.XLSX": files["_a b.xlsx"]}).items():
        (tmp_path / name).write_bytes(content)
    loaded_df = uploads.load_workbooks(
        uploads.read_upload_folder(spark, str(tmp_path), ".xlsx"), table_name
    )
    expected = [(3, "1", "2", "_a b.xlsx"), (5, None, None, "_a b.xlsx")]
    assert (
        collect_sorted_tuples(loaded_df, "row_no", "pax_name", "Fare", "source_file")
        == expected
    )
    assert "cut.xlsx" in caplog.text and "~$lock.xlsx" in caplog.text


def test_corrupt_workbooks_do_not_block_valid_ones(spark, tmp_path):
    valid_workbook = workbook(f'{HEADER_ROW_XML}<row><c r="B2"><v>1</v></c></row>')
    compression_offset = valid_workbook.index(b"PK\x01\x02") + 10
    contents = [
        valid_workbook,
        *(
            valid_workbook[:compression_offset]
            + bytes([wrong_method])
            + valid_workbook[compression_offset + 1 :]
            for wrong_method in (ZIP_DEFLATED, ZIP_BZIP2, ZIP_LZMA, 99)
        ),
        workbook(f'{HEADER_ROW_XML}<row r="{2**64}"><c><v>1</v></c></row>'),
        workbook(f'{HEADER_ROW_XML}<row><c t="s"><v>-1</v></c></row>'),
    ]
    rows = [(file_id, "a.xlsx", content) for file_id, content in enumerate(contents)]
    files_df = create_local_df(
        spark, rows, "file_id long, file_name string, content binary"
    )
    assert collect_sorted_tuples(
        uploads.load_workbooks(files_df, f"{tmp_path}/sheets"),
        "file_id",
        "row_no",
        "pax_name",
    ) == [(0, 2, "1")]


def test_preserves_multiline_records_and_quarantines_malformed_ones(spark, tmp_path):
    text = '\N{BYTE ORDER MARK}"Pax Name";Fare\r\n"A;\r\n\n""B""";1"\r\n\r\n"";x\ry\n"C"D";2\nshort\n"open;3\nE;4\n'
    (tmp_path / "a 50%.csv").write_bytes(text.encode())
    (tmp_path / "b.csv").write_bytes(b"Pax Name\n\xff")
    files_df = uploads.read_upload_folder(spark, str(tmp_path), ".csv")
    result = uploads.load_exports(
        files_df, f"{tmp_path}/records", f"{tmp_path}/quarantine"
    )
    assert collect_sorted_tuples(
        result.loaded, "file_id", "record_no", "pax_name", "Fare"
    ) == [
        (1, 1, 'A;\r\n\n"B"', '1"'),
        (1, 2, None, "x\ry"),
        (2, 1, "\N{REPLACEMENT CHARACTER}", None),
    ]
    assert collect_sorted_tuples(
        result.quarantined, "record_no", "outcome", "raw_text"
    ) == [
        (3, "broken_quoting", '"C"D";2'),
        (4, "field_count", "short"),
        (5, "broken_quoting", '"open;3\nE;4\n'),
    ]
    assert collect_sorted_tuples(result.report()) == [
        ("a 50%.csv", 1, 2, 3),
        ("b.csv", 2, 1, 0),
    ]
    with pytest.raises(MissingInputError):
        uploads.load_workbooks(files_df, f"{tmp_path}/sheets")


def test_sample_exports_match_python_csv_reader(spark, sample_dir):
    records_by_key = {
        (row["file_id"], row["record_no"]): row
        for row in records(uploads.load_multiline_exports(spark, sample_dir))
    }
    assert sum(
        row["outcome"] == "loaded" for row in records_by_key.values()
    ) > 0.9 * len(records_by_key)
    for upload in records(
        read_input(spark, sample_dir, "agent_exports").where("file_name LIKE '%.csv'")
    ):
        text = upload["content"].decode("utf-8-sig", "replace")
        delimiter = max(",;\t|", key=text.partition("\n")[0].count)
        rows = list(
            filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=delimiter))
        )
        for record_number, fields in enumerate(rows[1:], start=1):
            row = records_by_key.pop((upload["file_id"], record_number))
            if row["outcome"] == "loaded":
                assert row["pax_name"] == (
                    dict(zip(rows[0], fields, strict=True)).get("Pax Name") or None
                )
    assert not records_by_key


def test_loads_ticket_rows_from_sample_workbooks(spark, sample_dir):
    rows = records(uploads.load_agent_workbooks(spark, sample_dir))
    assert len({(row["file_id"], row["row_no"]) for row in rows}) == len(rows) > 100
    assert sum("2023" <= (row["s1_date"] or "") < "2026" for row in rows) > 0.85 * len(
        rows
    )
