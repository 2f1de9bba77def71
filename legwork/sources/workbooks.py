"""Read the first sheet of an Office Open XML workbook as text, one row at a time."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_ROW_NUMBERS = range(2**32)


def read_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row of the first sheet as its row number and its non-empty cells keyed by column number.

    Text is unchanged. Dates become ``yyyy-MM-dd HH:mm:ss``, other numbers their shortest plain
    decimal, booleans ``True`` or ``False``, and formulas their cached result. Error cells are treated as empty.
    """
    archive = ZipFile(io.BytesIO(content))
    workbook_path = _read_relationships(archive, "").get(
        "officeDocument", "xl/workbook.xml"
    )
    workbook = fromstring(archive.read(workbook_path))
    parts = _read_relationships(archive, workbook_path)
    is_1904 = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.iterfind("{*}workbookPr")
    )
    string_items = (
        _iter_elements(archive, parts["sharedStrings"], "si")
        if "sharedStrings" in parts
        else ()
    )
    shared_strings = dict(enumerate(map(_extract_text, string_items)))
    date_styles = (
        _find_date_styles(fromstring(archive.read(parts["styles"])))
        if "styles" in parts
        else set()
    )

    def format_cell(cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.iterfind("{*}is")))
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return shared_strings[int(value)]
        if cell_type == "b":
            return str(value in ("1", "true"))
        if cell_type == "d":
            return _format_timestamp(
                datetime.fromisoformat(value) + timedelta(milliseconds=500)
            )
        if cell_type == "n":
            return (
                int(cell.get("s", 0)) in date_styles
                and _date(value, is_1904)
                or _format_number(value)
            )
        return _unescape(value)

    row_number = 0
    (sheet_rel_id,) = (
        value
        for name, value in workbook.find("{*}sheets/{*}sheet").items()
        if name.endswith("}id")
    )
    for row in _iter_elements(archive, parts[sheet_rel_id], "row"):
        row_number = int(row.get("r", row_number + 1))
        column_number = 0
        cells = {}
        if row_number not in _ROW_NUMBERS:
            raise ValueError(f"impossible row number {row_number}")
        for cell in row.iterfind("{*}c"):
            column_number = _column_number(cell.get("r", "")) or column_number + 1
            if text := format_cell(cell):
                cells[column_number] = text
        yield row_number, cells


def _read_relationships(archive: ZipFile, source_part: str) -> dict[str, str]:
    """Return the paths of the parts that ``source_part`` references, keyed by both relationship ID and type."""
    base_dir, name = posixpath.split(source_part)
    rels_path = posixpath.join(base_dir, "_rels", f"{name}.rels")
    parts = {}
    for rel in (
        fromstring(archive.read(rels_path)) if rels_path in archive.namelist() else ()
    ):
        path = posixpath.normpath(posixpath.join(base_dir, rel.get("Target"))).lstrip(
            "/"
        )
        if path in archive.namelist():
            parts[rel.get("Id")] = parts[posixpath.basename(rel.get("Type"))] = path
    return parts


def _iter_elements(archive: ZipFile, path: str, tag: str) -> Iterator[Element]:
    """Yield the elements matching ``tag`` without loading the whole XML part into memory."""
    with archive.open(path) as part:
        for _, element in iterparse(part):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_text(item: Element) -> str:
    return "".join(
        _unescape(run.text or "")
        for path in ("{*}t", "{*}r/{*}t")
        for run in item.iterfind(path)
    )


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _find_date_styles(styles: Element) -> set[int]:
    """Return the indices of the cell styles that use a date or time format."""
    is_date_format = dict.fromkeys(_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.get("numFmtId"))] = bool(
            re.search("(?i)[ymdhs]", format_code)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        style_index
        for style_index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _date(serial: str, is_1904: bool) -> str | None:
    """Format an Excel serial date, or return None if out of range. The 1900 system treats 1900 as a leap year."""
    days = Decimal(serial)
    epoch = (
        datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 31 if days < 60 else 30)
    )
    try:
        return _format_timestamp(
            epoch
            + timedelta(seconds=int((days * 86_400).to_integral_value(ROUND_HALF_UP)))
        )
    except OverflowError:
        return None


def _format_timestamp(timestamp: datetime) -> str:
    return timestamp.replace(tzinfo=None).isoformat(" ", "seconds")


def _format_number(value: str) -> str:
    return format(Decimal(repr(float(value) + 0)).normalize(), "f")


def _column_number(cell_ref: str) -> int:
    return reduce(
        lambda acc, letter: 26 * acc + ord(letter) - ord("A") + 1,
        cell_ref.rstrip("0123456789"),
        0,
    )
