"""Parse the first sheet of an XLSX file into cell strings. This runs inside Spark tasks.

The module imports nothing from the package, so it can be pickled by value and sent to executors.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator
from datetime import date, timedelta
from decimal import Decimal
from xml.etree.ElementTree import Element, ParseError, iterparse

import pyarrow as pa

ROWS_PER_PART = 1000
_ROWS_PER_BATCH = 10_000

# Exceptions raised by a corrupt archive, malformed XML or an invalid cell value. The bytes are
# already in memory, so an `OSError` never indicates a storage failure.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    OSError,
    EOFError,
    ParseError,
    LookupError,
    ValueError,
    ArithmeticError,
    RuntimeError,
)

# IDs of the built-in ECMA-376 number formats that display a date.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|[\\_*].')
_CHARACTER_ESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")


def _iter_elements(
    archive: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[Element]:
    if part is None:
        return
    suffix = "}" + tag
    with archive.open(part) as xml:
        for _, element in iterparse(xml):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of an OOXML part's relationships, keyed by both ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            path
        )
    return targets


def _unescape_text(text: str) -> str:
    if "_x" not in text:
        return text
    text = _CHARACTER_ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "ignore")


def _join_text_runs(item: Element, ns: str) -> str:
    runs = (run.findtext(ns + "t", "") for run in item.findall(ns + "r"))
    return _unescape_text(item.findtext(ns + "t", "") + "".join(runs))


def _is_date_format(format_code: str) -> bool:
    letters = set(_FORMAT_LITERALS.sub("", format_code.lower()))
    return bool(letters & set("dy")) or ("m" in letters and not letters & set("hs"))


def _read_date_styles(archive: zipfile.ZipFile, part: str | None) -> set[str]:
    for styles in _iter_elements(archive, part, "styleSheet"):
        is_date = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            is_date[custom_format.attrib["numFmtId"]] = _is_date_format(
                custom_format.get("formatCode", "")
            )
        format_ids = (
            style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_date.get(format_id)
        }
    return set()


def _format_number(value: str) -> str:
    if value.lstrip("+-").isdigit():
        return str(int(value))
    return format(Decimal(repr(float(value) + 0.0)).normalize(), "f")


def _format_serial_date(value: str, from_1904: bool) -> str:
    serial = float(value) // 1
    # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
    epoch = (
        date(1904, 1, 1) if from_1904 else date(1899, 12, 31 if 0 < serial < 60 else 30)
    )
    try:
        return (epoch + timedelta(days=serial)).isoformat()
    except OverflowError:
        return _format_number(value)


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield `(row_number, {column_number: text})` for each non-empty row; numbers are 1-based."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_path)
    sheets = [
        dict(sheet.attrib) for sheet in _iter_elements(archive, workbook_path, "sheet")
    ]
    (first_sheet_id,) = (
        value for name, value in sheets[0].items() if name.endswith("}id")
    )
    settings = _iter_elements(archive, workbook_path, "workbookPr")
    from_1904 = any(setting.get("date1904") in ("1", "true") for setting in settings)
    date_styles = _read_date_styles(archive, relationships.get("styles"))
    string_items = _iter_elements(archive, relationships.get("sharedStrings"), "si")
    shared_strings = [
        _join_text_runs(item, item.tag.removesuffix("si")) for item in string_items
    ]

    def read_cell_text(cell: Element, ns: str) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext(ns + "v")
        if cell_type == "inlineStr":
            return "".join(
                _join_text_runs(item, ns) for item in cell.findall(ns + "is")
            )
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return shared_strings[int(value)]
        if cell_type == "n":
            is_date = cell.get("s", "0") in date_styles
            return (
                _format_serial_date(value, from_1904)
                if is_date
                else _format_number(value)
            )
        if cell_type == "b":
            return str(value in ("1", "true"))
        return value.partition("T")[0] if cell_type == "d" else _unescape_text(value)

    row_number = 0
    for row in _iter_elements(archive, relationships[first_sheet_id], "row"):
        ns, row_number = row.tag.removesuffix("row"), int(row.get("r", row_number + 1))
        column, cells = 0, {}
        for cell in row.findall(ns + "c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if text := read_cell_text(cell, ns):
                cells[column] = text
        if cells:
            yield row_number, cells


def _parse_workbook_parts(
    content: bytes, rows_type: pa.DataType, wanted: Collection[str] | None
) -> tuple[dict[int, str], list[pa.Array]]:
    header, pruned_columns, parts, rows = {}, [], [], []
    for row_number, cells in iter_first_sheet_rows(content):
        if row_number == 1:
            header = cells
            names = {
                column: text.lower().replace(" ", "_")
                for column, text in header.items()
            }
            pruned_columns = [
                column
                for column, name in names.items()
                if wanted and name not in wanted
            ]
        else:
            for column in pruned_columns:
                cells.pop(column, None)
            rows.append((row_number, cells))
        if len(rows) == ROWS_PER_PART:
            parts.append(pa.array([rows], rows_type))
            rows = []
    return header, [*parts, pa.array([rows], rows_type)]


def _decode_file(
    file: dict, schema: pa.Schema, wanted: Collection[str] | None
) -> Iterator[pa.RecordBatch]:
    # Parse the whole sheet before yielding any part, so a corrupt file produces no data rows.
    rows_field = schema.field("rows")
    try:
        header, parts = _parse_workbook_parts(
            file.pop("content") or b"", rows_field.type, wanted
        )
        file |= {"header": header, "data_rows": sum(len(part.values) for part in parts)}
    except _CORRUPT_FILE_ERRORS as exc:
        parts = [pa.array([[]], rows_field.type)]
        file["error"] = f"{type(exc).__name__}: {exc}"
    metadata_schema = schema.remove(schema.get_field_index("rows"))
    for part_number, part in enumerate(parts):
        record = pa.RecordBatch.from_pylist(
            [file | {"part": part_number}], metadata_schema
        )
        yield record.append_column(rows_field, part)


def decode_files(
    files: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    wanted: Collection[str] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Decode batches of files into batches of parts; `rows` must be the last field of `schema`.

    If `wanted` lists column names, cells in all other columns are dropped.
    """
    buffer, buffered_rows = [], 0
    for batch in files:
        for index in range(batch.num_rows):
            for record in _decode_file(
                batch.slice(index, 1).to_pylist()[0], schema, wanted
            ):
                buffer.append(record)
                buffered_rows += len(record["rows"].values) + 1
                if buffered_rows >= _ROWS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
