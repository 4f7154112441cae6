"""Build XLSX files for the tests."""

import io
import re
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _build_relationships_xml(*relationships: tuple[str, str]) -> str:
    entries = "".join(
        f'<Relationship Id="rId{n}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{entries}</Relationships>'


def build_xlsx_from_xml(
    rows: str,
    shared_strings: Sequence[str] = (),
    formats: Sequence[int | str] = (0,),
    from_1904: bool = False,
) -> bytes:
    """Build a workbook whose first worksheet contains the given row XML.

    `sheet1.xml` holds a dummy second worksheet, to catch readers that rely on file order.
    Style `n` uses `formats[n]`, either a built-in number format ID or a custom format code.
    """
    custom_formats = {
        164 + n: code for n, code in enumerate(formats) if isinstance(code, str)
    }
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode={quoteattr(custom_formats[n])}/>'
        for n in custom_formats
    )
    format_ids = (
        164 + n if isinstance(code, str) else code for n, code in enumerate(formats)
    )
    styles_xml = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in format_ids)
    strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    sheet_template = (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{{}}</sheetData></worksheet>'
    )
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("worksheet", "worksheets/sheet1.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/><sheets><sheet name="Data" r:id="rId0"/>'
        '<sheet name="Notes" r:id="rId1"/></sheets></workbook>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>{formats_xml}</numFmts><cellStyleXfs>'
        f'<xf numFmtId="14"/></cellStyleXfs><cellXfs>{styles_xml}</cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": sheet_template.format(
            '<row r="1"><c r="A1"><v>404</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": sheet_template.format(rows),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_xlsx_from_texts(
    rows: Sequence[Sequence[str | None]], inline: bool = False
) -> bytes:
    """Build a workbook of text cells, using either inline or shared strings."""
    shared_strings: list[str] = []

    def build_cell_xml(text: str | None) -> str:
        if text is None:
            return "<c/>"
        text_xml = f"<t>{escape(text)}</t>"
        if inline:
            return f'<c t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(text_xml)
        return f'<c t="s"><v>{len(shared_strings) - 1}</v></c>'

    return build_xlsx_from_xml(
        "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows),
        shared_strings,
    )


def with_compression_method(content: bytes, method: int) -> bytes:
    """Return a corrupted copy whose ZIP central directory declares compression `method` for every member."""
    return re.sub(
        rb"(?s)(PK\x01\x02.{6}).", lambda entry: entry[1] + bytes([method]), content
    )
