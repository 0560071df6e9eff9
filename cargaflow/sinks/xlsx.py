"""Writing XLSX workbooks: one worksheet of text and date cells, optionally holding a named table.

Cells are written as inline strings, so no shared-string table has to be
built across the rows; a NULL cell is written as an empty cell element so the
row keeps its width. Characters XML 1.0 cannot carry are written as the
``_xHHHH_`` escapes spreadsheet programs use, and a literal ``_xHHHH_`` text
is protected the same way.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterable, Sequence
from functools import cache
from xml.sax.saxutils import quoteattr

_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]|_(?=x[0-9A-Fa-f]{4}_)")

CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    '{table_type}</Types>')
# The second cell format shows a number as date and time.
STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm:ss"/></numFmts>'
    '<fonts count="1"><font/></fonts><fills count="1"><fill/></fills><borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="2"><xf xfId="0"/><xf xfId="0" numFmtId="164" applyNumberFormat="1"/></cellXfs></styleSheet>')
TABLE_TYPE = ('<Override PartName="/xl/tables/table1.xml" '
              'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.table+xml"/>')
ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>')
WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name={name} sheetId="1" r:id="rId1"/></sheets></workbook>')
WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" '
    'Target="styles.xml"/></Relationships>')
SHEET_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/table" '
    'Target="../tables/table1.xml"/></Relationships>')


def _protect(text: str) -> str:
    return _NEEDS_ESCAPE.sub(lambda m: "_x%04X_" % ord(m.group(0)), text)


def escape_text(text: str) -> str:
    """Cell text as XML character data."""
    return _protect(text).replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace("\r", "&#13;")


def escape_attr(text: str) -> str:
    """Text as a quoted XML attribute value."""
    return quoteattr(_protect(text), {"\r": "&#13;", "\n": "&#10;", "\t": "&#9;"})


@cache
def column_letters(col: int) -> str:
    """0-based column -> ``A``, ``B``, ..., ``AA``."""
    out = ""
    col += 1
    while col:
        col, rem = divmod(col - 1, 26)
        out = chr(65 + rem) + out
    return out


def serial_number(time: dt.datetime) -> float:
    """Days since the start of 1900 as spreadsheets count them; exact to the microsecond."""
    return (time.replace(tzinfo=None) - dt.datetime(1899, 12, 30)) / dt.timedelta(days=1)


def _row_xml(row_idx: int, cells: Sequence) -> str:
    row = row_idx + 1
    parts = [f'<row r="{row}">']
    for col, value in enumerate(cells):
        ref = f"{column_letters(col)}{row}"
        if value is None:
            parts.append(f'<c r="{ref}"/>')
        elif isinstance(value, dt.datetime):
            parts.append(f'<c r="{ref}" s="1"><v>{serial_number(value)!r}</v></c>')
        else:
            parts.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">'
                         f'{escape_text(str(value))}</t></is></c>')
    parts.append("</row>")
    return "".join(parts)


def workbook_bytes(rows: Iterable[Sequence], sheet_name: str = "Hoja1",
                   table: tuple[str, int, int, int, int, Sequence[str]] | None = None) -> bytes:
    """An XLSX file holding ``rows`` (lists of cell texts, UTC times or None) from cell A1 down.

    ``table`` = (name, first_row, last_row, n_columns, totals_rows, headings)
    declares a named table over rows ``first_row..last_row`` (0-based,
    header row first), columns A onwards.
    """
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", CONTENT_TYPES.format(table_type=TABLE_TYPE if table else ""))
        zf.writestr("_rels/.rels", ROOT_RELS)
        zf.writestr("xl/workbook.xml", WORKBOOK.format(name=escape_attr(sheet_name)))
        zf.writestr("xl/_rels/workbook.xml.rels", WORKBOOK_RELS)
        zf.writestr("xl/styles.xml", STYLES)
        with zf.open("xl/worksheets/sheet1.xml", "w") as out:
            out.write(b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                      b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                      b'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                      b'<sheetData>')
            for i, cells in enumerate(rows):
                out.write(_row_xml(i, cells).encode("utf-8"))
            out.write(b"</sheetData>")
            if table:
                out.write(b'<tableParts count="1"><tablePart r:id="rId1"/></tableParts>')
            out.write(b"</worksheet>")
        if table:
            name, first, last, width, totals, headings = table
            ref = f"A{first + 1}:{column_letters(width - 1)}{last + 1}"
            cols = "".join(f'<tableColumn id="{i + 1}" name={escape_attr(h)}/>'
                           for i, h in enumerate(headings))
            zf.writestr("xl/worksheets/_rels/sheet1.xml.rels", SHEET_RELS)
            zf.writestr("xl/tables/table1.xml",
                        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                        '<table xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                        f'id="1" name={escape_attr(name)} displayName={escape_attr(name)} ref="{ref}" '
                        f'headerRowCount="1" totalsRowCount="{totals}">'
                        f'<tableColumns count="{width}">{cols}</tableColumns></table>')
    return buf.getvalue()
