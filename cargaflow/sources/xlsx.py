"""Reading cells out of XLSX workbooks (Office Open XML spreadsheets).

Only what the jobs need: the first worksheet as ordered rows of cell texts,
and named tables as records keyed by heading. Shared and inline strings,
sparse cells, rich-text runs and the ``_xHHHH_`` escapes of characters XML
cannot carry are handled; numbers keep their stored digits, without an exponent or a trailing
``.0``; date serials stay numbers as text. Each
function works on the bytes of one file and is called inside Spark tasks.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from functools import lru_cache
from xml.etree import ElementTree as ET

NS_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
NS_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
NS_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
_M = "{%s}" % NS_MAIN
_ROW, _C, _IS, _T, _V = (_M + tag for tag in ("row", "c", "is", "t", "v"))

_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_REF = re.compile(r"\A([A-Z]+)([0-9]+)\Z")
_WHOLE = re.compile(r"\A-?[0-9]+\.0+\Z")


class WorkbookError(ValueError):
    """The bytes are not a workbook this reader understands."""


def unescape(text: str) -> str:
    """Decode ``_xHHHH_`` escapes (used for control characters)."""
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def column_index(ref: str) -> tuple[int, int]:
    """``"C7"`` -> (2, 6): 0-based column and row."""
    m = _REF.match(ref.upper())
    if not m:
        raise WorkbookError(f"bad cell reference {ref!r}")
    col = 0
    for ch in m.group(1):
        col = col * 26 + (ord(ch) - 64)
    return col - 1, int(m.group(2)) - 1


@lru_cache(1 << 14)  # as many as a sheet has columns
def _column(letters: str) -> int:
    return column_index(f"{letters}1")[0]


def _open(content: bytes) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile as e:
        raise WorkbookError(f"not an XLSX workbook: {e}") from None


def _rels(zf: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Relationship id -> target part path for ``part``."""
    folder, name = posixpath.split(part)
    rel_part = posixpath.join(folder, "_rels", name + ".rels")
    if rel_part not in zf.namelist():
        return {}
    root = ET.fromstring(zf.read(rel_part))
    out = {}
    for rel in root.iter("{%s}Relationship" % NS_PKG_REL):
        target = rel.get("Target", "")
        if target.startswith("/"):
            path = target.lstrip("/")
        else:
            path = posixpath.normpath(posixpath.join(folder, target))
        out[rel.get("Id")] = path
    return out


def _shared_strings(zf: zipfile.ZipFile, workbook: str) -> list[str]:
    part = None
    for target in _rels(zf, workbook).values():
        if target.endswith("sharedStrings.xml"):
            part = target
    if part is None or part not in zf.namelist():
        return []
    out = []
    for _, el in ET.iterparse(zf.open(part)):
        if el.tag == _M + "si":
            out.append(unescape("".join(t.text or "" for t in el.iter(_M + "t")
                                        if not _inside_phonetic(el, t))))
            el.clear()
    return out


def _inside_phonetic(si: ET.Element, t: ET.Element) -> bool:
    for rph in si.iter(_M + "rPh"):
        if any(x is t for x in rph.iter(_M + "t")):
            return True
    return False


def _sheet_parts(zf: zipfile.ZipFile) -> tuple[str, list[tuple[str, str]]]:
    """Workbook part and its sheets as (name, part path), in workbook order."""
    root_rels = _rels(zf, "")
    workbook = next((p for p in root_rels.values() if p.endswith(".xml") and "workbook" in p), "xl/workbook.xml")
    if workbook not in zf.namelist():
        raise WorkbookError("workbook part missing")
    rels = _rels(zf, workbook)
    sheets = []
    for sheet in ET.fromstring(zf.read(workbook)).iter(_M + "sheet"):
        rid = sheet.get("{%s}id" % NS_REL)
        if rid in rels:
            sheets.append((sheet.get("name", ""), rels[rid]))
    if not sheets:
        raise WorkbookError("workbook has no sheets")
    return workbook, sheets


def _cell_text(c: ET.Element, shared: list[str]) -> str | None:
    if not len(c):
        return None
    kind = c.get("t", "n")
    if kind == "inlineStr":
        is_ = c.find(_IS)
        return None if is_ is None else unescape("".join(t.text or "" for t in is_.iter(_T)))
    v = c.find(_V)
    if v is None or v.text is None:
        return None
    text = v.text
    if kind == "s":
        return shared[int(text)]
    if kind == "b":
        return "TRUE" if text.strip() == "1" else "FALSE"
    if kind in ("str", "e"):
        return unescape(text)
    if "E" in text.upper():
        text = format(Decimal(text.strip()), "f")
    return text[: text.index(".")] if _WHOLE.match(text) else text


def iter_sheet_rows(zf: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, list]]:
    """(0-based row index, cells) for every row element of a worksheet, in order.

    A cell element without a value reads as NULL; the row ends at its last cell element.
    """
    next_row = 0
    for _, el in ET.iterparse(zf.open(part)):
        if el.tag != _ROW:
            continue
        r = el.get("r")
        row_idx = int(r) - 1 if r else next_row
        next_row = row_idx + 1
        cells: list = []
        for c in el.iter(_C):
            ref = c.get("r")
            letters = ref.rstrip("0123456789") if ref else ""
            if not ref:
                col = len(cells)
            else:
                col = _column(letters) if letters != ref else column_index(ref)[0]
            while len(cells) < col:
                cells.append(None)
            text = _cell_text(c, shared)
            if col < len(cells):
                cells[col] = text
            else:
                cells.append(text)
        el.clear()
        yield row_idx, cells


def first_sheet_rows(content: bytes) -> Iterator[tuple[int, list]]:
    """Rows of the first worksheet (headerless; the header is found later as data)."""
    zf = _open(content)
    workbook, sheets = _sheet_parts(zf)
    shared = _shared_strings(zf, workbook)
    yield from iter_sheet_rows(zf, sheets[0][1], shared)


def _parse_range(ref: str) -> tuple[int, int, int, int]:
    a, _, b = ref.partition(":")
    c0, r0 = column_index(a)
    c1, r1 = column_index(b or a)
    return c0, r0, c1, r1


def table_records(content: bytes, name: str) -> Iterator[dict]:
    """Body rows of the table called ``name`` as {heading: cell text}, header and totals rows left out.

    Headings come from the table definition. A blank cell gives its heading
    with a NULL value. Raises ``WorkbookError`` when no table has that name.
    """
    zf = _open(content)
    workbook, sheets = _sheet_parts(zf)
    shared = _shared_strings(zf, workbook)
    for _, sheet in sheets:
        for target in _rels(zf, sheet).values():
            if not target.endswith(".xml") or "/tables/" not in "/" + target:
                continue
            t = ET.fromstring(zf.read(target))
            if name not in (t.get("name"), t.get("displayName")):
                continue
            c0, r0, c1, r1 = _parse_range(t.get("ref", "A1"))
            headings = [unescape(col.get("name", "")) for col in t.iter(_M + "tableColumn")]
            first = r0 + int(t.get("headerRowCount", "1"))
            last = r1 - int(t.get("totalsRowCount", "0"))
            headings = headings[: c1 - c0 + 1]
            expect = first
            for row_idx, cells in iter_sheet_rows(zf, sheet, shared):
                if row_idx < first:
                    continue
                if row_idx > last:
                    break
                while expect < row_idx:  # a blank row inside the table has no row element
                    yield dict.fromkeys(headings)
                    expect += 1
                yield {h: (cells[c0 + i] if c0 + i < len(cells) else None) for i, h in enumerate(headings)}
                expect = row_idx + 1
            while expect <= last:
                yield dict.fromkeys(headings)
                expect += 1
            return
    raise WorkbookError(f"no table named {name!r}")
