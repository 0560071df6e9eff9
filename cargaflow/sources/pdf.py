"""Ruled tables in PDF pages, as carriers' manifests hold them.

Each cell of such a table is drawn as a rectangle, with its lines of text placed inside. This reads just that: plain
objects, page contents with or without deflation, rectangles, and texts in a Latin encoding. Files that keep their
objects in compressed streams, or tables ruled with single lines, need another extractor.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R\b")
_ENTRY = re.compile(rb"(\d{10}) \d{5} ([nf])")
#: Strings (with at most one pair of parentheses inside), numbers, names and operators of page contents.
_TOKEN = re.compile(rb"\((?:\\.|[^\\()]|\((?:\\.|[^\\()])*\))*\)|[-+]?(?:\d+\.?\d*|\.\d+)|/[^\s/\[\]()<>]*|[A-Za-z'\"*]+", re.S)
_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.S)
_ESCAPED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}


class PdfError(ValueError):
    """The bytes are not a PDF file that this reader understands."""


class _File:
    """The objects of a file, found through its cross-reference tables."""

    def __init__(self, content: bytes) -> None:
        self.content, self.offsets, self.root = content, {}, None
        start = re.search(rb"startxref\s+(\d+)\s+%%EOF\s*\Z", content)
        at = int(start[1]) if start and content.startswith(b"%PDF-") else None
        seen = set()
        while at is not None and at not in seen:
            seen.add(at)
            at = self._read_table(at)
        if self.root is None:
            raise PdfError("no PDF file with plain cross-references")

    def _read_table(self, at: int) -> int | None:
        """Adds what an older table doesn't override; returns where the table before it is."""
        end = self.content.find(b"trailer", at)
        if self.content[at : at + 4] != b"xref" or end < 0:
            return None
        number = 0
        for line in self.content[at + 4 : end].splitlines():
            if entry := _ENTRY.match(line):
                if entry[2] == b"n":
                    self.offsets.setdefault(number, int(entry[1]))
                number += 1
            elif line.strip():
                number = int(line.split()[0])
        trailer = self.content[end : self.content.find(b"startxref", end)]
        root, before = re.search(rb"/Root\s+(\d+)", trailer), re.search(rb"/Prev\s+(\d+)", trailer)
        self.root = self.root if self.root is not None or not root else int(root[1])
        return int(before[1]) if before else None

    def read(self, number: int) -> tuple[bytes, bytes]:
        """An object's dictionary, or other value, and its stream."""
        if number not in self.offsets:
            raise PdfError(f"object {number} is missing")
        found = re.compile(rb"\s*\d+\s+\d+\s+obj(.*?)(stream\r?\n|endobj)", re.S).match(self.content, self.offsets[number])
        if not found:
            raise PdfError(f"object {number} can't be read")
        if found[2] == b"endobj":
            return found[1], b""
        length = re.search(rb"/Length\s+(\d+)(\s+\d+\s+R)?", found[1])
        size = int(length[1]) if length and not length[2] else int(self.read(int(length[1]))[0]) if length else 0
        data = self.content[found.end() : found.end() + size]
        return found[1], zlib.decompress(data) if b"/FlateDecode" in found[1] else data

    def references(self, value: bytes, key: bytes) -> list[int]:
        """Numbers of the objects that a dictionary names under ``key``, one or a list."""
        found = re.search(rb"/" + key + rb"\s*(\[.*?\]|\d+\s+\d+\s+R)", value, re.S)
        return [int(n) for n in _REFERENCE.findall(found[1])] if found else []

    def pages(self, number: int | None = None) -> Iterator[bytes]:
        """The contents of every page, in order."""
        value, _ = self.read(self.root if number is None else number)
        below = self.references(value, b"Pages" if number is None else b"Kids")
        if number is None or below or re.search(rb"/Type\s*/Pages\b", value):
            for page in below:
                yield from self.pages(page)
        else:
            yield b"\n".join(self.read(part)[1] for part in self.references(value, b"Contents"))


def _text(token: bytes) -> str:
    def plain(found: re.Match) -> bytes:
        code = found[1]
        return bytes([int(code, 8) & 255]) if code[:1].isdigit() and code[:1] < b"8" else _ESCAPED.get(code, code)

    return _ESCAPE.sub(plain, token[1:-1]).decode("cp1252", "replace")


def _drawn(contents: bytes) -> tuple[list[tuple], list[tuple]]:
    """Rectangles ``(bottom, left, top, right)`` and texts ``(x, y, text)``, as drawn."""
    boxes, texts, numbers, strings, x, y = [], [], [], [], 0.0, 0.0
    for token in _TOKEN.findall(contents):
        if token[:1] == b"(":
            strings.append(_text(token))
        elif token[:1] in b"+-.0123456789":
            numbers.append(float(token))
        elif token[:1] != b"/":
            if token == b"re" and len(numbers) >= 4:
                left, bottom, width, height = numbers[-4:]
                boxes.append((min(bottom, bottom + height), min(left, left + width), max(bottom, bottom + height), max(left, left + width)))
            elif token == b"BT":
                x, y = 0.0, 0.0
            elif token in (b"Td", b"TD") and len(numbers) >= 2:
                x, y = x + numbers[-2], y + numbers[-1]
            elif token == b"Tm" and len(numbers) >= 6:
                x, y = numbers[-2:]
            elif token in (b"Tj", b"TJ"):
                texts.append((x, y, "".join(strings)))
            numbers, strings = [], []
    return boxes, texts


def ruled_table(contents: bytes) -> list[list[str]] | None:
    """The page's table from top to bottom, a cell's lines joined by a line break; None without rectangles.

    A row holds the cells drawn on its line; texts outside the cells, such as a title, are left out.
    """
    boxes, texts = _drawn(contents)
    rows = defaultdict(list)
    for box in sorted(set(boxes)):
        rows[box[0]].append(box)
    bottoms, lines = sorted(rows), defaultdict(list)
    for x, y, text in texts:
        row = rows[bottoms[at]] if (at := bisect_right(bottoms, y) - 1) >= 0 else []
        at = bisect_right(row, x, key=lambda box: box[1]) - 1
        if at >= 0 and y <= row[at][2] and x <= row[at][3]:
            lines[row[at]].append((-y, text))
    table = [["\n".join(text for _, text in sorted(lines[box], key=lambda line: line[0])) for box in rows[bottom]] for bottom in reversed(bottoms)]
    return table or None


def page_tables(content: bytes) -> list[list[list[str]] | None]:
    """Each page's ruled table, or None where a page has none."""
    return [ruled_table(page) for page in _File(content).pages()]
