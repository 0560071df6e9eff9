"""Stored tracking pages to parsed features, in one Arrow-batched pass on executors.

Python parses the HTML (the standard-library parser, lenient with unclosed
tags) and returns plain arrays; every status rule then runs as a native
expression over them. Output columns added to the input:

* ``text``      text nodes outside scripts, styles and comments, each stripped,
                empty ones dropped, joined by one space
* ``nodes``     the same text nodes unstripped, in document order
* ``elements``  per element in document order: tag, class list, its first
                direct text node, and its whole text (all descendant text, stripped);
                only spans and elements whose first text node is not blank, the
                only ones a status rule can pick
* ``tables``    per table: cell texts of a row joined by a space, rows by ``\\n``
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cargaflow.session import ship_package

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split())
HIDDEN_TAGS = frozenset(("script", "style"))
#: Elements whose content is text up to their end tag, and those that plain markup doesn't hold.
TEXT_TAGS = frozenset(("script", "style", "title", "textarea"))
RARE_TAGS = frozenset(("plaintext", "xmp", "iframe", "noembed", "noframes", "noscript", "svg", "math"))
#: About how many bytes of a batch are parsed together, so that what is made of them stays small.
PARSED_TOGETHER = 2 << 20
#: And how many rows at most, since even a short page becomes many objects.
ROWS_TOGETHER = 1000

ELEMENT_TYPE = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("classes", T.ArrayType(T.StringType())),
    T.StructField("first_text", T.StringType()),
    T.StructField("text", T.StringType()),
])
FEATURE_FIELDS = [
    T.StructField("text", T.StringType()),
    T.StructField("nodes", T.ArrayType(T.StringType())),
    T.StructField("elements", T.ArrayType(ELEMENT_TYPE)),
    T.StructField("tables", T.ArrayType(T.StringType())),
]

FEATURE_NAMES = tuple(f.name for f in FEATURE_FIELDS)

_ARROW_ELEMENT = pa.struct([("tag", pa.string()), ("classes", pa.list_(pa.string())),
                            ("first_text", pa.string()), ("text", pa.string())])
_ARROW_FEATURES = {"text": pa.string(), "nodes": pa.list_(pa.string()), "elements": pa.list_(_ARROW_ELEMENT),
                   "tables": pa.list_(pa.string())}


_SPACE = r"[ \t\n\r\f]"
#: One piece of plain markup: text, a start tag with quoted attributes, an end tag, or a comment or doctype.
_PIECE = re.compile(
    rf"""([^<]+|<(?:([a-zA-Z][a-zA-Z0-9]*)((?:{_SPACE}+[a-zA-Z][a-zA-Z0-9-]*(?:="[^"<>]*"|='[^'<>]*')?)*){_SPACE}*(/?)>"""
    rf"""|/([a-zA-Z][a-zA-Z0-9]*){_SPACE}*>|!--[^<>-]*-->|![dD][oO][cC][tT][yY][pP][eE] [^<>]*>))""")
_ATTRIBUTE = re.compile(rf"""{_SPACE}([a-zA-Z][a-zA-Z0-9-]*)=(?:"([^"]*)"|'([^']*)')""")


def plain_markup(html: str) -> list[tuple[str, ...]] | None:
    """The pieces ``(whole, start tag, attributes, slash, end tag)`` of a page that needs no lenient parser, else None."""
    pieces = _PIECE.findall(html)
    if sum([len(piece[0]) for piece in pieces]) != len(html):
        return None
    inside = None  # an element that holds only text up to its own end tag
    for whole, start, attrs, slash, end in pieces:
        if whole[0] != "<":
            continue
        if inside and end.lower() != inside:
            return None
        inside = None
        if start:
            tag = start.lower()
            if tag in TEXT_TAGS:
                inside = tag
            if tag in RARE_TAGS or (inside and slash) or ("&" in attrs and "class" in attrs.lower()):
                return None
    return None if inside else pieces


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes: list[str] = []
        self.elements: list[list] = []   # [tag, classes, first_text, parts]
        self.open: list[int] = []        # indices into elements
        self.hidden = 0
        self.buf: list[str] = []
        self.tables: list[list] = []     # finished: (index, rows)
        self.table_stack: list[list] = []  # open tables: [index, rows, current_row, current_cell]
        self.n_tables = 0

    # text nodes end at any markup
    def _flush(self):
        if not self.buf:
            return
        node = "".join(self.buf)
        self.buf = []
        if self.hidden:
            return
        self.nodes.append(node)
        for i in self.open:
            self.elements[i][3].append(node)
        if self.open and self.elements[self.open[-1]][2] is None:
            self.elements[self.open[-1]][2] = node
        for table in self.table_stack:  # a cell's text includes that of tables inside it
            if table[3] is not None:
                table[3].append(node)

    def handle_data(self, data):
        self.buf.append(data)

    def handle_starttag(self, tag, attrs):
        self._flush()
        if tag in HIDDEN_TAGS:
            self.hidden += 1
            return
        if tag == "table":
            self.table_stack.append([self.n_tables, [], None, None])
            self.n_tables += 1
        elif self.table_stack:
            t = self.table_stack[-1]
            if tag == "tr":
                self._close_row(t)
                t[2] = []
            elif tag in ("td", "th"):
                self._close_cell(t)
                if t[2] is None:
                    t[2] = []
                t[3] = []
        if tag in VOID_TAGS:
            return
        classes = []
        for k, v in attrs:
            if k == "class" and v:
                classes = v.split()
        self.elements.append([tag, classes, None, []])
        self.open.append(len(self.elements) - 1)

    def handle_startendtag(self, tag, attrs):
        if tag in HIDDEN_TAGS:  # closed at once: nothing in it to hide
            self._flush()
            return
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    @staticmethod
    def _close_cell(t):
        if t[3] is not None:
            if t[2] is None:
                t[2] = []
            t[2].append("".join(t[3]))
            t[3] = None

    def _close_row(self, t):
        self._close_cell(t)
        if t[2] is not None:
            t[1].append(" ".join(t[2]))
            t[2] = None

    def handle_endtag(self, tag):
        self._flush()
        if tag in HIDDEN_TAGS:
            if self.hidden:
                self.hidden -= 1
            return
        if self.table_stack:
            t = self.table_stack[-1]
            if tag in ("td", "th"):
                self._close_cell(t)
            elif tag == "tr":
                self._close_row(t)
            elif tag == "table":
                self._close_row(t)
                self.tables.append((t[0], "\n".join(t[1])))
                self.table_stack.pop()
        for pos in range(len(self.open) - 1, -1, -1):
            if self.elements[self.open[pos]][0] == tag:
                del self.open[pos:]
                break

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    def read_plain(self, pieces: list[tuple[str, ...]]) -> None:
        """What ``feed`` does, for the pieces of plain markup."""
        for whole, start, attrs, slash, end in pieces:
            if start:
                values = []
                if attrs and "class" in attrs.lower():
                    values = [(name.lower(), a or b) for name, a, b in _ATTRIBUTE.findall(attrs)]
                (self.handle_startendtag if slash else self.handle_starttag)(start.lower(), values)
            elif end:
                self.handle_endtag(end.lower())
            elif whole[0] == "<":
                self._flush()
            else:
                self.buf.append(unescape(whole) if "&" in whole else whole)

    def finish(self):
        self.close()
        self._flush()
        while self.table_stack:
            t = self.table_stack.pop()
            self._close_row(t)
            self.tables.append((t[0], "\n".join(t[1])))
        self.tables.sort()


def _may_match(element: list, phrases: Sequence[str] | None = None) -> bool:
    """Whether a rule can ever pick this element: spans (matched by class) and elements whose first
    text node has visible text (matched by phrase, one of ``phrases`` if given). Dropping the rest keeps
    document order and every first match, and avoids shipping each wrapper's whole text."""
    if element[0] == "span" or element[2] is None:
        return element[0] == "span"
    return element[2].strip() != "" if phrases is None else any(phrase in element[2] for phrase in phrases)


def parse_page(html: str | None, only: Sequence[str] = FEATURE_NAMES, phrases: Sequence[str] | None = None) -> dict:
    """Features of one page (see the module docstring), or ``only`` some. NULL html gives empty features."""
    if html is None:
        return {name: "" if name == "text" else [] for name in only}
    p = _PageParser()
    try:
        pieces = plain_markup(html)
        if pieces is None:
            p.feed(html)
        else:
            p.read_plain(pieces)
        p.finish()
    except Exception:  # the parser is lenient; keep whatever was read before a hard failure
        p._flush()
    found = {}
    if "text" in only:
        found["text"] = " ".join([s for n in p.nodes if (s := n.strip())])
    if "nodes" in only:
        found["nodes"] = p.nodes
    if "elements" in only:
        found["elements"] = [{"tag": e[0], "classes": e[1], "first_text": e[2],
                              "text": "".join(e[3]).strip()} for e in p.elements if _may_match(e, phrases)]
    if "tables" in only:
        found["tables"] = [t for _, t in p.tables]
    return found


def in_slices(batches: Iterable[pa.RecordBatch], most: int = PARSED_TOGETHER) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in short runs of about ``most`` bytes: a batch of pages may hold a hundred megabytes."""
    for batch in batches:
        rows = min(ROWS_TOGETHER, max(1, batch.num_rows * most // max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def page_features(pages: DataFrame, html_col: str = "html", only: Sequence[str] | Mapping[str, Sequence[str]] | None = None,
                  keep_html: bool = True, phrases: Sequence[str] | None = None) -> DataFrame:
    """Append parsed features to each row of ``pages`` (Arrow batches through ``mapInArrow``).

    ``only`` names the features to append, all by default, or gives those of each ``carrier``, whose pages have NULL for
    the others. With ``phrases``, elements other than spans are kept only if their first text node holds one of them.
    Without ``keep_html`` the page itself is not passed on.
    """
    ship_package(pages.sparkSession)
    kept = [f for f in pages.schema.fields if keep_html or f.name != html_col]
    by_carrier = {carrier: tuple(names) for carrier, names in only.items()} if isinstance(only, Mapping) else None
    names = FEATURE_NAMES if only is None else only if by_carrier is None else {n for some in by_carrier.values() for n in some}
    fields = [f for f in FEATURE_FIELDS if f.name in names]
    out_schema = T.StructType(kept + fields)
    kept_names, made = [f.name for f in kept], {f.name: _ARROW_FEATURES[f.name] for f in fields}

    def parse_batches(batches):
        for batch in in_slices(batches):
            htmls = batch.column(html_col).to_pylist()
            if by_carrier is None:
                feats = [parse_page(h, tuple(made), phrases) for h in htmls]
            else:
                carriers = batch.column("carrier").to_pylist()
                feats = [parse_page(h, by_carrier.get(c, ()), phrases) for h, c in zip(htmls, carriers)]
            cols = [batch.column(name) for name in kept_names]
            cols += [pa.array([f.get(name) for f in feats], kind) for name, kind in made.items()]
            yield pa.RecordBatch.from_arrays(cols, names=[*kept_names, *made])

    return pages.mapInArrow(parse_batches, out_schema)
