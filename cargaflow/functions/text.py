"""String expressions: Python-style stripping, digit tests and line splitting.

Spark's ``trim`` removes only spaces, while the manifests carry tabs, newlines,
no-break spaces and the file/group/record/unit separators. The classes below
list exactly the characters Python's ``str.isspace`` accepts, in a syntax both
Java regular expressions and RE2 read the same way.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII controls \t..\r, \x1c-\x1f, space,
# NEL, no-break space, Ogham space, the en/em spaces  - , line and
# paragraph separators, narrow no-break space, medium math space, ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
STRIP_PATTERN = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"
#: The characters of the class, for functions that take a list.
WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# Line boundaries of Python's str.splitlines(): CRLF, LF, VT, FF, CR, \x1c-\x1e, NEL, LS, PS.
LINE_BREAK_CLASS = r"[\n\x0B\f\r\x1C-\x1E\x{85}\x{2028}\x{2029}]"
LINE_BREAK_PATTERN = rf"\r\n|{LINE_BREAK_CLASS}"
NOT_LINE_BREAK_CLASS = r"[^\n\x0B\f\r\x1C-\x1E\x{85}\x{2028}\x{2029}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """NULL read as ``""``, leading and trailing Unicode white space removed."""
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(WHITESPACE))  # a pattern would try every character of a long text


def fold_upper(c: Column | str) -> Column:
    """``upper(clean(c))``: how headings are compared."""
    return F.upper(clean(c))


def fold_lower(c: Column | str) -> Column:
    """``lower(clean(c))``: how keys are tested for blanks."""
    return F.lower(clean(c))


def is_digits(c: Column | str, min_len: int = 1) -> Column:
    """True when ``c`` is ASCII digits only, at least ``min_len`` of them."""
    col = _col(c)
    test = col.rlike(r"\A[0-9]+\z")
    if min_len > 1:
        test = test & (F.length(col) >= min_len)
    return F.coalesce(test, F.lit(False))


def first_line(c: Column | str) -> Column:
    """Text up to the first line break of any kind."""
    return F.regexp_extract(_col(c), rf"\A{NOT_LINE_BREAK_CLASS}*", 0)


def split_lines(c: Column | str) -> Column:
    """Array of lines, split at every line boundary Python recognises."""
    return F.split(_col(c), LINE_BREAK_PATTERN)


def contains_any(c: Column | str, words: Iterable[str]) -> Column:
    """True when ``c`` contains any of ``words`` (case as given)."""
    col = _col(c)
    out = None
    for w in words:
        t = col.contains(w)
        out = t if out is None else (out | t)
    return F.coalesce(out, F.lit(False)) if out is not None else F.lit(False)
