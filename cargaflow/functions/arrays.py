"""Array and map expressions over decoded rows and records."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargaflow.functions.text import _col, fold_upper


def folded_cells(c: Column | str) -> Column:
    """Every cell as ``upper(clean(cell))``: the form headings are matched in."""
    return F.transform(_col(c), lambda x: fold_upper(x))


def has_all(arr: Column | str, names: Iterable[str]) -> Column:
    """True when every name is a whole element of ``arr``."""
    a = _col(arr)
    out = F.lit(True)
    for n in names:
        out = out & F.coalesce(F.array_contains(a, F.lit(n)), F.lit(False))
    return out


def position_of(arr: Column | str, name: str) -> Column:
    """0-based position of the first element equal to ``name``; -1 when absent."""
    return F.coalesce(F.array_position(_col(arr), F.lit(name)), F.lit(0)) - 1


def first_position_where(arr: Column | str, pred: Callable[[Column], Column]) -> Column:
    """0-based position of the first element satisfying ``pred``; -1 when none does."""
    flags = F.transform(_col(arr), lambda x: F.coalesce(pred(x), F.lit(False)))
    return F.coalesce(F.array_position(flags, F.lit(True)), F.lit(0)) - 1


def cell_at(arr: Column | str, pos0: Column | int) -> Column:
    """Element at a 0-based position, NULL when out of range (never throws)."""
    p = pos0 if isinstance(pos0, Column) else F.lit(pos0)
    return F.when(p >= 0, F.get(_col(arr), p))


def field(record: Column | str, name: str) -> Column:
    """Null-safe map lookup by exact heading."""
    return F.try_element_at(_col(record), F.lit(name))


RECORDS = "array<map<string,string>>"


def payload_records(c: Column | str) -> Column:
    """A JSON list of row objects (heading -> cell) as an array of maps; malformed text gives NULL.

    Values that are numbers or booleans in the JSON keep their JSON text.
    """
    return F.from_json(_col(c), RECORDS, {"mode": "PERMISSIVE"})
