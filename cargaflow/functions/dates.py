"""Time expressions. Jobs run in a UTC session; the clock is always a parameter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargaflow.functions.text import _col, clean, is_digits

_EVENT_TIME = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})"


def parse_event_time(c: Column | str) -> Column:
    """``dd/MM/yyyy HH:mm`` at the start of ``c`` as TIMESTAMP_NTZ; NULL if absent or impossible.

    Built from the captured fields with ``try_make_timestamp_ntz`` so no time
    zone is involved; year 0, 31 February and hour 24 give NULL.
    """
    col = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(col, _EVENT_TIME, i).try_cast("int")

    year = part(3)
    ts = F.try_make_timestamp_ntz(year, part(2), part(1), part(4), part(5), F.lit(0))
    return F.when(col.rlike(_EVENT_TIME) & (year >= 1), ts)


def format_event_time(c: Column | str) -> Column:
    """Event time as ``dd/MM/yyyy HH:mm``."""
    return F.date_format(_col(c), "dd/MM/yyyy HH:mm")


def utc_date_text(c: Column | str) -> Column:
    """UTC calendar date of an instant as ``yyyy-MM-dd`` (session zone is UTC)."""
    return F.date_format(F.to_date(_col(c)), "yyyy-MM-dd")


def arrival_day(c: Column | str) -> Column:
    """The day that an arrival text names: ``yyyy-MM-dd``, ``dd/MM/yyyy`` or a spreadsheet's serial number of it.

    Only real dates from 1900 to 9999 count, and serials from 61, which is 1 March 1900; other texts give NULL.
    """
    text = clean(c)
    iso, day_first = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"

    def named(pattern: str, year: int, month: int, day: int) -> Column:
        y, m, d = (F.regexp_extract(text, pattern, i).try_cast("int") for i in (year, month, day))
        return F.when(text.rlike(pattern) & (y >= 1900), F.to_date(F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))))

    serial = F.when(is_digits(text), text.try_cast("long"))
    counted = F.when(serial.between(61, 2_958_465), F.date_add(F.lit("1899-12-30").cast("date"), serial.cast("int")))
    return F.coalesce(named(iso, 1, 2, 3), named(day_first, 3, 2, 1), counted)


def serial_time(c: Column | str) -> Column:
    """The instant (UTC, to the microsecond) of a spreadsheet's date cell, given its serial number as text."""
    return F.timestamp_micros(F.round((_col(c).try_cast("double") - F.lit(25569)) * F.lit(86_400_000_000)).cast("long"))
