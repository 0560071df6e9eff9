"""Column expressions against the traps of Spark's built-ins."""

from __future__ import annotations

from pyspark.sql import functions as F

from cargaflow.functions import clean, first_line, is_digits, parse_event_time


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_clean_strips_python_whitespace(spark):
    assert one(spark, clean, "\t  ab c\n\x1c") == "ab c"
    assert one(spark, clean, None) == ""
    assert one(spark, clean, " Ñandú ") == "Ñandú"


def test_digits_are_ascii_and_whole(spark):
    assert one(spark, lambda c: is_digits(c, 8), "00123456") is True
    assert one(spark, lambda c: is_digits(c, 8), "1234567") is False
    assert one(spark, lambda c: is_digits(c), "123\n") is False
    assert one(spark, lambda c: is_digits(c), "١٢٣") is False
    assert one(spark, lambda c: is_digits(c), None) is False


def test_first_line_stops_at_any_break(spark):
    assert one(spark, first_line, "Ana\nCalle 1") == "Ana"
    assert one(spark, first_line, "Ana\rCalle") == "Ana"
    assert one(spark, first_line, "Ana x") == "Ana"
    assert one(spark, first_line, "solo") == "solo"


def test_event_time_rejects_impossible_dates(spark):
    assert str(one(spark, parse_event_time, "01/02/2024 10:00 x")) == "2024-02-01 10:00:00"
    assert one(spark, parse_event_time, "31/02/2024 10:00 x") is None
    assert one(spark, parse_event_time, "01/02/0000 10:00 x") is None
    assert one(spark, parse_event_time, "01/02/2024 24:00 x") is None
