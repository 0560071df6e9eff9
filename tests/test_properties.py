"""Column expressions against Python's own string rules, over generated text."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cargaflow.functions import clean, first_line, is_digits, split_lines

WS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0        　"
# Text as stored data can hold it: any character but lone surrogates, which UTF-8 cannot carry.
TEXT = st.text(alphabet=st.one_of(st.sampled_from(WS + "aZ09ñÉ_-/"), st.characters(exclude_categories=("Cs",))), max_size=12)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_clean_is_python_strip(spark, values):
    assert _eval(spark, values, clean) == [v.strip() for v in values]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_digit_test_is_ascii_digits(spark, values):
    want = [bool(v) and v.isascii() and v.isdigit() for v in values]
    assert _eval(spark, values, is_digits) == want


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_lines_are_python_lines(spark, values):
    # Split keeps a trailing empty piece where splitlines() drops it; otherwise the pieces agree.
    got = _eval(spark, values, split_lines)
    for v, lines in zip(values, got):
        want = v.splitlines()
        if v == "" or v.splitlines(keepends=True)[-1] != want[-1]:
            want = want + [""]
        assert lines == want, repr(v)
    firsts = _eval(spark, values, first_line)
    assert firsts == [(v.splitlines() or [""])[0] for v in values]
