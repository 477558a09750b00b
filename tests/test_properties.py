"""Column expressions against plain-Python versions of the same rules, on
generated text that includes spaces, tabs, signs, commas, exponents and words."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from careday.functions.text import clean_numeric, day_index, normalize_code, plain_number, trim_blanks

PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_clean(text, drop_commas=True):
    if text is None:
        return None
    t = text.strip(" \t")
    if drop_commas:
        t = t.replace(",", "")
    return float(t) if PLAIN.fullmatch(t) else None


def py_normalize(code):
    return None if code is None else code.strip(" \t").upper().replace(".", "")


pieces = st.sampled_from(["", " ", "\t", "-", "+", ".", ",", "1", "23", "0", "e", "E5", "e-2", "abc", "nan", "inf",
                          "___", "<", "1-2", "mg", "1,234", "é", "i10."])
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=200, max_size=200))
def test_numeric_cleaning_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", clean_numeric("v").alias("c"), plain_number(trim_blanks("v")).alias("p"),
                     normalize_code("v").alias("n")).collect()
    for r in rows:
        want = py_clean(r["v"])
        assert (r["c"] is None and want is None) or abs(r["c"] - want) <= 1e-9 * max(1.0, abs(want)), r
        keep = py_clean(r["v"], drop_commas=False)
        assert (r["p"] is None and keep is None) or abs(r["p"] - keep) <= 1e-9 * max(1.0, abs(keep)), r
        assert r["n"] == py_normalize(r["v"]), r


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2100, 1, 1),
                                                            max_value=dt.datetime(2200, 1, 1))),
                          st.dates(min_value=dt.date(2100, 1, 1), max_value=dt.date(2200, 1, 1))),
                min_size=100, max_size=100))
def test_day_index_matches_calendar_days(spark, pairs):
    df = spark.createDataFrame(pairs, "t timestamp_ntz, a date")
    from pyspark.sql import functions as F
    for r in df.select("t", "a", day_index(F.to_date("t"), F.col("a")).alias("d")).collect():
        want = 0 if r["t"] is None else max((r["t"].date() - r["a"]).days, 0)
        assert r["d"] == want
