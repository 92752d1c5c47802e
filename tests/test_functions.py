"""Column rules: the lenient age cast, date parsing, codes and statuses, with ANSI on and off."""

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casetrail.functions import (
    age_band, age_in_years, canonical_status, case_id_from_text, clean_text, lenient_int, pad_code,
    parse_case_date, report_age,
)

AGE_CASES = [
    ("34", 34), ("34.0", 34), ("34.9", 34), ("0", None), (None, None), ("00", 0), ("0.0", 0), (".5", 0),
    (".", 0), ("abc", None), ("", None), ("1e2", None), ("-3", -3), ("-3.9", -3), ("2147483648", None),
    ("+5", 5), ("5.", 5), ("999", 999), (" 7 ", 7), ("N/A", None), ("2147483647", 2147483647), ("-", None),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_report_age_cases(spark, ansi):
    df = spark.createDataFrame([(t,) for t, _ in AGE_CASES], "t string")
    got = [r[0] for r in df.select(report_age(F.col("t"))).collect()]
    assert got == [want for _, want in AGE_CASES]


def _python_lenient(text):
    """Plain-Python statement of the rule, for the property test."""
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?)([0-9]+\.?[0-9]*|\.[0-9]*)[ \t\n\x0b\f\r]*", text)
    if not m:
        return None
    whole = m.group(2).split(".")[0] or "0"
    value = int(whole) * (-1 if m.group(1) == "-" else 1)
    return value if -2**31 <= value < 2**31 else None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.from_regex(r"\s?[+-]?\d{0,11}(\.\d{0,3})?\s?", fullmatch=True),
                          st.text(max_size=6)), min_size=1, max_size=40))
def test_lenient_int_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_int(F.col("t"))).collect()]
    assert got == [_python_lenient(t) for t in texts]


def test_dates_from_every_encoding(spark, ansi):
    rows = [("2020-03-07 00:00:00",), ("7/3/2020 0:00:00",), ("1583539200000",), ("0000-00-00 00:00:00",),
            ("0000-00-00",), ("2020-02-30 00:00:00",), ("garbage",), (None,), (" 2020-03-07 00:00:00 ",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_case_date(F.col("t"))).collect()]
    d = dt.date(2020, 3, 7)
    assert got == [d, d, d, None, None, None, None, None, d]


def test_codes_ids_and_status(spark):
    df = spark.createDataFrame([("5", " 007 ", "fallecido"), ("11", "12345678901234567890", " Recuperado "),
                                ("x1", "id_de_caso", "N/A"), (None, None, None)], "c string, i string, e string")
    got = df.select(pad_code(F.col("c"), 2), case_id_from_text(F.col("i")), canonical_status(F.col("e"))).collect()
    assert [tuple(r) for r in got] == [("05", 7, "Fallecido"), ("11", None, "Recuperado"), (None, None, None),
                                       (None, None, None)]


def test_clean_text_trims_controls(spark):
    df = spark.createDataFrame([("\t BOGOTA \x01",), ("   ",), ("a b",)], "t string")
    assert [r[0] for r in df.select(clean_text(F.col("t"))).collect()] == ["BOGOTA", None, "a b"]


def test_age_units_and_bands(spark):
    df = spark.createDataFrame([(30, "1"), (30, "2"), (30, "3"), (30, "9"), (None, "3"), (95, "1"), (-1, "1")],
                               "a int, u string")
    years = age_in_years(F.col("a"), lenient_int(F.col("u")))
    got = [tuple(r) for r in df.select(years, age_band(years)).collect()]
    assert got == [(30, 30), (2, 0), (0, 0), (None, None), (None, None), (95, 90), (-1, None)]
