"""Field parsers against a plain Python reading of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metricwatch.functions import columns as C
from metricwatch.sources.csv import read_transactions_csv

TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}


def _missing(s):
    return s is None or s.strip(" ") in TOKENS


def _whole(s):
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?\d+", t):
        return None
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def _decimal(s):
    t = s.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?\d+(\.\d+)?", t) else None


def _customer(s):
    t = s.strip(" ")
    if not re.fullmatch(r"\d+(\.0)?", t):
        return None
    v = int(t[:-2] if t.endswith(".0") else t)
    return v if v < 2 ** 63 else None


def _date(s):
    t = s.strip(" ")
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d):([0-5]\d)", t)
    if m:
        y, mo, d, h, mi, se = map(int, m.groups())
    else:
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d)", t)
        if not m:
            return None
        mo, d, y, h, mi = map(int, m.groups())
        se = 0
    try:
        return dt.datetime(y, mo, d, h, mi, se)
    except ValueError:
        return None


# Made up for the test: field text mixing digits, signs, separators, spaces and junk.
PIECES = st.sampled_from(["0", "1", "7", "12", "2024", "-", "+", ".", " ", "/", ":", "e", "O",
                          "NA", "nan", ",", "£", "0.0", "31", "29", "02", "13", "24", "59", "60"])
FIELD = st.lists(PIECES, max_size=7).map("".join)
DATE = st.one_of(
    st.builds(lambda y, mo, d, h, mi, s, pad: f"{pad}{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}{pad}",
              st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61), st.sampled_from(["", " "])),
    st.builds(lambda y, mo, d, h, mi: f"{mo}/{d}/{y} {h}:{mi:02d}",
              st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 61)),
    FIELD)


def _check(spark, values, parse, expect):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(F.when(~C.is_missing_text("v"), parse(F.col("v")))).collect()]
    want = [None if _missing(v) else expect(v) for v in values]
    assert got == want, list(zip(values, got, want))


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), FIELD), min_size=1, max_size=40))
def test_whole_numbers(spark, values):
    _check(spark, values, C.parse_whole_number, _whole)


@SETTINGS
@given(st.lists(st.one_of(st.none(), FIELD), min_size=1, max_size=40))
def test_decimal_numbers(spark, values):
    _check(spark, values, C.parse_decimal_number, _decimal)


@SETTINGS
@given(st.lists(st.one_of(st.none(), FIELD), min_size=1, max_size=40))
def test_customer_ids(spark, values):
    _check(spark, values, C.parse_customer_id, _customer)


@SETTINGS
@given(st.lists(st.one_of(st.none(), DATE), min_size=1, max_size=40))
def test_invoice_dates(spark, values):
    _check(spark, values, C.parse_invoice_date, _date)


def test_csv_keeps_line_breaks_and_refuses_bad_dates(spark, tmp_path):
    header = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    good.write_text(header + '1,a,"two\nlines, ""quoted""",2,2024-03-10 02:30:00,1.5,7.0,France\n')
    bad.write_text(header + "1,a,text,2,some day,1.5,7.0,France\n")
    rows = read_transactions_csv(spark, str(good)).collect()
    assert [(r.description, r.quantity, r.country) for r in rows] == [('two\nlines, "quoted"', 2, "France")]
    with pytest.raises(Exception, match="cannot parse invoice_ts"):
        read_transactions_csv(spark, str(bad)).collect()
    assert read_transactions_csv(spark, str(bad), strict=False).first().invoice_ts is None


def test_csv_reader_parses_each_date_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Invoice,Quantity,InvoiceDate,Price\n1,2,2024-02-29 10:00:00,3.5\n2,2,2/29/2024 9:05,1\n")
    lines = read_transactions_csv(spark, str(tmp_path)).select("invoice_ts")
    assert [r[0] for r in lines.collect()] == [dt.datetime(2024, 2, 29, 10), dt.datetime(2024, 2, 29, 9, 5)]
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(C._ISO_TS) == 1
