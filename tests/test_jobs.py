"""Jobs that store tables: reruns replace, outboxes append, merges stay idempotent."""

from __future__ import annotations

import datetime as dt
import math
import statistics
import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metricwatch.operators import scoring
from metricwatch.plans import ingest
from metricwatch.session import read_table
from metricwatch.sources import csv


@pytest.fixture
def store(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/job-tests/{uuid.uuid4().hex}"


def test_merge_twice_changes_nothing(spark, data_dir, store):
    tables = f"{data_dir}/sf0.001"
    lines, landing = read_table(spark, tables, "invoice_lines"), read_table(spark, tables, "landing_rows")
    once = ingest.merge_landing(lines, landing, store)
    n_once = once.count()
    twice = ingest.merge_landing(lines, landing, store)
    assert twice.count() == n_once
    valid = ingest.counting(ingest.merge_deliveries(landing, store)).where("reason is null").count()
    assert n_once == lines.count() + valid


def plain_history(rows):
    """Merge deliveries one after another into a dictionary of lines by file."""
    held, out = {}, set()
    for name, at in sorted({(r.file_name, r.delivered_at) for r in rows}, key=lambda d: d[1]):
        new = {r.line_no: tuple(r)[3:-2] for r in rows if (r.file_name, r.delivered_at) == (name, at) and r.reason is None}
        old = held.get(name, {})
        both = new.keys() & old.keys()
        same = sum(new[k] == old[k] for k in both)
        out.add((name, at, len(new) - len(both), len(old) - len(both), len(both) - same, same, len(new)))
        held[name] = new
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivery_changes_equal_merging_one_by_one(spark, data_dir, store, folder):
    landing = read_table(spark, f"{data_dir}/{folder}", "landing_rows")
    middle = landing.selectExpr("percentile_approx(delivered_at, 0.5)").first()[0]
    ingest.merge_deliveries(landing.where(F.col("delivered_at") < middle), store)  # the rest comes later
    landed = ingest.merge_deliveries(landing, store)
    assert {tuple(r) for r in ingest.delivery_changes(landed).collect()} == plain_history(landed.collect())
    assert ingest.merge_deliveries(landing, store).count() == landed.count()


def test_a_delivery_without_valid_lines_empties_its_file(spark, store):
    fields = ", ".join(f"{c} string" for c in ("invoice", "stock_code", "description", "quantity", "invoice_date", "price",
                                               "customer_id", "country"))
    line = lambda day, n, quantity: ("a.csv", dt.datetime(2024, 1, day), n, "1", "A", None, quantity, None, "1.0", None, None)
    rows = [line(1, 1, "1"), line(1, 2, "2"), line(2, 1, "bad"), line(3, 1, "1"), line(3, 1, "1"), line(4, 1, "3")]
    landing = spark.createDataFrame(rows, f"file_name string, delivered_at timestamp, line_no bigint, {fields}")
    changes = ingest.delivery_changes(ingest.merge_deliveries(landing, store)).orderBy("delivered_at").collect()
    assert [tuple(r)[2:] for r in changes] == [(2, 0, 0, 0, 2), (0, 2, 0, 0, 0), (1, 0, 0, 0, 1), (0, 0, 1, 0, 1)]


def _brute_force(values, window=8, min_history=3):
    """Score each position against the previous ``window`` positions (one weekday series)."""
    out = []
    for i, x in enumerate(values):
        frame = [v for v in values[max(0, i - window):i] if v is not None]
        if x is None or len(frame) < min_history:
            out.append(None)
        elif min(frame) < max(frame):
            out.append((x - statistics.mean(frame)) / statistics.stdev(frame))
        elif x > max(frame):
            out.append(math.inf)
        elif x < min(frame):
            out.append(-math.inf)
        else:
            out.append(None)
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=1, max_size=14),
       st.integers(3, 6))
def test_scores_match_brute_force(spark, values, window):
    monday = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(monday + dt.timedelta(weeks=i), v) for i, v in enumerate(values)],
                               "day date, revenue double")
    got = [r["revenue_zscore"] for r in scoring.score(df, ["revenue"], window=window).orderBy("day").collect()]
    for g, w in zip(got, _brute_force(values, window)):
        if w is None or math.isinf(w):
            assert g == w
        else:
            assert g == pytest.approx(w, rel=1e-9, abs=1e-9)


# Made up for the test: quoted text with line breaks, quotes and backslashes, a stray header and bad values.
EXPORT = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1,A,"two
lines, ""quoted"" \\ and more",2,2024-01-01 10:00:00,1.5,20000001.0,X
Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
2,A,,1O,2024-01-01 10:00:00,1.5,,X
3,A,NA,1,2024-13-01 10:00:00,1.5,,X
"""


def test_files_without_quoted_line_breaks_are_split(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Invoice,Quantity,InvoiceDate,Price\n" + "1,1,2024-01-01 10:00:00,2\n" * 9000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        lines = csv.read_transactions_csv(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 3 and lines.count() == 9000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
