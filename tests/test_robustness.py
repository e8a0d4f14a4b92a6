"""Odd values, split deliveries and watched series must not lose anything."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from metricwatch import jobs
from metricwatch.functions import columns as C
from metricwatch.operators import profiling, sales
from metricwatch.session import read_table
from metricwatch.streaming import landing as stream

LINES = "invoice string, stock_code string, quantity long, price double, country string, invoice_ts timestamp_ntz"
NOON = dt.datetime(2024, 3, 5, 12)


def test_tiny_and_non_finite_prices(spark):
    prices = (0.0000004, float("nan"), float("inf"), 1e30, 2.5)
    lines = spark.createDataFrame([(str(n), "A1", 1, p, "X", NOON) for n, p in enumerate(prices)], LINES)
    row = sales.daily_metrics(lines).first()
    assert row.revenue == pytest.approx(2.5000004, abs=1e-12) and row.orders == 5


def test_fields_that_end_in_a_line_break_do_not_parse(spark):
    row = spark.createDataFrame([("12\n", "1.5\n", "2024-03-05 12:00:00\n", "7.0\n")], "a string, b string, c string, d string")
    parsed = row.select(C.parse_whole_number("a"), C.parse_decimal_number("b"), C.parse_invoice_date("c"),
                        C.parse_customer_id("d")).first()
    assert list(parsed) == [None] * 4


def test_clock_times_do_not_move_with_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = spark.createDataFrame([("1", "A1", 1, 1.0, "X", dt.datetime(2024, 3, 10, 2, 30))], LINES)
        found = {r.measure: r.value for r in profiling.raw_profile(lines.withColumn("customer_id", F.lit(1))).collect()}
        assert found["first_ts"] == found["last_ts"] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_delivery_in_two_batches_keeps_all_lines(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.001", "landing_rows")
    name = rows.groupBy("file_name").count().orderBy(F.desc("count"), "file_name").first()[0]
    first = rows.where(F.col("file_name") == name).agg(F.min("delivered_at")).first()[0]
    rows = rows.where((F.col("file_name") == name) & (F.col("delivered_at") == first))
    store = f"{jobs.job_folder(spark, data_dir, 'split')}-{uuid.uuid4().hex}"
    apply = stream.LandingUpsert(store)
    parts = [rows.where("line_no % 2 = 0"), rows.where("line_no % 2 = 1")]
    for batch, part in enumerate([*parts, parts[0]]):
        apply(part, batch)
    held = stream.read_valid(spark, store).select("line_no").union(
        stream.read_quarantine(spark, store).select("line_no"))
    assert sorted(r[0] for r in held.collect()) == sorted(r[0] for r in rows.select("line_no").distinct().collect())


def test_earlier_results_stay_readable(spark, data_dir):
    first = jobs.daily_metrics(spark, f"{data_dir}/sf0.001")
    count = first.count()
    assert jobs.daily_metrics(spark, f"{data_dir}/sf0.001").count() == count == first.count()
