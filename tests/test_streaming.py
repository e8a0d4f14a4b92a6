"""Micro-batch handlers: replays and late or stale inputs leave the stored tables right."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from metricwatch.operators import sales
from metricwatch.store import Store
from metricwatch.streaming import alerts, watcher
from metricwatch.streaming.alerts import read_alerts, start_subscription_watch
from metricwatch.streaming.daily import DailyUpsert, read_daily, read_scores, start_daily_stream
from metricwatch.streaming.landing import LandingUpsert, read_quarantine, read_valid

LINE_SCHEMA = ("invoice string, stock_code string, description string, quantity bigint, "
               "invoice_ts timestamp_ntz, price double, customer_id bigint, country string, "
               "loaded_at timestamp")
LANDING_SCHEMA = ("file_name string, delivered_at timestamp, line_no bigint, invoice string, "
                  "stock_code string, description string, quantity string, invoice_date string, "
                  "price string, customer_id string, country string")


@pytest.fixture
def store(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/stream-tests/{uuid.uuid4().hex}"


def _ts(day: int, hour: int = 10) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, 0, 0)


def _lines(spark, rows):
    loaded = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    full = [(inv, "10001", "mug", q, ts, p, None, "Norland", loaded) for inv, q, ts, p in rows]
    return spark.createDataFrame(full, LINE_SCHEMA)


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_daily_upsert_counts_late_lines_once_across_replays(spark, store):
    first = _lines(spark, [("1", 2, _ts(1), 2.5), ("2", 1, _ts(1), 4.0), ("3", 5, _ts(2), 1.0)])
    late = _lines(spark, [("1", 1, _ts(1), 2.5), ("4", 3, _ts(1, 23), 1.5), (None, 1, _ts(2), 9.0),
                          ("C5", -1, _ts(2), 1.0)])
    handler = DailyUpsert(store)
    handler(first, 0)
    handler(late, 1)
    handler(late, 1)  # the same micro-batch replayed after a failure
    want = sales.daily_metrics(first.unionByName(late))
    assert _as_set(read_daily(spark, store)) == _as_set(want)


def test_daily_upsert_keyed(spark, store):
    rows = _lines(spark, [("1", 2, _ts(1), 2.5), ("2", 1, _ts(1), 4.0)]).withColumn(
        "country", F.when(F.col("invoice") == "1", "A").otherwise(None))
    handler = DailyUpsert(store, keys=["country"])
    handler(rows, 0)
    handler(rows.limit(1), 1)
    got = _as_set(read_daily(spark, store, ["country"]))
    want = _as_set(sales.daily_metrics(rows.unionByName(rows.limit(1)), ["country"]))
    assert got == want


def _delivery(spark, name, at, lines):
    at = dt.datetime(2024, 1, 5, at, tzinfo=dt.timezone.utc)
    rows = [(name, at, i + 1, inv, "10001", "mug", q, "2024-01-04 10:00:00", "1.50", "20000001.0",
             "Norland") for i, (inv, q) in enumerate(lines)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_landing_upsert_replaces_files_and_ignores_stale_deliveries(spark, store):
    handler = LandingUpsert(store, buckets=4)
    v1 = _delivery(spark, "drop_a.csv", 8, [("7001", "2"), ("7002", "twelve"), ("7003", "1")])
    other = _delivery(spark, "drop_b.csv", 8, [("7101", "4")])
    v2 = _delivery(spark, "drop_a.csv", 12, [("7001", "3")])
    handler(v1.unionByName(other), 0)
    handler(v2, 1)
    handler(v2, 1)  # replay
    handler(v1, 2)  # an older delivery arriving late changes nothing
    valid = {(r["file_name"], r["line_no"], r["quantity"]) for r in read_valid(spark, store).collect()}
    assert valid == {("drop_a.csv", 1, 3), ("drop_b.csv", 1, 4)}
    assert read_quarantine(spark, store).count() == 0


def test_a_new_checkpoint_on_an_old_store_loses_no_line(spark, store):
    def stream(name):
        rows = spark.readStream.schema(LINE_SCHEMA).parquet(f"{store}/{name}")
        start_daily_stream(rows, f"{store}/tables", f"{store}/checkpoint-{name}", score=True).awaitTermination()

    first, second = _lines(spark, [("1", 2, _ts(1), 2.5)]), _lines(spark, [("2", 1, _ts(1), 4.0), ("3", 1, _ts(8), 4.0)])
    for name, rows in (("a", first), ("b", second)):
        rows.write.parquet(f"{store}/{name}")
        stream(name)
    stream("b")  # nothing new
    want = sales.daily_metrics(first.unionByName(second))
    assert _as_set(read_daily(spark, f"{store}/tables")) == _as_set(want)
    assert read_scores(spark, f"{store}/tables").count() == 2


def test_daily_upsert_writes_no_old_day_again_and_compacts(spark, store, monkeypatch):
    monkeypatch.setattr(Store.compact, "__defaults__", (3,))
    handler, rows = DailyUpsert(store), [(str(n), n, _ts(1 + n % 4), 1.0) for n in range(9)]
    for batch, row in enumerate(rows):
        handler(_lines(spark, [row]), batch)
        handler(_lines(spark, [row]), batch)
    assert _as_set(read_daily(spark, store)) == _as_set(sales.daily_metrics(_lines(spark, rows)))
    parts = Store(spark, store)._published("day_invoices")
    assert len(parts) < 6
    newest = spark.read.parquet(Store(spark, store)._published("daily")[-1].folder)
    assert [r.day.day for r in newest.select("day").collect()] == [1]


def _watched(spark, store, lines, cuts, log):
    """Alerts after the lines arrived in parts, with a restart for each."""
    bounds = [dt.datetime(2000, 1, 1), *cuts, dt.datetime(2100, 1, 1)]
    for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
        lines.where((F.col("loaded_at") >= F.lit(a)) & (F.col("loaded_at") < F.lit(b))).coalesce(1).write.parquet(f"{store}/in/{n}")
        stream = spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true").parquet(f"{store}/in")
        start_subscription_watch(stream, log, f"{store}/tables", f"{store}/checkpoint").awaitTermination()
    return sorted(tuple(r) for r in read_alerts(spark, f"{store}/tables").collect())


def test_alerts_do_not_depend_on_batches_or_restarts(spark, store):
    rows = []
    for week in range(6):
        day = dt.datetime(2024, 1, 1, 10) + dt.timedelta(weeks=week)
        size = 90 if week == 4 else 3 + week % 2
        rows += [(f"{week}-{k}", "A" if k % 2 else "B", "mug", size, day, 1.0, None, "X", day + dt.timedelta(hours=1)) for k in range(4)]
        # The same invoice on the next day counts once; a line that comes when the day has closed does not count.
        rows.append((f"{week}-0", "A", "mug", 1, day, 1.0, None, "X", day + dt.timedelta(hours=30)))
        rows.append((f"{week}-late", "A", "mug", 5000, day, 1.0, None, "X", dt.datetime(2024, 1, 3) + dt.timedelta(weeks=week)))
    last = dt.datetime(2024, 2, 5)
    rows.append(("C9", "A", "mug", -1, last, 1.0, None, "X", dt.datetime(2024, 2, 7)))  # no sale, but it closes the last day
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    log = spark.createDataFrame(
        [(n, kind, value, metrics, 4, 2.5, None, None, "acct", to, True, True, last) for n, kind, value, metrics, to in (
            (1, "overall", None, ["quantity", "revenue", "quantity"], "a@example.invalid"), (2, "stock_code", "A", ["orders"], None),
            (3, "country", "X", ["orders", "quantity"], ""), (4, "country", "nowhere", ["revenue"], None))],
        "subscription_id bigint, series_kind string, series_value string, metrics array<string>, baseline_window int, "
        "threshold double, subject string, sender string, account string, recipient string, transport_ready boolean, "
        "active boolean, updated_at timestamp")
    once = _watched(spark, f"{store}/once", lines, [], log)
    assert [(r[0], r[1], r[2], r[3], r[8]) for r in once] == [
        (1, dt.date(2024, 1, 29), dt.datetime(2024, 1, 31), "quantity,revenue", "send"),
        (3, dt.date(2024, 1, 29), dt.datetime(2024, 1, 31), "quantity", "preview")]
    cuts = [dt.datetime(2024, 1, 16, 12), dt.datetime(2024, 1, 30, 13), dt.datetime(2024, 1, 31)]
    assert _watched(spark, f"{store}/parts", lines, cuts, log) == once


def test_lines_are_prepared_before_they_are_repeated_for_their_series(spark, store):
    spark.createDataFrame([], LINE_SCHEMA).write.parquet(store)
    lines = spark.readStream.schema(LINE_SCHEMA).parquet(store)
    subs = spark.createDataFrame([("country", "X")], "series_kind string, series_key string")
    for days, prepared in ((watcher.closed_days(lines, subs), "EventTimeWatermark"), (alerts.closed_days(lines, subs), "Expand")):
        plan = spark._jvm.PythonSQLUtils.explainString(days._jdf.queryExecution(), "simple")
        assert 0 < plan.index("Generate") < plan.index(prepared)
