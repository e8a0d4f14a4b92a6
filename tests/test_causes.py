"""Cancelled sales match a plain list of open sales; sketched order counts stay within bounds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from metricwatch import jobs
from metricwatch.operators import causes

SCHEMA = ("invoice string, stock_code string, quantity bigint, invoice_ts timestamp_ntz, price double, "
          "customer_id bigint")


def expected_undone(rows):
    stacks, undone = defaultdict(list), Counter()
    rows = [r for r in rows if None not in r[1:]]
    cancelled = lambda r: (r[0] or "").startswith("C")
    for r in sorted(rows, key=lambda r: (r[3], cancelled(r), r[0] or "")):
        key = r[5], r[1], r[4], abs(r[2])
        if cancelled(r) and r[2] < 0 and stacks[key]:
            day, invoice = stacks[key].pop()
            undone[day, invoice, key[3], key[2]] += 1
        elif not cancelled(r) and r[2] > 0:
            stacks[key].append((r[3].date(), r[0]))
    return undone


def test_cancellations_undo_the_latest_open_sale(spark):
    rng = random.Random(5)
    start = datetime(2024, 1, 1)
    rows = [(rng.choice(["1", "2", "3", None, "C4", "C5"]), rng.choice("ab"), rng.choice([1, 2, -1, -2, None]),
             start + timedelta(hours=6 * rng.randrange(40)), rng.choice([1.5, 2.0]), rng.choice([7, 8, None]))
            for _ in range(1500)]
    lines = spark.createDataFrame(rows, SCHEMA)
    found = Counter()
    for r in causes.undone_sales(lines).collect():
        found[r.day, r.invoice, r.size, r.price] += r.undone
    want = expected_undone(rows)
    assert want and found == want

    days = {r.day: r for r in causes.net_daily(lines).collect()}
    sold = [r for r in rows if not (r[0] or "").startswith("C")]
    for day, row in days.items():
        gone = {k: n for k, n in want.items() if k[0] == day}
        assert row.n_undone == sum(gone.values())
        left = sum(r[3].date() == day for r in sold) - row.n_undone
        assert (row.net_revenue is None) == (left == 0)
        if left:
            assert row.net_quantity == row.quantity - sum(k[2] * n for k, n in gone.items())
            assert row.net_revenue == pytest.approx(row.revenue - sum(k[2] * k[3] * n for k, n in gone.items()))


def test_a_day_of_undone_sales_has_no_net_metrics(spark):
    day = datetime(2024, 1, 1)
    lines = spark.createDataFrame([("1", "a", 2, day, 3.0, 7), ("C2", "a", -2, day, 3.0, 7)], SCHEMA)
    row = causes.cancelled_orders_impact(causes.net_daily(lines)).first()
    assert (row.revenue, row.n_undone, row.net_revenue, row.net_orders, row.net_any_anomaly) == (6.0, 1, None, None, False)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketched_orders_stay_within_bounds(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    exact = jobs.scores_by_country(spark, tables).select("country", "day", F.col("orders").alias("exact"), "revenue_zscore")
    found = jobs.scores_by_country_approx(spark, tables).select(
        F.col("country").alias("c"), F.col("day").alias("d"), "orders", F.col("revenue_zscore").alias("z"))
    both = exact.join(found, F.col("country").eqNullSafe(F.col("c")) & (F.col("day") == F.col("d")), "full")
    right = ((F.abs(F.col("orders") - F.col("exact")) <= F.when(F.col("exact") > 20, F.ceil(F.col("exact") * 0.05)).otherwise(0))
             & F.col("z").eqNullSafe(F.col("revenue_zscore")))
    assert both.where(~F.coalesce(right, F.lit(False))).count() == 0
