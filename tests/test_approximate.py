"""The sketch-based jobs stay within the error they promise."""

from __future__ import annotations

import math

import pytest

from metricwatch import jobs
from metricwatch.operators.sales import METRICS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_orders_within_five_percent(spark, data_dir, scale):
    exact = {r.day: r for r in jobs.chronological(spark, f"{data_dir}/{scale}").collect()}
    found = {r.day: r for r in jobs.approx_daily_orders(spark, f"{data_dir}/{scale}").collect()}
    assert found.keys() == exact.keys()
    for day, row in found.items():
        allowed = math.ceil(exact[day].orders * 0.05) if exact[day].orders > 20 else 0
        assert abs(row.orders - exact[day].orders) <= allowed
        assert (row.revenue, row.quantity) == (exact[day].revenue, exact[day].quantity)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quartiles_within_one_percent_of_their_rank(spark, data_dir, scale):
    daily = jobs.chronological(spark, f"{data_dir}/{scale}").collect()
    found = {r.metric: r for r in jobs.approx_describe_daily(spark, f"{data_dir}/{scale}").collect()}
    for metric in METRICS:
        values = sorted(float(r[metric]) for r in daily)
        allowed = max(1, len(values) / 100)
        for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            ranks = [n for n, v in enumerate(values) if v == found[metric][name]]
            assert ranks and min(abs(n - share * (len(values) - 1)) for n in ranks) <= allowed
