"""Laws the jobs promise, checked on the shipped tables (including the odd copy)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from metricwatch import jobs
from metricwatch.operators import profiling, sales, scoring
from metricwatch.session import read_table

SCALES = ("sf0.001", "odd")


@pytest.mark.parametrize("scale", SCALES)
def test_class_counts_add_up(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    total = sum(r["n_rows"] for r in jobs.row_type_counts(spark, tables).collect())
    assert total == read_table(spark, tables, "invoice_lines").count()


@pytest.mark.parametrize("scale", SCALES)
def test_country_days_sum_to_the_daily_series(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    by_country = (jobs.daily_metrics_by_country(spark, tables).groupBy("day")
                  .agg(F.sum("revenue").alias("r"), F.sum("quantity").alias("q")))
    daily = {r["day"]: (r["revenue"], r["quantity"]) for r in jobs.daily_metrics(spark, tables).collect()}
    summed = {r["day"]: (r["r"], r["q"]) for r in by_country.collect()}
    assert set(daily) == set(summed)
    for day, (rev, qty) in daily.items():
        assert summed[day][0] == pytest.approx(rev, abs=1e-6) and summed[day][1] == qty


@pytest.mark.parametrize("scale", SCALES)
def test_keyed_scores_equal_separate_runs(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    lines = read_table(spark, tables, "invoice_lines")
    keyed = jobs.scores_by_country(spark, tables)
    countries = [r["country"] for r in lines.select("country").distinct().collect()]
    picks = [c for c in countries if c is None or c != c.strip()][:2]
    picks += [c for c in countries if c is not None][:2]
    for country in picks:
        cond = F.col("country").isNull() if country is None else F.col("country") == country
        alone = scoring.score(sales.daily_metrics(lines.where(cond)))
        together = keyed.where(cond).drop("country")
        assert sorted(alone.collect()) == sorted(together.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_flag_rates_never_rise_with_the_threshold(spark, data_dir, scale):
    grid = jobs.flag_rate_grid(spark, f"{data_dir}/{scale}").collect()
    assert len({r["total_days"] for r in grid}) == 1
    for w in (4, 8, 12):
        counts = [r["flagged_days"] for r in sorted((r for r in grid if r["baseline_window"] == w),
                                                    key=lambda r: r["threshold"])]
        assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("scale", SCALES)
def test_valid_and_quarantined_lines_cover_every_counted_line(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    report = jobs.landing_file_report(spark, tables).collect()
    assert all(r["n_valid"] + r["n_rejected"] == r["n_lines"] for r in report)
    assert sum(r["n_lines"] for r in report) == (jobs.landing_ingest(spark, tables).count()
                                                  + jobs.landing_quarantine(spark, tables).count())


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "revenue double").withColumn(
        "day", F.lit(None).cast("date"))
    row = profiling.describe(df, ["revenue"]).first()
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 2.5, 3.25)


@pytest.mark.parametrize("scale", SCALES)
def test_pattern_counts_sum_to_flagged_days(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    n = sum(r["n_days"] for r in jobs.pattern_counts(spark, tables).collect())
    assert n == jobs.flag_counts(spark, tables).first()["flagged_days"]


@pytest.mark.parametrize("scale", SCALES)
def test_loader_preview_agrees_with_its_parts(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    items = {(r["section"], r["item"]): r["value"] for r in jobs.loader_preview(spark, tables).collect()}
    stages = jobs.stage_counts(spark, tables).first()
    assert items[("stages", "sale_rows")] == str(stages["sale_rows"])
    assert items[("stages", "daily_rows")] == str(stages["daily_rows"])
    first = jobs.first_days(spark, tables).collect()
    assert [k[1] for k in items if k[0] == "first_days"] == [r["day"].isoformat() for r in first]
    for r in jobs.describe_daily(spark, tables).collect():
        for stat in ("mean", "p50", "max"):
            assert float(items[("describe", f"{r['metric']}.{stat}")]) == pytest.approx(r[stat], rel=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_orders_that_are_part_of_the_result(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    days = [r["day"] for r in jobs.chronological(spark, tables).collect()]
    assert days == sorted(days) and len(days) == len(set(days))
    counts = [(r["n_rows"], r["row_type"]) for r in jobs.row_type_counts(spark, tables).collect()]
    assert counts == sorted(counts, key=lambda c: (-c[0], c[1]))
    first = [r["day"] for r in jobs.first_days(spark, tables).collect()]
    assert first == days[:10]
    ranks = [r["rank"] for r in jobs.most_extreme_days(spark, tables).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
