"""Plan shapes that the scale design relies on: scans, shuffles and early limits."""

from __future__ import annotations

import re

import pytest

from metricwatch import jobs
from metricwatch.sources import landing


def _formatted(df) -> str:
    df.collect()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _final_plan(df) -> str:
    plan = _formatted(df)
    if "== Final Plan ==" in plan:
        return plan.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    return plan.split("\n\n")[0]


def _line_table_scans(df) -> int:
    """Scans of the invoice line table in the executed plan."""
    plan = _formatted(df)
    tree = plan.split("== Initial Plan ==")[0]
    ids = re.findall(r"Scan parquet\s+\((\d+)\)", tree)
    n = 0
    for i in ids:
        block = plan.split(f"\n({i}) Scan parquet", 1)[1].split("\n\n", 1)[0]
        n += "invoice_lines.parquet" in block
    return n


def _count(plan: str, node: str) -> int:
    return len(re.findall(rf"\b{node}\s+\(\d+\)", plan))


@pytest.mark.parametrize("name", ["restated_days", "raw_profile", "quality_samples",
                                  "flag_changes_after_late_lines", "detect_all_metrics",
                                  "subscription_scores", "loader_preview", "weekday_vs_plain_flags",
                                  "flag_rate_by_weekday", "detector_preview", "most_extreme_days",
                                  "threshold_for_target_rate", "alert_report", "flagged_day_top_products"])
def test_jobs_scan_the_line_table_a_bounded_number_of_times(spark, data_dir, name):
    # The product drill-down reads the lines at two grains (product-day and day).
    expected = {"loader_preview": 2, "flagged_day_top_products": 2}.get(name, 1)
    assert 1 <= _line_table_scans(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")) <= expected


def test_scoring_shuffles_three_times(spark, data_dir):
    plan = _final_plan(jobs.detect_all_metrics(spark, f"{data_dir}/sf0.001"))
    assert _count(plan, "Exchange") == 3, plan


def test_episodes_shuffle_product_lines_once_and_daily_rows_once(spark, data_dir):
    plan = _formatted(jobs.alert_episodes(spark, f"{data_dir}/sf0.001"))
    dealt_by = {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)}
    assert {keys for keys in dealt_by if "stock_code" in keys or "series" in keys} == {
        "stock_code, day", "series_kind, series_value"}


def test_samples_limit_rows_before_the_shuffle(spark, data_dir):
    plan = _final_plan(jobs.quality_samples(spark, f"{data_dir}/sf0.001"))
    assert _count(plan, "WindowGroupLimit") == 2


def test_each_landed_field_is_parsed_once(spark):
    lines = spark.range(1).selectExpr("'a.csv' file_name", "id line_no", "current_timestamp() delivered_at",
                                      *[f"cast(id as string) {c}" for c in landing.RAW_FIELDS])
    plan = landing.check_lines(lines)._jdf.queryExecution().analyzed().toString()
    assert plan.count("RLIKE") == 5  # two formats of dates, one of each other field
