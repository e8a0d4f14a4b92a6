"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from metricwatch import jobs
from metricwatch import reference_sql as R
from tests.compare import assert_same, duck

CASES = {
    "classify_rows": R.CLASSIFY_ROWS_SQL,
    "filter_sales": R.FILTER_SALES_SQL,
    "line_revenue": R.LINE_REVENUE_SQL,
    "calendar_day": R.CALENDAR_DAY_SQL,
    "daily_metrics": R.DAILY_METRICS_SQL,
    "daily_metrics_by_country": R.DAILY_METRICS_BY_COUNTRY_SQL,
    "daily_metrics_by_stock_code": R.DAILY_METRICS_BY_STOCK_CODE_SQL,
    "daily_row_type_counts": R.DAILY_ROW_TYPE_COUNTS_SQL,
    "chronological": R.CHRONOLOGICAL_SQL,
    "first_days": R.FIRST_DAYS_SQL,
    "first_days_by_country": R.FIRST_DAYS_BY_COUNTRY_SQL,
    "weekday_name": R.WEEKDAY_NAME_SQL,
    "date_label": R.DATE_LABEL_SQL,
    "row_type_counts": R.ROW_TYPE_COUNTS_SQL,
    "stage_counts": R.STAGE_COUNTS_SQL,
    "describe_daily": R.DESCRIBE_DAILY_SQL,
    "weekday_lag": R.WEEKDAY_LAG_SQL,
    "baseline_mean": R.BASELINE_MEAN_SQL,
    "baseline_stddev": R.BASELINE_STDDEV_SQL,
    "weekday_zscore": R.WEEKDAY_ZSCORE_SQL,
    "anomaly_flag": R.ANOMALY_FLAG_SQL,
    "detect_metric": R.DETECT_METRIC_SQL,
    "detect_all_metrics": R.DETECT_ALL_METRICS_SQL,
    "any_anomaly": R.ANY_ANOMALY_SQL,
    "flagged_days": R.FLAGGED_DAYS_SQL,
    "flag_counts": R.FLAG_COUNTS_SQL,
    "scores_by_country": R.SCORES_BY_COUNTRY_SQL,
    "scores_by_stock_code": R.SCORES_BY_STOCK_CODE_SQL,
    "flag_counts_by_country": R.FLAG_COUNTS_BY_COUNTRY_SQL,
    "plain_rolling_scores": R.PLAIN_ROLLING_SCORES_SQL,
    "weekday_vs_plain_flags": R.WEEKDAY_VS_PLAIN_FLAGS_SQL,
    "most_extreme_days": R.MOST_EXTREME_DAYS_SQL,
    "flag_rate_grid": R.FLAG_RATE_GRID_SQL,
    "threshold_for_target_rate": R.THRESHOLD_FOR_TARGET_RATE_SQL,
    "flagged_metrics": R.FLAGGED_METRICS_SQL,
    "metric_direction": R.METRIC_DIRECTION_SQL,
    "anomaly_pattern": R.ANOMALY_PATTERN_SQL,
    "pattern_counts": R.PATTERN_COUNTS_SQL,
    "table_structure": R.TABLE_STRUCTURE_SQL,
    "missing_values": R.MISSING_VALUES_SQL,
    "date_range": R.DATE_RANGE_SQL,
    "quality_counts": R.QUALITY_COUNTS_SQL,
    "quality_samples": R.QUALITY_SAMPLES_SQL,
    "daily_metrics_as_of": R.DAILY_METRICS_AS_OF_SQL,
    "restated_days": R.RESTATED_DAYS_SQL,
    "flag_changes_after_late_lines": R.FLAG_CHANGES_AFTER_LATE_LINES_SQL,
    "landing_latest_delivery": R.LANDING_LATEST_DELIVERY_SQL,
    "landing_ingest": R.LANDING_INGEST_SQL,
    "landing_quarantine": R.LANDING_QUARANTINE_SQL,
    "parse_timestamps": R.PARSE_TIMESTAMPS_SQL,
    "landing_profile": R.LANDING_PROFILE_SQL,
    "landing_file_report": R.LANDING_FILE_REPORT_SQL,
    "current_subscriptions": R.CURRENT_SUBSCRIPTIONS_SQL,
    "alert_outbox": R.ALERT_OUTBOX_SQL,
    "landing_merge": R.LANDING_MERGE_SQL,
    "subscription_scores": R.SUBSCRIPTION_SCORES_SQL,
    "raw_profile": R.RAW_PROFILE_SQL,
    "flag_rate_by_weekday": R.FLAG_RATE_BY_WEEKDAY_SQL,
    "flagged_day_top_products": R.FLAGGED_DAY_TOP_PRODUCTS_SQL,
    "flagged_day_top_countries": R.FLAGGED_DAY_TOP_COUNTRIES_SQL,
    "growth_adjusted_scores": R.GROWTH_ADJUSTED_SCORES_SQL,
    "shock_detection_grid": R.SHOCK_DETECTION_GRID_SQL,
    "flagged_day_revenue_drivers": R.FLAGGED_DAY_REVENUE_DRIVERS_SQL,
    "flagged_day_customer_groups": R.FLAGGED_DAY_CUSTOMER_GROUPS_SQL,
    "alert_episodes": R.ALERT_EPISODES_SQL,
    "intraday_alerts": R.INTRADAY_ALERTS_SQL,
    "feed_quality_scores": R.FEED_QUALITY_SCORES_SQL,
}

SCALES = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, scale, name):
    tables = f"{data_dir}/{scale}"
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), CASES[name])
