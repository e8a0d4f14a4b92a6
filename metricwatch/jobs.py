"""Ready-to-run jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding ``invoice_lines.parquet`` (and, where
needed, ``landing_rows.parquet`` and ``alert_subscriptions.parquet``) and returns a lazy
DataFrame. Jobs that store tables publish them under the shared folder named by
``spark.checkpoint.dir``: readers find the latest run there, and earlier results stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.functions import columns as C
from metricwatch.operators import (causes, customers, episodes, feed, history, intraday, narrative, profiling, reports,
                                   sales, scoring, subscriptions, tuning)
from metricwatch.operators.sales import METRICS
from metricwatch.plans import alerting, ingest, replay
from metricwatch.sources import landing
from metricwatch.session import job_folder, read_table
from metricwatch.store import Store

LINES = "invoice_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_metrics(_lines(spark, tables_dir))


def _scored(spark: SparkSession, tables_dir: str, window: int = 8, threshold: float = 2.5) -> DataFrame:
    return scoring.score(_daily(spark, tables_dir), METRICS, window=window, threshold=threshold)


def _explained(spark: SparkSession, tables_dir: str) -> DataFrame:
    return narrative.explain(_scored(spark, tables_dir).where("any_anomaly"), METRICS)


# Lines ---------------------------------------------------------------------------------------

def classify_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.classify(_lines(spark, tables_dir))


def filter_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.keep_sales(sales.classify(_lines(spark, tables_dir)))


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.with_revenue(filter_sales(spark, tables_dir))


def calendar_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).select("invoice", "invoice_ts", C.calendar_day().alias("day"))


# Daily series --------------------------------------------------------------------------------

def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the daily table, replace the stored copy and read it back."""
    return Store(spark, job_folder(spark, tables_dir, "daily")).publish("daily_metrics", _daily(spark, tables_dir))


def daily_metrics_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_metrics(_lines(spark, tables_dir), ["country"])


def daily_metrics_by_stock_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_metrics(_lines(spark, tables_dir), ["stock_code"])


def daily_row_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_row_type_counts(_lines(spark, tables_dir))


def approx_daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_metrics(_lines(spark, tables_dir), approx_orders=True)


def chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(spark, tables_dir).orderBy("day")


def first_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.earliest(_daily(spark, tables_dir), 10)


def first_days_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    by_country = daily_metrics_by_country(spark, tables_dir)
    return (profiling.earliest(by_country, 10, ["country"])
            .select("country", "rank", "day", "revenue", "orders", "quantity"))


def weekday_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(spark, tables_dir).select("day", C.weekday_name().alias("day_of_week"))


def date_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(spark, tables_dir).select("day", C.date_label().alias("date_label"))


def row_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.row_type_counts(_lines(spark, tables_dir))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.stage_counts(_lines(spark, tables_dir))


def describe_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe(_daily(spark, tables_dir))


def approx_describe_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe(_daily(spark, tables_dir), approx=True)


# Scores --------------------------------------------------------------------------------------

def weekday_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.baseline(_daily(spark, tables_dir)).select("day", "revenue", "previous")


def baseline_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.baseline(_daily(spark, tables_dir)).select("day", "revenue", "baseline_mean")


def baseline_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.baseline(_daily(spark, tables_dir)).select("day", "revenue", "baseline_stddev")


def weekday_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = scoring.score(_daily(spark, tables_dir), ["revenue"], with_weekday_name=False)
    return s.select("day", "revenue", "revenue_zscore")


def anomaly_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = scoring.score(_daily(spark, tables_dir), ["revenue"], with_weekday_name=False)
    return s.select("day", "revenue_zscore", "revenue_anomaly")


def detect_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score(_daily(spark, tables_dir), ["revenue"]).drop("any_anomaly")


def detect_all_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir)


def any_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir).select(
        "day", "revenue_anomaly", "orders_anomaly", "quantity_anomaly", "any_anomaly")


def flagged_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir).where("any_anomaly")


def flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir).agg(
        F.count_if("any_anomaly").cast("bigint").alias("flagged_days"),
        F.count(F.lit(1)).alias("total_days"))


def scores_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score(daily_metrics_by_country(spark, tables_dir), METRICS, keys=["country"])


def scores_by_stock_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score(daily_metrics_by_stock_code(spark, tables_dir), METRICS, keys=["stock_code"])


def flag_counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (scores_by_country(spark, tables_dir).groupBy("country").agg(
        F.count_if("any_anomaly").cast("bigint").alias("flagged_days"),
        F.count(F.lit(1)).alias("total_days"))
        .withColumn("flag_rate", F.col("flagged_days") / F.col("total_days")))


def plain_rolling_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score(_daily(spark, tables_dir), METRICS, by_weekday=False,
                         with_weekday_name=False)


def weekday_vs_plain_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = _daily(spark, tables_dir)
    weekday = scoring.score(daily, METRICS).select("day", "day_of_week",
                                                    F.col("any_anomaly").alias("weekday_flag"))
    plain = scoring.score(daily, METRICS, by_weekday=False, with_weekday_name=False).select(
        "day", F.col("any_anomaly").alias("plain_flag"))
    return weekday.join(plain, "day").where(F.col("weekday_flag") != F.col("plain_flag"))


def most_extreme_days(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The ``n`` flagged days with the largest absolute score on any metric (a top-n report)."""
    flagged = narrative.explain(_scored(spark, tables_dir).where("any_anomaly"), METRICS)
    absolute = {m: F.abs(F.col(f"{m}_zscore")) for m in METRICS}
    top = F.greatest(*absolute.values())
    metric = None
    for m in METRICS:
        hit = absolute[m] == F.col("max_abs_zscore")
        metric = F.when(hit, F.lit(m)) if metric is None else metric.when(hit, F.lit(m))
    ranked = (flagged.withColumn("max_abs_zscore", top)
              .select("day", "pattern", "max_abs_zscore", metric.alias("metric")))
    order = [F.col("max_abs_zscore").desc(), F.col("day").asc()]
    best = ranked.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias("rank"), "day", "metric", "max_abs_zscore", "pattern")


def flag_rate_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuning.flag_rate_grid(_daily(spark, tables_dir))


def threshold_for_target_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuning.threshold_for_target_rate(_daily(spark, tables_dir))


# Explanations --------------------------------------------------------------------------------

def flagged_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _explained(spark, tables_dir).select(
        "day", F.array_join("flagged_metrics", ",").alias("flagged_metrics"))


def metric_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return narrative.metric_directions(_scored(spark, tables_dir).where("any_anomaly"), METRICS)


def anomaly_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _explained(spark, tables_dir).select("day", "pattern")


def day_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _explained(spark, tables_dir).select("day", "pattern", "summary")


def first_flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.earliest(day_summaries(spark, tables_dir), 15)


def pattern_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_explained(spark, tables_dir).groupBy("pattern")
            .agg(F.count(F.lit(1)).alias("n_days")))


def detector_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest fifteen explanations, each carrying the flagged and total day counts."""
    scored = _scored(spark, tables_dir)
    counts = scored.agg(F.count_if("any_anomaly").cast("bigint").alias("flagged_days"),
                        F.count(F.lit(1)).alias("total_days"))
    first = profiling.earliest(
        narrative.explain(scored.where("any_anomaly"), METRICS).select("day", "pattern", "summary"), 15)
    return first.select("*", counts.select("flagged_days").scalar().alias("flagged_days"),
                        counts.select("total_days").scalar().alias("total_days"))


def alert_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.build_reports(narrative.explain(_scored(spark, tables_dir), METRICS))


def reports_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scores_by_country(spark, tables_dir)
    return reports.build_reports(narrative.explain(scored, METRICS), ["country"])


# Raw table profile ---------------------------------------------------------------------------

def table_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_structure(_lines(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_values(_lines(spark, tables_dir))


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.date_range(_lines(spark, tables_dir))


def quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.quality_counts(_lines(spark, tables_dir))


def quality_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.quality_samples(_lines(spark, tables_dir))


def raw_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile table; the per-issue sample rows are stored beside it for a person to inspect."""
    lines = _lines(spark, tables_dir)
    Store(spark, job_folder(spark, tables_dir, "profile")).publish("quality_samples", profiling.quality_samples(lines))
    return profiling.raw_profile(lines)


def loader_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loader's check run; the daily table is stored once and every daily section reads it."""
    lines = _lines(spark, tables_dir)
    daily = Store(spark, job_folder(spark, tables_dir, "daily")).publish("daily_metrics", sales.daily_metrics(lines))
    return profiling.loader_preview(sales.row_type_counts(lines), daily)


# Late lines ----------------------------------------------------------------------------------

def daily_metrics_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.daily_metrics_as_of(_lines(spark, tables_dir))


def restated_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.restated_days(_lines(spark, tables_dir))


def flag_changes_after_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.flag_changes(_lines(spark, tables_dir))


# Landing drops -------------------------------------------------------------------------------

LANDING = "landing_rows"
SUBSCRIPTIONS = "alert_subscriptions"

# Mail account the daily alert is sent from when a job is run without settings.
ALERT_ACCOUNT = "alerts@metricwatch.invalid"


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDING)


def landing_latest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.store_latest_deliveries(_landing(spark, tables_dir), job_folder(spark, tables_dir, "landing"))


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.merge_deliveries(_landing(spark, tables_dir), job_folder(spark, tables_dir, "landing"))


def landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.valid_lines(ingest.counting(_landed(spark, tables_dir)))


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.quarantined_lines(ingest.counting(_landed(spark, tables_dir)))


def landing_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.merge_landing(_lines(spark, tables_dir), _landing(spark, tables_dir),
                                job_folder(spark, tables_dir, "landing"))


def landing_merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each file delivery added, changed and removed in the line table."""
    return ingest.delivery_changes(_landed(spark, tables_dir))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.parse_timestamps(_landing(spark, tables_dir))


def landing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.profile(_landing(spark, tables_dir))


def landing_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.file_report(_landing(spark, tables_dir))


# Alerts and subscriptions --------------------------------------------------------------------

def _subscription_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SUBSCRIPTIONS)


def current_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriptions.current_versions(_subscription_log(spark, tables_dir))


def alert_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs = subscriptions.current_versions(_subscription_log(spark, tables_dir)).where("active")
    return subs.select("subscription_id", *reports.address_columns(
        F.col("subject"), F.col("sender"), F.col("account"), F.col("recipient"),
        F.col("transport_ready")))


def alert_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerting.alert_run(_lines(spark, tables_dir), job_folder(spark, tables_dir, "alert_run"),
                              account=ALERT_ACCOUNT)


def subscription_alert_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerting.subscription_alert_run(_lines(spark, tables_dir),
                                           _subscription_log(spark, tables_dir),
                                           job_folder(spark, tables_dir, "subscriptions"))


def report_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every subscription's alert, then read the stored reports back."""
    store = job_folder(spark, tables_dir, "subscriptions")
    alerting.subscription_alert_run(_lines(spark, tables_dir), _subscription_log(spark, tables_dir),
                                    store)
    # Folder names carry the id as text; it is read back as the table's bigint.
    return Store(spark, store).read("report").select(
        F.col("subscription_id").cast("bigint").alias("subscription_id"), "html")


def subscription_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerting.subscription_scores(_lines(spark, tables_dir), _subscription_log(spark, tables_dir))


def ingest_and_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landing drops into the line table, then run the alert job on the result."""
    merged = ingest.merge_landing(_lines(spark, tables_dir), _landing(spark, tables_dir),
                                  job_folder(spark, tables_dir, "landing"))
    return alerting.alert_run(merged, job_folder(spark, tables_dir, "ingest_and_alert"),
                              account=ALERT_ACCOUNT)


# Drill-downs ---------------------------------------------------------------------------------

def flag_rate_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekday: days, days flagged by the weekday-aware and by the plain detector.

    A fair detector flags every weekday at a similar rate; the plain rolling baseline tends to
    flag the quiet weekdays, which is what the weekday-aware frame corrects.
    """
    daily = _daily(spark, tables_dir)
    weekday = scoring.score(daily, METRICS).select("day", "day_of_week", F.col("any_anomaly").alias("w"))
    plain = scoring.score(daily, METRICS, by_weekday=False, with_weekday_name=False).select(
        "day", F.col("any_anomaly").alias("p"))
    return (weekday.join(plain, "day").groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if("w").cast("bigint").alias("flagged_days"),
        F.count_if("p").cast("bigint").alias("plain_flagged_days"))
        .select("day_of_week", "total_days", "flagged_days",
                (F.col("flagged_days") / F.col("total_days")).alias("flag_rate"),
                "plain_flagged_days",
                (F.col("plain_flagged_days") / F.col("total_days")).alias("plain_flag_rate")))


def _flagged_day_top(spark: SparkSession, tables_dir: str, key: str, n: int) -> DataFrame:
    """For every flagged day, the ``n`` values of ``key`` with the most revenue and their share.

    Both the per-key revenue and the overall series that decides which days are flagged are
    rolled up from per-(day, key, invoice) totals; the flagged days (one row per day at most)
    filter the per-key rows through a join, and the top-n is a per-day window over that
    day's values only.
    """
    totals = sales.invoice_totals(_lines(spark, tables_dir), [key])
    by_key = sales.daily_from_invoices(totals, [key]).select("day", key, "revenue")
    flagged = scoring.score(sales.daily_from_invoices(totals), METRICS).where("any_anomaly").select(
        "day", F.col("revenue").alias("day_revenue"))
    picked = by_key.join(flagged, "day")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("revenue").desc(),
                                                                 F.col(key).asc_nulls_last()))
    return (picked.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
            .select("day", "rank", key, "revenue",
                    F.when(F.col("day_revenue") != 0, F.col("revenue") / F.col("day_revenue"))
                    .alias("share")))


def flagged_day_top_products(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The product codes that carried the most revenue on each flagged day."""
    return _flagged_day_top(spark, tables_dir, "stock_code", n)


def flagged_day_top_countries(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The markets that carried the most revenue on each flagged day.

    A spike concentrated in one market points to a large wholesale order; one spread over
    many markets to a shop-wide cause.
    """
    return _flagged_day_top(spark, tables_dir, "country", n)


# Causes --------------------------------------------------------------------------------------

def growth_adjusted_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with growth taken out, so that a growing shop stops flagging its own progress."""
    return causes.growth_adjusted(_daily(spark, tables_dir))


def shock_detection_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the detector would catch a sudden change, over windows and thresholds."""
    return tuning.shock_detection_grid(_daily(spark, tables_dir))


def flagged_day_revenue_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether units, prices or the product mix moved the revenue of each flagged day."""
    return causes.revenue_drivers(_lines(spark, tables_dir))


def cancelled_orders_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which days are still unusual without the sales that were cancelled later."""
    days = causes.net_daily(_lines(spark, tables_dir))
    return causes.cancelled_orders_impact(Store(spark, job_folder(spark, tables_dir, "daily")).publish("net_daily", days))


def scores_by_country_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every market with sketched order counts, for very many series."""
    daily = sales.daily_metrics(_lines(spark, tables_dir), ["country"], approx_orders=True)
    return scoring.score(daily, METRICS, keys=["country"])


def flagged_day_customer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether new, returning or guest customers made each flagged day unusual."""
    return customers.flagged_day_customer_groups(_lines(spark, tables_dir))


# More ways to watch --------------------------------------------------------------------------

def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of flagged days of the shop, every market and every product."""
    return episodes.alert_episodes(_lines(spark, tables_dir))


def intraday_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours at which a day already looked unusual, and whether the whole day confirmed it."""
    return intraday.intraday_alerts(_lines(spark, tables_dir))


def feed_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the arriving lines themselves were unusual: doubled, incomplete or broken."""
    return feed.feed_quality_scores(_lines(spark, tables_dir))


def alert_run_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each daily run of the alert job would have found new, or taken back, since the run before."""
    return replay.alert_run_replay(_lines(spark, tables_dir), job_folder(spark, tables_dir, "alert_run_replay"),
                                   account=ALERT_ACCOUNT)
