"""Daily watcher: close each day once a lateness allowance has passed, then alert on it.

Event time is the invoice's wall-clock time, read as UTC so that one-day tumbling windows fall
on calendar days whatever the session time zone. A watermark of ``allowance`` lets Spark
close a day once the stream has seen invoice times that much past its end; the day's metrics
are then emitted exactly once (append mode) and lines arriving later are dropped by the
watermark. Exact distinct orders come from two chained aggregations: per (day, invoice),
then per day, each bounded by the watermark so state never grows without limit.

The alert side scores the newly closed days against the closed days stored before them, with
every active subscription on its own series, and queues one addressed alert row per
subscription that flags any of them. Late lines dropped here are still counted by the batch
and upsert jobs, which recompute from every arrived line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricwatch.functions import columns as C
from metricwatch.operators import narrative, reports, scoring, subscriptions
from metricwatch.operators.sales import keep_sales
from metricwatch.streaming.daily import read_if_exists

CLOSED_TABLE = "closed_days"
ALERTS_TABLE = "alerts"
DEFAULT_ALLOWANCE = "2 days"
NO_SUBSCRIPTIONS = ("subscription_id bigint, series_kind string, series_value string, "
                    "metrics array<string>, active boolean, updated_at timestamp")
ALERT_ROWS = ("subscription_id bigint, subject string, sender string, recipient string, route string, "
              "flagged_days bigint, total_days bigint, html string, batch_id int")


def event_time(ts: str = "invoice_ts") -> Column:
    """The wall-clock invoice time as an instant in UTC, independent of the session zone."""
    c = F.col(ts)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.date_part(F.lit("SECOND"), c), F.lit("UTC"))


def _day_of(window_start: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(window_start) / 86400).cast("int"))


def closed_days(lines: DataFrame, subs: DataFrame, allowance: str = DEFAULT_ALLOWANCE) -> DataFrame:
    """Streaming daily metrics of the overall and every watched series, emitted once per day
    when the watermark closes it."""
    keys = subscriptions.SERIES_KEYS
    # Time and revenue are worked out once for each line, before it is repeated for its series.
    sales = (keep_sales(lines).where(F.col("invoice_ts").isNotNull())
             .select("country", "stock_code", event_time().alias("event_time"), "invoice",
                     C.exact_revenue().alias("rev"), "quantity")
             .withWatermark("event_time", allowance))
    per_invoice = (subscriptions.with_series(sales, subs)
                   .groupBy(*keys, F.window("event_time", "1 day").alias("w"), "invoice")
                   .agg(F.sum("rev").alias("rev"), F.sum("quantity").alias("qty")))
    per_day = (per_invoice.groupBy(*keys, F.window(F.window_time("w"), "1 day").alias("d"))
               .agg((F.coalesce(F.sum("rev"), F.lit(0)).cast("double")).alias("revenue"),
                    F.count("invoice").alias("orders"),
                    F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("quantity")))
    return per_day.select(*keys, _day_of(F.col("d.start")).alias("day"), "revenue", "orders", "quantity")


def no_subscriptions(spark: SparkSession) -> DataFrame:
    """An empty subscription log.

    The limit tells Spark that it is empty. Were its size unknown, every line would be shuffled by
    country, and then by product, to be joined with nothing.
    """
    return spark.createDataFrame([], NO_SUBSCRIPTIONS).limit(0)


class ClosedDaySink:
    """Append each batch of closed days to a table partitioned by batch, then alert."""

    def __init__(self, store: str, subscription_log: DataFrame | None = None):
        self.store = store.rstrip("/")
        self.log = subscription_log

    def __call__(self, closed: DataFrame, batch_id: int) -> None:
        spark = closed.sparkSession
        path = f"{self.store}/{CLOSED_TABLE}"
        # Writing the batch's own partition makes a replayed batch replace, not duplicate, it.
        (closed.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
        if self.log is not None:
            alerts = alerts_for_batch(spark, self.store, self.log, int(batch_id))
            if alerts is not None:
                (alerts.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
                 .parquet(f"{self.store}/{ALERTS_TABLE}"))


def alerts_for_batch(spark: SparkSession, store: str, log: DataFrame, batch_id: int) -> DataFrame | None:
    """One alert row per subscription that flags any day closed in ``batch_id``.

    Days closed in the batch are scored against every closed day stored up to it; the row
    counts the batch's flagged and closed days and carries the explanations.
    """
    history = read_if_exists(spark, f"{store}/{CLOSED_TABLE}")
    if history is None:
        return None
    history = history.where(F.col("batch_id") <= batch_id)
    subs = subscriptions.active_subscriptions(log)
    history = scoring.with_history(history, subscriptions.longest_window(subs), subscriptions.SERIES_KEYS)
    fresh = subscriptions.score_subscriptions(
        subscriptions.for_subscriptions(history.where(F.col("batch_id") == batch_id), subs))
    parts = (reports.report_parts(narrative.explain(fresh, F.col("metric_list")), ["subscription_id"])
             .where(F.col("flagged_days") > 0))
    addressing = subs.select("subscription_id", "subject", "sender", "account", "recipient",
                             "transport_ready")
    return parts.join(addressing, "subscription_id").select(
        "subscription_id",
        *reports.address_columns(F.col("subject"), F.col("sender"), F.col("account"),
                                 F.col("recipient"), F.col("transport_ready")),
        "flagged_days", "total_days",
        reports.render_html(F.col("flagged_days"), F.col("total_days"), F.col("paragraphs")).alias("html"))


def start_watcher(lines: DataFrame, store: str, checkpoint: str, *,
                  allowance: str = DEFAULT_ALLOWANCE, subscription_log: DataFrame | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Start the watcher on a streaming DataFrame of invoice lines."""
    log = subscription_log
    if log is None:
        log = no_subscriptions(lines.sparkSession)
    writer = (closed_days(lines, subscriptions.active_subscriptions(log), allowance).writeStream.outputMode("append")
              .foreachBatch(ClosedDaySink(store, subscription_log))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def read_closed_days(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store.rstrip('/')}/{CLOSED_TABLE}").where(
        F.col("series_kind") == subscriptions.OVERALL).select(
        "day", "revenue", "orders", "quantity", F.col("batch_id").alias("closed_in_batch"))


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    alerts = read_if_exists(spark, f"{store.rstrip('/')}/{ALERTS_TABLE}")
    if alerts is None:
        alerts = spark.createDataFrame([], ALERT_ROWS)
    return alerts.select(
        "subscription_id", "subject", "sender", "recipient", "route", "flagged_days", "total_days", "html",
        F.col("batch_id").alias("closed_in_batch"))
