"""Watch every subscription's series and send one alert for each unusual day, soon after the day closes.

A day closes at midnight UTC ``ALLOWED_DAYS`` after it began, as soon as a line loaded at or after that
instant has arrived. The load time is the stream's clock: of a day, only lines loaded before it
closes count, whatever the batches, and later ones change nothing. Lines that are no sale move the clock too.

Orders are counted exactly by adding up each invoice first. Spark's state store holds the invoices of open
days and, for each series and weekday, the last values that new days are compared with. So a
closed day is scored from its own row, and no earlier day is read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import TimerValues

from metricwatch.functions import columns as C
from metricwatch.operators import narrative, reports, subscriptions
from metricwatch.operators.sales import METRICS
from metricwatch.store import Store
from metricwatch.streaming.daily import query_id

ALLOWED_DAYS = 2
AHEAD_DAYS = 1  # how long before its own day begins in UTC a line may be loaded
CLOSED_DAYS, ALERTS = "closed_days", "alerts"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SERIES = "series_kind string, series_key string"
DAY_ROWS = f"{SERIES}, day date, closed_at timestamp, revenue double, orders bigint, quantity bigint"
HISTORY = ", ".join(f"{m}_history array<double>" for m in METRICS)
ALERT_ROWS = ("subscription_id bigint, day date, closed_at timestamp, flagged_metrics string, summary string, "
              "subject string, sender string, recipient string, route string")


def closing(day: str = "day") -> Column:
    """The instant at which a day closes."""
    return F.timestamp_seconds((F.unix_date(day) + ALLOWED_DAYS).cast("long") * 86400)


def closed_days(lines: DataFrame, subs: DataFrame) -> DataFrame:
    """Metrics of each watched series and day, once, when the day closes."""
    timed = lines.withWatermark("loaded_at", "0 seconds")
    # The test reads the load time, so Spark cannot move it below the clock and stop other lines from setting it.
    counts = F.when(C.is_sale() & F.col("invoice_ts").isNotNull(), F.col("loaded_at")).isNotNull()
    keys = subscriptions.SERIES_KEYS
    open_for = F.window("loaded_at", f"{ALLOWED_DAYS + AHEAD_DAYS} days", "1 day")
    # A line is put into its window before it is repeated for its series.
    sales = (timed.where(counts)
             .select("country", "stock_code", C.calendar_day().alias("day"), "invoice", C.exact_revenue().alias("rev"),
                     "quantity", open_for.alias("open"))
             .where(F.col("open.end") == closing()))
    invoices = (subscriptions.with_series(sales, subs).groupBy(*keys, "open", "day", "invoice")
                .agg(F.sum("rev").alias("rev"), F.sum("quantity").alias("qty")))
    days = invoices.groupBy(*keys, F.window(F.window_time("open"), "1 day").alias("last"), "day").agg(
        F.coalesce(F.sum("rev"), F.lit(0)).cast("double").alias("revenue"), F.count("invoice").alias("orders"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("quantity"))
    return days.select(*keys, "day", closing().alias("closed_at"), *METRICS)


class Remember(StatefulProcessor):
    """Adds to each closed day the last values of its series and weekday, and keeps those for the next ones."""

    def __init__(self, longest: int):
        self.longest = longest

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", HISTORY)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        past = [list(values) for values in self.last.get()] if self.last.exists() else [[] for _ in METRICS]
        days = pd.concat(rows).drop(columns="weekday").sort_values("day")
        found: list[list] = [[] for _ in METRICS]
        for row in days[list(METRICS)].itertuples(index=False):
            for history, values, value in zip(found, past, row):
                history.append(values[-self.longest:])
                values.append(float(value))
        self.last.update(tuple(values[-self.longest:] for values in past))
        yield days.assign(**{f"{m}_history": history for m, history in zip(METRICS, found)})


def with_remembered(days: DataFrame, longest: int) -> DataFrame:
    """Add each closed day's ``<m>_history`` from the state of its series and weekday."""
    keyed = days.withColumn("weekday", F.dayofweek("day"))
    return keyed.groupBy(*subscriptions.SERIES_KEYS, "weekday").transformWithStateInPandas(
        Remember(longest), f"{DAY_ROWS}, {HISTORY}", "append", "none")


def alerts_of(days: DataFrame, subs: DataFrame) -> DataFrame:
    """One addressed row for each subscription and closed day with a flag on a metric it watches."""
    scored = subscriptions.score_subscriptions(subscriptions.for_subscriptions(days, subs)).where("any_anomaly")
    addresses = subs.select("subscription_id", *reports.address_columns(
        F.col("subject"), F.col("sender"), F.col("account"), F.col("recipient"), F.col("transport_ready")))
    return (narrative.explain(scored, F.col("metric_list")).join(addresses, "subscription_id")
            .select("subscription_id", "day", "closed_at", F.array_join("flagged_metrics", ",").alias("flagged_metrics"),
                    "summary", "subject", "sender", "recipient", "route"))


def start_subscription_watch(lines: DataFrame, log: DataFrame, store: str, checkpoint: str, *,
                             available_now: bool = True) -> StreamingQuery:
    """Start watching a stream of invoice lines that arrive in the order they were loaded.

    Closed days and alerts are published under ``store``, each batch's once. A query that is started again
    with its ``checkpoint`` goes on where it stopped.
    """
    subs = subscriptions.active_subscriptions(log)

    def publish(days: DataFrame, batch_id: int) -> None:
        tables, part = Store(days.sparkSession, store), f"{query_id(days.sparkSession)}/{batch_id}"
        closed = tables.publish(CLOSED_DAYS, days, part)
        if not closed.isEmpty():
            tables.publish(ALERTS, alerts_of(closed, subs), part)

    days = with_remembered(closed_days(lines, subs), subscriptions.longest_window(subs))
    writer = days.writeStream.outputMode("append").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")
    settings = lines.sparkSession.conf
    before = settings.get(STATE_STORE)
    settings.set(STATE_STORE, ROCKS_DB)  # the only store that keeps remembered values; a query keeps the one it began with
    try:
        return writer.start()
    finally:
        settings.set(STATE_STORE, before)


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """All alerts sent so far."""
    alerts = Store(spark, store).read(ALERTS)
    return spark.createDataFrame([], ALERT_ROWS) if alerts is None else alerts
