"""Join the flagged days of many series into episodes, so that people read one alert for each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.operators import sales, scoring
from metricwatch.operators.sales import METRICS

SERIES = ("series_kind", "series_value")


def _series(daily: DataFrame, kind: str) -> DataFrame:
    value = F.lit(None).cast("string") if kind == "overall" else F.col(kind)
    return daily.select(F.lit(kind).alias("series_kind"), value.alias("series_value"), "day", *METRICS)


def alert_episodes(lines: DataFrame, window: int = scoring.DEFAULT_WINDOW,
                   threshold: float = scoring.DEFAULT_THRESHOLD) -> DataFrame:
    """One row for each unbroken run of flagged days of the shop, a market or a product.

    Days without a sale of the series don't break a run. The peak is the largest absolute score;
    ``excess_revenue`` is what the days brought above their weekday baselines. ``also_overall`` tells
    whether the whole shop was flagged on one of the days.
    """
    markets = sales.invoice_totals(lines, ["country"])
    shop = _series(sales.daily_from_invoices(markets), "overall")
    daily = (shop.unionByName(_series(sales.daily_from_invoices(markets, ["country"]), "country"))
             .unionByName(_series(sales.daily_metrics(lines, ["stock_code"], one_shuffle=True), "stock_code")))
    # A series has one row a day at most. With all of them in one place, every window below finds its rows there.
    daily = daily.repartition(*SERIES)
    scored = scoring.score(daily, METRICS, keys=SERIES, window=window, threshold=threshold, with_weekday_name=False,
                           baselines=["revenue"])
    so_far = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    size = lambda m: F.round(F.abs(F.col(f"{m}_zscore")), 9)
    peak = F.array_min(F.array(*[F.when(F.col(f"{m}_zscore").isNotNull(), F.struct(
        (-size(m)).alias("size"), "day", F.lit(n).alias("place"), F.lit(m).alias("metric"),
        F.col(f"{m}_zscore").alias("zscore"))) for n, m in enumerate(METRICS)]))
    flagged = (scored.withColumn("excess", F.col("revenue") - F.col("revenue_baseline"))
               .withColumn("episode", F.count_if(~F.col("any_anomaly")).over(so_far)).where("any_anomaly")
               .select(*SERIES, "day", "episode", "excess", peak.alias("peak")))
    # One row for each flagged day of the shop, so no larger than the calendar.
    overall = scoring.score(shop, METRICS, window=window, threshold=threshold).where("any_anomaly").select(
        "day", F.lit(True).alias("overall"))
    return flagged.join(F.broadcast(overall), "day", "left").groupBy(*SERIES, "episode").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("n_days"),
        F.min("peak").alias("peak"), F.round(F.sum("excess"), 6).alias("excess_revenue"),
        F.coalesce(F.bool_or("overall"), F.lit(False)).alias("also_overall")).select(
        *SERIES, "first_day", "last_day", "n_days", F.col("peak.day").alias("peak_day"),
        F.col("peak.metric").alias("peak_metric"), F.col("peak.zscore").alias("peak_zscore"),
        "excess_revenue", "also_overall")
