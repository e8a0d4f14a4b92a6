"""Run the detector on a day's running totals, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.operators import narrative, sales, scoring
from metricwatch.operators.sales import METRICS


def running_days(lines: DataFrame) -> DataFrame:
    """Metrics of each day up to the end of each hour from 0 to 23; 0 before its first sale."""
    steps = sales.daily_steps(lines, F.hour("invoice_ts"))
    # Hours are few, so each hour's additions are simply counted in every later hour as well.
    hours = steps.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    total = lambda c: F.coalesce(F.sum(F.when(F.col("hour") >= F.col("step"), F.col(c))), F.lit(0))
    return hours.groupBy("day", "hour").agg(
        total("rev").cast("double").alias("revenue"), total("orders").cast("bigint").alias("orders"),
        total("qty").cast("bigint").alias("quantity"))


def intraday_alerts(lines: DataFrame) -> DataFrame:
    """Hours at which a day already looked unusual against earlier same weekdays at that hour.

    ``confirmed`` tells whether the whole day was flagged in the end.
    """
    scored = scoring.score(running_days(lines), METRICS, keys=["hour"])
    whole_day = F.max(F.when(F.col("hour") == 23, F.col("any_anomaly"))).over(Window.partitionBy("day"))
    return scored.withColumn("confirmed", whole_day).where("any_anomaly").select(
        "day", "hour", *METRICS, F.array_join(narrative.flagged_metric_names(METRICS), ",").alias("flagged_metrics"),
        "confirmed")
