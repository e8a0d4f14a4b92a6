"""Compare new, returning and guest customers on unusual days with their usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.operators import narrative, sales, scoring
from metricwatch.operators.sales import METRICS

GROUPS = ("guest", "new", "returning")
FIGURES = ("customers", *METRICS)


def daily_groups(totals: DataFrame) -> DataFrame:
    """Daily figures of each customer group, from invoice totals by customer; 0 for a group without sales.

    A customer is new on the day of the first sale and returning afterwards. Guests have no number.
    """
    first = (totals.where("customer_id is not null").groupBy("customer_id")
             .agg(F.min("day").alias("day")).withColumn("is_new", F.lit(True)))
    group = (F.when(F.col("customer_id").isNull(), "guest").when(F.col("is_new"), "new").otherwise("returning"))
    # The day is part of the join key, so a customer with a large share of all sales is spread over its days.
    found = totals.join(first, ["customer_id", "day"], "left").withColumn("found", group).groupBy("day", "found").agg(
        F.count_distinct("customer_id").alias("customers"), F.sum("rev").alias("revenue"),
        F.count_distinct("invoice").alias("orders"), F.sum("qty").alias("quantity"))
    each = found.withColumn("customer_group", F.explode(F.array(*map(F.lit, GROUPS))))
    own = F.col("found") == F.col("customer_group")
    return each.groupBy("day", "customer_group").agg(*[
        F.coalesce(F.sum(F.when(own, F.col(c))), F.lit(0)).cast("double" if c == "revenue" else "bigint").alias(c)
        for c in FIGURES])


def flagged_day_customer_groups(lines: DataFrame, window: int = scoring.DEFAULT_WINDOW) -> DataFrame:
    """Figures of the three customer groups on each flagged day, beside their means on the up to
    ``window`` days before it of the same weekday."""
    totals = sales.invoice_totals(lines, ["customer_id"])
    scored = scoring.score(sales.daily_from_invoices(totals), METRICS, window=window)
    flagged = narrative.explain(scored.where("any_anomaly"), METRICS).select("day", "pattern")
    before = Window.partitionBy("customer_group", F.dayofweek("day")).orderBy("day").rowsBetween(-window, -1)
    groups = daily_groups(totals).select("*", *[F.avg(c).over(before).alias(f"baseline_{c}") for c in FIGURES])
    return groups.join(flagged, "day").select(
        "day", "customer_group", "pattern", *FIGURES, *[f"baseline_{c}" for c in FIGURES])
