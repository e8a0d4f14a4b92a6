"""Look behind a flagged day: growth, cancelled orders, and volume, price or product mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions import columns as C
from metricwatch.operators import narrative, sales, scoring
from metricwatch.operators.sales import METRICS

GROWTH_DAYS = 28
LINE_KEY = ("customer_id", "stock_code", "price", "size")


def growth_adjusted(daily: DataFrame, days: int = GROWTH_DAYS) -> DataFrame:
    """Score each metric relative to its mean over the ``days`` calendar days before.

    A steadily growing shop keeps a steady ratio, so only departures from its trend are
    flagged. ``growth_only`` marks days that the plain scores flag and these don't. The window
    over all days holds one row per calendar day.
    """
    plain = scoring.score(daily, METRICS).withColumnRenamed("any_anomaly", "plain_flag")
    recent = Window.orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    means = plain.select("day", "plain_flag", *METRICS, *[F.avg(m).over(recent).alias(f"mean_{m}") for m in METRICS])
    relative = means.select("day", "plain_flag", *[
        F.when(F.col(f"mean_{m}") > 0, F.round(F.col(m) / F.col(f"mean_{m}"), 9)).alias(m) for m in METRICS])
    return scoring.score(relative, METRICS).select(
        "day", "day_of_week", *[F.col(m).alias(f"{m}_relative") for m in METRICS],
        *[f"{m}_{part}" for m in METRICS for part in ("zscore", "anomaly")], "any_anomaly",
        (F.col("plain_flag") & ~F.col("any_anomaly")).alias("growth_only"))


def revenue_drivers(lines: DataFrame, window: int = scoring.DEFAULT_WINDOW) -> DataFrame:
    """Split each flagged day's revenue change into volume, price and product-mix effects.

    The day is compared with the mean of the up to ``window`` days before it of the same weekday.
    Volume is what the change in units would have brought at the old revenue per unit, price what
    products sold on both sides gained per unit, and mix the rest.
    """
    daily = sales.daily_metrics(lines)
    before = Window.partitionBy(F.dayofweek("day")).orderBy("day").rowsBetween(-window, -1)
    scored = scoring.score(daily, METRICS, window=window).withColumn("base", F.collect_list("day").over(before))
    flagged = narrative.explain(scored.where("any_anomaly"), METRICS).select(
        F.col("day").alias("flagged_day"), "pattern", F.size("base").alias("n_base"),
        F.explode(F.concat("base", F.array("day"))).alias("day"))
    products = (sales.keep_sales(lines).where("invoice_ts is not null")
                .select(C.calendar_day().alias("day"), "stock_code", C.exact_revenue().alias("r"), "quantity")
                .where("r is not null").groupBy("day", "stock_code")
                .agg(F.sum("r").cast("double").alias("r"), F.sum("quantity").cast("double").alias("q")))
    now = F.col("day") == F.col("flagged_day")
    sides = flagged.join(products, "day", "left").groupBy("flagged_day", "pattern", "n_base", "stock_code").agg(*[
        F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0.0)).alias(f"{c}{n}")
        for n, side in ((1, now), (0, ~now)) for c in "rq"])
    sides = sides.withColumns({c: F.col(c) / F.col("n_base") for c in ("r0", "q0")})
    price = F.when((F.col("q1") > 0) & (F.col("q0") > 0), F.col("r1") - F.col("q1") * F.col("r0") / F.col("q0"))
    totals = sides.groupBy(F.col("flagged_day").alias("day"), "pattern").agg(
        *[F.sum(c).alias(c) for c in ("r1", "q1", "r0", "q0")], F.coalesce(F.sum(price), F.lit(0.0)).alias("price"))
    volume = F.when(F.col("q0") > 0, (F.col("q1") - F.col("q0")) * F.col("r0") / F.col("q0"))
    return totals.withColumn("volume", volume).select(
        "day", "pattern", F.col("r1").alias("revenue"), F.col("r0").alias("baseline_revenue"),
        F.round("volume", 4).alias("volume_effect"),
        F.when(F.col("q0") > 0, F.round("price", 4)).alias("price_effect"),
        F.round(F.col("r1") - F.col("r0") - F.col("volume") - F.col("price"), 4).alias("mix_effect"))


def undone_sales(lines: DataFrame) -> DataFrame:
    """Sale lines that a later cancellation took back: day, invoice, size, price and how many.

    A cancellation undoes the latest open sale of the same customer, product, price and size.
    That is how brackets pair up, so no rows are matched one by one: a sale is undone when the
    number of open sales later falls below the number right after it. Equal lines are counted
    together first, and only keys with a cancellation are looked at.
    """
    events = _events(lines)
    undoing = events.where("undo").select(*LINE_KEY).distinct()
    events = (events.join(undoing, list(LINE_KEY), "left_semi")
              .groupBy(*LINE_KEY, "invoice_ts", "undo", "invoice").agg(F.count("*").alias("n")))
    order = ("invoice_ts", "undo", "invoice")
    forward = Window.partitionBy(*LINE_KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    backward = (Window.partitionBy(*LINE_KEY).orderBy(*[F.desc(c) for c in order])
                .rowsBetween(Window.unboundedPreceding, -1))
    change = F.when(F.col("undo"), -F.col("n")).otherwise(F.col("n"))
    left_open = F.col("total") - F.least(F.lit(0), F.min("total").over(forward))
    undone = F.least("n", F.coalesce(F.col("open") - F.min("open").over(backward), F.lit(0)))
    return (events.withColumn("total", F.sum(change).over(forward)).withColumn("open", left_open)
            .withColumn("undone", undone).where("not undo and undone > 0")
            .select(C.calendar_day().alias("day"), "invoice", "size", "price", "undone"))


def _events(lines: DataFrame) -> DataFrame:
    """Sales and cancellations that can pair up; a cancellation's own invoice does not matter."""
    undo = C.row_type() == "cancellation"
    return (lines.where("customer_id is not null and stock_code is not null and invoice_ts is not null")
            .where((C.is_sale() & (F.col("quantity") > 0)) | (undo & (F.col("quantity") < 0)))
            .where("price is not null")
            .select("customer_id", "stock_code", "price", F.abs("quantity").alias("size"), "invoice_ts",
                    F.coalesce(undo, F.lit(False)).alias("undo"), F.when(C.is_sale(), F.col("invoice")).alias("invoice")))


def net_daily(lines: DataFrame) -> DataFrame:
    """Daily metrics with and without the undone sales; net metrics are null when none is left."""
    none = F.lit(0).cast("bigint")
    revenue = C.exact_revenue()
    sold = sales.keep_sales(lines).where("invoice_ts is not null").select(
        C.calendar_day().alias("day"), "invoice", revenue.alias("rev"), "quantity", F.lit(1).cast("bigint").alias("n"),
        F.lit(0).cast("decimal(38,12)").alias("undone_rev"), none.alias("undone_qty"), none.alias("undone"))
    # 28 and 9 digits multiply into 38 with all twelve places kept.
    taken = C.exact_revenue("size").cast("decimal(28,12)") * F.col("undone").cast("decimal(9,0)")
    undone = undone_sales(lines).select(
        "day", "invoice", F.lit(0).cast("decimal(38,12)").alias("rev"), none.alias("quantity"), none.alias("n"),
        taken.alias("undone_rev"), (F.col("size") * F.col("undone")).alias("undone_qty"), "undone")
    sums = [F.sum(c).alias(c) for c in ("rev", "quantity", "n", "undone_rev", "undone_qty", "undone")]
    days = sold.unionByName(undone).groupBy("day", "invoice").agg(*sums).groupBy("day").agg(
        *sums, F.count("invoice").alias("orders"),
        F.count(F.when(F.col("n") > F.col("undone"), F.col("invoice"))).alias("net_orders"))
    left = F.col("n") > F.col("undone")
    rev, qty = F.coalesce("rev", F.lit(0)), F.coalesce("quantity", F.lit(0))
    return days.select(
        "day", rev.cast("double").alias("revenue"), "orders", qty.cast("bigint").alias("quantity"),
        F.col("undone").alias("n_undone"), F.when(left, (rev - F.col("undone_rev")).cast("double")).alias("net_revenue"),
        F.when(left, F.col("net_orders")).alias("net_orders"),
        F.when(left, (qty - F.col("undone_qty")).cast("bigint")).alias("net_quantity"))


def cancelled_orders_impact(days: DataFrame) -> DataFrame:
    """Flag each day of :func:`net_daily` with and without its undone sales."""
    net = days.where("net_orders is not null").select("day", *[F.col(f"net_{m}").alias(m) for m in METRICS])
    net_flags = scoring.score(net, METRICS).select("day", F.col("any_anomaly").alias("net_flag"))
    flags = scoring.score(days, METRICS).select(*days.columns, "any_anomaly")
    return flags.join(net_flags, "day", "left").select(
        *days.columns, "any_anomaly", F.coalesce("net_flag", F.lit(False)).alias("net_any_anomaly"))
