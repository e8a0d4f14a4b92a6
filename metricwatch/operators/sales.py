"""Classify invoice lines, keep the real sales and roll them up to daily metrics.

Every function is a lazy ``DataFrame -> DataFrame`` step meant for ``DataFrame.transform``.
Grouping steps take optional ``keys`` (country, stock code, ...) so one job can build many
series at once; ``keys=()`` is the single overall series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions import columns as C

METRICS = ("revenue", "orders", "quantity")
DAILY_COLUMNS = ("day", "revenue", "orders", "quantity")


def classify(lines: DataFrame) -> DataFrame:
    """Add ``row_type``: cancellation, adjustment, correction or sale (first match wins)."""
    return lines.withColumn("row_type", C.row_type())


def keep_sales(lines: DataFrame) -> DataFrame:
    """Keep the rows classified as sales; classifies first when ``row_type`` is absent."""
    if "row_type" not in lines.columns:
        lines = classify(lines)
    # The CASE-free form of the same test reaches the Parquet reader as a pushed filter.
    return lines.where(C.is_sale())


def with_revenue(sales: DataFrame) -> DataFrame:
    """Add the unrounded line revenue, quantity times price."""
    return sales.withColumn("revenue", C.line_revenue())


def with_day(lines: DataFrame, ts: str = "invoice_ts") -> DataFrame:
    """Add ``day``, the calendar date of the wall-clock invoice time."""
    return lines.withColumn("day", C.calendar_day(ts))


def daily_metrics(lines: DataFrame, keys: Sequence[str] = (), *, approx_orders: bool = False,
                  sales_only: bool = True, one_shuffle: bool = False) -> DataFrame:
    """One row per (keys, day) with a sale: revenue, distinct orders and quantity.

    Lines without a timestamp belong to no day. Revenue ignores lines whose quantity or
    price is null and is 0.0 when none remain; quantity likewise is 0. Orders counts
    distinct non-null invoice texts exactly; repeated lines count every time in the sums.

    With ``approx_orders`` the distinct count comes from a mergeable HLL sketch, which
    drops the (day, invoice) shuffle of the exact count: the plan then shuffles one
    partial sketch per day and task instead of one row per invoice.

    With ``one_shuffle`` the lines themselves are dealt out by series and day, and orders are counted where the
    invoice changes. This suits keys that an invoice seldom repeats, such as products: adding up each invoice
    first would save few rows there, and a second shuffle would follow. Each day of a series has to fit in one task.
    """
    keys = list(keys)
    src = keep_sales(lines) if sales_only else lines
    src = src.where(F.col("invoice_ts").isNotNull()).select(
        *keys,
        C.calendar_day().alias("day"),
        F.col("invoice"),
        C.exact_revenue().alias("_rev"),
        F.col("quantity"),
    )
    if approx_orders:
        # lgConfigK 14 keeps the relative error near 0.8% and stays exact for small days.
        orders = F.hll_sketch_estimate(F.hll_sketch_agg("invoice", 14))
    elif one_shuffle:
        previous = F.lag("invoice").over(Window.partitionBy(*keys, "day").orderBy(F.asc_nulls_first("invoice")))
        src = src.withColumn("_new", ~F.col("invoice").eqNullSafe(previous))
        orders = F.count_if("_new")
    else:
        orders = F.count_distinct("invoice")
    return src.groupBy(*keys, "day").agg(
        (F.coalesce(F.sum("_rev"), F.lit(0)).cast("double")).alias("revenue"),
        orders.cast("bigint").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
    )


def daily_row_type_counts(lines: DataFrame) -> DataFrame:
    """Per (day, row_type): lines (repeats included) and distinct non-null invoices."""
    return (lines.where(F.col("invoice_ts").isNotNull())
            .select(C.calendar_day().alias("day"), C.row_type().alias("row_type"), "invoice")
            .groupBy("day", "row_type")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("invoice").cast("bigint").alias("n_invoices")))


def row_type_counts(lines: DataFrame) -> DataFrame:
    """Lines per class, most frequent first, then by name."""
    return (lines.select(C.row_type().alias("row_type"))
            .groupBy("row_type").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.col("n_rows").desc(), F.col("row_type").asc()))


def stage_counts(lines: DataFrame) -> DataFrame:
    """Sale lines surviving cleaning and the number of daily rows they make, in one pass."""
    sales = keep_sales(lines).select(C.calendar_day().alias("day"))
    return sales.agg(F.count(F.lit(1)).alias("sale_rows"),
                     F.count_distinct("day").cast("bigint").alias("daily_rows"))


def invoice_totals(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact revenue and quantity per (keys, day, invoice) of timestamped sale lines.

    The common first step of every daily series: several series can be derived from one
    such table, so the line table is read and shuffled once for all of them.
    """
    keys = list(keys)
    src = keep_sales(lines).where(F.col("invoice_ts").isNotNull())
    return (src.select(*keys, C.calendar_day().alias("day"), "invoice",
                       C.exact_revenue().alias("rev"), "quantity")
            .groupBy(*keys, "day", "invoice")
            .agg(F.sum("rev").alias("rev"), F.sum("quantity").alias("qty")))


def daily_from_invoices(invoices: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Daily rows from per-invoice totals (several partial rows per invoice allowed).

    ``keys`` may be any subset of the keys the totals were built with; coarser series merge
    the finer invoice totals first, so distinct orders stay exact.
    """
    keys = list(keys)
    per_invoice = invoices.groupBy(*keys, "day", "invoice").agg(
        F.sum("rev").alias("rev"), F.sum("qty").alias("qty"))
    return per_invoice.groupBy(*keys, "day").agg(
        (F.coalesce(F.sum("rev"), F.lit(0)).cast("double")).alias("revenue"),
        F.count("invoice").alias("orders"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("quantity"))


def daily_steps(lines: DataFrame, step: Column) -> DataFrame:
    """What each step adds to its day's metrics: (day, step, rev, orders, qty).

    ``step`` orders the lines of a day, such as the hour of sale or the date of loading. An invoice is
    an order of the first step that has a line of it, so steps add up to the distinct orders.
    """
    parts = (keep_sales(lines).where(F.col("invoice_ts").isNotNull())
             .select(C.calendar_day().alias("day"), "invoice", step.alias("step"), C.exact_revenue().alias("rev"), "quantity")
             .groupBy("day", "invoice", "step").agg(F.sum("rev").alias("rev"), F.sum("quantity").alias("qty")))
    first = F.row_number().over(Window.partitionBy("day", "invoice").orderBy("step")) == 1
    return parts.withColumn("first", first).groupBy("day", "step").agg(
        F.coalesce(F.sum("rev"), F.lit(0)).alias("rev"),
        F.count(F.when(F.col("first"), F.col("invoice"))).alias("orders"),
        F.coalesce(F.sum("qty"), F.lit(0)).alias("qty"))
