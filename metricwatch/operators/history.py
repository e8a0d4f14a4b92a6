"""Look at the daily series as it was at a past load time.

Lines carry ``loaded_at``, the instant they arrived. Restricting to lines loaded by a cutoff
reproduces what an earlier run saw; comparing with all lines shows which days late lines
restated and which flags they changed. The cutoff filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.functions import columns as C
from metricwatch.operators.sales import daily_metrics, keep_sales
from metricwatch.operators.scoring import score

DEFAULT_CUTOFF = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _instant(cutoff: dt.datetime | str) -> dt.datetime:
    """The cutoff as an aware instant; naive values and text without a zone are UTC."""
    if isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    return cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=dt.timezone.utc)


def _cutoff(cutoff: dt.datetime | str) -> Column:
    micros = int(round(_instant(cutoff).timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def _cutoff_day(cutoff: dt.datetime | str) -> Column:
    """UTC calendar date of the cutoff, independent of the session time zone."""
    return F.lit(_instant(cutoff).astimezone(dt.timezone.utc).date())


def lines_as_of(lines: DataFrame, cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """Lines loaded at or before the cutoff instant."""
    return lines.where(F.col("loaded_at") <= _cutoff(cutoff))


def daily_metrics_as_of(lines: DataFrame, cutoff: dt.datetime | str = DEFAULT_CUTOFF,
                        keys=()) -> DataFrame:
    return daily_metrics(lines_as_of(lines, cutoff), keys)


def daily_then_and_now(lines: DataFrame, cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """Daily metrics as of the cutoff and over all lines, from one scan and one aggregation.

    Each (day, invoice) carries its totals over all lines and over the lines loaded by the
    cutoff; a day or invoice exists as of the cutoff when at least one of its lines was loaded
    by then. The ``*_as_of`` columns are null for a day that had no such line.
    """
    by = F.col("loaded_at") <= _cutoff(cutoff)
    src = (keep_sales(lines).where(F.col("invoice_ts").isNotNull())
           .select(C.calendar_day().alias("day"), "invoice", C.exact_revenue().alias("rev"),
                   "quantity", by.alias("by")))
    per_invoice = src.groupBy("day", "invoice").agg(
        F.sum("rev").alias("rev"), F.sum("quantity").alias("qty"),
        F.sum(F.when(F.col("by"), F.col("rev"))).alias("rev_then"),
        F.sum(F.when(F.col("by"), F.col("quantity"))).alias("qty_then"),
        F.count_if(F.col("by")).alias("n_then"))
    then = F.sum("n_then") > 0

    def money(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("double")

    return per_invoice.groupBy("day").agg(
        F.when(then, money("rev_then")).alias("revenue_as_of"),
        F.when(then, F.count(F.when(F.col("n_then") > 0, F.col("invoice")))).alias("orders_as_of"),
        F.when(then, F.coalesce(F.sum("qty_then"), F.lit(0)).cast("bigint")).alias("quantity_as_of"),
        money("rev").alias("revenue"),
        F.count("invoice").alias("orders"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("quantity"))


def restated_days(lines: DataFrame, cutoff: dt.datetime | str = DEFAULT_CUTOFF) -> DataFrame:
    """Days before the cutoff's UTC date whose metrics changed, or exist on one side only.

    Every day with a line loaded by the cutoff also exists over all lines, so the single-pass
    table holds both sides; a missing earlier side shows as null ``*_as_of`` values.
    """
    both = daily_then_and_now(lines, cutoff).where(F.col("day") < _cutoff_day(cutoff))
    changed = (~F.col("revenue_as_of").eqNullSafe(F.col("revenue"))
               | ~F.col("orders_as_of").eqNullSafe(F.col("orders"))
               | ~F.col("quantity_as_of").eqNullSafe(F.col("quantity")))
    return both.where(changed).select("day", "revenue_as_of", "orders_as_of", "quantity_as_of",
                                      "revenue", "orders", "quantity")


def flag_changes(lines: DataFrame, cutoff: dt.datetime | str = DEFAULT_CUTOFF,
                 window: int = 8, threshold: float = 2.5) -> DataFrame:
    """Days before the cutoff's UTC date whose any-metric flag differs once late lines count.

    Both daily series come from one pass over the lines and are scored together as two keyed
    series, so the plan has one scan and one ``Window`` node. A day without lines by the
    cutoff is absent from the earlier series (not zero) and counts as not flagged there.
    """
    both = daily_then_and_now(lines, cutoff)
    sides = F.array(
        F.struct(F.lit("as_of").alias("side"), F.col("revenue_as_of").alias("revenue"),
                 F.col("orders_as_of").alias("orders"), F.col("quantity_as_of").alias("quantity")),
        F.struct(F.lit("final").alias("side"), F.col("revenue").alias("revenue"),
                 F.col("orders").alias("orders"), F.col("quantity").alias("quantity")))
    stacked = (both.select("day", F.explode(sides).alias("s"))
               .select("day", "s.side", "s.revenue", "s.orders", "s.quantity")
               .where(F.col("revenue").isNotNull()))
    scored = score(stacked, keys=["side"], window=window, threshold=threshold,
                   with_weekday_name=False)
    flags = (scored.where(F.col("day") < _cutoff_day(cutoff)).groupBy("day").agg(
        F.coalesce(F.max(F.when(F.col("side") == "as_of", F.col("any_anomaly"))), F.lit(False))
        .alias("flagged_as_of"),
        F.coalesce(F.max(F.when(F.col("side") == "final", F.col("any_anomaly"))), F.lit(False))
        .alias("flagged_final")))
    return flags.where(F.col("flagged_as_of") != F.col("flagged_final"))
