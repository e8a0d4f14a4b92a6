"""Run the daily alert job for every date on which lines were loaded, as it would have run then."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions import columns as C
from metricwatch.operators import narrative, reports, sales, scoring
from metricwatch.operators.sales import METRICS
from metricwatch.store import Store

CHANGES = "run_date date, day date, change string, flagged_metrics string, summary string"


def daily_metrics_by_run(lines: DataFrame, runs: Sequence[dt.date]) -> DataFrame:
    """The daily metrics that each run saw: those of the lines loaded by the end of its UTC date.

    Lines are totalled once by day and load date. A day's running total then holds from one
    load date to the next, so the rows made are one per run and day, however many lines there are.
    """
    steps = sales.daily_steps(lines.where("loaded_at is not null"), C.utc_date("loaded_at"))
    order = Window.partitionBy("day").orderBy("step")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    dates = F.split(F.lit(",".join(map(str, runs))), ",").cast("array<date>")
    later = F.lead("step").over(order)
    return (steps.select("day", "step", later.alias("until"), F.sum("rev").over(so_far).cast("double").alias("revenue"),
                         F.sum("orders").over(so_far).alias("orders"), F.sum("qty").over(so_far).alias("quantity"))
            .withColumn("run_date", F.explode(F.filter(dates, lambda run: (run >= F.col("step")) & (
                F.col("until").isNull() | (run < F.col("until"))))))
            .select("run_date", "day", *METRICS))


def flag_changes(explained: DataFrame, runs: Sequence[dt.date], reported: bool) -> DataFrame:
    """Days that one run flags and the run before it does not (new), or the other way round (withdrawn).

    With ``reported``, the first of ``runs`` was reported earlier and only serves for comparison.
    """
    dates = F.split(F.lit(",".join(map(str, runs))), ",").cast("array<date>")
    flagged = explained.where("any_anomaly").select(
        "day", F.array_position(dates, F.col("run_date")).alias("place"),
        F.array_join("flagged_metrics", ",").alias("flagged_metrics"), "summary")
    order, place = Window.partitionBy("day").orderBy("place"), F.col("place")
    new = ~F.lag("place").over(order).eqNullSafe(place - 1) & (place > int(reported))
    gone = ~F.lead("place").over(order).eqNullSafe(place + 1) & (place < len(runs))
    none = F.lit(None).cast("string")
    changes = F.array_compact(F.array(
        F.when(F.col("new"), F.struct(F.get(dates, place.cast("int") - 1).alias("run_date"), F.lit("new").alias("change"),
                                      "flagged_metrics", "summary")),
        F.when(F.col("gone"), F.struct(F.get(dates, place.cast("int")).alias("run_date"), F.lit("withdrawn").alias("change"),
                                       none.alias("flagged_metrics"), none.alias("summary")))))
    return (flagged.withColumns({"new": new, "gone": gone}).select("day", F.explode(changes).alias("c"))
            .select("c.run_date", "day", "c.change", "c.flagged_metrics", "c.summary"))


def alert_run_replay(lines: DataFrame, store: str, *, account: str) -> DataFrame:
    """Catch up with all runs that are not in the outbox yet; return what every run changed.

    Tables under ``store``: ``changes``, ``reports`` (one for each run_date), ``report`` (that of the latest
    run) and ``outbox`` (one row for each run). A run counts as done once it is in the outbox, which is written
    last; what a stopped attempt left is replaced by the next. So call it when the day's loading has ended.
    """
    spark = lines.sparkSession
    tables = Store(spark, store)
    # One row for each date of loading, so no larger than the calendar.
    loaded = lines.where("loaded_at is not null").select(C.utc_date("loaded_at").alias("run_date")).distinct()
    outbox = tables.read("outbox")
    last = outbox.agg(F.max("run_date")).first()[0] if outbox is not None else None
    dates = sorted(r.run_date for r in loaded.collect())
    due = [d for d in dates if last is None or d > last]
    if due:
        runs, part = ([last] if last else []) + due, str(due[0])
        scored = tables.publish("scored_runs", scoring.score(daily_metrics_by_run(lines, runs), METRICS, keys=["run_date"]))
        explained = narrative.explain(scored, METRICS)
        tables.publish("changes", flag_changes(explained, runs, last is not None), part)
        # A run before the first sale has a report as well, of no days.
        made = reports.report_parts(explained, ["run_date"])
        all_runs = spark.createDataFrame([(d,) for d in due], "run_date date").join(made, "run_date", "left")
        counts = [F.coalesce(c, F.lit(0).cast("bigint")) for c in ("flagged_days", "total_days")]
        html = reports.render_html(*counts, F.col("paragraphs"))
        built = tables.publish("reports", all_runs.select(
            "run_date", *[c.alias(n) for c, n in zip(counts, ("flagged_days", "total_days"))], html.alias("html")), part)
        tables.publish("report", built.where(F.col("run_date") == due[-1]))
        rows = reports.address(built, account=account, keys=["run_date"])
        tables.publish("outbox", rows.withColumn("queued_at", F.current_timestamp()), part)
    changes = tables.read("changes")
    return spark.createDataFrame([], CHANGES) if changes is None else changes
