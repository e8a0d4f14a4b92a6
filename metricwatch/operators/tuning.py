"""Tune the detector: flag rates over grids of windows and thresholds.

A day is flagged at threshold T exactly when its largest rounded |z| over the metrics is at
least T, so each window needs one score pass and each threshold is a single ``count_if`` in
one aggregation. No rows are multiplied by the grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.operators import scoring
from metricwatch.operators.sales import METRICS
from metricwatch.operators.scoring import multi_window_max_scores

GRID_WINDOWS = (4, 8, 12)
GRID_THRESHOLDS = (2.0, 2.5, 3.0, 3.5)
SHOCK_FACTORS = (0.25, 0.5, 1.0, 1.5, 2.0, 3.0)


def candidate_thresholds(lo: float = 2.0, hi: float = 5.0, step: float = 0.1) -> list[float]:
    """Evenly spaced thresholds from ``lo`` to ``hi`` inclusive, free of float drift."""
    n = int(round((hi - lo) / step))
    return [round(lo + i * step, 10) for i in range(n + 1)]


def _key(t: float) -> str:
    return f"{t:.6f}".replace(".", "_").replace("-", "m")


def _grid_counts(daily: DataFrame, windows: Sequence[int], thresholds: Sequence[float],
                 metrics: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One row per series: ``total_days`` and one flagged-day count per (window, threshold)."""
    scores = multi_window_max_scores(daily, windows, metrics, keys=keys)
    return scores.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_days"),
        *[F.count_if(F.col(f"max_abs_w{w}") >= F.lit(float(t))).alias(f"c_{w}_{_key(t)}")
          for w in windows for t in thresholds])


def flag_rate_grid(daily: DataFrame, windows: Sequence[int] = GRID_WINDOWS,
                   thresholds: Sequence[float] = GRID_THRESHOLDS,
                   metrics: Sequence[str] = METRICS, keys: Sequence[str] = ()) -> DataFrame:
    """One row per (keys, window, threshold): flagged days, total days and the flag rate."""
    counts = _grid_counts(daily, windows, thresholds, metrics, keys)
    cells = F.inline(F.array(*[
        F.struct(F.lit(int(w)).alias("baseline_window"), F.lit(float(t)).alias("threshold"),
                 F.col(f"c_{w}_{_key(t)}").cast("bigint").alias("flagged_days"))
        for w in windows for t in thresholds]))
    return (counts.select(*keys, "total_days", cells)
            .select(*keys, "baseline_window", "threshold", "flagged_days", "total_days",
                    F.when(F.col("total_days") > 0,
                           F.col("flagged_days") / F.col("total_days")).alias("flag_rate")))


def threshold_for_target_rate(daily: DataFrame, target_rate: float = 0.08,
                              windows: Sequence[int] = GRID_WINDOWS,
                              thresholds: Sequence[float] | None = None,
                              metrics: Sequence[str] = METRICS,
                              keys: Sequence[str] = ()) -> DataFrame:
    """Per window, the smallest candidate threshold whose flag rate is at most the target.

    All candidate counts come from one aggregation; an ordered ``CASE`` over them picks the
    first passing threshold, so no grid rows are materialised or joined back.
    """
    thresholds = sorted(thresholds if thresholds is not None else candidate_thresholds())
    counts = _grid_counts(daily, windows, thresholds, metrics, keys)
    total = F.col("total_days")
    rows = []
    for w in windows:
        pick_t = pick_n = None
        for t in thresholds:
            n = F.col(f"c_{w}_{_key(t)}")
            ok = (total > 0) & (n / total <= F.lit(float(target_rate)))
            pick_t = F.when(ok, F.lit(float(t))) if pick_t is None else pick_t.when(ok, F.lit(float(t)))
            pick_n = F.when(ok, n) if pick_n is None else pick_n.when(ok, n)
        rows.append(F.struct(F.lit(int(w)).alias("baseline_window"), pick_t.alias("threshold"),
                             pick_n.cast("bigint").alias("flagged_days")))
    return (counts.select(*keys, "total_days", F.inline(F.array(*rows)))
            .select(*keys, "baseline_window", "threshold",
                    F.when(F.col("threshold").isNotNull(), F.col("flagged_days") / total).alias("flag_rate"),
                    "flagged_days"))


def shock_detection_grid(daily: DataFrame, factors: Sequence[float] = SHOCK_FACTORS,
                         windows: Sequence[int] = GRID_WINDOWS,
                         thresholds: Sequence[float] = GRID_THRESHOLDS) -> DataFrame:
    """How many days would be caught if all their metrics were multiplied by a factor.

    Only the day itself changes, not its baseline, so one pass scores every factor. Days with
    too few earlier days of their weekday to be scored don't count.
    """
    part = Window.partitionBy(F.dayofweek("day")).orderBy("day")
    stats = [c for w in windows for m in METRICS for c in scoring.frame_stats(
        F.col(m).cast("double"), part.rowsBetween(-w, -1), f"{m}_w{w}")]
    ready = daily.select(*METRICS, F.row_number().over(part).alias("place"), *stats).where(
        F.col("place") > scoring.MIN_HISTORY)
    cells = [(w, i) for w in windows for i in range(len(factors))]
    scores = ready.select(*[F.greatest(*[
        F.round(F.abs(scoring.zscore_from(F.col(m) * F.lit(float(factors[i])), f"{m}_w{w}")), 9)
        for m in METRICS]).alias(f"w{w}_{i}") for w, i in cells])
    counts = scores.agg(F.count("*").alias("scored_days"), *[
        F.count_if(F.col(f"w{w}_{i}") >= F.lit(float(t))).alias(f"w{w}_{i}_{k}")
        for w, i in cells for k, t in enumerate(thresholds)])
    rows = F.inline(F.array(*[F.struct(
        F.lit(w).alias("baseline_window"), F.lit(float(t)).alias("threshold"),
        F.lit(float(factors[i])).alias("factor"), F.col("scored_days"), F.col(f"w{w}_{i}_{k}").alias("caught_days"))
        for w, i in cells for k, t in enumerate(thresholds)]))
    return counts.select(rows).withColumn("catch_rate", F.when(
        F.col("scored_days") > 0, F.col("caught_days") / F.col("scored_days")))
