"""Weekday-aware rolling z-scores and anomaly flags.

A day is scored against the previous ``window`` observed rows of the same weekday within its
series (rows, not calendar weeks). The day itself never enters its own baseline. All metrics
share one partitioning and ordering, so the plan has a single shuffle, sort and ``Window``
node however many metrics and windows are scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions import columns as C
from metricwatch.operators.sales import METRICS

MIN_HISTORY = 3
DEFAULT_WINDOW = 8
DEFAULT_THRESHOLD = 2.5


def validate(metrics: Sequence[str], window: int, min_history: int = MIN_HISTORY) -> list[str]:
    """Reject an empty metric list or a window that can never reach the minimum history."""
    metrics = list(dict.fromkeys(metrics))
    if not metrics:
        raise ValueError("the metric list is empty")
    if int(window) < min_history:
        raise ValueError(f"window {window} is below the minimum history of {min_history}")
    return metrics


def _frame(keys: Sequence[str], window: int, by_weekday: bool):
    part = [F.col(k) for k in keys]
    if by_weekday:
        part.append(F.dayofweek("day"))
    return Window.partitionBy(*part).orderBy("day").rowsBetween(-int(window), -1)


_STATS = ("n", "mean", "sd", "lo", "hi")


def frame_stats(x: Column, frame, tag: str) -> list[Column]:
    """Count, mean, sample stddev, min and max of ``x`` over ``frame``, as ``_<stat>_<tag>``.

    Each statistic is one window expression; the score reads the columns, so no aggregate
    is evaluated twice inside the ``Window`` node.
    """
    return [F.count(x).over(frame).alias(f"_n_{tag}"), F.avg(x).over(frame).alias(f"_mean_{tag}"),
            F.stddev_samp(x).over(frame).alias(f"_sd_{tag}"), F.min(x).over(frame).alias(f"_lo_{tag}"),
            F.max(x).over(frame).alias(f"_hi_{tag}")]


def with_history(daily: DataFrame, longest: int, keys: Sequence[str] = (), metrics: Sequence[str] = METRICS) -> DataFrame:
    """Add ``<m>_history``: the up to ``longest`` earlier values of the weekday, oldest first.

    Each row can then be scored over a window of its own, and the plan has the same size for any
    number of windows.
    """
    frame = _frame(keys, longest, True)
    return daily.select("*", *[F.collect_list(F.col(m).cast("double")).over(frame).alias(f"{m}_history") for m in metrics])


def history_zscores(df: DataFrame, window: Column, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Replace each ``<m>_history`` by ``<m>_zscore``, scored over the last ``window`` values of it."""
    plus = lambda total, x: total + x
    size = lambda m: F.size(f"{m}_history")
    df = df.withColumns({f"_last_{m}": F.slice(f"{m}_history", F.greatest(size(m) - window + 1, F.lit(1)), window)
                         for m in metrics})
    df = df.withColumns({f"_mean_{m}": F.try_divide(F.aggregate(f"_last_{m}", F.lit(0.0), plus), F.size(f"_last_{m}"))
                         for m in metrics})

    def squares(m: str) -> Column:
        return F.transform(f"_last_{m}", lambda x: (x - F.col(f"_mean_{m}")) * (x - F.col(f"_mean_{m}")))

    df = df.withColumns({c: v for m in metrics for c, v in {
        f"_n_{m}": F.size(f"_last_{m}"), f"_lo_{m}": F.array_min(f"_last_{m}"), f"_hi_{m}": F.array_max(f"_last_{m}"),
        f"_sd_{m}": F.sqrt(F.try_divide(F.aggregate(squares(m), F.lit(0.0), plus), F.size(f"_last_{m}") - 1))}.items()})
    df = df.withColumns({f"{m}_zscore": zscore_from(F.col(m).cast("double"), m) for m in metrics})
    return df.drop(*[c for m in metrics for c in (f"{m}_history", f"_last_{m}", *stat_names(m))])


def stat_names(tag: str) -> list[str]:
    return [f"_{s}_{tag}" for s in _STATS]


def zscore_from(x: Column, tag: str, min_history: int = MIN_HISTORY) -> Column:
    """Score ``x`` from the statistics columns written by ``frame_stats``; never NaN.

    Fewer than ``min_history`` non-null frame values, or a null ``x``, give null. A frame with
    spread gives (x - mean) / sample stddev. A flat frame gives +inf above it, -inf below it
    and null when ``x`` equals it, so a change from a constant baseline is always flagged.
    """
    n, mean, sd, lo, hi = (F.col(c) for c in stat_names(tag))
    return (F.when(x.isNull() | (n < min_history), F.lit(None).cast("double"))
            .when((lo < hi) & (sd > 0), (x - mean) / sd)
            .when(x > hi, F.lit(float("inf")))
            .when(x < lo, F.lit(float("-inf")))
            .otherwise(F.lit(None).cast("double")))


def flag(z: str | Column, threshold: float | Column = DEFAULT_THRESHOLD) -> Column:
    """Two-sided inclusive test ``round(|z|, 9) >= threshold``; a null score is not flagged.

    Rounding to nine places makes exact ties at the threshold flag deterministically.
    """
    z = F.col(z) if isinstance(z, str) else z
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.coalesce(F.round(F.abs(z), 9) >= t, F.lit(False))


def _clean(m: str) -> Column:
    v = F.col(m).cast("double")
    return F.when(~F.isnan(v), v)


def score(daily: DataFrame, metrics: Sequence[str] = METRICS, *, keys: Sequence[str] = (),
          window: int = DEFAULT_WINDOW, threshold: float | Column = DEFAULT_THRESHOLD,
          min_history: int = MIN_HISTORY, by_weekday: bool = True,
          with_weekday_name: bool = True, baselines: Sequence[str] = ()) -> DataFrame:
    """Score and flag each metric independently, then add ``any_anomaly``.

    Output keeps the input columns and adds ``day_of_week`` (when ``with_weekday_name``), then
    ``<m>_zscore`` and ``<m>_anomaly`` per metric, ``<m>_baseline``, the mean that it was compared with, for
    each metric in ``baselines``, and ``any_anomaly``. With
    ``by_weekday=False`` the frame is the previous rows of any weekday (the plain rolling
    baseline). The result does not depend on input row order.
    """
    metrics = validate(metrics, window, min_history)
    frame = _frame(keys, window, by_weekday)
    cleaned = daily.select("*", *[_clean(m).alias(f"_x_{m}") for m in metrics])
    stats = [c for m in metrics for c in frame_stats(F.col(f"_x_{m}"), frame, m)]
    with_stats = cleaned.select("*", *stats)
    zs = [zscore_from(F.col(f"_x_{m}"), m, min_history).alias(f"{m}_zscore") for m in metrics]
    means = [F.col(f"_mean_{m}").alias(f"{m}_baseline") for m in baselines]
    scored = with_stats.select(*daily.columns, *zs, *means)
    out = [F.col(c) for c in daily.columns]
    if with_weekday_name:
        out.append(C.weekday_name("day").alias("day_of_week"))
    for m in metrics:
        out += [F.col(f"{m}_zscore"), flag(f"{m}_zscore", threshold).alias(f"{m}_anomaly")]
    out += [F.col(f"{m}_baseline") for m in baselines]
    any_flag = reduce(lambda a, b: a | b, [F.col(f"{m}_anomaly") for m in metrics])
    return scored.select(*out).withColumn("any_anomaly", any_flag)


def baseline(daily: DataFrame, metric: str = "revenue", *, keys: Sequence[str] = (),
             window: int = DEFAULT_WINDOW, min_history: int = MIN_HISTORY) -> DataFrame:
    """Add the weekday baseline of ``metric``: previous value, rolling mean and stddev.

    ``previous`` is the latest earlier row of the same weekday; mean and stddev need at least
    ``min_history`` values in the frame of the ``window`` preceding rows.
    """
    validate([metric], window, min_history)
    part = [F.col(k) for k in keys] + [F.dayofweek("day")]
    ordered = Window.partitionBy(*part).orderBy("day")
    frame = ordered.rowsBetween(-int(window), -1)
    x = _clean(metric)
    enough = F.count(x).over(frame) >= min_history
    return daily.select(
        "*",
        F.lag(x).over(ordered).alias("previous"),
        F.when(enough, F.avg(x).over(frame)).alias("baseline_mean"),
        F.when(enough, F.stddev_samp(x).over(frame)).alias("baseline_stddev"),
    )


def multi_window_max_scores(daily: DataFrame, windows: Sequence[int],
                            metrics: Sequence[str] = METRICS, *, keys: Sequence[str] = (),
                            min_history: int = MIN_HISTORY) -> DataFrame:
    """Per day, the largest rounded |z| over the metrics for each window in ``windows``.

    A day is flagged at threshold T under window W exactly when ``max_abs_w{W} >= T``, so one
    pass answers a whole grid of thresholds. All windows share the same partitioning and
    ordering and plan as one ``Window`` node.
    """
    windows = [int(w) for w in windows]
    metrics = validate(metrics, min(windows), min_history)
    cleaned = daily.select(*keys, "day", *[_clean(m).alias(f"_x_{m}") for m in metrics])
    stats = [c for w in windows for m in metrics
             for c in frame_stats(F.col(f"_x_{m}"), _frame(keys, w, True), f"{m}_w{w}")]
    with_stats = cleaned.select("*", *stats)
    cols = [F.greatest(*[F.round(F.abs(zscore_from(F.col(f"_x_{m}"), f"{m}_w{w}", min_history)), 9)
                         for m in metrics]).alias(f"max_abs_w{w}") for w in windows]
    return with_stats.select(*keys, "day", *cols)
