"""Keep the daily metrics and their scores current while invoice lines stream in.

Lines may arrive days or months after their invoice time, and none is dropped for lateness,
so no watermark could ever retire per-invoice state. The stream therefore keeps a log in the shared
folder: each micro-batch adds the totals of its own lines per (series, day, invoice), then the new
rows of the days they touch, and optionally the rows of the days whose score that can change. Nothing
written earlier is touched; readers take the latest row of each day.

Everything a micro-batch writes is published under the id of its query and its own number. A batch
that runs again after a failure takes the place of its first attempt, and a query with a new
checkpoint adds to what others have written. So each arrived line counts exactly once.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricwatch.operators import scoring
from metricwatch.operators.sales import METRICS, daily_from_invoices, invoice_totals
from metricwatch.store import MERGED, Store

INVOICE_TABLE = "day_invoices"
DAILY_TABLE = "daily"
SCORES_TABLE = "scores"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def query_id(spark: SparkSession) -> str:
    """The id of the streaming query whose batch runs now; it lasts as long as the query's checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "by-hand"


def latest(log: DataFrame, keys: Sequence[str], *keep: str) -> DataFrame:
    """The row written last of each (series, day); ``written_at`` goes unless it is to be kept."""
    columns = [c for c in log.columns if c != "written_at" or c in keep]
    return (log.groupBy(*keys, "day").agg(F.max_by(F.struct(*columns), "written_at").alias("row"))
            .select("row.*"))


def affected_scores(daily: DataFrame, changed_days: DataFrame, keys: Sequence[str],
                    window: int, threshold: float) -> DataFrame:
    """Scored rows of every day whose score a change can reach.

    A changed row moves its own score and those of the next ``window`` rows of the same
    series and weekday. The days holding any such row are returned whole (every series), so
    a day partition of the scores table can be replaced as a unit.
    """
    part = Window.partitionBy(*keys, F.dayofweek("day")).orderBy("day")
    marked = daily.join(changed_days.select("day", F.lit(True).alias("_changed")), "day", "left")
    reach = F.max(F.coalesce(F.col("_changed"), F.lit(False)).cast("int")).over(
        part.rowsBetween(-int(window), 0))
    scored = scoring.score(marked.drop("_changed"), METRICS, keys=keys, window=window,
                           threshold=threshold)
    touched = (marked.select(*keys, "day", reach.alias("_reach"))
               .where(F.col("_reach") == 1).select("day").distinct())
    return scored.join(touched, "day", "left_semi")


class DailyUpsert:
    """``foreachBatch`` handler that adds a batch's lines and the new rows of the days they change."""

    def __init__(self, store: str, keys: Sequence[str] = (), score: bool = False,
                 window: int = scoring.DEFAULT_WINDOW, threshold: float = scoring.DEFAULT_THRESHOLD):
        self.store = store
        self.keys = list(keys)
        self.score = score
        self.window = window
        self.threshold = threshold
        if score:
            scoring.validate(METRICS, window)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        tables = Store(lines.sparkSession, self.store)
        query = query_id(lines.sparkSession)
        part, now = f"{query}/{batch_id}", F.lit(time.time_ns())
        fresh = tables.publish(INVOICE_TABLE, invoice_totals(lines, self.keys).sortWithinPartitions("day"), part)
        # There is at most one row per calendar day here; as a list it is pushed into the scan of the log.
        days = [r.day for r in fresh.select("day").distinct().collect()]
        if not days:
            return
        changed = tables.read(INVOICE_TABLE).where(F.col("day").isin(days))
        tables.publish(DAILY_TABLE, daily_from_invoices(changed, self.keys).withColumn("written_at", now), part)
        if self.score:
            daily = latest(tables.read(DAILY_TABLE), self.keys)
            touched = fresh.select("day").distinct()
            scored = affected_scores(daily, touched, self.keys, self.window, self.threshold)
            tables.publish(SCORES_TABLE, scored.withColumn("written_at", now), part)
        self.compact(tables, query, batch_id)

    def compact(self, tables: Store, query: str, batch_id: int) -> None:
        """Merge what this query's finished batches wrote, once it has become many parts."""
        def batch(part: str) -> bool:
            name, _, number = part.rpartition("/")
            return name == query and int(number) < batch_id

        def totals(log: DataFrame) -> DataFrame:
            sums = [F.sum(c).alias(c) for c in ("rev", "qty")]
            return log.groupBy(*self.keys, "day", "invoice").agg(*sums).sortWithinPartitions("day")

        for name in (INVOICE_TABLE, DAILY_TABLE, *[SCORES_TABLE] * self.score):
            combine = totals if name == INVOICE_TABLE else lambda log: latest(log, self.keys, "written_at")
            for done in (batch, lambda part: part.startswith(MERGED)):
                tables.compact(name, combine, done)


def start_daily_stream(lines: DataFrame, store: str, checkpoint: str, *, keys: Sequence[str] = (),
                       score: bool = False, window: int = scoring.DEFAULT_WINDOW,
                       threshold: float = scoring.DEFAULT_THRESHOLD,
                       available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start the upsert stream from a streaming DataFrame of invoice lines.

    Under ``store`` come the ``day_invoices``, ``daily`` and (with ``score``) ``scores`` tables;
    ``checkpoint`` holds the source offsets so a restarted query resumes where it stopped.
    """
    writer = (lines.writeStream
              .foreachBatch(DailyUpsert(store, keys, score, window, threshold))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily(spark: SparkSession, store: str, keys: Sequence[str] = ()) -> DataFrame:
    """The stored daily table in the layout of the batch daily metrics."""
    return latest(Store(spark, store).read(DAILY_TABLE), keys).select(*keys, "day", *METRICS)


def read_scores(spark: SparkSession, store: str, keys: Sequence[str] = ()) -> DataFrame:
    cols = [*keys, "day", *METRICS, "day_of_week"]
    for m in METRICS:
        cols += [f"{m}_zscore", f"{m}_anomaly"]
    return latest(Store(spark, store).read(SCORES_TABLE), keys).select(*cols, "any_anomaly")
