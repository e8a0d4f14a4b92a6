"""Watch the landing area and apply each file delivery as it arrives.

Raw landing lines stream in by delivery. For every micro-batch, ``foreachBatch`` keeps the
latest delivery of each file in the batch, drops deliveries older than the one already
applied, types and validates their lines and replaces the files' lines in the stored checked
table. That table is partitioned by a hash bucket of the file name, so a batch rewrites only
the buckets of the files it touches. A small table of applied deliveries records what each
file currently holds.

Replaying a micro-batch re-applies the same deliveries with the same result, and the source
offsets are checkpointed, so each delivery is applied exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricwatch.session import stage
from metricwatch.sources import landing as L
from metricwatch.streaming.daily import read_if_exists

CHECKED_TABLE = "checked"
DELIVERIES_TABLE = "deliveries"
STAGING = "_staging"
BUCKETS = 16


def _bucket(n: int):
    return F.pmod(F.xxhash64("file_name"), F.lit(n)).cast("int")


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


class LandingUpsert:
    """``foreachBatch`` handler applying the deliveries of one micro-batch."""

    def __init__(self, store: str, buckets: int = BUCKETS):
        self.store = store.rstrip("/")
        self.buckets = int(buckets)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staging = f"{self.store}/{STAGING}"
        rows = stage(batch, f"{staging}/rows")
        incoming = L.latest_deliveries(rows).withColumn("bucket", _bucket(self.buckets))
        deliveries_path = f"{self.store}/{DELIVERIES_TABLE}"
        applied = read_if_exists(spark, deliveries_path)
        if applied is not None:
            seen = applied.select("file_name", F.col("delivered_at").alias("applied_at"))
            # A delivery older than the applied one changes nothing; of an equal one these are
            # more lines, or the same ones again.
            incoming = (incoming.join(seen, "file_name", "left")
                        .where(F.col("applied_at").isNull() | (F.col("delivered_at") >= F.col("applied_at")))
                        .withColumn("more", F.coalesce(F.col("delivered_at") == F.col("applied_at"), F.lit(False)))
                        .drop("applied_at"))
        else:
            incoming = incoming.withColumn("more", F.lit(False))
        incoming = stage(incoming, f"{staging}/incoming")
        if incoming.isEmpty():
            return
        current = rows.join(incoming.select("file_name", "delivered_at"), ["file_name", "delivered_at"],
                            "left_semi")
        checked = L.check_lines(L.latest_delivery_lines(current)).withColumn("bucket", _bucket(self.buckets))
        touched = incoming.select("bucket").distinct()
        checked_path = f"{self.store}/{CHECKED_TABLE}"
        stored = read_if_exists(spark, checked_path)
        if stored is not None:
            kept = (stored.join(touched, "bucket", "left_semi")
                    .join(incoming.where("not more").select("file_name"), "file_name", "left_anti")
                    .join(checked.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"))
            checked = kept.unionByName(checked)
        _overwrite_buckets(stage(checked, f"{staging}/checked"), checked_path)
        files = incoming.select("file_name", "delivered_at", "bucket")
        if applied is not None:
            files = (applied.join(touched, "bucket", "left_semi")
                     .join(incoming.select("file_name"), "file_name", "left_anti")
                     .unionByName(files))
        _overwrite_buckets(stage(files, f"{staging}/files"), deliveries_path)


def start_landing_stream(landing: DataFrame, store: str, checkpoint: str, *,
                         buckets: int = BUCKETS, available_now: bool = True) -> StreamingQuery:
    """Start applying deliveries from a streaming DataFrame of raw landing lines."""
    writer = (landing.writeStream.foreachBatch(LandingUpsert(store, buckets))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _checked(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store.rstrip('/')}/{CHECKED_TABLE}")


def read_valid(spark: SparkSession, store: str) -> DataFrame:
    """Typed lines currently held for every file."""
    return L.valid_lines(_checked(spark, store))


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Rejected lines of every file's applied delivery, with reasons."""
    return L.quarantined_lines(_checked(spark, store))
