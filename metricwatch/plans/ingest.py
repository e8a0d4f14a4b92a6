"""Land dropped CSV deliveries and merge them into the invoice line table.

The typed lines of every delivery are kept in one table, which only grows: a run checks the deliveries
that the table lacks and adds their lines, valid or rejected. What counts of a file is its latest
delivery. Running again, or stopping half way, therefore merges no delivery twice, and what each one
changed can still be told later.

The merged line table is the given invoice lines, untouched, plus the valid lines that count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.sources import landing as L
from metricwatch.store import Store

LANDED = "landed"
DELIVERY = ["file_name", "delivered_at"]
LINE_COLUMNS = ("invoice", "stock_code", "description", "quantity", "invoice_ts", "price",
                "customer_id", "country", "loaded_at")


def store_latest_deliveries(landing: DataFrame, store: str) -> DataFrame:
    """Publish each file's raw lines of its latest delivery; return them."""
    current = L.latest_delivery_lines(landing).drop("copies")
    return Store(landing.sparkSession, store).publish("latest", current).select(*DELIVERY, "line_no", *L.RAW_FIELDS)


def merge_deliveries(landing: DataFrame, store: str) -> DataFrame:
    """Check and keep the lines of all deliveries not merged before; return those of every delivery.

    A delivery is merged whole: the table shows either all its lines or none.
    """
    tables = Store(landing.sparkSession, store)
    landed = tables.read(LANDED)
    new = landing if landed is None else landing.join(landed.select(*DELIVERY).distinct(), DELIVERY, "left_anti")
    if landed is None or not new.isEmpty():
        tables.publish(LANDED, L.check_lines(L.distinct_lines(new)), uuid.uuid4().hex)
        tables.publish("quarantine", L.quarantined_lines(counting(tables.read(LANDED))))
    return tables.read(LANDED)


def counting(landed: DataFrame) -> DataFrame:
    """The checked lines of each file's latest delivery."""
    return landed.join(L.latest_deliveries(landed), DELIVERY, "left_semi")


def delivery_changes(landed: DataFrame) -> DataFrame:
    """What each delivery added, removed and changed of its file's valid lines, and how many it left.

    Lines are compared by number with the file's delivery before. The first one only adds.
    """
    by_time = Window.partitionBy("file_name").orderBy("delivered_at")
    deliveries = (landed.groupBy(*DELIVERY).agg(F.count_if(F.col("reason").isNull()).alias("n_file_lines"))
                  .withColumn("turn", F.row_number().over(by_time)))
    deliveries = deliveries.withColumn("turns", F.max("turn").over(Window.partitionBy("file_name")))
    values = [c for c in L.TYPED_COLUMNS if c not in (*DELIVERY, "line_no")]
    lines = landed.where("reason is null").join(deliveries, DELIVERY).select(
        "file_name", "line_no", "turn", "turns", F.struct(*values).alias("line"))
    of_line = Window.partitionBy("file_name", "line_no").orderBy("turn")
    stays = F.coalesce(F.lag("turn").over(of_line) == F.col("turn") - 1, F.lit(False))
    same = F.lag("line").over(of_line).eqNullSafe(F.col("line"))
    last = F.coalesce(F.lead("turn").over(of_line) != F.col("turn") + 1, F.lit(True)) & (F.col("turn") < F.col("turns"))
    happened = F.array(
        F.struct("turn", F.when(~stays, "n_added").when(same, "n_unchanged").otherwise("n_changed").alias("what")),
        F.when(last, F.struct((F.col("turn") + 1).alias("turn"), F.lit("n_removed").alias("what"))))
    kinds = ("n_added", "n_removed", "n_changed", "n_unchanged")
    changes = (lines.select("file_name", happened.alias("happened"))
               .select("file_name", F.inline(F.array_compact("happened"))).groupBy("file_name", "turn")
               .agg(*[F.count_if(F.col("what") == k).alias(k) for k in kinds]))
    return deliveries.join(changes, ["file_name", "turn"], "left").select(
        *DELIVERY, *[F.coalesce(k, F.lit(0)).cast("bigint").alias(k) for k in kinds],
        F.col("n_file_lines").cast("bigint").alias("n_file_lines"))


def merged_lines(lines: DataFrame, checked: DataFrame) -> DataFrame:
    """Invoice lines as stored (file and line null) plus the valid landed lines."""
    base = lines.select(*LINE_COLUMNS, F.lit(None).cast("string").alias("file_name"),
                        F.lit(None).cast("bigint").alias("line_no"))
    return base.unionByName(L.as_invoice_lines(L.valid_lines(checked)))


def merge_landing(lines: DataFrame, landing: DataFrame, store: str) -> DataFrame:
    """Merge the new deliveries, then return the merged line table."""
    return merged_lines(lines, counting(merge_deliveries(landing, store)))
