"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.batches import stored


def _downhill(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Group nodes (columns a and b, long) into (node, root); root is the smallest node.

    Alternates two steps until every node hangs on its root: larger neighbours move to the
    smallest neighbour, then smaller neighbours do. The number of steps grows with the
    logarithm of a component's size, and each step works on stored links.
    """
    links = stored(_downhill(links))
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("low"))
        far = both.join(least, both.a == least.node).where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        far = _downhill(far)
        least = far.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        near = far.join(least, far.a == least.node).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        links = stored(_downhill(near.select("x.a", "x.b")))
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
