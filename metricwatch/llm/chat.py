"""Render logged conversations for training, without snapshots that a longer log contains.

A chat service that logs the whole conversation after each reply leaves many prefixes of the
same conversation. Every turn gets a rolling hash over all turns up to it. A conversation whose
last hash is an inner hash of another one is a snapshot of it and is left out; of equal
conversations the one with the smallest id stays. Everything runs in Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.session import read_table

PREFIX = ("place", "hash_a", "hash_b")


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 1), last, and two hashes over all turns up to this one.

    Turns are ordered by number, then role and text. Each turn's hash covers its place, so their
    exclusive or tells sequences apart.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "turn", "role", "text").distinct().select(
        "conv_id", F.row_number().over(order).alias("place"),
        F.lead(F.lit(1)).over(order).isNull().alias("last"),
        "turn", "role", "text")
    content = [F.col("place"), F.col("role").isNull(), F.coalesce("role", F.lit("")),
               F.coalesce("text", F.lit(""))]
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return numbered.select(
        "conv_id", "place", "last",
        F.bit_xor(F.xxhash64(F.lit("a"), *content)).over(so_far).alias("hash_a"),
        F.bit_xor(F.xxhash64(F.lit("b"), *content)).over(so_far).alias("hash_b"))


def maximal(turns: DataFrame) -> DataFrame:
    """conv_id of the conversations that no longer one begins with, and ``copies``: how many
    conversations are equal to each."""
    hashed = with_prefix_hashes(turns)
    whole = hashed.where("last").groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    inner = hashed.where("not last").select(*PREFIX).distinct()
    return whole.join(inner, list(PREFIX), "left_anti").select("conv_id", "copies")


def rendered_turn(turn: Column) -> Column:
    """One turn between role and end markers."""
    return F.concat(F.lit("<|im_start|>"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("\n"),
                    F.coalesce(turn["text"], F.lit("")), F.lit("<|im_end|>\n"))


def render(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, copies, text.

    Repeated rows count once. A missing role is rendered as ``unknown`` and a missing text as
    empty; in comparisons a missing text equals an empty one. Turns without a conv_id belong to
    no conversation and are left out. Other columns are not read.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    kept = turns.join(maximal(turns), "conv_id")
    ordered = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    return (kept.groupBy("conv_id").agg(F.first("copies").alias("copies"), ordered.alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), "copies",
                    F.array_join(F.transform("turns", rendered_turn), "").alias("text")))


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return render(read_table(spark, tables_dir, "conversations"))
