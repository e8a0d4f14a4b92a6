"""Prepare a text corpus for training: filter, deduplicate, redact and pack ``documents``.

Each stage reads what the one before it wrote. All but the last return the columns of documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm import packing, quality, repeats, secret_scan, simhash
from metricwatch.llm.batches import stored
from metricwatch.session import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of documents, with the text's new length where it changed."""
    if text is None:
        return docs.select(*COLUMNS)
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = quality.judge(docs, read_table(spark, tables_dir, "labels"))
    return _documents(judged.where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group.

    Documents without an id stay. A repeated row counts once; different texts under one id all stay.
    """
    groups = simhash.near_duplicates(docs, simhash.SHINGLE_WORDS, simhash.MAX_BITS)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = (docs.where("doc_id is not null").join(first, "doc_id", "left_semi")
            .dropDuplicates(["doc_id", "text"]))
    return _documents(kept).unionByName(_documents(docs.where("doc_id is null")))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the passages that an earlier document has; documents left without a word go."""
    return _documents(repeats.cut_repeats(docs), F.col("text")).where("n_chars > 0")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and the like."""
    return _documents(secret_scan.redact(docs), F.col("text"))


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("secrets", redact_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
