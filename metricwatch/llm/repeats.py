"""Remove long word passages that an earlier document already has.

Words are compared in windows of 13. Windows are the edges of a graph of word sequences, and few of them
occur in two documents, so the graph is compacted before anything is compared:

1. Consecutive windows that share their least 6-word hash form a path, which is one row. Where all documents
   with that hash have the same path, it does not branch, and the path is compared whole: the smallest
   document keeps it. A hash that only one document has cannot be repeated.
2. Where paths branch, one document of each different path takes part with its single windows. They meet by a
   128-bit hash of their words, and the smallest document keeps each.

Each task first settles what its own documents share and sends one row on for it. However many
documents have a phrase, with whatever around it, few rows meet under one key. A found span carries
a check of its windows, and only where the text there agrees are its words removed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from metricwatch.llm.batches import free_name, map_rows, number_batch
from metricwatch.session import read_table

WINDOW = 13
PARTS = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")  # a word and what is before it
SEED_WORDS = 6
WORDS_AT_ONCE = 1 << 20
# What a row is: open to comparison, a sign that paths with this hash branch, or settled by its task.
OPEN, BRANCHES, SINGLE, REPEATED = range(4)
SPANS = pa.schema({"meet": pa.int64(), "check": pa.int64(), "doc_id": pa.int64(), "start": pa.int32(),
                   "windows": pa.int32(), "kind": pa.int8()})
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * FACTOR
    return x ^ (x >> np.uint64(32))


def scattered(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(doc.astype(np.uint64) * FACTOR + start.astype(np.uint64))


def rolled(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` word hashes."""
    n = len(words) - length + 1
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out = out * FACTOR + words[j:j + n]
    return mix(out)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Both halves of the 128-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), "<u8").reshape(-1, 2).T


def paths_of(words: list[bytes], _: list | None = None) -> tuple[np.ndarray, ...]:
    """The paths of a document: first window, number of windows, hash, check and kind."""
    first, second = word_hashes(words)
    seeds, checks = rolled(first, SEED_WORDS), rolled(second, WINDOW)
    n = len(checks)
    least = seeds[:n].copy()
    for j in range(1, WINDOW - SEED_WORDS + 1):
        np.minimum(least, seeds[j:j + n], out=least)
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return starts, np.diff(np.r_[starts, n]), least[starts], np.add.reduceat(checks, starts), np.full(len(starts), OPEN)


def covered(spans: list, n: int) -> np.ndarray:
    """Which of ``n`` windows are in a span."""
    start, windows = (np.array([s[k] for s in spans], np.int64) for k in ("start", "windows"))
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.minimum(start, n), 1)
    np.add.at(change, np.minimum(start + windows, n), -1)
    return np.cumsum(change)[:-1] > 0


def gathered(read: Callable, settle: Callable) -> Callable:
    """A task that reads documents and settles about a million words at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                for row in batch.slice(at, 64).to_pylist():
                    words = (row["text"] or "").encode().split()
                    if row["doc_id"] is None or len(words) < WINDOW:
                        continue
                    made = read(words, row.get("spans"))
                    if made is None:
                        continue
                    held.append((np.full(len(made[0]), row["doc_id"]), np.full(len(made[0]), len(held)), *made))
                    size += len(made[0])
                    if size > WORDS_AT_ONCE:
                        yield settle(*map(np.concatenate, zip(*held)))
                        held, size = [], 0
        if held:
            yield settle(*map(np.concatenate, zip(*held)))
    return run


def groups(order: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``order`` where a group of equal keys starts, and the sizes of the groups."""
    new = np.r_[True, np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)]
    begin = np.flatnonzero(new)
    return begin, np.diff(np.r_[begin, len(order)])


def settled_rows(kind: int, chosen: np.ndarray, doc, text, start, windows, check) -> tuple:
    """Columns of the chosen rows; those that follow each other in a text become one span."""
    follows = np.r_[False, chosen[:-1] & (text[1:] == text[:-1]) & (start[1:] == (start + windows)[:-1])]
    at = np.flatnonzero(chosen & ~follows)
    total = lambda x: np.add.reduceat(np.where(chosen, x, np.zeros_like(x)), at) if len(at) else x[:0]
    return scattered(doc[at], start[at]), total(check), doc[at], start[at], total(windows), np.full(len(at), kind)


def batch_of(*parts: tuple) -> pa.RecordBatch:
    kinds = (np.uint64, np.uint64, np.int64, np.int32, np.int32, np.int8)
    return number_batch([np.concatenate(c).astype(t) for c, t in zip(zip(*parts), kinds)], SPANS)


def settle_paths(doc, text, start, windows, meet, check, kind) -> pa.RecordBatch:
    """Compare the paths of these documents; what other tasks must know of them is sent on."""
    order = np.lexsort((doc, check, meet))
    begin, sizes = groups(order, meet, check)
    first = np.repeat(doc[order][begin], sizes)
    repeated, single = np.empty((2, len(doc)), bool)
    repeated[order] = first < doc[order]
    begin, sizes = groups(order, meet)
    docs, checks = doc[order], check[order]
    branch = (np.minimum.reduceat(docs, begin) < np.maximum.reduceat(docs, begin)) & (checks[begin] != checks[begin + sizes - 1])
    single[order] = np.repeat(branch, sizes)
    single &= ~repeated
    columns = (doc, text, start, windows, check)
    one, rest = order[begin][branch], np.flatnonzero(~repeated & ~single)
    return batch_of((meet[rest], check[rest], doc[rest], start[rest], windows[rest], kind[rest]),
                    (meet[one], check[one], doc[one], start[one], windows[one], np.full(len(one), BRANCHES)),
                    settled_rows(SINGLE, single, *columns), settled_rows(REPEATED, repeated, *columns))


def single_windows(words: list[bytes], spans: list | None) -> tuple | None:
    """The windows to be compared one by one, and the spans that are settled already."""
    spans = spans or []
    first, second = word_hashes(words)
    at = np.flatnonzero(covered([s for s in spans if s["kind"] == SINGLE], len(words) - WINDOW + 1))
    done = [s for s in spans if s["kind"] == REPEATED]
    start, windows, check = (np.array([s[k] for s in done], np.int64) for k in ("start", "windows", "check"))
    if not len(at) and not done:
        return None
    return (np.r_[at, start], np.r_[np.ones_like(at), windows], np.r_[rolled(first, WINDOW)[at], scattered(start, windows)],
            np.r_[rolled(second, WINDOW)[at], check.view(np.uint64)],
            np.repeat([OPEN, REPEATED], [len(at), len(done)]))


def settle_windows(doc, text, start, windows, meet, check, kind) -> pa.RecordBatch:
    """Windows that a smaller one of these documents has are repeated; the others are sent on."""
    order = np.lexsort((doc, check, meet))
    begin, sizes = groups(order, meet, check)
    repeated = np.empty(len(doc), bool)
    repeated[order] = np.repeat(doc[order][begin], sizes) < doc[order]
    done = kind == REPEATED
    rest = np.flatnonzero(~repeated & ~done)
    columns = (doc, text, start, windows, check)
    return batch_of((meet[rest], check[rest], doc[rest], start[rest], windows[rest], kind[rest]),
                    settled_rows(REPEATED, repeated & ~done, *columns), settled_rows(REPEATED, done, *columns))


def compared_paths(docs: DataFrame) -> DataFrame:
    """Spans that are repeated as whole paths, and spans whose windows have to be compared one by one."""
    paths = docs.select("doc_id", "text").mapInArrow(gathered(paths_of, settle_paths), from_arrow_schema(SPANS))
    hash_, path = Window.partitionBy("meet"), Window.partitionBy("meet", "check")
    marked = F.max("kind").over(hash_) == BRANCHES
    differ = lambda c: F.min(c).over(hash_) < F.max(c).over(hash_)
    found = (F.when(F.col("kind") != OPEN, F.col("kind")).when(F.min("doc_id").over(path) < F.col("doc_id"), REPEATED)
             .when(marked | (differ("doc_id") & differ("check")), SINGLE))
    return (paths.withColumn("found", found).where(F.col("found") > BRANCHES)
            .select("doc_id", "start", "windows", "check", F.col("found").cast("int").alias("kind")))


def repeated(docs: DataFrame) -> DataFrame:
    """Spans of 13-word windows that a document with a smaller doc_id has.

    One row per span: doc_id, start (word), windows, check (sum of a hash of each window).
    Documents without an id neither lose words nor count as earlier ones.
    """
    windows = with_spans(docs, compared_paths(docs)).mapInArrow(
        gathered(single_windows, settle_windows), from_arrow_schema(SPANS))
    first = F.min("doc_id").over(Window.partitionBy("meet", "check"))
    return (windows.withColumn("first", first).where((F.col("kind") == REPEATED) | (F.col("first") < F.col("doc_id")))
            .select("doc_id", "start", "windows", "check"))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with their spans in column ``spans`` (null: none).

    Both joins take all columns of the documents, so Spark deals the texts out only once.
    """
    key = free_name(docs, "span_doc_id")
    of_doc = spans.groupBy(F.col("doc_id").alias(key)).agg(
        F.collect_list(F.struct(*spans.columns[1:])).alias("spans"))
    return docs.join(of_doc, F.col("doc_id") == F.col(key), "left").drop(key)


def kept_words(text: str | None, spans: list | None) -> tuple[list[bytes], np.ndarray]:
    """The words of a text and which of them stay."""
    words = (text or "").encode().split()
    keep = np.ones(len(words) + 1, bool)
    if spans is not None and len(spans) and len(words) >= WINDOW:
        n = len(words) - WINDOW + 1
        start, windows, check = (np.array([s[k] for s in spans], np.int64) for k in ("start", "windows", "check"))
        sums = np.r_[np.uint64(0), np.cumsum(rolled(word_hashes(words)[1], WINDOW), dtype=np.uint64)]
        right = start + windows <= n
        right[right] = sums[(start + windows)[right]] - sums[start[right]] == check[right].view(np.uint64)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start[right], 1)
        np.add.at(change, (start + windows + WINDOW - 1)[right], -1)
        keep = np.cumsum(change) == 0
    return words, keep[:-1]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the kept words joined by one space.

    Words are runs of anything but ASCII white space. A null text has none. Equal texts with
    equal ids are one document, so neither loses words to the other. Other columns are not read.
    """
    def start():
        def step(doc_id, text, spans):
            words, keep = kept_words(text, spans)
            left = words if keep.all() else [w for w, k in zip(words, keep.tolist()) if k]
            yield doc_id, len(words), len(words) - len(left), b" ".join(left).decode()
        return step

    docs = docs.select("doc_id", "text")
    return map_rows(with_spans(docs, repeated(docs)), start,
                    "doc_id long, n_words long, n_removed long, text string")


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def cut_text(text: str, keep: np.ndarray) -> str:
    """The text without the words that do not stay and the white space before them."""
    parts = PARTS.findall(text.encode())
    return b"".join(p for p, k in zip(parts, [*keep.tolist(), *[True] * (len(parts) - len(keep))]) if k).decode().strip()


def cut_repeats(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, with the repeated words cut from ``text``.

    The white space before a removed word goes with it; the rest of the text stays as it is.
    Texts without repeats, null ones too, do not change. A column ``spans`` is dropped.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else cut_text(t, kept_words(t, s)[1])
                          for t, s in zip(texts, spans)], dtype=object)

    docs = docs.drop("spans")
    return with_spans(docs, repeated(docs)).withColumn("text", cut("text", "spans")).drop("spans")
