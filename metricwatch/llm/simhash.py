"""Find near-duplicate texts whose 64-bit fingerprints differ in a few bits.

Fingerprints are matched through the binary Golay code, which splits the 23-bit words into
balls around 4096 codewords. A fingerprint is cut into three segments. With at most four
differing bits, no two segments can both hold more than two of them, so some pair of segments
differs by two bits or fewer in each. Two such segments have a common neighbour one bit away
from both, hence a codeword that decoding the neighbours of either yields. Those codeword
indices, taken for each pair of segments, are the keys under which fingerprints meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricwatch.llm.batches import map_rows, number_batch, stored
from metricwatch.llm.components import components
from metricwatch.session import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
GENERATOR = 0xC75  # generator polynomial of the binary Golay code
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
SMALL = 16
NO_KEY = 4096


def codeword_index() -> np.ndarray:
    """Index of the nearest codeword for each 23-bit word."""
    index = np.arange(4096, dtype=np.int64)
    words = np.zeros_like(index)
    for bit in range(12):
        words ^= np.where(GENERATOR >> bit & 1, index << bit, 0)
    table = np.empty(1 << 23, np.int16)
    for errors in range(4):
        for bits in combinations(range(23), errors):
            table[words ^ sum(1 << b for b in bits)] = index
    return table


def segment_keys(fingerprints: np.ndarray, first: int, width: int,
                 index: np.ndarray) -> np.ndarray:
    """Up to six codeword indices per fingerprint; unused places hold NO_KEY."""
    part = (fingerprints >> np.uint64(first)).astype(np.int64) & (1 << width) - 1
    near = index[part[:, None] ^ np.array([0, *(1 << b for b in range(width))])]
    near.sort(axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = NO_KEY
    near.sort(axis=1)
    return near[:, :6].astype(np.int64)


def meeting_keys(fingerprints: np.ndarray,
                 index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, fingerprint) rows: any two fingerprints within four bits share a key."""
    keys = [segment_keys(fingerprints, *s, index) for s in SEGMENTS]
    out = []
    for n, (a, b) in enumerate(combinations(keys, 2)):
        joint = (n << 24) + (a[:, :, None] << 12) + b[:, None, :]
        valid = (a[:, :, None] < NO_KEY) & (b[:, None, :] < NO_KEY)
        out.append((joint[valid], np.repeat(fingerprints, valid.sum(axis=(1, 2)))))
    return tuple(np.concatenate(c) for c in zip(*out))


def near(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= bits


def group_links(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link the members of each component of one large group to the component's first."""
    left, out = prints, ([], [])
    while len(left):
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            hit = near(left, queue.pop(), bits)
            if hit.any():
                found, left = left[hit], left[~hit]
                queue.extend(found)
                out[0].append(found)
                out[1].append(np.full(len(found), root))
    return tuple(np.concatenate(c) if c else prints[:0] for c in out)


def links_of(key: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links among fingerprints that share a key; ``key`` is sorted."""
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    found = [group_links(np.unique(prints[s:s + n]), bits)
             for s, n in zip(starts[sizes > SMALL], sizes[sizes > SMALL])]
    small = np.repeat((sizes > 1) & (sizes <= SMALL), sizes)
    key, prints = key[small], prints[small]
    for j in range(1, SMALL):
        hit = (key[j:] == key[:-j]) & near(prints[j:], prints[:-j], bits)
        found.append((prints[j:][hit], prints[:-j][hit]))
    return tuple(np.concatenate(c) for c in zip(*found))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half of the shingle hashes; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    first = [0, *(ends + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first, last)),
                         np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(b) for b in np.flatnonzero(2 * ones > len(hashes)))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its fingerprint as a signed 64-bit number."""
    def start():
        def step(doc_id, text):
            value = fingerprint(text, shingle_words)
            yield doc_id, value - (value >> 63 << 64)
        return step

    return map_rows(docs.select("doc_id", "text"), start, "doc_id long, print long")


def print_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column print, distinct) within ``bits``."""
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"the keys find up to {MAX_BITS} differing bits")
    keyed = to_arrow_schema(StructType.fromDDL("key long, print long"))
    linked = to_arrow_schema(StructType.fromDDL("a long, b long"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = codeword_index()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.column(0).slice(at, 1024).to_numpy().view(np.uint64)
                yield number_batch(meeting_keys(part, index), keyed)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key, value = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if held and held[0][0][0] == key[-1]:
                held.append((key, value))
                continue
            cut = int(np.searchsorted(key, key[-1]))
            held.append((key[:cut], value[:cut]))
            yield number_batch(links_of(*map(np.concatenate, zip(*held)), bits), linked)
            held = [(key[cut:], value[cut:])]
        if held:
            yield number_batch(links_of(*map(np.concatenate, zip(*held)), bits), linked)

    return (prints.select("print").mapInArrow(expand, "key long, print long")
            .repartition("key").sortWithinPartitions("key").mapInArrow(verify, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, print, component_id.

    A-Z are read as a-z. Texts with equal fingerprints are linked, those without words too.
    component_id is the smallest doc_id that links lead to; rows without an id take part but
    never name a component. Other columns are not read.
    """
    marked = stored(fingerprints(docs, shingle_words))
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = components(print_links(prints, bits)).withColumnRenamed("node", "print")
    prints = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    ids = prints.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(prints.join(ids, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id")


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the first document of its near-duplicate group."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")
