"""Pack documents into training sequences without padding or mixing documents.

Each document's tokens are cut into pieces whose lengths are powers of two: as many of the
full length as fit, then one for each binary digit of the rest. Pieces of equal length share
a bucket, so a batch is a full rectangle and no sequence crosses documents.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.batches import map_rows
from metricwatch.session import read_table

MAX_LENGTH = 4096
END_ID = 2
REMEMBERED = 1 << 19
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long")


class WordTokenizer:
    """Encodes by words, remembering each word's ids.

    Right for tokenizers that drop white space, where no token depends on the next word.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """All ids of the text as 32-bit little-endian numbers."""
        words = text.replace("\n", " ").split(" ")
        known = self.known
        if new := [w for w in set(words) if w not in known]:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(set(words))
            for word, made in zip(new, self.tokenizer.encode_batch_fast(
                    new, add_special_tokens=False)):
                known[word] = np.array(made.ids, "<u4").tobytes()
        return b"".join([known[w] for w in words])


@lru_cache(maxsize=1)
def word_tokenizer(spec: str) -> WordTokenizer:
    """One tokenizer for each Python process, so that a task finds the words that earlier ones have met."""
    return WordTokenizer(spec)


def cut_points(n: int, longest: int = MAX_LENGTH) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens, longest first; ``longest`` is a power
    of two."""
    pieces = [(at, longest) for at in range(0, n - longest + 1, longest)]
    at, left = n - n % longest, n % longest
    while left:
        length = 1 << left.bit_length() - 1
        pieces.append((at, length))
        at, left = at + length, left - length
    return pieces


def pack(docs: DataFrame, tokenizer_file: str, longest: int = MAX_LENGTH,
         end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    Every piece is a sequence of its own, so offset is 0. ``ids`` holds 32-bit little-endian
    token ids. A null or empty text is the end id alone. Rows with equal or null ids are
    packed separately; other columns are not read. ``length`` is the bucket.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def start():
        tokenizer = word_tokenizer(spec)

        def step(doc_id, text):
            ids = tokenizer.encode(text or "") + end
            total = len(ids) // 4
            for at, length in cut_points(total, longest):
                yield doc_id, at, length, ids[4 * at:4 * (at + length)], total
        return step

    return (map_rows(docs.select("doc_id", "text"), start, PIECES)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write the sequences to one folder per length, ready to be read as rectangles."""
    packed.write.partitionBy("length").parquet(path)


def summarise(packed: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 4096 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return summarise(pack(read_table(spark, tables_dir, "documents"), tokenizer_file))
