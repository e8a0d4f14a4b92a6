"""SentencePiece encoding that keeps each piece's place in the original text.

The text is normalised by the model's compiled character map: at every place the longest
matching rule wins, and each normalised byte remembers the source byte it came from. A
piece covers a run of normalised bytes, so its span in the original bytes follows from that
alignment. The ids are those of the sentencepiece library.
"""

from __future__ import annotations

import os
import struct

import numpy as np
import sentencepiece as spm
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.batches import map_rows
from metricwatch.session import read_table

SPACE = "▁".encode()


class CharMap:
    """The normalisation rules that a model file carries: a double-array trie over source
    bytes whose leaves point at zero-terminated replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = blob[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest rule that starts at ``at`` and what replaces it."""
        if not self.units:
            return None
        found = None
        node = self._child(0, self.units[0])
        for n in range(at, len(data)):
            node ^= data[n]
            unit = self.units[node]
            if unit & 0x800000FF != data[n]:
                break
            node = self._child(node, unit)
            if unit >> 8 & 1:
                found = n + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        start = found[1]
        return found[0], self.replacements[start:self.replacements.index(b"\0", start)]

    @staticmethod
    def _child(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << (8 if unit >> 9 & 1 else 0))

    def apply(self, text: str) -> tuple[bytes, np.ndarray]:
        """The mapped bytes, and for each of them (and the end) its source byte."""
        data = text.encode()
        if not self.units:
            return data, np.arange(len(data) + 1)
        out, source, at = [], [], 0
        while at < len(data):
            first = data[at]
            width = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
            length, new = self.longest(data, at) or (width, data[at:at + width])
            out.append(new)
            source.append(np.full(len(new), at) if length != len(new)
                          else np.arange(at, at + length))
            at += length
        return b"".join(out), np.concatenate([*source, [len(data)]]).astype(np.int64)


class Encoder:
    """Encodes whole texts with one model; built once per task."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        self.library = spm.SentencePieceProcessor(model_proto=model)
        spec = proto.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        if rules.remove_extra_whitespaces or not spec.trainer_spec.byte_fallback:
            raise ValueError("spans need a model that keeps white space and falls back to bytes")
        self.prefix = rules.add_dummy_prefix
        self.map = CharMap(rules.precompiled_charsmap)
        width = {3: lambda p: 0, 6: lambda p: 1}
        self.widths = np.array([width.get(p.type, lambda p: len(p.encode()))(p.piece)
                                for p in spec.pieces])

    def align(self, text: str) -> np.ndarray:
        """Source byte of each byte of the normalised text, and of its end."""
        data, source = self.map.apply(text)
        wide = np.where(np.frombuffer(data, np.uint8) == 0x20, len(SPACE), 1)
        head = [0] * (len(SPACE) if self.prefix and data else 0)
        return np.concatenate([head, np.repeat(source[:-1], wide), source[-1:]])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end id, and each piece's first and past-last source byte."""
        ids = np.array(self.library.encode(text, add_bos=True, add_eos=True), np.int32)
        ends = np.cumsum(self.widths[ids])
        source = self.align(text)
        stop = source[ends]
        return ids, source[ends - self.widths[ids]].astype(np.int32), stop.astype(np.int32)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode ``text`` of every row: doc_id, ids, starts, ends (byte offsets in the text).

    A null or empty text has only the begin and end ids. Rows are independent, so repeated
    rows and null ids stay as they are; other columns are not read.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def start():
        encoder = Encoder(model)

        def step(doc_id, text):
            yield doc_id, *encoder.encode(text or "")
        return step

    return map_rows(docs.select("doc_id", "text"), start,
                    "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Turn ``ids`` back into text: doc_id, n_tokens, packed_ids (32-bit little-endian), text."""
    with open(model_file, "rb") as file:
        model = file.read()

    def start():
        library = spm.SentencePieceProcessor(model_proto=model)

        def step(doc_id, ids):
            ids = np.asarray(ids)
            yield doc_id, len(ids), ids.astype("<u4").tobytes(), library.decode(ids.tolist())
        return step

    return map_rows(encoded.select("doc_id", "ids"), start,
                    "doc_id long, n_tokens long, packed_ids binary, text string")


def round_trip_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode(read_table(spark, tables_dir, "documents"), model_file)
    return decode(encoded, model_file).select(
        "doc_id", "n_tokens", F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
