"""Score texts with a language model that mixes several bit predictors.

A text is read as lower-case words and one end. Frequent words are written in a prefix code made
from the corpus; a rare word is an escape in it, followed by its share of the rare words. Every bit
of the code is predicted from hashed contexts: nothing, the word before, and the last very common
word, which tells the language. A context predicts by how often the training texts had a one there. One
more predictor learns along the text itself: what has followed the word before in this text so far.
A gate, whether the word before is known in this place, picks the weights that mix the predictions
in the logistic domain. The weights are refined every 64 bits along each text; those at its start are
fitted to all bits of all training texts, each predicted without its own counts.

The count tables and the list of frequent words have a fixed size, so they can be sent to every
task whatever the corpus size. Rare words are looked up by a join.
"""

from __future__ import annotations

import heapq
import zlib
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from metricwatch.llm.batches import stored
from metricwatch.llm.quality import words
from metricwatch.session import read_table

SLOT_BITS = 20
CONTEXTS = 3
INPUTS = CONTEXTS + 1  # first what the text itself has shown so far, then the contexts
FREQUENT_WORDS = 1 << 17
COMMON_WORDS = 64
BLOCK_BITS = 64
CHUNK = 1 << 15
BITS_AT_ONCE = 1 << 21
RATE = 0.002
LEVELS = np.r_[0, np.sinh(np.linspace(-3.2, 3.2, 20))]  # predictions that the first weights are fitted to: unknown, then by size
BORDERS = (LEVELS[1:-1] + LEVELS[2:]) / 2
SEED = 42
FOLDS, HELD_OUT = 5, 1
ESCAPE, END, FIRST_WORD = 0, 1, 2
A, B, ONE, SHIFT = (np.uint32(x) for x in (0x9E3779B1, 0x85EBCA6B, 1, 32 - SLOT_BITS))


class Code(NamedTuple):
    """A prefix code: the bits of each symbol after a leading one, and how many they are."""
    bits: np.ndarray
    length: np.ndarray


def prefix_code(counts: list[int]) -> Code:
    """Huffman code for symbols with these counts; every symbol gets one of under 32 bits."""
    ties, least = count(), 1 + (sum(counts) >> 26)
    heap = [(n + least, next(ties), symbol) for symbol, n in enumerate(counts)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (n, _, a), (m, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        heapq.heappush(heap, (n + m, next(ties), (a, b)))
    bits, length = np.zeros(len(counts), np.uint32), np.zeros(len(counts), np.int32)
    stack = [(heap[0][2], 1, 0)]
    while stack:
        tree, path, depth = stack.pop()
        if isinstance(tree, tuple):
            stack.extend((part, path << 1 | bit, depth + 1) for bit, part in enumerate(tree))
        else:
            bits[tree], length[tree] = path, depth
    return Code(bits, length)


class Reader:
    """Turns words into code bits and the table slots that predict them."""

    def __init__(self, frequent: list[bytes], code: tuple):
        self.known = {w: n for n, w in enumerate(frequent, FIRST_WORD)}
        self.code = Code(*code)

    def symbols(self, tokens: list[bytes]) -> np.ndarray:
        get = self.known.get
        return np.array([*(get(w, ESCAPE) for w in tokens), END], np.int64)

    def read(self, ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The bits of the symbols and, for each context, the slot that predicts each bit."""
        before = np.r_[END, ids[:-1]]
        common = np.where((before >= FIRST_WORD) & (before < FIRST_WORD + COMMON_WORDS),
                          np.arange(len(ids)), 0)
        common = before[np.maximum.accumulate(common)]

        length = self.code.length.take(ids)
        ends = np.cumsum(length, dtype=np.int32)
        owner = np.repeat(np.arange(len(ids)), length)
        left = ends.take(owner)  # bits of the symbol that are still to come
        left -= np.arange(1, len(owner) + 1, dtype=np.int32)
        path = self.code.bits.take(ids).take(owner) >> left.view(np.uint32)
        bit = (path & ONE).astype(bool)
        path >>= ONE  # the bits so far after a leading one: the place in the code
        path *= A
        slots = [path >> SHIFT]
        for n, context in enumerate((common, before), 1):
            salted = (context.astype(np.uint32) * np.uint32(CONTEXTS) + np.uint32(n)) * B
            slots.append((path ^ salted.take(owner)) * A >> SHIFT)
        return bit, slots


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Prediction of each slot from its (zeros, ones); 0 where nothing was seen."""
    return np.log((counts[..., 1] + 0.3) / (counts[..., 0] + 0.3)).astype(np.float32)


def own_odds(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Prediction of each bit of a text from the earlier ones with the same slot; 0 for the first."""
    width = np.uint64(max(len(bits), 1)).item().bit_length()
    order = np.sort(slots.astype(np.uint64) << np.uint64(width) | np.arange(len(bits), dtype=np.uint64))
    slot, order = order >> np.uint64(width), (order & np.uint64((1 << width) - 1)).astype(np.int64)
    ones = np.r_[0, np.cumsum(bits[order])]
    start = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]][:len(bits)])
    first = np.repeat(start, np.diff(np.r_[start, len(bits)]))
    ones = (ones[:-1] - ones[first]).astype(np.float32)
    zeros = (np.arange(len(bits)) - first).astype(np.float32) - ones
    out = np.empty(len(bits), np.float32)
    out[order] = np.log((ones + np.float32(0.3)) / (zeros + np.float32(0.3)))
    return out


def level_of(odds: np.ndarray) -> np.ndarray:
    """The nearest of ``LEVELS`` to each prediction; 0 only where nothing is known."""
    return np.where(odds == 0, 0, 1 + np.searchsorted(BORDERS, odds)).astype(np.uint8)


def levels_without_own(counts: np.ndarray) -> np.ndarray:
    """For each context, slot and bit, the level of the prediction once that bit is taken out of the counts."""
    levels = np.empty(counts.shape, np.uint8)
    for bit in (0, 1):
        for context, table in zip(levels, counts):
            seen = table.copy()
            seen[:, bit] = np.maximum(seen[:, bit] - 1, 0)
            context[:, bit] = level_of(log_odds(seen))
    return levels.reshape(len(counts), -1)


def fitted_weights(cells: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Weights with the least loss on all bits, where the word before is not known and where it is.

    ``seen`` says how many bits each cell has: those of one value with the same levels of prediction.
    """
    places = np.unravel_index(cells, (*[len(LEVELS)] * INPUTS, 2))
    x, ones = LEVELS[np.stack(places[:-1])], places[-1]
    weights = np.full((2, INPUTS), 1 / INPUTS)
    for gate, part in enumerate((x[-1] == 0, x[-1] != 0)):
        inputs, one, n, w = x[:, part], ones[part], seen[part], weights[gate]
        for _ in range(INPUTS):
            for _ in range(8):  # Newton's method, held near equal weights where there is little to learn from
                p = 1 / (1 + np.exp(-np.clip(w @ inputs, -30, 30)))
                slope = inputs @ (n * (one - p)) - (w - 1 / INPUTS)
                w += np.linalg.solve((inputs * (n * p * (1 - p))) @ inputs.T + np.eye(INPUTS), slope)
            if (w >= 0).all():
                break
            # The code balances the counts, so a bit taken out seems to speak against its own context.
            inputs = inputs * (w > 0)[:, None]
        w *= inputs.any(axis=1) | (not part.any())
    return weights.astype(np.float32)


def log10_probabilities(texts: list[tuple], start: np.ndarray) -> np.ndarray:
    """Log probability of each text, given as its bits and their predictions by each context.

    All texts are read side by side, a block at a time; each block refines its text's weights for the next.
    """
    blocks = np.array([-(-len(bits) // BLOCK_BITS) for bits, _ in texts])
    first = np.cumsum(blocks) - blocks
    sign = np.zeros((blocks.sum(), BLOCK_BITS), np.float32)  # 0 after the end of a text
    x = np.zeros((INPUTS, *sign.shape), np.float32)
    for at, (bits, inputs) in zip((first * BLOCK_BITS).tolist(), texts):
        sign.reshape(-1)[at:at + len(bits)] = 1 - 2 * bits.astype(np.float32)
        x.reshape(INPUTS, -1)[:, at:at + len(bits)] = inputs

    longest = np.argsort(-blocks, kind="stable")
    left, first = blocks[longest], first[longest]
    weights = np.repeat(start[:, :, None], len(texts), axis=2)
    loss = np.zeros(len(texts))
    for n in range(left[0]):
        active = int(np.searchsorted(-left, -n))
        at, w = first[:active] + n, weights[:, :, :active]
        now, side = x[:, at], sign[at]
        known = now[-1] != 0
        mixed = np.where(known, *(np.einsum("kt,ktb->tb", w[gate], now) for gate in (1, 0)))
        against = np.exp(np.minimum(side * mixed, 80))
        loss[:active] += np.log1p(against).sum(axis=1, dtype=np.float64)
        error = -RATE * side * against / (1 + against)
        both, high = (np.einsum("ktb,tb->kt", now, e) for e in (error, error * known))
        w[0] += both - high
        w[1] += high
    total = np.empty(len(texts))
    total[longest] = loss
    past_end = blocks * BLOCK_BITS - [len(bits) for bits, _ in texts]
    return (past_end * np.log(2) - total) / np.log(10)


def held_out() -> Column:
    """crc32 of doc_id as text, modulo 5, is 1; rows without an id are for training."""
    text = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % FOLDS == HELD_OUT


def lowered(text: Column) -> Column:
    """The text with A-Z in lower case and all else unchanged."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def count_bits(docs: DataFrame, model) -> np.ndarray:
    """Zeros and ones of every slot over all rows of ``docs``.

    Each task counts into one table of fixed size and sends it on in compressed parts.
    """
    schema = "place int, counts binary"

    def batch(place: int, data: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([data], pa.binary())],
                                          names=["place", "counts"])

    def count_part(batches):
        reader = Reader(*model.value)
        held, size = [], 0
        sums = np.zeros((CONTEXTS, 2 << SLOT_BITS), np.int64)
        for rows in batches:
            for text in (t.as_py() for t in rows.column(0)):
                held.append(reader.read(reader.symbols((text or "").encode().lower().split())))
                size += len(held[-1][0])
                if size > BITS_AT_ONCE:
                    add_up(held, sums)
                    size = 0
        add_up(held, sums)
        flat = sums.reshape(-1, CHUNK)
        for place in np.flatnonzero(flat.any(axis=1)).tolist():
            yield batch(place, zlib.compress(flat[place].tobytes(), 1))

    def sum_up(batches):
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for place, data in zip(*(c.to_pylist() for c in rows.columns)):
                part = np.frombuffer(zlib.decompress(data), np.int64)
                sums[place] = sums.get(place, 0) + part
        for place, part in sums.items():
            yield batch(place, part.tobytes())

    table = np.zeros((CONTEXTS, 1 << SLOT_BITS, 2), np.int64)
    flat = table.reshape(-1, CHUNK)
    summed = (docs.select("text").mapInArrow(count_part, schema)
              .repartition("place").mapInArrow(sum_up, schema))
    for place, data in summed.toLocalIterator():
        flat[place] = np.frombuffer(data, np.int64)
    return table


def add_up(held: list, sums: np.ndarray) -> None:
    """Add the held bits to the counts and let go of them."""
    if held:
        bits = np.concatenate([b for b, _ in held])
        for k in range(CONTEXTS):
            slots = np.concatenate([s[k] for _, s in held]).astype(np.int64)
            sums[k] += np.bincount(2 * slots + bits, minlength=2 << SLOT_BITS)
        held.clear()


def first_weights(training: DataFrame, model, counts: np.ndarray) -> np.ndarray:
    """Fit the weights at the start of a text to every bit of all training texts.

    Tasks count the bits by their levels of prediction, so what is sent on has a fixed size.
    """
    without_own = training.sparkSession.sparkContext.broadcast(levels_without_own(counts))
    shape = (*[len(LEVELS)] * INPUTS, 2)

    def count_cells(batches):
        reader, tables = Reader(*model.value), without_own.value
        sums = np.zeros(np.prod(shape), np.int64)
        held, size = [], 0
        for rows in batches:
            for text in (t.as_py() for t in rows.column(0)):
                bits, slots = reader.read(reader.symbols((text or "").encode().lower().split()))
                cell = level_of(own_odds(bits, slots[-1])).astype(np.int32)
                for table, slot in zip(tables, slots):
                    cell *= len(LEVELS)
                    cell += table.take(2 * slot + bits)
                held.append(2 * cell + bits)
                size += len(bits)
                if size > BITS_AT_ONCE:
                    sums += np.bincount(np.concatenate(held), minlength=len(sums))
                    held, size = [], 0
        if held:
            sums += np.bincount(np.concatenate(held), minlength=len(sums))
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums[cells])], names=["cell", "n"])

    seen = (training.select("text").mapInArrow(count_cells, "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    return fitted_weights(*(seen.column(c).to_numpy() for c in ("cell", "n")))


def score(docs: DataFrame) -> DataFrame:
    """Learn from four fifths of the rows and score every row.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and
    bits_per_byte. A token is a word or the one end of each text; a null text is the end alone.
    base_score is the smoothed frequency model, score the mixing model, both log10; to both, all
    words that training lacks are one unknown word. Repeated rows are scored each; other columns
    are not read.
    """
    docs = docs.select("doc_id", "text")
    spark, training = docs.sparkSession, docs.where(~held_out())
    counts = stored(training.select(F.explode(words(lowered(F.col("text")))).alias("word"))
                    .groupBy("word").agg(F.count("*").alias("n")))
    ends = training.count()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = [(w.encode(), n) for w, n in
           counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()]
    rare_tokens, rare_words = tokens - sum(n for _, n in top), distinct - len(top)

    code = prefix_code([rare_tokens, ends, *(n for _, n in top)])
    model = spark.sparkContext.broadcast(([w for w, _ in top], tuple(code)))
    bit_counts = count_bits(training, model)
    weights = first_weights(training, model, bit_counts)
    odds = spark.sparkContext.broadcast(log_odds(bit_counts))
    logs = np.log10(np.array([1, ends, *(n for _, n in top)]) + 0.5)
    logs[ESCAPE] = 0  # rare words are added after their look-up

    schema = to_arrow_schema(StructType.fromDDL(
        "doc_id long, n_tokens long, n_bytes long, rare array<long>, logs double, mixed double"))

    def scored(held: list[tuple], texts: list[tuple]) -> pa.RecordBatch:
        columns = [*zip(*held), log10_probabilities(texts, weights)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def score_part(batches):
        reader, table = Reader(*model.value), odds.value
        held, texts, size = [], [], 0
        for rows in batches:
            for doc_id, text in zip(*rows.columns):
                parts = (text.as_py() or "").encode().lower().split()
                ids = reader.symbols(parts)
                rare = np.array([xxhash.xxh64_intdigest(parts[n], SEED)
                                 for n in np.flatnonzero(ids == ESCAPE).tolist()], np.uint64)
                held.append((doc_id.as_py(), len(ids), sum(map(len, parts)) + len(ids), rare.view(np.int64),
                             float(logs[ids].sum())))
                bits, slots = reader.read(ids)
                texts.append((bits, np.stack([own_odds(bits, slots[-1]), *(odds_of.take(slot) for odds_of, slot in zip(table, slots))])))
                size += len(bits)
                if size > BITS_AT_ONCE:
                    yield scored(held, texts)
                    held, texts, size = [], [], 0
        if held:
            yield scored(held, texts)

    read = stored(docs.mapInArrow(score_part, from_arrow_schema(schema))
                  .withColumn("row", F.monotonically_increasing_id()))
    found = (read.select("row", F.explode("rare").alias("hash"))
             .join(counts.select(F.xxhash64("word").alias("hash"), "n"), "hash", "left")
             .groupBy("row").agg(F.count("n").alias("n_found"),
                                 F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs")))
    n_rare, rare_logs = F.size("rare"), F.coalesce("rare_logs", F.lit(0.0))
    share = lambda total, kinds: F.log10(F.lit(total + 0.5 * (kinds + 1)))
    has_end = int(ends > 0)
    return (read.join(found, "row", "left")
            .withColumn("score", F.col("mixed") + rare_logs - n_rare * share(rare_tokens, rare_words))
            .select("doc_id", held_out().alias("held_out"), "n_tokens",
                    (F.col("n_tokens") - n_rare - 1 + has_end + F.coalesce("n_found", F.lit(0))).alias("n_known"),
                    F.lit(tokens + ends).cast("long").alias("train_tokens"),
                    (F.col("logs") + rare_logs
                     - F.col("n_tokens") * share(tokens + ends, distinct + has_end)).alias("base_score"),
                    "score", (F.col("score") / -F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte")))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learnt from four fifths of them."""
    return score(read_table(spark, tables_dir, "documents"))
