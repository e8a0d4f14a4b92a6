"""Find the phrases whose words occur together more often than chance has it.

A phrase can be frequent only if all shorter ones inside it are. So the texts are read three times: pairs of words
are counted first, then triples made of frequent pairs, both by a short hash. A compact filter made from these
counts decides which phrases the last reading writes out and counts beside the words; what the filter lets through
by mistake is counted and dropped.

The frequent phrases then are sorted streams of counts: by their first words and by their last
ones. Merge joins read two such streams in step, to find the count of each part that a phrase can be cut
into and of each phrase with one more word on either side. No hash table of phrases is built.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.llm.batches import stored
from metricwatch.session import read_table

LONGEST = 5
LEAST_COUNT = 100
REPORTED = 2000
CODE_BITS = 32  # so much of a hash is shuffled
FILTER_BITS = 27  # the filter has 2**27 places of one bit, 16 MB, whatever the size of the corpus
CHARS_AT_ONCE = 1 << 23
END = b"\xff"  # ends a piece; no UTF-8 text has this byte
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\v\f\r", END * 10)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
ALL_WORDS = ""  # stands for any word in the counts


def phrase_hash(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of phrases from that of all but the last word and that of the last word."""
    x = (first ^ (first >> np.uint64(31))) * FACTOR + last
    return (x ^ (x >> np.uint64(29))) * FACTOR


def passes(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes have a bit in the filter ``frequent``."""
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def tokens_of(texts: list[tuple[str, str | None]]) -> tuple[np.ndarray, np.ndarray, pa.Array, list]:
    """Word number and language number of each place in these texts, and what the numbers mean.

    Word 0 ends a piece; it also stands before the first text and after the last one.
    """
    by_lang = defaultdict(list)
    for lang, text in texts:
        by_lang[lang].append((text or "").encode())
    tokens, sizes = [END], []
    for held in by_lang.values():
        split = END.join(held).lower().translate(PIECE_ENDS).replace(END, b" \xff ").split()
        tokens += [*split, END]
        sizes.append(len(split) + 1)
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    lang = np.repeat(np.arange(len(sizes)), sizes)
    return coded.indices.to_numpy().astype(np.int64), np.r_[0, lang], coded.dictionary, list(by_lang)


def places_of(token: np.ndarray, lang: np.ndarray, vocabulary: pa.Array, names: list, longest: int,
              known: int = 1, frequent: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where the phrases of 1 word, 2 words and so on up to ``longest`` begin, and their hashes.

    ``frequent`` has a bit for the hash of every frequent phrase of 2 to ``known`` words. Phrases with such a part
    that has none are left out.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary))
    seeds = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))
    start = np.flatnonzero(token)
    running = phrase_hash(seeds[lang[start]], hashes[token[start]])
    for words in range(1, longest + 1):
        if words > 1:  # a phrase goes on where the next one of the same length begins a word later
            begins = np.zeros(len(token), bool)
            begins[start] = True
            on = begins[start + 1]
            start = start[on]
            running = phrase_hash(running[on], hashes[token[start + words - 1]])
        if 1 < words <= known:
            on = passes(frequent, running)
            start, running = start[on], running[on]
        yield start, running


def phrases_of(texts: list[tuple[str, str | None]], longest: int, known: int,
               frequent: np.ndarray) -> Iterator[tuple[int, pa.Array, pa.Array, np.ndarray]]:
    """Number of words, languages, phrases and their counts in these texts, as far as :func:`places_of` has them.

    The number of all words comes first, under ALL_WORDS.
    """
    token, lang, vocabulary, names = tokens_of(texts)
    langs = pa.array(names, pa.string())
    totals = np.bincount(lang[token > 0], minlength=len(names))
    some = np.flatnonzero(totals)
    yield 1, langs.take(pa.array(some)), pa.array([ALL_WORDS] * len(some), pa.string()), totals[some]

    number = lang.copy()  # of the phrase that begins at each place, as far as it is read; begins with the language
    for words, (start, _) in enumerate(places_of(token, lang, vocabulary, names, longest, known, frequent), 1):
        group = number[start] * len(vocabulary) + token[start + words - 1]
        _, first, number[start], counts = np.unique(group, return_index=True, return_inverse=True, return_counts=True)
        one = start[first]
        columns = [vocabulary.take(pa.array(token[one + n])) for n in range(words)]
        phrases = pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.binary()))
        yield words, langs.take(pa.array(lang[one])), phrases.cast(pa.string()), counts


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, str | None]]]:
    """Lists of (lang, text) with about CHARS_AT_ONCE characters each."""
    held, size = [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            lang, text = (v.as_py() for v in row)
            held.append((lang, text))
            size += len(text or "")
            if size > CHARS_AT_ONCE:
                yield held
                held, size = [], 0
    if held:
        yield held


def frequent_codes(docs: DataFrame, least: int, longest: int, known: int = 1,
                   frequent: np.ndarray | None = None) -> DataFrame:
    """The first CODE_BITS of the hashes of frequent phrases with more than ``known`` words and up to ``longest``."""
    kept = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in gathered(batches):
            for words, (_, hashes) in enumerate(places_of(*tokens_of(held), longest, known, kept.value), 1):
                if words > known:
                    codes, counts = np.unique((hashes >> np.uint64(64 - CODE_BITS)).view(np.int64), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["code", "n"])

    # Few phrases come again in the next texts of a task, so adding them up before the shuffle would only fill memory.
    return (docs.mapInArrow(count, "code long, n long").repartition("code").groupBy("code").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).select("code"))


def filter_of(codes: DataFrame) -> np.ndarray:
    """A bit for each code, in a table of fixed size."""
    place = F.shiftright("code", CODE_BITS - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    found = (codes.select(F.shiftright(place, 6).alias("place"), bit.alias("bit"))
             .groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint8)


def counted(docs: DataFrame, longest: int, known: int, frequent: np.ndarray) -> DataFrame:
    """(lang, words, phrase, n) of the phrases that pass ``frequent``, and the number of all words under ALL_WORDS."""
    kept = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in gathered(batches):
            for words, langs, phrases, counts in phrases_of(held, longest, known, kept.value):
                columns = [langs, pa.array(np.full(len(langs), words, np.int32)), phrases, pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "words", "phrase", "n"])

    return (docs.mapInArrow(count, "lang string, words int, phrase string, n long")
            .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, words, phrase, n) of all phrases of up to ``longest`` words found ``least`` times or more.

    Pairs are always among them. Each language also has its number of words, under ALL_WORDS. ``lang`` null
    counts as ``und``.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent, known = filter_of(frequent_codes(docs, least, 2)), 2
    if longest > 2:
        frequent, known = frequent | filter_of(frequent_codes(docs, least, 3, known, frequent)), 3
    some = (F.col("n") >= least) | (F.col("phrase") == ALL_WORDS)
    return stored(counted(docs, max(longest, 2), known, frequent).where(some))


def beside(stream: DataFrame, other: DataFrame, part: str, name: str, how: str = "inner") -> DataFrame:
    """Read the count of ``part`` from ``other`` in step with ``stream``, as column ``name``."""
    other = other.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    return stream.join(other.hint("merge"), ["lang", part], how)


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT,
                 reported: int = REPORTED) -> DataFrame:
    """The strongest collocations of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut and ``n`` all words. The score is a
    thousand times how much more often the parts meet than by chance. A phrase that only occurs inside one
    longer one is left out. Texts are read in lower case (A-Z); punctuation and line ends
    part phrases. Null and empty texts have no words, repeated rows count each, other columns are not read.
    """
    counts = frequent_phrases(docs, longest, least)
    # Stored by itself this table is seen to be small, so phrases need not be dealt out by language to meet it.
    totals = stored(counts.where(F.col("phrase") == ALL_WORDS).select("lang", F.col("n").alias("total")))
    counts = counts.where(F.col("phrase") != ALL_WORDS)
    phrases = counts.where("words > 1")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    both = beside(beside(cuts, counts, "first", "l"), counts, "rest", "r").join(totals, "lang")
    wide = both.select("*", *[F.col(c).cast("decimal(18,0)").alias(f"_{c}") for c in ("n", "total", "l", "r")])
    weakest = wide.withColumn("score", F.expr("(1000 * (_n * _total)) div (_l * _r)")).groupBy(
        "lang", "phrase", "n", "total").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))

    longer = phrases.where("words > 2")
    inner = {"more_after": F.expr("substring_index(phrase, ' ', words - 1)"),
             "more_before": F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)")}
    for name, part in inner.items():
        most = longer.groupBy("lang", part.alias("phrase")).agg(F.max("n").alias("n"))
        weakest = beside(weakest, most, "phrase", name, "left")
    alone = F.coalesce(F.greatest("more_after", "more_before"), F.lit(0)) < F.col("n")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    return (weakest.where(alone).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
                    F.col("total").alias("n"), "cut.score"))


def collocations_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
