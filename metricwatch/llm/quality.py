"""Quality rules for documents: counted signals and resemblance to trusted text.

Resemblance is an importance weight: hashed one- and two-word grams are counted in the trusted
documents and in the whole corpus, and a document scores the mean log ratio of the two shares
over its grams. Documents that score below a limit are rejected. Half of the trusted documents
give the shares and the other half the limit, so that no document vouches for itself.
Everything runs in Spark's built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.batches import stored
from metricwatch.session import read_table

SPACE = "[\\x20\\x09-\\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]+"
BUCKETS = 1 << 14
ID_MARKS = 1 << 25  # bits of the map that keeps other documents out of a join: 4 MB
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
TRUSTED_REJECTED = 0.002  # share of the trusted documents that in the second half may score lower
SMOOTHING = 1.0


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space; an empty array where there are none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once a row.

    Spark may copy a column's expression to wherever it is used, even into the loop over an
    array; a lambda's argument stays what it is.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def grams(tokens: Column) -> Column:
    """Bucket of every word and every pair of adjacent words."""
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")
    return bound(tokens, lambda t: F.concat(
        F.transform(t, lambda w: bucket(w)),
        F.transform(F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))),
                    lambda w, i: bucket(F.get(t, i), w))))


def repeated_words(tokens: Column) -> Column:
    """Number of words in runs of eight words that the text has twice or more."""
    width = REPEAT_WINDOW

    def runs(t: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(t) - width + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(t, i, width)))

    def twice(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(
            F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    def covered(places: Column) -> Column:
        return F.aggregate(
            places, F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(width), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"])

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            covered(bound(placed, twice)))

    return bound(tokens, lambda t: F.when(F.size(t) <= width, 0).otherwise(bound(runs(t), count)))


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the counted signals to rows that have ``text`` and its ``words``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    return docs.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("words")).cast("long"),
    })


def likely_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``doc_id`` and ``text`` of all documents whose id is in ``ids`` and of hardly any other.

    The ids are marked by hash in a bitmap of fixed size, which is sent to the documents. So a join
    that decides exactly need not shuffle every text.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(ID_MARKS))
    place = F.bitmap_bit_position("slot")
    marks = (ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(place).alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number("slot") == F.col("part")) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return docs.select("doc_id", "text", slot.alias("slot")).join(F.broadcast(marks), marked, "left_semi").drop("slot")


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``doc_id`` and ``text`` of the documents whose id is in ``ids``."""
    return likely_with_ids(docs, ids).join(ids, "doc_id", "left_semi")


def gram_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of each bucket's share in the trusted documents to its share in all of them.

    Counts cover every document. The result has a fixed length, whatever the corpus size.
    """
    def counted(texts: DataFrame, name: str) -> DataFrame:
        buckets = texts.select(F.explode(grams(words(F.col("text")))).alias("bucket"))
        return buckets.groupBy("bucket").agg(F.count("*").alias(name))

    counts = counted(docs, "n").join(counted(with_ids(docs, trusted), "t"), "bucket", "left")
    filled = (docs.sparkSession.range(BUCKETS).join(counts, F.col("id") == F.col("bucket"), "left")
              .select("id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "t"))))
    total = filled.agg(F.sum("n").alias("all_n"), F.sum("t").alias("all_t"))
    share = lambda c: (F.col(c) + SMOOTHING) / (F.col(f"all_{c}") + SMOOTHING * BUCKETS)
    rows = filled.join(F.broadcast(total)).select(
        "id", F.when(F.col("all_t") == 0, 0.0).otherwise(F.log(share("t") / share("n"))).alias("r"))
    return [r for _, r in sorted(rows.collect())]


def trusted_ids(labels: DataFrame) -> DataFrame:
    """All documents labelled good and not toxic.

    ``counted`` tells whether a document gives shares or the limit."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
    return good.select("doc_id").distinct().withColumn("counted", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)


def low_percentile(scores: DataFrame, share: float) -> float | None:
    """The exact percentile of a table's one column; None where it has no values.

    For a small ``share`` only the lowest values are sorted, so no task has to hold all of them.
    """
    name = scores.columns[0]
    known = stored(scores).where(F.col(name).isNotNull())
    place = share * max(known.count() - 1, 0)
    below = int(place)
    near = [r[0] for r in known.orderBy(name).offset(below).limit(2).collect()]
    return near[0] + (place - below) * (near[-1] - near[0]) if near else None


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All columns of ``docs`` with the counted signals, score, base_failed and kept.

    A document fails the base rules with under 20 words or over 30 % repeated words. It is kept
    if it passes them and scores no lower than the limit. Null texts have no words. Without
    trusted documents only the base rules count. Every row is judged by itself, also repeated
    ones; columns of ``docs`` with the names of new ones are replaced.
    """
    trusted = trusted_ids(labels)
    ratios = gram_ratios(docs, trusted.where("counted").select("doc_id"))
    table = F.split(F.lit(",".join(f"{r:.5g}" for r in ratios)), ",").cast("array<double>")

    def scored(rows: DataFrame) -> DataFrame:
        total = F.aggregate("grams", F.lit(0.0), lambda a, b: a + F.get(table, b))
        return (rows.withColumn("words", words(F.col("text"))).withColumn("grams", grams(F.col("words")))
                .withColumn("score", total / F.greatest(F.size("grams"), F.lit(1))).drop("grams"))

    known = scored(with_ids(docs, trusted.where("not counted").select("doc_id")))
    limit = low_percentile(known.select("score"), TRUSTED_REJECTED)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (with_counts(scored(docs)).drop("words").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.lit(float("-inf") if limit is None else limit))))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality signals and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge(docs, read_table(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score")
