"""Fingerprint documents with a hash tree, so that edits can be located.

Sections (between blank lines) hold paragraphs (lines), and paragraphs hold runs of up to four
words. Each level's hash covers the hashes below it, and the root covers the text. The
fingerprint lists the root and the tree's branches: equal roots mean equal texts, and branches
that differ tell where texts differ. Everything runs in Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.llm.quality import bound
from metricwatch.session import read_table

# Up to four words, each with the spaces after it; together they cover the whole line.
RUN = r"(?:[^ ]++ *+| ++){1,4}+"
SECTION, PARAGRAPH, LEAF = "|", "/", "."
GROUPS = 512


def fingerprint(text: Column) -> Column:
    """``root:branches``; 16 hex digits for the root and 8 for each run of words."""
    tree = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), lambda section: F.transform(
        F.split(section, "\n"), lambda line: F.transform(
            F.regexp_extract_all(line, F.lit(RUN), F.lit(0)), lambda run: F.xxhash64(run))))
    return bound(tree, _listed)


def _listed(tree: Column) -> Column:
    root = F.xxhash64(F.transform(tree, lambda s: F.xxhash64(F.transform(s, lambda p: F.xxhash64(p)))))
    short = lambda h: F.right(F.lpad(F.hex(h), F.lit(16), F.lit("0")), F.lit(8))
    branches = F.array_join(F.transform(tree, lambda s: F.array_join(F.transform(
        s, lambda p: F.array_join(F.transform(p, short), LEAF)), PARAGRAPH)), SECTION)
    return F.lower(F.concat(F.lpad(F.hex(root), 16, "0"), F.lit(":"), branches))


def _branches(print_: Column, separators: str) -> Column:
    return F.split(F.substring_index(print_, ":", -1), separators)


def likeness(a: Column, b: Column) -> Column:
    """Share of the larger document's distinct word runs that both have; 1 for equal roots."""
    left, right = (F.array_distinct(_branches(x, "[|/.]")) for x in (a, b))
    shared = F.size(F.array_except(F.array_intersect(left, right), F.array(F.lit(""))))
    return F.when(F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1), 1.0).otherwise(
        shared / F.greatest(F.size(left), F.size(right)))


def edited_places(a: Column, b: Column) -> Column:
    """Positions (section, paragraph), from 0, of the branches of ``a`` that ``b`` lacks there."""
    others = F.transform(_branches(b, "[|]"), lambda s: F.split(s, PARAGRAPH))
    none = F.array().cast("array<struct<section:int,paragraph:int>>")
    changed = F.transform(_branches(a, "[|]"), lambda section, i: F.when(
        section == F.array_join(F.get(others, i), PARAGRAPH), none).otherwise(
        F.filter(F.transform(F.split(section, PARAGRAPH), lambda p, j: F.when(
            ~p.eqNullSafe(F.get(F.get(others, i), j)),
            F.struct(i.alias("section"), j.alias("paragraph")))), lambda x: x.isNotNull())))
    return F.flatten(changed)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the row with the next smaller doc_id; the last row's is
    that of the first. Rows without an id come last, and equal ids are ordered by text.

    The ids are cut at values that occur, so the groups are about equally large. Each group
    also gets the row that follows its last one, and no row needs more than its own group.
    """
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    steps = F.array(*(F.lit(n / GROUPS) for n in range(1, GROUPS + 1)))
    found = docs.agg(F.percentile_approx(place, steps, F.lit(20 * GROUPS))).first()[0]
    tops = sorted(set(found or [0]))
    top = F.split(F.lit(",".join(map(str, tops))), ",").cast("array<bigint>")
    group = F.size(F.filter(top, lambda t: t < place))
    # The top row of a group also closes the group above it; the topmost one closes the lowest.
    closes = F.when(F.get(top, "group") == place, F.pmod(F.col("group") + 1, F.lit(len(tops))))
    dealt = (docs.withColumn("group", group).withColumn("both", F.array(
        F.struct(F.col("group").alias("at"), F.lit(False).alias("extra")),
        F.struct(closes.alias("at"), F.lit(True).alias("extra"))))
        .withColumn("both", F.explode(F.filter("both", lambda x: x["at"].isNotNull())))
        .select(docs["*"], place.alias("place"), "both.at", "both.extra"))
    order = Window.partitionBy("at").orderBy("extra", F.desc("place"), "text")
    return (dealt.withColumn("next_text", F.lead(F.coalesce("text", F.lit(""))).over(order))
            .where("not extra").drop("at", "extra", "place"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited copy of it and the next document.

    The edit replaces the last third of the characters by the first ones of the next document.
    Null texts are empty; other columns are not read.
    """
    text, third = F.coalesce("text", F.lit("")), F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.col("n_chars").cast("int") - third),
                      F.substring(F.col("next_text"), F.lit(1), third))
    return (with_next_text(docs.select("doc_id", "text"))
            .withColumn("n_chars", F.length(text).cast("long")).withColumn("edited", edited)
            .select("doc_id", "n_chars", "edited", fingerprint(text).alias("fingerprint"),
                    fingerprint(F.col("edited")).alias("edited_fingerprint"),
                    fingerprint(F.col("next_text")).alias("next_fingerprint"))
            .select("*", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, and how they react to an edit."""
    return compare_with_edits(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")
