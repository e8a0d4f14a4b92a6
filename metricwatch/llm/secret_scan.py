"""Find passwords, keys and other secrets with regular expressions behind a trigram index.

Each rule's expression is read for text it cannot match without. Its three-letter parts form a
Boolean query over an inverted index from trigram to documents; only documents that satisfy it
are searched. A rule without such text searches every document. Everything runs in Spark's
built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product
from re import _constants as kind
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.batches import free_name
from metricwatch.llm.quality import bound
from metricwatch.session import read_table


class Rule(NamedTuple):
    """Matches count if the group's text has at least ``least`` characters."""
    name: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", "xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES
MOST_TEXTS = 64
PART = 64


def _texts(items) -> list[set[str] | None]:
    """For each part of an expression the few texts it can match, or None for many."""
    out = []
    for op, value in items:
        if op is kind.LITERAL:
            out.append({chr(value)})
        elif op is kind.IN and all(o is kind.LITERAL for o, _ in value) and len(value) < 8:
            out.append({chr(v) for _, v in value})
        elif op is kind.SUBPATTERN:
            out.extend(_texts(value[3]))
        elif op is kind.BRANCH:
            options = [_joined(_texts(option)) for option in value[1]]
            out.append(None if None in options else set().union(*options))
        elif op is kind.MAX_REPEAT and value[:2] == (0, 1):
            inner = _joined(_texts(value[2]))
            out.append(None if inner is None else {""} | inner)
        else:
            out.append(None)
    return out


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    if None in parts:
        return None
    return {"".join(p) for p in product(*parts)}


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What a matching text must contain: for each item, all trigrams of one of its sets.

    Trigrams are in lower case. An empty list asks for nothing, so the rule scans fully.
    """
    query, run = [], {""}
    for texts in [*_texts(parser.parse(pattern)), None]:
        if texts is not None and len(run) * len(texts) <= MOST_TEXTS:
            run = {a + b for a in run for b in texts}
            continue
        run = {t.lower() for t in run}
        shortest = {t for t in run if not any(o != t and o in t for o in run)}
        if all(len(t) >= 3 for t in shortest):
            query.append([{t[i:i + 3] for i in range(len(t) - 2)} for t in sorted(shortest)])
        run = {""} if texts is None else texts
    return query


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index for the trigrams that rules ask for: (trigram, doc_id)."""
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*(F.when(F.contains("folded", F.lit(t)), F.lit(t))
                                     for t in trigrams)))
    return folded.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and the names of the indexed rules whose query it satisfies."""
    queries = {r.name: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for item in q for s in item for t in s})
    if not trigrams:
        return docs.select("doc_id", F.array().cast("array<string>").alias("rules")).limit(0)
    held = postings(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def holds(query) -> Column:
        met = F.lit(True)
        for item in query:
            one = F.lit(False)
            for texts in item:
                wanted = F.array(*(F.lit(t) for t in sorted(texts)))
                one |= F.size(F.array_intersect("held", wanted)) == len(texts)
            met &= one
        return met

    met = F.array_compact(F.array(*(F.when(holds(q), F.lit(n)) for n, q in queries.items())))
    return held.select("doc_id", met.alias("rules")).where(F.size("rules") > 0)


def in_parts(items: Column, end: Callable[[Column, Column], Column],
             make: Callable[[Column, Column], Column]) -> Column:
    """``make(at, part)`` for successive parts of an array, where ``at`` is ``end`` of the part before.

    Appending to an array or a text copies it, so long ones are built from short parts.
    """
    cut = lambda xs: F.transform(F.when(F.size(xs) > 0, F.sequence(F.lit(1), F.size(xs), F.lit(PART))),
                                 lambda first: F.slice(xs, first, PART))
    ends = lambda parts: F.aggregate(parts, F.array(F.lit(0)), lambda found, part: F.concat(
        found, F.array(end(F.element_at(found, -1), part))))
    return bound(bound(items, cut), lambda parts: bound(ends(parts), lambda at: F.transform(
        parts, lambda part, n: make(F.get(at, n), part))))


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Places of a rule's matches: what lies between matches and the matches give the offsets."""
    between, found = F.split(text, rule.pattern), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    sizes = F.transform(F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("hit"),
                                     checked.alias("checked")),
                        lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.length(p["hit"]).alias("hit"),
                                           F.length(p["checked"]).alias("size")))
    none = F.array().cast("array<struct<start:int,rank:int,stop:int,size:int>>")

    def place(at: Column, part: Column) -> Column:
        return F.aggregate(part, F.struct(at.alias("at"), none.alias("out")), lambda a, p: F.struct(
            (a["at"] + p["gap"] + p["hit"]).alias("at"),
            F.concat(a["out"], F.array(F.struct(
                (a["at"] + p["gap"]).alias("start"), F.lit(order).alias("rank"),
                (a["at"] + p["gap"] + p["hit"]).alias("stop"), p["size"].alias("size")))).alias("out")),
            lambda a: a["out"])

    end = lambda at, part: F.aggregate(part, at, lambda total, p: total + p["gap"] + p["hit"])
    return F.when(F.rlike(text, F.lit(rule.pattern)), F.filter(
        F.flatten(in_parts(sizes, end, place)), lambda s: s["size"] >= rule.least)).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` with ``secrets``: places (start, rank, stop) in order.

    Offsets count code points and ``stop`` is exclusive; ``rank`` is the rule's place in
    ``rules``. Matches of one rule never overlap; those of different rules may. A null text has
    none. Rows without an id are not indexed and are searched by every rule; rows that share an
    id share its postings. An existing column ``secrets`` is replaced.
    """
    key, names = (free_name(docs, name) for name in ("found_id", "found_rules"))
    found = candidates(docs, rules).select(F.col("doc_id").alias(key), F.col("rules").alias(names))
    joined = docs.join(found, F.col("doc_id") == F.col(key), "left")
    text, parts = F.coalesce("text", F.lit("")), []
    for order, rule in enumerate(rules):
        places = spans(text, rule, order)
        if trigram_query(rule.pattern):
            wanted = F.col("doc_id").isNull() | F.array_contains(names, rule.name)
            places = F.when(wanted, places)
        parts.append(F.coalesce(places, F.array().cast(
            "array<struct<start:int,rank:int,stop:int,size:int>>")))
    return joined.withColumn("secrets", F.sort_array(F.concat(*parts))).drop(key, names)


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with each secret replaced by ``[SECRET]``; overlapping ones become one."""
    text = F.col("text")
    end = lambda at, part: F.greatest(at, F.array_max(F.transform(part, lambda s: s["stop"])))

    def replace(at: Column, part: Column) -> Column:
        """The text from ``at`` to the end of this part's secrets, without them."""
        near = F.substring(text, at + 1, end(at, part) - at)
        return bound(near, lambda near: F.aggregate(
            part, F.struct(F.lit("").alias("out"), at.alias("at")), lambda a, s: F.struct(
                F.when(s["start"] >= a["at"], F.concat(
                    a["out"], F.substring(near, a["at"] - at + 1, s["start"] - a["at"]), F.lit("[SECRET]")))
                .otherwise(a["out"]).alias("out"),
                F.greatest(a["at"], s["stop"]).alias("at")), lambda a: a["out"]))

    rest = F.substring(text, end(F.lit(0), F.col("secrets")) + 1, F.length(text))
    cut = F.concat(F.array_join(in_parts(F.col("secrets"), end, replace), ""), rest)
    return find_secrets(docs, rules).withColumn(
        "text", F.when(F.size("secrets") > 0, cut).otherwise(text)).drop("secrets")


def listed(places: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Places as text: name:start:stop, joined by commas."""
    names = F.array(*(F.lit(r.name) for r in rules))
    return F.array_join(F.transform(places, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"], s["stop"])), ",")


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number and places of its secrets."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda n: F.size(F.filter("secrets", lambda s: s["rank"] == n)).cast("long")
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id", *(count(n).alias(f"n_{r.name}") for n, r in enumerate(BASE_RULES)),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
