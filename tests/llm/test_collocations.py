"""Collocations equal those of a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from metricwatch.llm import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_collocations(rows, longest=5, least=100, reported=2000):
    counts, totals, out = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p))
                  for i in range(len(p) - k + 1) if a >= count[p[i:i + k]]}
        found = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:reported], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "new york city", "öl", "ÖL", "a.b", "x\ty", "a\x00b", "bad gap", "!", "\n"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(words, k=rng.randrange(120)))) for _ in range(60)]
    rows += [("en", None), (None, ""), ("fr", " \n. "), ("en", "again and again " * 3000), *rows[:5]]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "2 as phrase")
    for least, reported in ((5, 2000), (2, 7)):
        found = {tuple(r) for r in collocations.collocations(docs.repartition(3), least=least, reported=reported).collect()}
        assert found == plain_collocations(rows, least=least, reported=reported)


def test_a_corpus_without_phrases_has_no_collocations(spark):
    assert not collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect()
    assert not collocations.collocations(spark.createDataFrame([("en", "one two")], "lang string, text string")).collect()


def test_counts_do_not_depend_on_how_texts_are_gathered(spark, monkeypatch):
    rows = [("en", f"salt and pepper, salt and {n % 3}") for n in range(40)]
    monkeypatch.setattr(collocations, "CHARS_AT_ONCE", 50)
    found = {tuple(r) for r in collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), least=4).collect()}
    assert found == plain_collocations(rows, least=4)


def test_long_phrases_are_written_out_only_if_their_triples_are_frequent(spark):
    rows = [("en", text) for text in ["a b", "b c", "c d", "x y z x y"] * 5 + ["a b c d", None]]
    docs = spark.createDataFrame(rows, "lang string, text string")
    frequent = collocations.filter_of(collocations.frequent_codes(docs, 5, 2))
    frequent |= collocations.filter_of(collocations.frequent_codes(docs, 5, 3, 2, frequent))
    found = collocations.counted(docs, 5, 3, frequent).where("words > 2").collect()
    assert {(r.phrase, r.n) for r in found} == {(p, 5) for p in ("x y z", "y z x", "z x y", "x y z x", "y z x y", "x y z x y")}
