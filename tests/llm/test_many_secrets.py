"""Texts with very many secrets are searched and redacted whole."""

from __future__ import annotations

import re

from metricwatch.llm import secret_scan


def test_places_and_redaction_of_very_many_secrets(spark):
    # Credentials made up for the test; \N{GRINNING FACE} takes two places in some string types.
    text = "".join(f"\N{GRINNING FACE} {n} password=hunter{n} AKIA{n:016d} {'ab12' * 6}\n" for n in range(20000))
    docs = spark.createDataFrame([(1, text), (2, "clean"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.secrets for r in secret_scan.find_secrets(docs).collect()}
    want = sorted((m.start(), rank, m.end()) for rank, pattern in enumerate(
        ("password=[a-z0-9]+", "AKIA[0-9]+", "[0-9a-f]{24}")) for m in re.finditer(pattern, text))
    assert [(s.start, s["rank"], s.stop) for s in found[1]] == want and found[2] == found[3] == []
    redacted = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert redacted == {1: re.sub("password=[a-z0-9]+|AKIA[0-9]+|[0-9a-f]{24}", "[SECRET]", text), 2: "clean", 3: None}
