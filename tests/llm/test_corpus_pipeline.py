"""The pipeline on the shipped tables: each stage's decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from metricwatch.llm.batches import stored
from metricwatch.session import read_table


def test_stages_filter_cut_and_redact(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs, seen = read_table(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stored(stage(spark, docs, folder))
        seen.append(docs.count())
        if name != "packing":
            assert docs.columns == columns == list(corpus_pipeline.COLUMNS)
            assert docs.where("n_chars <> length(text)").count() == 0
    assert seen[0] > 0.7 * read_table(spark, folder, "documents").count()
    assert seen[0] > seen[1] >= seen[2] == seen[3]
