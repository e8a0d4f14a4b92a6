"""Replayed alert runs match plain SQL, and a replay in two parts equals one in a single part."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from metricwatch import jobs
from metricwatch import reference_sql as R
from metricwatch.functions import columns as C
from metricwatch.plans import replay
from metricwatch.session import read_table
from metricwatch.store import Store
from tests.compare import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_match_reference_sql(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    changes = jobs.alert_run_replay(spark, tables)
    assert_same(changes.drop("summary"), duck(tables), R.ALERT_RUN_REPLAY_SQL)
    assert changes.where("(change = 'new') != (summary is not null)").count() == 0
    last = changes.groupBy("day").agg(F.max_by("change", "run_date").alias("last")).where("last = 'new'").select("day")
    assert rows_of_spark(last) == rows_of_spark(jobs.flagged_days(spark, tables).select("day"))


def test_replay_resumes_where_it_stopped(spark, data_dir, tmp_path):
    lines = read_table(spark, f"{data_dir}/sf0.001", "invoice_lines")
    early = lines.where(C.utc_date("loaded_at") <= F.lit("2025-06-30").cast("date"))
    run = lambda df, name: replay.alert_run_replay(df, f"{tmp_path}/{name}", account="a@example.invalid")
    run(early, "parts")
    parts = Store(spark, f"{tmp_path}/parts")
    done = parts.read("outbox").count()
    assert rows_of_spark(run(lines, "parts")) == rows_of_spark(run(lines, "whole"))
    run(lines, "parts")
    dates = [r.run_date for r in parts.read("outbox").select("run_date").collect()]
    assert 0 < done < len(dates) == len(set(dates)) == lines.select(C.utc_date("loaded_at")).distinct().count()
    assert parts.read("reports").count() == len(dates)
    assert [r.run_date for r in parts.read("report").collect()] == [max(dates)]
    assert replay.alert_run_replay(lines.limit(0), f"{tmp_path}/none", account="a@example.invalid").count() == 0
