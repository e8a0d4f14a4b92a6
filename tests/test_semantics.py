"""Hand-made edge cases for classification, scoring, explanations and reports."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from metricwatch.operators import  sales, scoring
from metricwatch.sources.csv import read_transactions_csv

MONDAY = dt.date(2024, 1, 1)

# Made up for the test: a small export with the usual dirt (repeats, quoted commas, prefixes,
# missing tokens, sub-cent prices, a midnight-spanning invoice).
DIRTY_CSV = '''Invoice,Description,Quantity,InvoiceDate,Price
1001,mug,2,2024-01-01 08:00:00,2.50
1001,mug,2,2024-01-01 08:00:00,2.50
1002,"7"" plate, blue",1,2024-01-01 23:59:59,10.00
1002,bowl,3,2024-01-02 00:00:00,1.00
C1003,mug,-2,2024-01-02 09:00:00,2.50
C1004,mug,-1,2024-01-02 09:30:00,0
A1005,write-off,1,2024-01-02 10:00:00,-100.00
1006,,-5,2024-01-03 11:00:00,0
c1007,mug,1,2024-01-04 09:00:00,4.00
1008,mug,-1,2024-01-04 10:00:00,3.00
,mug,2,2024-01-04 11:00:00,1.00
1009,rebate,1,2024-01-04 12:00:00,-1.00
1010,NA,4,2024-01-05 09:00:00,
1011,mug,1,,5.00
A1012,write-off,1,2024-01-06 09:00:00,0
1013,pin,1000,2024-01-07 09:00:00,0.001
'''


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    (folder / "export.csv").write_text(DIRTY_CSV)
    return read_transactions_csv(spark, str(folder / "export.csv"))


def test_csv_reads_by_header_and_nulls_tokens(dirty):
    rows = dirty.collect()
    assert len(rows) == 16
    assert rows[2]["description"] == '7" plate, blue'
    assert rows[12]["description"] is None and rows[12]["price"] is None
    assert rows[13]["invoice_ts"] is None
    assert rows[15]["price"] == pytest.approx(0.001)


def test_classes_add_up(dirty):
    counts = {r["row_type"]: r["n_rows"] for r in sales.row_type_counts(dirty).collect()}
    assert counts == {"sale": 11, "cancellation": 2, "adjustment": 2, "correction": 1}


def test_daily_rules(dirty):
    got = {r["day"]: (r["revenue"], r["orders"], r["quantity"])
           for r in sales.daily_metrics(dirty).collect()}
    assert got == {
        dt.date(2024, 1, 1): (20.0, 2, 5),
        dt.date(2024, 1, 2): (3.0, 1, 3),
        dt.date(2024, 1, 4): (2.0, 3, 3),
        dt.date(2024, 1, 5): (0.0, 1, 4),
        dt.date(2024, 1, 7): (1.0, 1, 1000),
    }


def _series(spark, values, *, nan=False):
    rows = [(MONDAY + dt.timedelta(weeks=i), (float("nan") if nan else None) if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "day date, revenue double")


SCORE_CASES = [
    ("warm-up", [10, 20, 99], None, False),
    ("spike", [10, 20, 30, 50], 3.0, True),
    ("on the threshold", [10, 20, 30, 45], 2.5, True),
    ("below the threshold", [10, 20, 30, 44], 2.4, False),
    ("drop", [100, 110, 120, 80], -3.0, True),
    ("flat and unchanged", [0.1, 0.1, 0.1, 0.1], None, False),
    ("flat then up", [5, 5, 5, 6], math.inf, True),
    ("flat then down", [5, 5, 5, 4], -math.inf, True),
    ("old value leaves the frame", [1000, 10, 20, 10, 20, 10, 20, 10, 20, 30], 2.806243, True),
    ("earlier outlier masks", [10, 20, 30, 1000, 100], -0.336688, False),
    ("null is not history", [10, None, 20, 50], None, False),
    ("null is skipped", [10, None, 20, 30, 50], 3.0, True),
    ("null current value", [10, 20, 30, None], None, False),
]


def _last_score(df):
    scored = scoring.score(df, ["revenue"])
    last = scored.orderBy(F.col("day").desc()).first()
    return last["revenue_zscore"], last["revenue_anomaly"]


@pytest.mark.parametrize("nan", [False, True])
@pytest.mark.parametrize("name,values,z,flag", SCORE_CASES, ids=[c[0] for c in SCORE_CASES])
def test_weekday_score_cases(spark, name, values, z, flag, nan):
    got_z, got_flag = _last_score(_series(spark, values, nan=nan))
    if z is None:
        assert got_z is None
    elif math.isinf(z):
        assert got_z == z
    else:
        assert got_z == pytest.approx(z, abs=1e-6)
    assert got_flag is flag


def test_later_monday_and_sundays_change_nothing(spark):
    base = [10, 20, 30, 50]
    rows = [(MONDAY + dt.timedelta(weeks=i), float(v)) for i, v in enumerate(base[:-1])]
    rows.append((MONDAY + dt.timedelta(weeks=23), 50.0))
    rows += [(MONDAY + dt.timedelta(weeks=i, days=6), float(v) / 10) for i, v in enumerate(base)]
    df = spark.createDataFrame(rows, "day date, revenue double")
    scored = {r["day"]: r["revenue_zscore"] for r in scoring.score(df, ["revenue"]).collect()}
    assert scored[MONDAY + dt.timedelta(weeks=23)] == pytest.approx(3.0)


def test_row_order_and_partitioning_do_not_matter(spark):
    values = [10, 20, 30, 1000, 100, 15, 25, 40, 5]
    df = _series(spark, values)
    a = sorted(scoring.score(df, ["revenue"]).collect())
    b = sorted(scoring.score(df.repartition(5).orderBy(F.rand(7)), ["revenue"]).collect())
    assert a == b


def test_daily_rows_are_the_same_with_one_shuffle(spark):
    days = [dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 1, 17), dt.datetime(2024, 1, 2), None]
    rows = [(invoice, code, ts, 2, price) for invoice, code, ts, price in itertools.product(
        ["1", "2", "", "C3", None], ["a", "b", None], days, [1.5, None])]
    rows += [*rows[::2], ("4", "c", days[0], None, None), (None, "d", days[0], 1, 1.0)]
    lines = spark.createDataFrame(rows, "invoice string, stock_code string, invoice_ts timestamp_ntz, quantity long, price double")
    for keys in ([], ["stock_code"]):
        usual, found = (sales.daily_metrics(lines.repartition(3), keys, one_shuffle=once).collect() for once in (False, True))
        assert len(found) == (8 if keys else 2)
        assert sorted(map(str, found)) == sorted(map(str, usual))


def test_appending_later_days_keeps_earlier_scores(spark):
    values = [10, 20, 30, 50, 40, 45, 60, 20]
    short = {r["day"]: r["revenue_zscore"] for r in scoring.score(_series(spark, values), ["revenue"]).collect()}
    longer = {r["day"]: r["revenue_zscore"]
              for r in scoring.score(_series(spark, values + [999, 1]), ["revenue"]).collect()}
    assert all(longer[d] == short[d] for d in short)


def test_shift_and_scale_keep_finite_scores(spark):
    values = [10, 20, 30, 50, 40, 45, 60, 20]
    base = [r["revenue_zscore"] for r in scoring.score(_series(spark, values), ["revenue"]).orderBy("day").collect()]
    moved = [r["revenue_zscore"]
             for r in scoring.score(_series(spark, [3 * v + 1000 for v in values]), ["revenue"]).orderBy("day").collect()]
    for a, b in zip(base, moved):
        assert (a is None and b is None) or a == pytest.approx(b, abs=1e-9)


def test_keyed_run_equals_separate_runs(spark):
    a = [(k, MONDAY + dt.timedelta(weeks=i), float(v))
         for k, vals in (("north", [10, 20, 30, 50, 5]), ("south", [5, 5, 5, 6, 7]))
         for i, v in enumerate(vals)]
    df = spark.createDataFrame(a, "country string, day date, revenue double")
    keyed = {(r["country"], r["day"]): r["revenue_zscore"]
             for r in scoring.score(df, ["revenue"], keys=["country"]).collect()}
    for k in ("north", "south"):
        alone = scoring.score(df.where(F.col("country") == k).drop("country"), ["revenue"])
        for r in alone.collect():
            assert keyed[(k, r["day"])] == r["revenue_zscore"]


def test_invalid_settings_are_rejected(spark):
    df = _series(spark, [1, 2, 3])
    with pytest.raises(ValueError):
        scoring.score(df, [])
    with pytest.raises(ValueError):
        scoring.score(df, ["revenue"], window=2)


def _pattern_table(spark):
    rows = []
    for i, (r, o, q) in enumerate(itertools.product((-3.0, 0.0, 3.0), repeat=3)):
        rows.append((MONDAY + dt.timedelta(days=i), r, o, q))
    df = spark.createDataFrame(rows, "day date, revenue_zscore double, orders_zscore double, quantity_zscore double")
    flags = {f"{m}_anomaly": scoring.flag(f"{m}_zscore") for m in ("revenue", "orders", "quantity")}
    df = df.withColumns(flags)
    return df.withColumn("any_anomaly", F.col("revenue_anomaly") | F.col("orders_anomaly") | F.col("quantity_anomaly"))


def _report_input(spark, flagged_days, keys=("a",)):
    rows = []
    for k in keys:
        for i in range(5):
            flagged = i in flagged_days
            text = f"On day {i} <b>&</b>" if flagged else None
            rows.append((k, MONDAY + dt.timedelta(days=4 - i), flagged, text))
    return spark.createDataFrame(rows, "k string, day date, any_anomaly boolean, summary string")


def _formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_plan_has_one_window_and_no_python(spark, data_dir):
    from metricwatch import jobs
    df = jobs.detect_all_metrics(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = _formatted_plan(df)
    final = plan.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    assert len(re.findall(r"\bWindow \(\d+\)", final)) == 1
    assert "Python" not in plan
    assert "ReadSchema: struct<invoice:string,quantity:bigint,invoice_ts:timestamp_ntz,price:double>" in plan
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "IsNotNull(invoice_ts)" in pushed and "StringStartsWith(invoice,C)" in pushed


def test_data_dir_is_given():
    assert os.environ["TEST_DATA_DIR"]


def test_an_empty_series_is_described(spark):
    from metricwatch.operators import profiling
    rows = profiling.describe(spark.createDataFrame([], "day date, revenue double, orders bigint, quantity bigint")).collect()
    assert {r.metric: r.n for r in rows} == dict.fromkeys(("day", "revenue", "orders", "quantity"), 0)
    assert all(r["max"] is None and r.mean is None for r in rows)


def test_first_rows_are_the_earliest_not_the_most_extreme(spark):
    from metricwatch.operators import profiling
    days = spark.createDataFrame([(dt.date(2024, 1, n), float(n)) for n in range(1, 30)], "day date, z double")
    assert [r.day.day for r in profiling.earliest(days.orderBy(F.desc("z")), 3).collect()] == [1, 2, 3]


def test_scores_from_histories_equal_window_scores(spark):
    values = [5, 5, 5, 5, 6, 4, 10, 20, 10, 30, 7, 7, 7, 7, 7, 8]
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(weeks=n), float(v), n, v) for n, v in enumerate(values)]
    daily = spark.createDataFrame(rows, "day date, revenue double, orders bigint, quantity bigint")
    for window in (3, 5, 8):
        want = scoring.score(daily, window=window).orderBy("day").collect()
        got = scoring.history_zscores(scoring.with_history(daily, 8), F.lit(window)).orderBy("day").collect()
        for g, w in zip(got, want):
            for m in ("revenue_zscore", "orders_zscore", "quantity_zscore"):
                assert g[m] == w[m] or g[m] == pytest.approx(w[m], rel=1e-12)
