"""Profile the raw line table and summarise the daily series.

Each profile is a small result table computed in one aggregation pass: the measures of a
section are fused into a single ``agg`` and reshaped afterwards, so profiling a 100 TB table
reads it once per section rather than once per measure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from metricwatch.operators.sales import METRICS



def missing(df: DataFrame, name: str) -> Column:
    """Whether a value is null, or no number in a floating column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _half_even_pct(n: Column, total: Column) -> Column:
    """100 * n / total rounded to one decimal, ties to even; null for an empty table."""
    return F.when(total > 0, F.bround(n.cast("double") * 100.0 / total.cast("double"), 1))


def table_structure(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, row count and column count."""
    fields = df.schema.fields
    # The schema is metadata of the plan, not data; it is bounded by the column count.
    meta = F.inline(F.array(*[F.struct(F.lit(i + 1).alias("position"),
                                       F.lit(f.name).alias("column_name"),
                                       F.lit(f.dataType.simpleString()).alias("data_type"))
                              for i, f in enumerate(fields)]))
    return (df.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(meta, "n_rows", F.lit(len(fields)).alias("n_columns")))


def missing_values(df: DataFrame) -> DataFrame:
    """Missing count (null, or NaN for floating columns) and percentage per column."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(names)])
    rows = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                       F.col(f"_m{i}").cast("bigint").alias("n_missing"))
                              for i, c in enumerate(names)]))
    return (counts.select("_n", rows)
            .select("column_name", "n_missing",
                    _half_even_pct(F.col("n_missing"), F.col("_n")).alias("pct_missing")))


def date_range(df: DataFrame, ts: str = "invoice_ts") -> DataFrame:
    """Earliest and latest non-null timestamp over all rows."""
    return df.agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))


def quality_issues() -> dict[str, Column]:
    """The known data issues that a line can show; nulls may leave one undecided."""
    return {"negative_quantity": F.col("quantity") < 0,
            "cancelled": F.col("invoice").cast("string").startswith("C"),
            "zero_price": F.col("price") == 0,
            "negative_price": F.col("price") < 0}


def _quality_measures() -> list[Column]:
    return [F.count_if(holds).cast("bigint").alias(name) for name, holds in quality_issues().items()]


def quality_counts(df: DataFrame) -> DataFrame:
    """Four overlapping row counts of known data issues; nulls count in none."""
    return df.agg(*_quality_measures())


# Issues to show a person, with how many sample rows each gets.
SAMPLE_ISSUES = (("negative_quantity", "quantity < 0", 3),
                 ("negative_price", "price < 0", 5),
                 ("zero_price", "price = 0", 5))


def quality_samples(df: DataFrame, ts: str = "invoice_ts") -> DataFrame:
    """The first few rows of each issue, ordered by time then every other column.

    One scan tags each row with the issues it shows; ``row_number() <= k`` per issue is
    planned with a partial group limit before the shuffle, so every task ships at most k rows
    per issue and the final ranking sees only those.
    """
    order = [F.col(ts).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in df.columns if c != ts]
    tags = F.array(*[F.when(F.expr(cond), F.struct(F.lit(issue).alias("issue"), F.lit(k).alias("k")))
                     for issue, cond, k in SAMPLE_ISSUES])
    tagged = (df.select("*", F.explode(tags).alias("_t")).where(F.col("_t").isNotNull())
              .select(F.col("_t.issue").alias("issue"), F.col("_t.k").alias("_k"), *df.columns))
    rank = F.row_number().over(Window.partitionBy("issue").orderBy(*order))
    limit = max(k for _, _, k in SAMPLE_ISSUES)
    return (tagged.withColumn("rank", rank.cast("int"))
            .where((F.col("rank") <= limit) & (F.col("rank") <= F.col("_k")))
            .select("issue", "rank", *df.columns))


def _clock_text(c: str) -> Column:
    """yyyy-MM-dd HH:mm:ss as the clock showed it, with no zone conversion."""
    return F.substring(F.col(c).cast("string"), 1, 19)


def raw_profile(df: DataFrame, ts: str = "invoice_ts") -> DataFrame:
    """Structure, missing values, date range and quality counts as one long text table.

    All measures come from a single aggregation over the raw table and are reshaped with
    ``inline`` into (section, column_name, measure, value) rows.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_first"), F.max(ts).alias("_last"),
            *[F.count_if(missing(df, c)).cast("bigint").alias(f"_m{i}") for i, c in enumerate(names)],
            *_quality_measures()]
    one = df.agg(*aggs)

    def row(section: str, column: str | None, measure: str, value: Column) -> Column:
        return F.struct(F.lit(section).alias("section"),
                        F.lit(column).cast("string").alias("column_name"),
                        F.lit(measure).alias("measure"), value.cast("string").alias("value"))

    rows = [row("structure", None, "n_rows", F.col("_n")),
            row("structure", None, "n_columns", F.lit(len(names)))]
    for i, f in enumerate(df.schema.fields):
        rows.append(row("structure", f.name, "position", F.lit(i + 1)))
        rows.append(row("structure", f.name, "data_type", F.lit(f.dataType.simpleString())))
    for i, c in enumerate(names):
        rows.append(row("missing", c, "n_missing", F.col(f"_m{i}")))
        pct = _half_even_pct(F.col(f"_m{i}"), F.col("_n"))
        rows.append(row("missing", c, "pct_missing", F.format_number(pct, 1)))
    rows.append(row("date_range", None, "first_ts", _clock_text("_first")))
    rows.append(row("date_range", None, "last_ts", _clock_text("_last")))
    for q in ("negative_quantity", "cancelled", "zero_price", "negative_price"):
        rows.append(row("quality", None, q, F.col(q)))
    return one.select(F.inline(F.array(*rows)))


def _percentile(c: Column, p: float, approx: bool) -> Column:
    if approx:
        # 10 000 is the default accuracy: rank error about 1/10000 of the row count.
        return F.percentile_approx(c, p, 10000).cast("double")
    return F.percentile(c, F.lit(p)).cast("double")


def describe(daily: DataFrame, metrics: Sequence[str] = ("day", *METRICS), *,
             approx: bool = False, keys: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max of each daily column.

    ``day`` is described as days since 1970-01-01 and has no deviation. Quartiles are exact
    and interpolate linearly unless ``approx`` asks for the bounded-memory sketch. Without keys, an
    empty series also has a row for each metric, with ``n`` 0.
    """
    def as_num(m: str) -> Column:
        return (F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")).cast("double")
                if m == "day" else F.col(m).cast("double"))

    stacked = daily.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), as_num(m).alias("v")) for m in metrics])).alias("s"))
    stacked = stacked.select(*keys, "s.metric", "s.v")
    if not keys:
        none = F.explode(F.array(*map(F.lit, metrics))).alias("metric")
        stacked = stacked.unionByName(daily.sparkSession.range(1).select(none, F.lit(None).cast("double").alias("v")))
    return stacked.groupBy(*keys, "metric").agg(
        F.count("v").cast("bigint").alias("n"),
        F.avg("v").alias("mean"),
        F.when(F.col("metric") != "day", F.stddev_samp("v")).alias("stddev"),
        F.min("v").alias("min"),
        _percentile(F.col("v"), 0.25, approx).alias("p25"),
        _percentile(F.col("v"), 0.5, approx).alias("p50"),
        _percentile(F.col("v"), 0.75, approx).alias("p75"),
        F.max("v").alias("max"))


def earliest(df: DataFrame, n: int, keys: Sequence[str] = (), order: str = "day") -> DataFrame:
    """The ``n`` rows with the smallest ``order`` value, per series when ``keys`` are given."""
    if not keys:
        return df.orderBy(order).limit(n)
    w = Window.partitionBy(*keys).orderBy(order)
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def loader_preview(type_counts: DataFrame, daily: DataFrame, n_days: int = 10) -> DataFrame:
    """The loader's check run as (section, item, value) text rows.

    Everything comes from two inputs, the class counts and the daily table: the surviving
    sale lines are the 'sale' class count and the daily rows are the daily table's size, so
    the line table is scanned once for each.
    """
    def txt(c: Column) -> Column:
        return c.cast("string")

    types = type_counts.select(F.lit("row_types").alias("section"), F.col("row_type").alias("item"),
                               txt(F.col("n_rows")).alias("value"))
    sale_rows = (type_counts.agg(F.coalesce(F.sum(F.when(F.col("row_type") == "sale", F.col("n_rows"))),
                                            F.lit(0)).cast("bigint").alias("n"))
                 .select(F.lit("stages").alias("section"), F.lit("sale_rows").alias("item"),
                         txt(F.col("n")).alias("value")))
    daily_rows = daily.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("stages").alias("section"), F.lit("daily_rows").alias("item"), txt(F.col("n")).alias("value"))
    first = earliest(daily, n_days).select(
        F.lit("first_days").alias("section"), F.date_format("day", "yyyy-MM-dd").alias("item"),
        F.concat_ws("|", txt(F.col("revenue")), txt(F.col("orders")), txt(F.col("quantity"))).alias("value"))
    stats = ("n", "mean", "stddev", "min", "p25", "p50", "p75", "max")
    desc = describe(daily).select(F.explode(F.array(*[
        F.struct(F.lit("describe").alias("section"),
                 F.concat(F.col("metric"), F.lit("." + s)).alias("item"),
                 txt(F.col(s)).alias("value")) for s in stats])).alias("r")).select("r.*")
    return types.unionByName(sale_rows).unionByName(daily_rows).unionByName(first).unionByName(desc)
