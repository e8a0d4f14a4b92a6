"""Score the quality of arriving lines, so that a broken delivery isn't taken for unusual sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from metricwatch.functions import columns as C
from metricwatch.operators import scoring
from metricwatch.operators.profiling import missing, quality_issues


def row_digest(df: DataFrame) -> Column:
    """128 bits that are equal for rows with equal values in every column; nulls equal each other."""
    def written(field) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            value = value + F.lit(0.0)  # makes -0.0 and 0.0 the same text
        text = value.cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.md5(F.concat(*map(written, df.schema.fields)).cast("binary")))


def feed_quality(lines: DataFrame) -> DataFrame:
    """Per load day and metric: the number of lines, or the share of them that show an issue.

    Equal lines are first counted together, with their issues as bits of one number, so one
    shuffle of short rows serves all metrics. Lines without a load time belong to no day.
    """
    issues = {f"missing.{c}": missing(lines, c) for c in lines.columns} | quality_issues()
    bits = sum((F.when(holds, F.lit(1 << n)).otherwise(F.lit(0)).cast("bigint")
                for n, holds in enumerate(issues.values())), F.lit(0).cast("bigint"))
    counted = (lines.where("loaded_at is not null")
               .select(C.utc_date("loaded_at").alias("load_day"), row_digest(lines).alias("digest"), bits.alias("bits"))
               .groupBy("load_day", "digest", "bits").agg(F.count("*").alias("n")))
    shows = lambda n: F.col("bits").bitwiseAND(F.lit(1 << n)) != 0
    totals = counted.groupBy("load_day").agg(
        F.sum("n").alias("n_lines"), F.sum(F.col("n") - 1).alias("repeated"),
        *[F.coalesce(F.sum(F.when(shows(n), F.col("n"))), F.lit(0)).alias(f"issue{n}") for n in range(len(issues))])
    share = lambda c: F.round(F.col(c) / F.col("n_lines"), 9)
    values = {"n_lines": F.col("n_lines").cast("double"), "repeated": share("repeated")} | {
        name: share(f"issue{n}") for n, name in enumerate(issues)}
    return totals.select("load_day", F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in values.items()])))


def feed_quality_scores(lines: DataFrame) -> DataFrame:
    """Score each quality metric of a load day against earlier load days of the same weekday."""
    days = feed_quality(lines).withColumnRenamed("load_day", "day")
    return scoring.score(days, ["value"], keys=["metric"], with_weekday_name=False).select(
        F.col("day").alias("load_day"), "metric", "value", F.col("value_zscore").alias("zscore"),
        F.col("value_anomaly").alias("anomaly"))
