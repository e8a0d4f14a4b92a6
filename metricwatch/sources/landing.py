"""Ingest dropped CSV files delivered as raw text lines.

A file may be delivered again under the same name; the latest delivery replaces the whole
file. Each counted line is typed and validated: missing-value tokens become null, present
fields must parse, and a line either lands as a typed invoice line or goes to quarantine with
the reason it failed. Lines are identified by (file_name, line_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.functions import columns as C

RAW_FIELDS = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price",
              "customer_id", "country")
TYPED_COLUMNS = ("file_name", "line_no", "delivered_at", "invoice", "stock_code", "description",
                 "quantity", "invoice_ts", "price", "customer_id", "country")

# Reasons a line is rejected, in the order fields are checked.
HEADER = "header"
BAD_QUANTITY = "bad_quantity"
BAD_INVOICE_DATE = "bad_invoice_date"
BAD_PRICE = "bad_price"
BAD_CUSTOMER_ID = "bad_customer_id"


def latest_deliveries(landing: DataFrame) -> DataFrame:
    """(file_name, delivered_at) of each file's latest delivery."""
    return landing.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))


def latest_delivery_lines(landing: DataFrame) -> DataFrame:
    """One row per (file_name, line_no) of each file's latest delivery, with ``copies``.

    Rows equal in file, delivery and line number are copies, so any one of them stands for
    all. The per-file latest delivery is a small aggregate; adaptive execution measures it
    at run time and broadcasts it when it is within the broadcast threshold, and otherwise
    keeps a shuffle join, so no separate pass is spent sizing it.
    """
    latest = latest_deliveries(landing)
    return distinct_lines(landing.join(latest, ["file_name", "delivered_at"], "left_semi"))


def distinct_lines(landing: DataFrame) -> DataFrame:
    """One row per (file_name, delivered_at, line_no), with its number of ``copies``."""
    return (landing.groupBy("file_name", "delivered_at", "line_no")
            .agg(*[F.any_value(c).alias(c) for c in RAW_FIELDS],
                 F.count(F.lit(1)).alias("copies")))


def check_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type every counted line and give the reason it is rejected, or null when valid.

    Columns named in ``keep`` are carried through unchanged.
    """
    ids = ("file_name", "line_no", "delivered_at")
    parsers = {"quantity": (C.parse_whole_number, "quantity", BAD_QUANTITY),
               "invoice_date": (C.parse_invoice_date, "invoice_ts", BAD_INVOICE_DATE),
               "price": (C.parse_decimal_number, "price", BAD_PRICE),
               "customer_id": (C.parse_customer_id, "customer_id", BAD_CUSTOMER_ID)}
    # In steps, so that each field is parsed once, however often its value is used.
    present = lines.select(*ids, *keep, *[C.present_text(c).alias(f"_raw_{c}") for c in RAW_FIELDS])
    typed = present.select("*", *[parse(f"_raw_{c}").alias(f"_typed_{c}") for c, (parse, _, _) in parsers.items()])
    header = (F.col("_raw_invoice") == "Invoice") & (F.col("_raw_invoice_date") == "InvoiceDate")
    failed = {c: F.col(f"_raw_{c}").isNotNull() & F.col(f"_typed_{c}").isNull() for c in parsers}
    reason, raw_value = F.when(header, F.lit(HEADER)), F.when(header, F.lit(None).cast("string"))
    for c, (_, _, bad) in parsers.items():
        reason, raw_value = reason.when(failed[c], F.lit(bad)), raw_value.when(failed[c], F.col(f"_raw_{c}"))
    values = {c: F.col(f"_raw_{c}") for c in ("invoice", "stock_code", "description", "country")}
    values |= {name: F.col(f"_typed_{c}") for c, (_, name, _) in parsers.items()}
    return typed.select(*[F.col(c) if c in ids else values[c].alias(c) for c in TYPED_COLUMNS],
                        reason.alias("reason"), raw_value.alias("raw_value"), *keep)


def valid_lines(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantined_lines(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "raw_value")


def parse_timestamps(landing: DataFrame) -> DataFrame:
    """Every distinct landed line of every delivery with its parsed invoice time."""
    lines = landing.groupBy("file_name", "delivered_at", "line_no").agg(
        F.any_value("invoice_date").alias("invoice_date"))
    ts = C.parse_invoice_date("invoice_date")
    missing = C.is_missing_text("invoice_date")
    return lines.select("file_name", "delivered_at", "line_no", "invoice_date",
                        F.when(~missing, ts).alias("invoice_ts"),
                        (missing | ts.isNotNull()).alias("ok"))


def profile(landing: DataFrame) -> DataFrame:
    """Null and missing-token counts per column of the raw landing text, in one pass."""
    text = {f.name for f in landing.schema.fields if f.dataType.simpleString() == "string"}
    names = landing.columns
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(names):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_z{i}"))
        miss = C.is_missing_text(c) if c in text else F.col(c).isNull()
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
    rows = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                       F.col(f"_z{i}").cast("bigint").alias("n_null"),
                                       F.col(f"_m{i}").cast("bigint").alias("n_missing"))
                              for i, c in enumerate(names)]))
    return (landing.agg(*aggs).select("_n", rows)
            .select("column_name", "n_null", "n_missing",
                    F.when(F.col("_n") > 0, F.bround(F.col("n_missing") * 100.0 / F.col("_n"), 1))
                    .alias("pct_missing")))


def file_report(landing: DataFrame) -> DataFrame:
    """Per file: deliveries, latest delivery time, lines, repeats, valid and rejected lines.

    Lines, repeats and validation outcomes of the latest delivery come from one aggregation
    over the checked lines; delivery counts from one over the raw rows.
    """
    deliveries = landing.groupBy("file_name").agg(
        F.count_distinct("delivered_at").cast("bigint").alias("n_deliveries"),
        F.max("delivered_at").alias("latest_delivered_at"))
    checked = check_lines(latest_delivery_lines(landing), keep=("copies",))
    outcomes = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("n_repeated"),
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("n_valid"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("n_rejected"))
    return (deliveries.join(outcomes, "file_name")
            .select("file_name", "n_deliveries", "latest_delivered_at", "n_lines", "n_repeated",
                    "n_valid", "n_rejected"))


def as_invoice_lines(valid: DataFrame) -> DataFrame:
    """Typed landing lines in the invoice line layout, stamped with their delivery time."""
    return valid.select("invoice", "stock_code", "description", "quantity", "invoice_ts", "price",
                        "customer_id", "country", F.col("delivered_at").alias("loaded_at"),
                        "file_name", "line_no")
