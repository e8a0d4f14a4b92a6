"""Read raw transaction CSV exports into the invoice line layout.

Columns are resolved by header name, never by position. Every field is read as text first;
missing-value tokens ('', NA, N/A, NULL, null, NaN, nan, None, after trimming spaces) become
null, and the known columns are then typed with the same parsers as the landing ingest.
Columns the export carries beyond the known ones ride along as text under snake_case names.
Quoted fields with doubled quotes are read as one value, and text keeps its surrounding
spaces. Quoted text may hold line breaks. Spark cannot split such a file, so the files are looked through
for them first: a line with an odd number of quotes begins or ends one. All other files are split.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions import columns as C
from metricwatch.sources.landing import RAW_FIELDS

# Export header names and the column each one becomes.
HEADER_NAMES = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}

REQUIRED = ("invoice", "quantity", "invoice_ts", "price")


def _snake(name: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower()).strip("_")


def _typed(target: str, raw: Column, strict: bool) -> Column:
    present = ~C.is_missing_text(raw)
    parsers = {"quantity": C.parse_whole_number, "invoice_ts": C.parse_invoice_date,
               "price": C.parse_decimal_number, "customer_id": C.parse_customer_id}
    if target not in parsers:
        return C.present_text(raw)
    parsed = parsers[target](raw)
    if strict:
        # In this form each value is parsed once.
        parsed = F.coalesce(parsed, F.raise_error(F.concat(F.lit(f"cannot parse {target}: "), raw)))
    return F.when(present, parsed)


def _fields(spark: SparkSession, files: list[str], multi_line: bool) -> DataFrame:
    return (spark.read.option("header", True).option("escape", '"').option("quote", '"')
            .option("multiLine", multi_line).option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", False).csv(files))


def read_fields(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """All fields of the CSV files as text, by header name, and ``file_name``.

    ``multi_line`` says whether quoted text has line breaks; by default each file is looked through.
    """
    if multi_line is None:
        lines = spark.read.text(path)
        quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
        broken = [r[0] for r in lines.where(quotes % 2 == 1).select("_metadata.file_path").distinct().collect()]
        names = {unquote(f.partition(":")[2].lstrip("/")) for f in broken}
        files = lines.inputFiles()
        parts = {flag: [f for f in files if (unquote(f.partition(":")[2].lstrip("/")) in names) == flag] for flag in (True, False)}
        tables = [_fields(spark, [unquote(f) for f in part], flag) for flag, part in parts.items() if part]
    else:
        tables = [_fields(spark, [path], multi_line)]
    if not tables:
        raise ValueError(f"no CSV files at {path}")
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    named = [t.select("*", name.alias("file_name")) for t in tables]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def read_transactions_csv(spark: SparkSession, path: str, *, strict: bool = True,
                          multi_line: bool | None = None) -> DataFrame:
    """Invoice lines from CSV files with a header row.

    A present value that does not parse fails the job, unless ``strict`` is off: then it
    becomes null.
    """
    raw = read_fields(spark, path, multi_line).drop("file_name")
    cols = []
    for name in raw.columns:
        target = HEADER_NAMES.get(name.strip(), _snake(name))
        cols.append(_typed(target, F.col(f"`{name}`"), strict).alias(target))
    df = raw.select(*cols)
    missing = [c for c in REQUIRED if c not in df.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks required columns {missing}")
    return df


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as raw landing lines, to be checked like any other delivery.

    Columns the files lack are missing in every record; ``line_no`` and ``delivered_at`` are null.
    """
    raw = read_fields(spark, path)
    by_target = {HEADER_NAMES.get(c.strip()): c for c in raw.columns}
    fields = {f: by_target.get("invoice_ts" if f == "invoice_date" else f) for f in RAW_FIELDS}
    return raw.select("file_name", F.lit(None).cast("timestamp").alias("delivered_at"), F.lit(None).cast("bigint").alias("line_no"),
                      *[(F.col(f"`{c}`") if c else F.lit(None).cast("string")).alias(f) for f, c in fields.items()])
