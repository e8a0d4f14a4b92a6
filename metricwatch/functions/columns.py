"""Column expressions shared by the operators.

Every function here returns a Spark ``Column`` built from built-in functions, so it stays
inside whole-stage code generation and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Row classes, in the order their rules are tested.
CANCELLATION = "cancellation"
ADJUSTMENT = "adjustment"
CORRECTION = "correction"
SALE = "sale"

# Text that a CSV reader treats as a missing value once surrounding spaces are trimmed.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Revenue is summed in integer millionths of the currency unit, so a daily total does not
# depend on the order in which partitions are combined.


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_type(invoice: str | Column = "invoice", price: str | Column = "price") -> Column:
    """Class of an invoice line; the first matching rule wins.

    Prefixes are case-sensitive and untrimmed and outrank a zero price. A null invoice or
    price matches no rule, so such a line is a sale.
    """
    inv = _col(invoice).cast("string")
    p = _col(price)
    return (
        F.when(inv.startswith("C"), F.lit(CANCELLATION))
        .when(inv.startswith("A"), F.lit(ADJUSTMENT))
        .when(p == 0, F.lit(CORRECTION))
        .otherwise(F.lit(SALE))
    )


def is_sale(invoice: str | Column = "invoice", price: str | Column = "price") -> Column:
    """Null-safe predicate equal to ``row_type(...) == 'sale'``.

    Written without CASE so that Catalyst can push it into the Parquet scan.
    """
    inv = _col(invoice).cast("string")
    p = _col(price)
    not_prefixed = inv.isNull() | ~(inv.startswith("C") | inv.startswith("A"))
    return not_prefixed & (p.isNull() | (p != 0))


def line_revenue(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Unrounded quantity times price as a double; null when either side is null."""
    return _col(quantity).cast("double") * _col(price).cast("double")


def exact_revenue(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Line revenue as a decimal with twelve places, so that sums don't depend on the order.

    A price that is no number, infinite or beyond 26 digits counts as missing.
    """
    return line_revenue(quantity, price).try_cast("decimal(38,12)")


def calendar_day(ts: str | Column = "invoice_ts") -> Column:
    """Calendar date of a wall-clock timestamp, with no time-zone conversion."""
    c = _col(ts)
    return F.to_date(c.cast("timestamp_ntz"))


def utc_date(instant: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(instant)) / 86400).cast("int"))


def weekday_name(day: str | Column = "day") -> Column:
    """Full English weekday name, 'Monday' to 'Sunday', independent of the session locale."""
    names = F.array(*[F.lit(n) for n in
                      ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")])
    return F.element_at(names, F.dayofweek(_col(day)))


def date_label(day: str | Column = "day") -> Column:
    """Long English date with a zero-padded day, e.g. 'March 05, 2024'."""
    months = F.array(*[F.lit(n) for n in
                       ("January", "February", "March", "April", "May", "June", "July",
                        "August", "September", "October", "November", "December")])
    d = _col(day)
    return F.format_string("%s %02d, %04d", F.element_at(months, F.month(d)),
                           F.dayofmonth(d), F.year(d))


def is_missing_text(c: str | Column) -> Column:
    """True when a raw text field is null or a missing-value token after trimming spaces."""
    col = _col(c)
    return col.isNull() | F.trim(col).isin(*MISSING_TOKENS)


def present_text(c: str | Column) -> Column:
    """The raw text unchanged, or null when it is missing."""
    col = _col(c)
    return F.when(~is_missing_text(col), col)


def html_escape(c: str | Column) -> Column:
    """Escape the five HTML special characters."""
    col = _col(c)
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        col = F.replace(col, F.lit(raw), F.lit(esc))
    return col


_ISO_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d\z"
_US_TS = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:[0-5]\d\z"
_US_PARTS = r"^(\d+)/(\d+)/(\d+) (.+)"


def parse_invoice_date(c: str | Column) -> Column:
    """Parse raw invoice date text into a wall-clock ``timestamp_ntz``.

    Accepts 'yyyy-MM-dd HH:mm:ss' and 'M/d/yyyy H:mm' after trimming spaces. Impossible dates
    or times give null; the result never depends on the session time zone.
    """
    t = F.trim(_col(c))
    # Once the shape is checked, a cast reads the usual format far quicker than its parts.
    month, day, year, time = (F.regexp_extract(t, _US_PARTS, n) for n in range(1, 5))
    us = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), time)
    return (F.when(t.rlike(_ISO_TS), t.try_cast("timestamp_ntz"))
            .when(t.rlike(_US_TS), us.try_cast("timestamp_ntz"))
            .otherwise(F.lit(None).cast("timestamp_ntz")))


def parse_whole_number(c: str | Column) -> Column:
    """Optional sign and digits after trimming, as bigint; null when it does not parse."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?\d+\z"), t.try_cast("bigint"))


def parse_decimal_number(c: str | Column) -> Column:
    """Optional sign, digits, optional '.' and digits after trimming, as double."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?\d+(\.\d+)?\z"), t.try_cast("double"))


def parse_customer_id(c: str | Column) -> Column:
    """Digits with an optional '.0' suffix after trimming, as bigint."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^\d+(\.0)?\z"), F.substring_index(t, ".", 1).try_cast("bigint"))
