"""Column expressions for order lines: order numbers, months and hash keys."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order numbers arrive as text such as ``ORD-000123``; this prefix is dropped.
ORDER_PREFIX = "ORD-"
# White space trimmed from both ends of a value: space, tab, newline, vertical
# tab, form feed and carriage return.
EDGE_SPACE = " \t\n\u000b\f\r"
DIGITS = "0123456789"


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.btrim(col, F.lit(EDGE_SPACE))


def is_integer_text(text: Column) -> Column:
    """True for an optionally signed run of decimal digits (no regex, stays in generated code)."""
    signed = F.substring(text, 1, 1).isin("+", "-")
    body = F.when(signed, F.substring(text, 2, 1 << 30)).otherwise(text)
    return (F.length(body) > 0) & (F.length(F.translate(body, DIGITS, "")) == 0)


def clean_order_id(raw: Column) -> Column:
    """Order text to an int: drop a leading ``ORD-``, then parse the rest.

    The prefix test is case-sensitive and happens before trimming, so
    `` ORD-12`` and ``ord-12`` give null while ``ORD-12 `` and ``12`` give 12.
    Anything that is not an optionally signed decimal integer within the
    32-bit range becomes null instead of failing the job.
    """
    rest = F.when(raw.startswith(ORDER_PREFIX), F.substring(raw, len(ORDER_PREFIX) + 1, 1 << 30)) \
        .otherwise(raw)
    rest = strip_edges(rest)
    return F.when(is_integer_text(rest), rest.try_cast("int")).cast("int")


def yyyymm(date_col: Column) -> Column:
    """``year * 100 + month`` of a date, as an int."""
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


def month_start(month: int) -> _dt.date:
    """First day of a ``YYYYMM`` month."""
    return _dt.date(month // 100, month % 100, 1)


def next_month_start(month: int) -> _dt.date:
    """First day of the month after a ``YYYYMM`` month."""
    year, mon = divmod(month, 100)
    return _dt.date(year + (mon == 12), 1 if mon == 12 else mon + 1, 1)


def in_months(date_col: Column, first: int, last: int | None = None) -> Column:
    """Date lies in the inclusive month range ``first..last``.

    Written as a half-open date range so Parquet scans push it down; an empty
    range (``first > last``) is a false literal.
    """
    last = first if last is None else last
    if first > last:
        return F.lit(False)
    return (date_col >= F.lit(month_start(first))) & (date_col < F.lit(next_month_start(last)))


def hex_md5(text: Column) -> Column:
    """Upper-case hexadecimal MD5 of UTF-8 text."""
    return F.upper(F.md5(text))


def itemset_key(items: Column, sep: str = "|") -> Column:
    """Stable itemset ID: MD5 of the members as text joined by ``sep``."""
    return hex_md5(F.array_join(items, sep))
