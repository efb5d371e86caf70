"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.orders import in_months
from basketry.operators.cleaning import silver_lines, valid_lines
from basketry.sources.files import read_table


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw order lines as landed."""
    return read_table(spark, root, "order_lines")


def silver(spark: SparkSession, root: str) -> DataFrame:
    """The silver lines derived from the raw order lines under ``root``."""
    return silver_lines(order_lines(spark, root))


def line_keys(spark: SparkSession, root: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Order, date, customer and product of every valid line, optionally of a month range.

    All versions of a line share these four columns, so jobs that ask only who
    bought what and when need no deduplication of the lines; repeats remain.
    ``first`` alone means that month, ``last`` alone everything up to it.
    """
    lines = valid_lines(order_lines(spark, root)).select("orderID", "orderDate", "customerID", "productID")
    if first is None and last is None:
        return lines
    return lines.where(in_months(F.col("orderDate"), 101 if first is None else first, last))  # 101: January of year 1
