"""Inputs that once lost rows or stopped a job."""

import datetime as dt
import os

from basketry.functions.subsets import frequent_subsets
from basketry.operators.rules import with_rule_metrics
from basketry.sources.files import csv_scan

LINES = ("orderID string, orderdate date, productID int, productName string, customerID string, quantity int, "
         "salesamount double, batch_id bigint, source_file string")
DAY = dt.date(2024, 5, 1)


def line(order, amount, batch, product=1):
    return f"ORD-{order:06}", DAY, product, "Tea", "c1", 1, amount, batch, "f.csv"  # invented sales


def totals(df):
    return {r["orderDate"]: r["total_sales"] for r in df.collect()}


def test_csv_keeps_quotes_and_line_breaks(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b\n"Tea ""Gold"", 5g",1\n"two\nlines",2\nback\\slash,3\n')
    rows = [tuple(r) for r in csv_scan(spark, str(tmp_path / "x.csv")).collect()]
    assert rows == [('Tea "Gold", 5g', 1), ("two\nlines", 2), ("back\\slash", 3)]


def test_rule_metrics_hold_for_billions(spark):
    n = 10_000_000_000
    rules = spark.createDataFrame([(n // 10, n // 5, n // 4, n)], "cz long, cx long, cy long, n long")
    row = with_rule_metrics(rules).first()
    assert (row["lift"], row["conviction"]) == (2.0, 1.5)


def test_wide_rows_cost_only_their_repeated_part(spark):
    wide = [(1, list(range(40)), 1), (1, [0, 1, 2, 50], 2), (2, [0, 1, 2], 5), (1, [], 1)]
    rows = frequent_subsets(spark.createDataFrame(wide, "k int, items array<int>, w int"), "k", "items", "w", 2, 3).collect()
    assert sorted((r["k"], r["subset"], r["support"]) for r in rows) == [
        (1, [0, 1], 3), (1, [0, 1, 2], 3), (1, [0, 2], 3), (1, [1, 2], 3),
        (2, [0, 1], 5), (2, [0, 1, 2], 5), (2, [0, 2], 5), (2, [1, 2], 5)]
