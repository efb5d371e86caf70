import os

import pytest
from basketry.plans import storage as S
from basketry.sources import files

from tests.oracle import assert_same


def test_sink_path_rules():
    assert files.sink_path("/r", "retails.csv", "cleaned_raw//") == "/r/cleaned_raw/retails"
    assert files.sink_path("/r", "a.b.csv") == "/r/cleaned_raw/a.b"
    assert files.sink_path("/r", "plain", "") == "/r/plain"


def test_parquet_scan(spark, small):
    assert_same(S.parquet_scan(spark, small), small, "SELECT * FROM order_lines")
    assert S.parquet_scan(spark, small, limit=7).count() == 7
    with pytest.raises(Exception):
        S.parquet_scan(spark, small, "no_such_table*.parquet").count()


def test_bronze_view_reads_in_place(spark, small, tmp_path):
    out = str(tmp_path / "bronze")
    view = S.bronze_view(spark, small, out)
    assert dict(view.dtypes)["orderID"] == "string"
    n = view.count()
    spark.read.parquet(out).limit(3).write.mode("append").parquet(out)
    assert spark.table("bronze").count() == n + 3


def test_append_rows_doubles(spark, small, tmp_path):
    target = str(tmp_path / "tx")
    assert_same(S.append_rows(spark, small, target), small, "SELECT * FROM txn_lines")
    files.append_rows(spark.read.parquet(os.path.join(small, "txn_lines.parquet")), target, S.TRANSACTIONS_SCHEMA)
    n = spark.read.parquet(os.path.join(small, "txn_lines.parquet")).count()
    assert spark.read.parquet(target).count() == 2 * n
