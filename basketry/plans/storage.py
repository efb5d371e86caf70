"""Jobs that write and read the stored layers: cleaned Parquet, bronze table,
transaction appends and the month-clustered sales fact."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.operators import cleaning as C
from basketry.operators import star as W
from basketry.plans.common import order_lines, silver
from basketry.session import scratch_dir
from basketry.sources import files

# Column types of the transactions table that appends are coerced to.
TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def parquet_sink(spark: SparkSession, root: str, out: str | None = None, name: str = "retails.csv",
                 prefix: str = "cleaned_raw") -> DataFrame:
    """Write the cleaned lines under ``out/prefix/name-without-extension`` and read them back."""
    out = out or scratch_dir(spark, "sink")
    return files.parquet_sink(C.clean_sales(order_lines(spark, root)), out, name, prefix)


def parquet_scan(spark: SparkSession, root: str, pattern: str = "order_lines*.parquet",
                 limit: int | None = None) -> DataFrame:
    """Every row of the Parquet files under ``root`` matching ``pattern``."""
    return files.parquet_scan(spark, os.path.join(root, pattern), limit)


def bronze_view(spark: SparkSession, root: str, out: str | None = None, name: str = "bronze") -> DataFrame:
    """Store the cleaned lines as Parquet and expose them as a named table in place."""
    out = out or scratch_dir(spark, "bronze")
    C.clean_sales(order_lines(spark, root)).select(*C.LINE_COLUMNS).write.mode("overwrite").parquet(out)
    return files.bronze_view(spark, name, out)


def append_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append every transaction row once to an initially empty transactions table."""
    target = target or scratch_dir(spark, "transactions")
    spark.createDataFrame([], TRANSACTIONS_SCHEMA).write.mode("overwrite").parquet(target)
    rows = files.read_table(spark, root, "txn_lines")
    return files.append_rows(rows, target, TRANSACTIONS_SCHEMA)


def clustered_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the sales fact partitioned by month and sorted by key; return it read back."""
    out = out or scratch_dir(spark, "fact_sales")
    return files.clustered_write(W.fact_sales(silver(spark, root)), out)


# DuckDB statements of the same results, used by the tests.
def _storage_sql():
    from basketry.operators.quality import with_cleaned
    from basketry.operators.star import FACT_SALES_SQL
    bronze = with_cleaned("SELECT CAST(orderID AS VARCHAR) AS orderID, orderDate, productID, productName, "
                          "customerID, quantity, salesamount FROM cleaned")
    clustered = f"SELECT *, CAST(year(orderDate) * 100 + month(orderDate) AS INTEGER) AS yyyymm FROM ({FACT_SALES_SQL})"
    return bronze, clustered


BRONZE_VIEW_SQL, CLUSTERED_WRITE_SQL = _storage_sql()
