"""File sources and sinks.

Every reader returns a lazy DataFrame, so filters and column selections made
later reach the Parquet scan.  Writers replace their target atomically per
job (Spark's output committer) and return what they wrote, read back.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.orders import yyyymm
from basketry.session import parts_for


# How order lines are written as CSV: blanks count, and a quote in a quoted value is doubled.
CSV_OPTIONS = {"mode": "PERMISSIVE", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "escape": '"', "multiLine": True}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under the folder ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read header CSV files; column types are inferred unless a schema is given.

    An empty path name or a path that does not exist raises; a header-only
    file gives zero rows with the header's columns.  Quotes inside a
    quoted value are doubled, and such a value may hold commas and line breaks.
    A header that names other columns than the schema, or in another order,
    fails the read; ``csv_values`` and ``by_header`` load such files.
    """
    if not path:
        raise ValueError("a CSV path is required")
    reader = spark.read.options(header=True, **CSV_OPTIONS)
    if schema is not None:
        return reader.schema(schema).option("enforceSchema", False).csv(path)
    return reader.option("inferSchema", True).csv(path)


# Columns that a landed CSV file may have.
MAX_COLUMNS = 100


def csv_values(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Every line of CSV files, the header too: its values as texts, its file and a number that grows down the file."""
    names = [f"c{i}" for i in range(MAX_COLUMNS)]
    lines = spark.read.options(header=False, **CSV_OPTIONS).schema(", ".join(f"{n} string" for n in names))
    values = F.array(*names)
    # the place of the last value that is there, so that short lines are stored short
    width = F.greatest(*[F.when(F.col(n).isNotNull(), i + 1).otherwise(0) for i, n in enumerate(names)])
    return lines.csv(list(paths)).select(F.col("_metadata.file_path").alias("file_path"),
                                         F.monotonically_increasing_id().alias("line"),
                                         F.slice(values, 1, width).alias("values"))


def headers(values: DataFrame) -> DataFrame:
    """The first line of every file of a stored ``csv_values`` table: file_path, header, first."""
    return values.groupBy("file_path").agg(F.min_by("values", "line").alias("header"), F.min("line").alias("first"))


def by_header(values: DataFrame, schema: str) -> DataFrame:
    """The lines of a stored ``csv_values`` table as typed columns, each found by its name in the file's own header.

    Files may order their columns differently and have more.  A value that does not
    fit its type, and a column that a file lacks, give null; names are compared exactly.
    """
    lines = values.join(headers(values), "file_path").where(F.col("line") > F.col("first"))
    return lines.select(*[
        F.get("values", F.array_position("header", F.lit(f.name)).cast("int") - 1).try_cast(f.dataType).alias(f.name)
        for f in T.StructType.fromDDL(schema)])


def missing_columns(values: DataFrame, names: Sequence[str]) -> list[str]:
    """Those of ``names`` that the header of at least one file lacks."""
    lacking = F.array_except(F.array(*[F.lit(n) for n in names]), "header")
    return [r[0] for r in headers(values).select(F.explode(lacking)).distinct().collect()]


def sink_path(root: str, name: str, prefix: str = "cleaned_raw") -> str:
    """Target ``root/prefix/name``: the name loses its last extension, the prefix its trailing slashes."""
    stem = name.rsplit(".", 1)[0] if "." in name else name
    prefix = re.sub(r"/+$", "", prefix or "")
    parts = [root.rstrip("/")] + ([prefix] if prefix else []) + [stem]
    return "/".join(parts)


def parquet_sink(df: DataFrame, root: str, name: str, prefix: str = "cleaned_raw") -> DataFrame:
    """Write ``df`` as Parquet at ``sink_path(...)``, replacing earlier output; return the rows read back."""
    target = sink_path(root, name, prefix)
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def parquet_scan(spark: SparkSession, pattern: str, limit: int | None = None) -> DataFrame:
    """Every row of every Parquet file matching a glob; an optional preview limit.

    A pattern matching no file raises (Spark reports the missing path).
    """
    df = spark.read.parquet(pattern)
    return df.limit(limit) if limit is not None else df


def bronze_view(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register a named view over stored cleaned line files, without copying them.

    The view is kept as SQL text over the folder, so every query lists the
    files again and files added later show up on the next read.  The order
    number is exposed as decimal text.
    """
    ident = re.sub(r"[^A-Za-z0-9_]", "_", name)
    location = path.replace("`", "``")
    spark.sql(f"""CREATE OR REPLACE TEMP VIEW {ident} AS
        SELECT CAST(orderID AS STRING) AS orderID, orderDate, productID, productName, customerID,
               quantity, salesamount FROM parquet.`{location}`""")
    return spark.table(ident)


def append_rows(df: DataFrame, target: str, schema: T.StructType) -> DataFrame:
    """Append rows to a Parquet table at ``target``, coerced by column name to ``schema``.

    Nothing is replaced: appending the same rows again doubles them.
    Returns the whole target table read back.
    """
    coerced = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    coerced.write.mode("append").parquet(target)
    return df.sparkSession.read.schema(schema).parquet(target)


def clustered_write(df: DataFrame, path: str, date_col: str = "orderDate",
                    sort_by=("orderID", "productID", "orderDate", "customerID"),
                    bloom=("productID", "customerID"), partitions: int | None = None) -> DataFrame:
    """Write a table partitioned by month and sorted by key so filters skip data.

    Rows are range-partitioned on (month, key), so a large month is spread
    over many tasks and every file covers a narrow, sorted key range: Parquet
    min/max statistics then prune row groups, and bloom filters are written
    for the ``bloom`` columns.  A filter on ``yyyymm`` opens only that
    partition folder.  Returns the written table read back.
    """
    spark = df.sparkSession
    number = [partitions] if partitions else parts_for(df)  # a larger table is dealt to more, so tasks sort in memory
    out = df.withColumn("yyyymm", yyyymm(F.col(date_col)))
    out = out.repartitionByRange(*number, "yyyymm", *sort_by).sortWithinPartitions("yyyymm", *sort_by)
    # A full replace: months absent from the new rows must not survive.
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("yyyymm")
    for col in bloom:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    writer.parquet(path)
    return spark.read.parquet(path)


# Files that one task may have open while it writes months that are not sorted.
OPEN_MONTHS = 100


def monthly_write(df: DataFrame, path: str, month: Column, together: bool = False) -> None:
    """Write a table with one folder per YYYYMM ``month``, replacing what was there.

    Rows of a month come together, so that a small month is one file; Spark splits a large one.
    ``together`` says that they are already, in a table too large to be moved or sorted again:
    tasks then keep a file open for each of their months, and pack them closer.
    """
    df = df.withColumn("yyyymm", month)
    writer = (df if together else df.hint("rebalance", "yyyymm")).write.mode("overwrite").partitionBy("yyyymm")
    writer = writer.option("partitionOverwriteMode", "static")
    if not together:
        return writer.parquet(path)
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, OPEN_MONTHS)
    try:
        writer.option("compression", "zstd").parquet(path)
    finally:
        conf.set(key, before)


def read_months(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The rows of a month-partitioned table, from the folders of the months ``first`` to ``last`` alone."""
    rows = spark.read.parquet(path)
    if first is not None:
        rows = rows.where(F.col("yyyymm") >= first)
    if last is not None:
        rows = rows.where(F.col("yyyymm") <= last)
    return rows.drop("yyyymm")
