"""Batch jobs that build and refresh whole layers of the warehouse.

Each job writes its tables under an output folder (by default a fresh
folder under the session's checkpoint root) and reads the silver lines once:
silver is written first and every derived table reads it back, which cuts
the lineage and lets each table's plan start from a columnar scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.orders import yyyymm
from basketry.operators import baskets as B
from basketry.operators import itemsets as I
from basketry.operators import paths as P
from basketry.operators import rules as R
from basketry.operators import star as W
from basketry.operators.cleaning import LINE_COLUMNS, clean_sales, silver_lines
from basketry.operators.quality import validate_sales
from basketry.plans.common import order_lines
from basketry.session import scratch_dir
from basketry.sources.files import by_header, clustered_write, csv_values, missing_columns, monthly_write, sink_path
from basketry.streaming import tables
from basketry.streaming.incremental import merge_batches, running_counts, store_batch_counts

# Tables the warehouse build writes, in build order.
WAREHOUSE_TABLES = ("silver", "dim_products", "dim_date", "dim_product_group", "fact_sales",
                    "order_product_sets", "order_product_sets_2", "fact_sales_bitmap", "fact_itemset",
                    "frequent_items")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _row_counts(spark: SparkSession, written: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in written.items()]
    return reduce(DataFrame.unionByName, parts)


def build_warehouse(spark: SparkSession, raw: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write silver, the star schema, baskets, itemsets and item support under ``out``.

    Silver, the fact and the baskets have a folder for each month.  Most tables are made
    per order, so the silver lines are brought together by order once and kept for all.
    """
    def monthly(df: DataFrame, name: str, month: Column, together: bool = False) -> DataFrame:
        monthly_write(df, f"{out}/{name}", month, together)
        return spark.read.parquet(f"{out}/{name}")

    by_date = yyyymm(F.col("orderDate"))
    written = {"silver": monthly(silver_lines(raw), "silver", by_date)}
    lines = written["silver"].drop("yyyymm").repartition("orderID").persist()
    try:
        written["dim_products"] = _write(W.dim_products(lines), f"{out}/dim_products")
        written["dim_date"] = _write(W.dim_date(spark), f"{out}/dim_date")
        written["dim_product_group"] = _write(W.dim_product_group(lines), f"{out}/dim_product_group")
        written["fact_sales"] = clustered_write(W.fact_sales(lines), f"{out}/fact_sales")
        written["order_product_sets"] = monthly(B.baskets_by_month(lines), "order_product_sets",
                                                F.col("year") * 100 + F.col("month"))
        written["order_product_sets_2"] = monthly(B.baskets_by_date(lines), "order_product_sets_2", by_date)
        written["fact_sales_bitmap"] = monthly(B.basket_bitmaps(lines), "fact_sales_bitmap", by_date)
        written["fact_itemset"] = monthly(I.fact_itemset(lines, by_month=True), "fact_itemset", by_date, together=True)
        support = P.item_support(P.as_transactions(lines, "orderID", "productID", "orderDate"))
        written["frequent_items"] = _write(support.withColumnRenamed("item", "productID"), f"{out}/frequent_items")
    finally:
        lines.unpersist()
    return written


def warehouse_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build every warehouse table from the order lines; one row per table with its row count."""
    out = out or scratch_dir(spark, "warehouse")
    return _row_counts(spark, build_warehouse(spark, order_lines(spark, root), out))


def mine_patterns(spark: SparkSession, raw: DataFrame, out: str, min_support: float = 0.01,
                  min_confidence: float = 0.5) -> dict[str, DataFrame]:
    """Write item support, node table, prefix tree, frequent patterns and rules under ``out``."""
    silver = _write(silver_lines(raw), f"{out}/silver")
    tx = P.as_transactions(silver, "orderID", "productID", "orderDate")
    n = P.transaction_count(tx)
    names = {"tid": "orderID", "item": "productID", "ts": "orderDate"}

    def named(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])

    written = {"frequent_items": _write(named(P.item_support(tx)), f"{out}/frequent_items")}
    nodes = P.nodes(tx).drop("path_items")
    efp = _write(named(nodes), f"{out}/efp_table")
    written["efp_table"] = efp
    stored = P.with_path_items(efp.select(F.col("orderID").alias("tid"), F.col("productID").alias("item"),
                                          "item_position", "path", "path_depth", "frequency"))
    written["fp_table"] = _write(named(P.prefix_tree(stored, n, 0.0)), f"{out}/fp_table")
    itemsets = _write(R.frequent_itemsets(R.baskets(tx), min_support), f"{out}/itemsets")
    written["frequent_patterns"] = _write(R.frequent_patterns(itemsets), f"{out}/frequent_patterns")
    rules = R.with_rule_metrics(R.rule_counts(itemsets, n, min_confidence)).select(*R.RULE_COLUMNS)
    written["rules"] = _write(rules, f"{out}/rules")
    return written


def pattern_mining_job(spark: SparkSession, root: str, out: str | None = None, min_support: float = 0.01,
                       min_confidence: float = 0.5) -> DataFrame:
    """Mine the order baskets, writing each table; return the rules read back."""
    out = out or scratch_dir(spark, "mining")
    return mine_patterns(spark, order_lines(spark, root), out, min_support, min_confidence)["rules"]


def refresh_paths(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Recompute the node table from all current lines and publish it as the new version.

    Readers of the table always see the last complete version, so a run
    that fails midway leaves the previous node table readable.
    """
    table = table or scratch_dir(spark, "efp_table")
    tx = P.as_transactions(silver_lines(order_lines(spark, root)), "orderID", "productID", "orderDate")
    nodes = P.nodes(tx).select(F.col("tid").alias("orderID"), F.col("item").alias("productID"), "item_position",
                               "path", "path_depth", "frequency", F.col("ts").alias("orderDate"))
    return spark.read.parquet(tables.write_version(nodes, table))


def upsert_latest(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the cleaned lines into a stored table, load batch by load batch.

    The lines are first laid out by batch, so that each merge reads its own batch alone.
    """
    table = table or scratch_dir(spark, "upsert")
    cleaned, loads = clean_sales(order_lines(spark, root)), scratch_dir(spark, "loads")
    by_load = cleaned.withColumn("load", F.col("batch_id")).hint("rebalance", "load")
    by_load.write.partitionBy("load").parquet(loads)
    batches = (spark.read.schema(cleaned.schema).parquet(f"{loads}/load={n}")
               for n in tables.numbered(spark, loads, "load"))
    merged = merge_batches(spark, table, batches)
    return cleaned.limit(0) if merged is None else merged


def merge_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store per-batch product counts of the silver lines and add them up on read."""
    out = out or scratch_dir(spark, "batch_counts")
    store_batch_counts(silver_lines(order_lines(spark, root)), out)
    return running_counts(spark, out)


# ---- validated ETL of landed CSV files ------------------------------------

# Column types the landed CSV files are read with.
LANDED_CSV_SCHEMA = ("orderID string, orderdate date, productID int, productName string, customerID string, "
                     "quantity int, salesamount double")


class ValidationFailed(RuntimeError):
    """Raised when cleaned lines break the line schema; ``report`` holds every check."""

    def __init__(self, report: DataFrame, failed: list[str]):
        super().__init__("validation failed: " + ", ".join(failed))
        self.report = report
        self.failed = failed


def land_csv_files(spark: SparkSession, landing: str, arrivals: DataFrame, raw: str) -> DataFrame | None:
    """Add the lines of each newly arrived file to the raw layer; returns that layer, None while nothing has arrived.

    ``arrivals`` names the files (file_name, below ``landing``), once or more often.
    A file whose lines are in the raw layer is not read again, so a rerun or a file that
    arrives twice lands nothing twice.  Lines keep their values as texts beside the
    header they came with.
    """
    names = arrivals.select("file_name").distinct()
    if tables.exists(spark, raw):
        names = names.join(spark.read.parquet(raw).select("file_name").distinct(), "file_name", "left_anti")
    new = [f"{landing.rstrip('/')}/{r[0]}" for r in names.collect()]  # paths to read, as Spark lists them
    if new:
        base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing).toUri().getPath() + "/"
        path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
        name = F.substring(path, F.locate(base, path) + F.lit(len(base)), F.length(path))
        csv_values(spark, new).withColumn("file_name", name).write.mode("append").parquet(raw)
    return spark.read.parquet(raw) if tables.exists(spark, raw) else None


def retail_etl(spark: SparkSession, landing: str, arrivals: DataFrame, out: str, name: str = "retails.csv",
               prefix: str = "cleaned_raw") -> DataFrame:
    """Land, read, clean and validate order-line CSV files; write cleaned Parquet only if valid.

    Every file's columns are found by its own header.  A column that any file lacks
    counts as missing and fails the check ``present``.  Returns the validation report.
    Raises ``ValueError`` on empty input and ``ValidationFailed`` (carrying the report)
    when any check fails, in which case nothing is written.
    """
    values = land_csv_files(spark, landing, arrivals, f"{out}/raw")
    if values is None:
        raise ValueError("no order lines to load")
    missing = missing_columns(values, [c.split()[0] for c in LANDED_CSV_SCHEMA.split(", ")])
    cleaned = clean_sales(by_header(values, LANDED_CSV_SCHEMA).drop(*missing)).persist()
    try:
        if cleaned.isEmpty():
            raise ValueError("no order lines to load")
        report = validate_sales(cleaned)
        rows = report.collect()
        report = spark.createDataFrame(rows, report.schema)
        failed = [f"{r['check']}:{r['column_name']}" for r in rows if not r["passed"]]
        if failed:
            raise ValidationFailed(report, failed)
        cleaned.select(*LINE_COLUMNS).write.mode("overwrite").parquet(sink_path(out, name, prefix))
        return report
    finally:
        cleaned.unpersist()


# DuckDB statements of the same results, used by the tests.
def _count_of(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"


def _warehouse_counts_sql() -> str:
    from basketry.operators import cleaning as C
    from basketry.operators import paths as Pq
    parts = [
        _count_of("silver", C.SILVER_SQL),
        _count_of("dim_products", W.DIM_PRODUCTS_SQL),
        _count_of("dim_date", W.DIM_DATE_SQL),
        _count_of("dim_product_group", W.DIM_PRODUCT_GROUP_SQL),
        _count_of("fact_sales", W.FACT_SALES_SQL),
        _count_of("order_product_sets", B.BASKETS_BY_MONTH_SQL),
        _count_of("order_product_sets_2", B.BASKETS_BY_DATE_SQL),
        _count_of("fact_sales_bitmap", B.BASKET_BITMAPS_SQL),
        _count_of("fact_itemset", I.FACT_ITEMSET_SQL),
        _count_of("frequent_items", Pq.ITEM_SUPPORT_SQL),
    ]
    return "\nUNION ALL\n".join(parts)


def _silver_sql() -> str:
    from basketry.operators.cleaning import SILVER_SQL
    return SILVER_SQL


WAREHOUSE_BUILD_SQL = _warehouse_counts_sql()
UPSERT_LATEST_SQL = r"""
WITH cleaned AS (
  SELECT CASE WHEN regexp_full_match(order_text, '[+-]?[0-9]+') THEN TRY_CAST(order_text AS INTEGER) END AS orderID,
         orderdate AS orderDate, productID, productName, customerID, quantity, salesamount, batch_id, source_file
  FROM (SELECT *, regexp_replace(CASE WHEN starts_with(orderID, 'ORD-') THEN substr(orderID, 5) ELSE orderID END,
                                 '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS order_text FROM order_lines))
SELECT * FROM cleaned
QUALIFY row_number() OVER (PARTITION BY orderID, orderDate, customerID, productID
                           ORDER BY batch_id DESC, productName DESC NULLS LAST, quantity DESC NULLS LAST,
                                    salesamount DESC NULLS LAST, source_file DESC NULLS LAST) = 1"""
MERGE_COUNTS_SQL = """
WITH silver AS ({silver})
SELECT productID, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(salesamount) AS total_sales FROM silver GROUP BY productID""".format(silver=_silver_sql())
