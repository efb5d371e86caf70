"""Jobs over the retail order lines: cleaning, quality, sales, star schema and baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators import cleaning as C
from basketry.operators import customers as U
from basketry.operators import quality as Q
from basketry.operators import reports as P
from basketry.operators import sales as S
from basketry.operators import star as W
from basketry.plans.common import line_keys, order_lines, silver
from basketry.session import parts_for, scratch_dir
from basketry.sources.files import read_table
from basketry.streaming import tables

# Default request of the co-purchase reports: two catalogue products that are
# often bought together (IDs 12 and 49).
DEFAULT_PRODUCT_NAMES = ("Sweet Chili Paste 500g", "Riverside Cookies")
DEFAULT_PRODUCT_IDS = (12, 49)


def silver_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the silver table as Parquet (at ``out`` or a fresh work folder) and read it back."""
    out = out or scratch_dir(spark, "silver")
    silver(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Raw order lines with the order number parsed and the date column renamed."""
    return C.clean_sales(order_lines(spark, root))


def quarantine_invalid_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the invalid lines with the first rule each breaks; return them read back."""
    out = out or scratch_dir(spark, "quarantine")
    C.quarantine_invalid_lines(order_lines(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def validate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Validation report of the cleaned lines: every check with its violation count."""
    return Q.validate_sales(C.clean_sales(order_lines(spark, root)))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column of the cleaned lines (a null order number includes malformed text)."""
    return Q.null_counts(C.clean_sales(order_lines(spark, root)))


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines with a non-positive quantity and with a negative amount."""
    return Q.range_violations(order_lines(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Line keys held by two or more cleaned lines, with their row counts."""
    return Q.duplicate_keys(C.clean_sales(order_lines(spark, root)))


def dependency_violations(spark: SparkSession, root: str) -> DataFrame:
    """Orders with several customers and products with several names."""
    return Q.dependency_violations(C.clean_sales(order_lines(spark, root)))


def table_profile(spark: SparkSession, root: str, table: str = "order_lines") -> DataFrame:
    """Column ordinal, name, type and row count of a stored table; a few of its rows are printed."""
    rows = read_table(spark, root, table)
    Q.table_sample(rows).show(truncate=40)
    return Q.table_profile(rows)


def month_filter(spark: SparkSession, root: str, first: int = S.DEFAULT_MONTH, last: int | None = None) -> DataFrame:
    """Silver lines dated in a month or an inclusive range of months."""
    return S.month_filter(silver(spark, root), first, last)


def month_line_count(spark: SparkSession, root: str, first: int = S.DEFAULT_MONTH,
                     last: int | None = None) -> DataFrame:
    """Number of silver lines dated in a month or range of months."""
    return S.month_line_count(silver(spark, root), first, last)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per month: lines, distinct orders and customers, units and revenue."""
    return S.monthly_sales(silver(spark, root))


def repeat_customers(spark: SparkSession, root: str, above: float = 1) -> DataFrame:
    """Customers averaging more than ``above`` orders per ordering day."""
    return S.repeat_customers(silver(spark, root), above)


def segment_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per month and customer segment (from the customer master): lines, orders, customers, units, revenue."""
    return S.segment_sales(silver(spark, root), read_table(spark, root, "shoppers"))


def product_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Silver lines per product."""
    return S.product_line_counts(silver(spark, root))


def product_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Largest and smallest product revenue and the smallest product line count."""
    return S.product_extremes(silver(spark, root))


def top_products_by_sales(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` product names (as stored) with the most sales."""
    return S.top_products_by_sales(silver(spark, root), k)


def top_products_by_quantity(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` product names with the most units and their share of the group."""
    return S.top_products_by_quantity(silver(spark, root), k)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per order date."""
    return S.daily_sales(silver(spark, root))


def unit_prices(spark: SparkSession, root: str, product_id: int = 12) -> DataFrame:
    """Unit price of every silver line of one product."""
    return S.unit_prices(silver(spark, root), product_id)


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers per month."""
    return S.approx_distinct_customers_by_month(silver(spark, root))


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Latest name per product, from the valid lines without the silver deduplication."""
    return W.dim_products(C.valid_lines(order_lines(spark, root)))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: the latest loaded name of each product."""
    return product_dimension(spark, root)


def dim_date(spark: SparkSession, root: str, start: str = "2024-01-01", days: int = 730) -> DataFrame:
    """The planned calendar, days without orders included, with the number of orders on each day."""
    return W.order_calendar(W.dim_date(spark, start, days), line_keys(spark, root))


def dim_product_group(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct whole basket with its sorted IDs, names and hash key."""
    return W.dim_product_group(silver(spark, root))


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact: every silver line without its name, tagged with its order's basket key."""
    return W.fact_sales(silver(spark, root))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each ordering customer with its name from the customer master, or empty text."""
    return W.dim_customer(line_keys(spark, root), read_table(spark, root, "shoppers"))


def plain_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the alternate star (dim_date, dim_product, fact_sales) and return the fact read back."""
    out = out or scratch_dir(spark, "plain_star")
    star = W.plain_star(silver(spark, root), C.valid_lines(order_lines(spark, root)))
    for name in ("dim_date", "dim_product", "fact_sales"):
        star[name].write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/fact_sales")


def baskets_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per order, month and customer: sorted products, line count and amount."""
    return B.baskets_by_month(silver(spark, root))


def baskets_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Per order, date and customer: sorted products, line count and amount."""
    return B.baskets_by_date(silver(spark, root))


def merge_basket_partials(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store partial baskets per load batch and merge them on read.

    A run adds the partials of all its batches as one version, as a folder for each of many
    small batches would cost more than its rows.  The newest version that holds a batch
    counts for it, so partials are never counted twice.
    """
    out = out or scratch_dir(spark, "basket_partials")
    tables.write_version(B.partial_baskets(silver(spark, root)), out)
    versions = tables.complete_versions(spark, out)
    partials = spark.read.option("basePath", out).parquet(*versions)
    parts = parts_for(partials)
    if len(versions) > 1:
        newest = partials.groupBy("batch_id").agg(F.max("v").alias("v"))
        partials = partials.join(newest, ["batch_id", "v"], "left_semi")
    return B.merge_basket_partials(partials, parts=parts)


def basket_bitmaps(spark: SparkSession, root: str) -> DataFrame:
    """Per order, date and customer: distinct products, units and amount."""
    return B.basket_bitmaps(silver(spark, root))


def copurchase_share(spark: SparkSession, root: str, names: Sequence[str] = DEFAULT_PRODUCT_NAMES,
                     first: int = B.DEFAULT_MONTH, last: int | None = None) -> DataFrame:
    """Share of the period's orders holding every named product, from the silver lines."""
    return B.copurchase_share(line_keys(spark, root), product_dimension(spark, root), names, first, last)


def copurchase_share_join(spark: SparkSession, root: str, names: Sequence[str] = DEFAULT_PRODUCT_NAMES,
                          first: int = B.DEFAULT_MONTH, last: int | None = None) -> DataFrame:
    """The co-purchase share from the sales fact joined to the product dimension."""
    return B.copurchase_share_join(W.fact_sales(silver(spark, root)), product_dimension(spark, root), names,
                                   first, last)


def copurchase_share_bitmap(spark: SparkSession, root: str, ids: Sequence[int] = DEFAULT_PRODUCT_IDS,
                            first: int = B.DEFAULT_MONTH, last: int | None = None) -> DataFrame:
    """The co-purchase share for product IDs from per-order product sets."""
    return B.copurchase_share_bitmap(B.basket_bitmaps(silver(spark, root)), ids, first, last)


def copurchase_share_baskets(spark: SparkSession, root: str, names: Sequence[str] = DEFAULT_PRODUCT_NAMES,
                             first: int = B.DEFAULT_MONTH, last: int | None = None) -> DataFrame:
    """The co-purchase share from per-order, per-date baskets (the pre-aggregated route)."""
    return B.copurchase_share_baskets(B.baskets_by_date(silver(spark, root)), product_dimension(spark, root),
                                      names, first, last)


def monthly_copurchase_trend(spark: SparkSession, root: str,
                             names: Sequence[str] = DEFAULT_PRODUCT_NAMES) -> DataFrame:
    """The co-purchase share of the named products for every month with lines."""
    return B.monthly_copurchase_trend(line_keys(spark, root), product_dimension(spark, root), names)


# DuckDB statements of the co-purchase reports for the default request.
COPURCHASE_SHARE_SQL = B.copurchase_sql(DEFAULT_PRODUCT_NAMES)
MONTHLY_COPURCHASE_TREND_SQL = B.monthly_copurchase_sql(DEFAULT_PRODUCT_NAMES)
COPURCHASE_SHARE_BITMAP_SQL = C.with_silver("""
, per_order AS (
  SELECT orderID, count(DISTINCT productID) FILTER (WHERE productID IN (12, 49)) AS found
  FROM silver WHERE year(orderDate) * 100 + month(orderDate) BETWEEN 202405 AND 202405 GROUP BY orderID)
SELECT count(*) FILTER (WHERE found = 2) AS matched_orders, count(*) AS total_orders,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE found = 2) / count(*) END AS share_pct
FROM per_order""")


def next_purchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Which product customers go on to buy after another one."""
    return U.next_purchase_pairs(line_keys(spark, root))


def customer_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Products that each customer has not bought yet, learned from all customers."""
    return U.customer_recommendations(line_keys(spark, root), k)


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by month, category and city with every subtotal."""
    return P.sales_cube(silver(spark, root), read_table(spark, root, "products"), read_table(spark, root, "shoppers"))


def reconcile_loads(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals of every batch, and its lines as invalid, superseded or kept."""
    return P.reconcile_loads(order_lines(spark, root), silver(spark, root), read_table(spark, root, "file_arrivals"))


def restated_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each month's sales as known at the end of every month."""
    return P.restated_sales(order_lines(spark, root), read_table(spark, root, "file_arrivals"))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units of every product expected on each day of the coming quarter."""
    return P.demand_forecast(silver(spark, root))
