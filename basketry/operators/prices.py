"""Shop price quotes: parse free-text prices and summarise them per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.prices import price_bounds


def normalize_price_ranges(quotes: DataFrame, column: str = "price_text") -> DataFrame:
    """Add numeric ``price_min`` and ``price_max`` parsed from a free-text price column."""
    lo, hi = price_bounds(F.col(column))
    return quotes.withColumn("price_min", lo).withColumn("price_max", hi)


def price_range_by_product(quotes: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: quotes, parsed quotes, lowest and highest parsed price, and its catalogue name.

    Quotes are reduced to one row per product before the catalogue is
    joined, so the join carries one row per product.
    """
    parsed = normalize_price_ranges(quotes)
    per = parsed.groupBy("productID").agg(
        F.count(F.lit(1)).alias("quote_count"),
        F.count("price_min").alias("parsed_count"),
        F.min("price_min").alias("low"),
        F.max(F.when(F.col("price_min").isNotNull(), F.col("price_max"))).alias("high"))
    names = products.select("productID", "productName")
    return per.join(names, "productID", "left").select(
        "productID", "productName", "quote_count", "parsed_count", "low", "high")


# DuckDB statements of the same results, used by the tests.
_PARSE_SQL = r"""
WITH q AS (
  SELECT *, regexp_replace(replace(translate(price_text, '₫,.', ''), '–', '-'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS norm
  FROM price_quotes
), p AS (
  SELECT *, CASE WHEN contains(price_text, 'K') THEN 1000.0 ELSE 1.0 END AS mult,
         contains(price_text, '+') AS plus, replace(replace(norm, 'K', ''), '+', '') AS bare FROM q
), v AS (
  SELECT *, regexp_full_match(bare, '[0-9]+-[0-9]+') AS is_range, regexp_full_match(bare, '[0-9]+') AS is_single,
         TRY_CAST(regexp_extract(bare, '^([0-9]+)-([0-9]+)$', 1) AS DOUBLE) AS a,
         TRY_CAST(regexp_extract(bare, '^([0-9]+)-([0-9]+)$', 2) AS DOUBLE) AS b,
         TRY_CAST(regexp_extract(bare, '^([0-9]+)$', 1) AS DOUBLE) AS one FROM p
)
SELECT quote_id, productID, price_text,
  CASE WHEN price_text IS NULL OR price_text = '' THEN NULL
       WHEN norm = '$$' THEN 100000.0 WHEN norm = '$$$' THEN 200000.0
       WHEN is_range AND a = 0 AND b = 0 THEN NULL WHEN is_range THEN a * mult
       WHEN is_single THEN one * mult END AS price_min,
  CASE WHEN price_text IS NULL OR price_text = '' THEN NULL
       WHEN norm = '$$' THEN 200000.0 WHEN norm = '$$$' THEN 500000.0
       WHEN is_range AND a = 0 AND b = 0 THEN NULL WHEN is_range THEN b * mult
       WHEN is_single AND plus THEN one * mult + 500000.0 WHEN is_single THEN one * mult END AS price_max
FROM v"""
NORMALIZE_PRICE_RANGES_SQL = f"SELECT quote_id, price_text, price_min, price_max FROM ({_PARSE_SQL})"
PRICE_RANGE_BY_PRODUCT_SQL = f"""
SELECT q.productID, p.productName, count(*) AS quote_count, count(q.price_min) AS parsed_count,
       min(q.price_min) AS low, max(q.price_max) FILTER (WHERE q.price_min IS NOT NULL) AS high
FROM ({_PARSE_SQL}) q LEFT JOIN products p USING (productID) GROUP BY q.productID, p.productName"""
