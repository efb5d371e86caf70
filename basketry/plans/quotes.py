"""Jobs over the shop price quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import prices as P
from basketry.sources.files import read_table


def normalize_price_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Numeric minimum and maximum prices parsed from each quote's text."""
    quotes = read_table(spark, root, "price_quotes")
    return P.normalize_price_ranges(quotes).select("quote_id", "price_text", "price_min", "price_max")


def price_range_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Per product: quotes, parsed quotes and the lowest and highest price."""
    return P.price_range_by_product(read_table(spark, root, "price_quotes"), read_table(spark, root, "products"))
