"""What customers buy next, and what to offer them.

Everything here starts from the products of each customer, one row each, however often
they were bought.  Pairs of products are counted within a customer and merged before
they are shuffled, so there are never more than the pairs of the catalogue.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.cleaning import with_silver
from basketry.session import checkpoint_root, shuffle_parts

CUTOFF = _dt.date(2025, 4, 1)


def next_purchase_pairs(lines: DataFrame) -> DataFrame:
    """Ordered product pairs (a, b) that customers buy on different days, with support and confidence.

    A customer buys b after a if the last day with b is later than the first with a.
    These two dates per product therefore decide every pair, a repeat purchase of one
    product included, without comparing single purchases.
    """
    spans = lines.groupBy("customerID", "productID").agg(F.min("orderDate").alias("first_date"),
                                                         F.max("orderDate").alias("last_date"))
    before = spans.select("customerID", F.col("productID").alias("first_product"), "first_date")
    after = spans.select("customerID", F.col("productID").alias("next_product"), "last_date")
    pairs = (before.join(after, "customerID").where("last_date > first_date")
             .groupBy("first_product", "next_product").agg(F.count("*").alias("customer_count")))
    buyers = spans.groupBy(F.col("productID").alias("first_product")).agg(F.count("*").alias("buyers"))
    customers = lines.agg(F.count_distinct("customerID")).scalar()
    return pairs.join(buyers, "first_product").select(
        "first_product", "next_product", "customer_count", (F.col("customer_count") / customers).alias("support"),
        (F.col("customer_count") / F.col("buyers")).alias("confidence"))


def customer_recommendations(lines: DataFrame, k: int = 10, cutoff: _dt.date = CUTOFF, related: int = 50) -> DataFrame:
    """``k`` products for each customer that they have not bought before ``cutoff``, best first.

    A product scores the share of all customers who bought it, plus what the customer's own
    products add: how much more often their buyers bought it, on average.  Each product
    keeps its ``related`` strongest relations.  Popular products fill the list, so it is
    shorter than ``k`` only if fewer products remain.  Later lines are not read.

    The products of a customer come together, in as many parts as the session shuffles
    to.  Their offers, many times as many rows, are added up and ranked where they arise; only
    tables of the catalogue (``related`` rows a product) are sent there.
    """
    checkpoint_root(lines.sparkSession)
    bought = lines.where(F.col("orderDate") < F.lit(cutoff)).select("customerID", "productID").distinct().checkpoint()
    customers = bought.agg(F.count_distinct("customerID")).scalar()
    popular = bought.groupBy("productID").agg(F.count("*").alias("buyers")).checkpoint()  # one row a product
    ranked = popular.select("productID", F.row_number().over(Window.orderBy(F.desc("buyers"), "productID")).alias("place"))

    other = bought.withColumnRenamed("productID", "other")
    both = (bought.join(other.hint("merge"), "customerID").where("productID != other")
            .groupBy("productID", "other").agg(F.count("*").alias("both")))
    shares = popular.select(F.col("productID").alias("other"), (F.col("buyers") / customers).alias("share"))
    gains = both.join(popular, "productID").join(shares, "other").withColumn("gain", F.col("both") / F.col("buyers") - F.col("share"))
    strongest = Window.partitionBy("productID").orderBy(F.desc("gain"), "other")
    gains = gains.where("gain > 0").withColumn("n", F.row_number().over(strongest)).where(F.col("n") <= related)

    # what a product of a customer leads to: itself, which they have, and its related ones; what a place leads to
    leads = (gains.selectExpr("'product' AS kind", "productID AS key", "other", "gain", "false AS has")
             .unionAll(popular.selectExpr("'product'", "productID", "productID", "0D", "true"))
             .unionAll(ranked.selectExpr("'place'", "place", "productID", "0D", "false")).join(shares, "other").checkpoint())
    one = Window.partitionBy("customerID")
    mine = bought.repartition(shuffle_parts(lines.sparkSession), "customerID").select(
        "customerID", "productID", F.count("*").over(one).cast("int").alias("products"),
        F.row_number().over(one.orderBy("productID")).alias("place"))
    # of the first products + k popular ones, at least k are new to the customer
    places = F.when(F.col("place") == 1, F.concat(F.array("place"), F.sequence(F.col("products") + 1, F.col("products") + k))).otherwise(F.array("place"))
    keys = F.array_append(F.transform(places, lambda p: F.struct(F.lit("place").alias("kind"), p.alias("key"))),
                          F.struct(F.lit("product").alias("kind"), F.col("productID").alias("key")))
    offers = (mine.select("customerID", "products", F.inline(keys)).join(F.broadcast(leads), ["kind", "key"])
              .groupBy("customerID", F.col("other").alias("productID"))
              .agg(F.sum("gain").alias("gain"), F.max("has").alias("has"), F.max("products").alias("products"), F.max("share").alias("share"))
              .where("NOT has").withColumn("score", F.round(F.col("share") + F.col("gain") / F.col("products"), 9)))
    best = Window.partitionBy("customerID").orderBy(F.desc("score"), "productID")
    return (offers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("customerID", "rank", "productID", "score"))


# The pairs in DuckDB SQL, comparing single purchases; used by the tests.
NEXT_PURCHASE_PAIRS_SQL = with_silver("""
, pairs AS (SELECT a.productID AS first_product, b.productID AS next_product, count(DISTINCT a.customerID) AS customer_count
            FROM silver a JOIN silver b ON a.customerID = b.customerID AND b.orderDate > a.orderDate GROUP BY 1, 2)
SELECT p.*, p.customer_count / (SELECT count(DISTINCT customerID) FROM silver) AS support,
       p.customer_count / f.buyers AS confidence
FROM pairs p JOIN (SELECT productID, count(DISTINCT customerID) AS buyers FROM silver GROUP BY 1) f
  ON f.productID = p.first_product""")
