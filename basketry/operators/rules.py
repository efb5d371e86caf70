"""Frequent itemsets, association rules and recommendations.

Frequent itemsets come from MLlib's parallel FP-growth, which partitions
conditional transactions by item group across the cluster.  Rules are then
derived with joins: every non-empty proper subset X of a frequent itemset Z
is an antecedent, Y = Z - X its consequent, and the supports of X and Y are
looked up in the itemset table (all subsets of a frequent itemset are
frequent).  Ratios are computed from exact integer counts in one division,
so equal rationals give equal doubles and orderings are stable.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.orders import itemset_key
from basketry.functions.subsets import expand_subsets
from basketry.session import checkpoint_root


def baskets(tx: DataFrame) -> DataFrame:
    """Per transaction: its distinct non-null items, ascending (empty if it has none)."""
    return tx.groupBy("tid").agg(F.sort_array(F.collect_set("item")).alias("items"))


def frequent_itemsets(basket_rows: DataFrame, min_support: float = 0.01,
                      max_size: int | None = None) -> DataFrame:
    """All itemsets (singletons included) in at least ``min_support * N`` baskets.

    ``N`` counts every basket, empty ones included.  Columns: ``itemset``
    (ascending), ``itemset_size`` and ``support_count``.  FP-growth hands back
    its itemsets lazily, so every use would grow the trees again; the result
    is checkpointed once to the session's checkpoint folder instead.
    """
    model = FPGrowth(itemsCol="items", minSupport=float(min_support), minConfidence=1.0).fit(
        basket_rows.select("items"))
    found = model.freqItemsets.select(F.sort_array("items").alias("itemset"),
                                      F.col("freq").cast("bigint").alias("support_count"))
    found = found.withColumn("itemset_size", F.size("itemset").cast("int"))
    if max_size is not None:
        found = found.where(F.col("itemset_size") <= F.lit(max_size))
    checkpoint_root(basket_rows.sparkSession)
    return found.select("itemset", "itemset_size", "support_count").checkpoint(eager=True)


def frequent_patterns(itemsets: DataFrame) -> DataFrame:
    """Frequent itemsets of two or more items with a stable MD5 pattern ID."""
    return itemsets.where(F.col("itemset_size") >= 2).select(
        itemset_key(F.col("itemset")).alias("pattern_id"), "itemset", "itemset_size", "support_count")


def pattern_size_stats(patterns: DataFrame) -> DataFrame:
    """Per itemset size: pattern count, mean and largest support."""
    return patterns.groupBy("itemset_size").agg(F.count(F.lit(1)).alias("pattern_count"),
                                                F.avg("support_count").alias("avg_support"),
                                                F.max("support_count").alias("max_support"))


def rule_counts(itemsets: DataFrame, transactions: Column, min_confidence: float = 0.5) -> DataFrame:
    """Rules X -> Y with the exact counts cz, cx, cy and the basket total n.

    ``itemsets`` must hold every frequent itemset including singletons.
    """
    z = itemsets.where(F.col("itemset_size") >= 2).select(F.col("itemset").alias("z"),
                                                          F.col("support_count").alias("cz"))
    subs = expand_subsets(z, "z", "antecedent", 1, None).where(F.size("antecedent") < F.size("z"))
    subs = subs.withColumn("consequent", F.sort_array(F.array_except("z", "antecedent")))
    sup = itemsets.select("itemset", "support_count")
    cx = sup.select(F.col("itemset").alias("antecedent"), F.col("support_count").alias("cx"))
    cy = sup.select(F.col("itemset").alias("consequent"), F.col("support_count").alias("cy"))
    rules = subs.join(cx, "antecedent").join(cy, "consequent").withColumn("n", transactions)
    return rules.where((F.col("cz") / F.col("cx")) >= F.lit(float(min_confidence)))


def with_rule_metrics(rules: DataFrame) -> DataFrame:
    """Add support, confidence, lift and conviction to counted rules."""
    cz, cx, cy, n = (F.col(c).cast("double") for c in ("cz", "cx", "cy", "n"))  # products outgrow a long
    conviction = F.when(F.col("cz") == F.col("cx"), F.lit(None)).otherwise(
        (n - cy) * cx / (n * (cx - cz)))
    return (rules.withColumn("rule_support", cz / n)
            .withColumn("antecedent_support", cx / n)
            .withColumn("confidence", cz / cx)
            .withColumn("lift", cz * n / (cx * cy))
            .withColumn("conviction", conviction.cast("double")))


RULE_COLUMNS = ("antecedent", "consequent", "rule_support", "antecedent_support", "confidence", "lift",
                "conviction")


def association_rules(itemsets: DataFrame, transactions: Column, min_confidence: float = 0.5) -> DataFrame:
    """Rules between item sets with support, confidence, lift and conviction."""
    return with_rule_metrics(rule_counts(itemsets, transactions, min_confidence)).select(*RULE_COLUMNS)


def top_rules(counted: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` strongest rules, labelled by the sign of their correlation.

    Ordered by confidence, then lift (both descending), then antecedent and
    consequent.  The label compares ``cz * n`` with ``cx * cy`` exactly.
    """
    order = [F.col("confidence").desc(), F.col("lift").desc(), F.col("antecedent").asc(),
             F.col("consequent").asc()]
    top = with_rule_metrics(counted).orderBy(*order).limit(k)
    zn = F.col("cz").cast("decimal(38,0)") * F.col("n").cast("decimal(38,0)")
    xy = F.col("cx").cast("decimal(38,0)") * F.col("cy").cast("decimal(38,0)")
    kind = (F.when(zn > xy, "Positive correlation").when(zn < xy, "Negative correlation")
            .otherwise("Independent"))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "antecedent", "consequent", "confidence", "lift", kind.alias("relationship_type"))


def backtest(rules: DataFrame, later: DataFrame) -> DataFrame:
    """How each rule held in the ``later`` baskets (items): orders with its antecedent, confidence and lift there.

    Equal baskets are counted first, so each is matched once.  Rules are found by the first
    item of their antecedent; those that no later basket holds stay, with null ratios.
    """
    weighed = later.groupBy("items").agg(F.count("*").alias("w"))

    def holds(items: str):
        return F.size(F.array_except(items, "items")) == 0

    def orders_with(sets: DataFrame, items: str, *also: str) -> DataFrame:
        """Baskets that hold the set ``items``, and of these the ones that hold ``also``."""
        keyed = weighed.select("items", "w", F.explode("items").alias("first")).join(
            sets.withColumn("first", F.col(items)[0]), "first").where(holds(items))
        both = [F.sum(F.when(holds(c), F.col("w")).otherwise(0)).alias("both") for c in also]
        return keyed.groupBy(*sets.columns).agg(F.sum("w").alias(f"{items}_orders"), *both)

    found = orders_with(rules.select("antecedent", "consequent"), "antecedent", "consequent")
    wanted = orders_with(rules.select("consequent").distinct(), "consequent")
    total = later.agg(F.count("*")).scalar()
    confidence = F.col("both") / F.col("antecedent_orders")
    return (rules.join(found, ["antecedent", "consequent"], "left").join(wanted, "consequent", "left")
            .select("antecedent", "consequent", "confidence", "lift",
                    F.coalesce("antecedent_orders", F.lit(0)).alias("later_orders"), confidence.alias("later_confidence"),
                    (confidence * total / F.col("consequent_orders")).alias("later_lift")))


def recommendations(basket_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Per basket: consequents of rules whose antecedent it contains, minus its own items.

    Equal baskets are matched once.  Rules are found by the first antecedent item (an
    equi-join) and then checked for full containment, so no basket is paired with
    every rule.  Both joins are merge joins: Spark takes stored baskets for small, by the
    size of the files they came from, and would send all of them through the driver.
    """
    keyed = rules.select(F.col("antecedent")[0].alias("item"), "antecedent", "consequent")
    items = basket_rows.select("items").distinct().select("items", F.explode("items").alias("item"))
    hits = items.join(keyed.hint("merge"), "item").where(F.forall("antecedent", lambda x: F.array_contains(F.col("items"), x)))
    offers = hits.groupBy("items").agg(F.flatten(F.collect_set("consequent")).alias("offers"))
    offers = offers.select("items", F.sort_array(F.array_except("offers", "items")).alias("recommended"))
    return basket_rows.join(offers.where(F.size("recommended") > 0).hint("merge"), "items").select("tid", "recommended")
