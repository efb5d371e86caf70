"""Mining jobs: item support, prefix paths, itemsets, patterns and rules.

Retail jobs treat orders as transactions and products as items over the
valid lines, all or those of a month range (``first`` to ``last``, YYYYMM);
the ``txn_`` jobs do the same over the generic transaction table
(``transaction_id``, ``item_id``, ``timestamp``).  Both run the same
operators from ``basketry.operators.paths`` and ``basketry.operators.rules``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.orders import in_months
from basketry.operators import itemsets as I
from basketry.operators import paths as P
from basketry.operators import rules as R
from basketry.operators.customers import CUTOFF
from basketry.plans.common import line_keys
from basketry.session import checkpoint_root, shuffle_parts
from basketry.sources.files import read_table
from basketry.streaming import tables

_RETAIL = {"tid": "orderID", "item": "productID", "ts": "orderDate"}
_TXN = {"tid": "transaction_id", "item": "item_id", "ts": "timestamp"}


def _named(df: DataFrame, names: dict) -> DataFrame:
    return df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])


def retail_transactions(spark: SparkSession, root: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Orders as transactions of products, from the valid lines of a month range (default all)."""
    return P.as_transactions(line_keys(spark, root, first, last), "orderID", "productID", "orderDate")


def txn_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The generic transaction table as transactions of item codes (compared exactly)."""
    return P.as_transactions(read_table(spark, root, "txn_lines"), "transaction_id", "item_id", "timestamp")


def retail_nodes(spark: SparkSession, root: str, first: int | None = None, last: int | None = None,
                 min_support: float = 0.0) -> DataFrame:
    """Prefix-path nodes of the orders, with the typed ``path_items`` column."""
    return P.nodes(retail_transactions(spark, root, first, last), min_support)


def stored_nodes(spark: SparkSession, table: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Nodes of the table that ``jobs.refresh_paths`` keeps, ready for the path operators.

    A month range keeps the nodes dated in it and reaches the scan.
    """
    nodes = tables.read_current(spark, table)
    if first is not None or last is not None:
        nodes = nodes.where(in_months(F.col("orderDate"), 101 if first is None else first, last))
    nodes = nodes.select(*[F.col(_RETAIL.get(c, c)).alias(c) for c in
                           ("tid", "item", "item_position", "path", "path_depth", "frequency", "ts")])
    return P.with_path_items(nodes)


def _node_cols(df: DataFrame, names: dict) -> DataFrame:
    return _named(df.select("tid", "item", "item_position", "path", "path_depth", "frequency", "ts"), names)


# ---- item support ---------------------------------------------------------

def item_support(spark: SparkSession, root: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Orders containing each product, with the total number of orders."""
    return _named(P.item_support(retail_transactions(spark, root, first, last)), _RETAIL)


def frequent_items(spark: SparkSession, root: str, min_support: float = 0.01, first: int | None = None,
                   last: int | None = None) -> DataFrame:
    """Products in at least ``min_support`` of all orders."""
    return _named(P.frequent_items(P.item_support(retail_transactions(spark, root, first, last)), min_support), _RETAIL)


def top_frequent_items(spark: SparkSession, root: str, k: int = 10, min_support: float = 0.01,
                       first: int | None = None, last: int | None = None) -> DataFrame:
    """The ``k`` most supported products with their support percentage."""
    support = P.item_support(retail_transactions(spark, root, first, last))
    return _named(P.top_frequent_items(P.frequent_items(support, min_support), k), _RETAIL)


def txn_item_support(spark: SparkSession, root: str) -> DataFrame:
    """Transactions containing each item code, with the total number of transactions."""
    return _named(P.item_support(txn_transactions(spark, root)), _TXN)


def txn_frequent_items(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """Item codes in at least ``min_support`` of all transactions."""
    return _named(P.frequent_items(P.item_support(txn_transactions(spark, root)), min_support), _TXN)


def txn_top_frequent_items(spark: SparkSession, root: str, k: int = 10, min_support: float = 0.01) -> DataFrame:
    """The ``k`` most supported item codes with their support percentage."""
    support = P.item_support(txn_transactions(spark, root))
    return _named(P.top_frequent_items(P.frequent_items(support, min_support), k), _TXN)


# ---- prefix paths ---------------------------------------------------------

def prefix_paths(spark: SparkSession, root: str, min_support: float = 0.0, first: int | None = None,
                 last: int | None = None) -> DataFrame:
    """Prefix-path node table of the orders: each product with the order's smaller products."""
    return _node_cols(retail_nodes(spark, root, first, last, min_support), _RETAIL)


def txn_prefix_paths(spark: SparkSession, root: str, min_support: float = 0.0) -> DataFrame:
    """Prefix-path node table of the generic transactions, items in code-point order."""
    return _node_cols(P.nodes(txn_transactions(spark, root), min_support), _TXN)


def path_arrays(spark: SparkSession, root: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Nodes with the path text decoded back into item IDs."""
    nodes = retail_nodes(spark, root, first, last)
    return nodes.select(F.col("tid").alias("orderID"), F.col("item").alias("productID"), "path",
                        P.decode_path(F.col("path"), "int").alias("path_items"))


def suffix_counts(spark: SparkSession, root: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Nodes per product and contiguous suffix of its prefix path."""
    return _named(P.suffix_counts(retail_nodes(spark, root, first, last)), _RETAIL)


def suffix_counts_by_path(spark: SparkSession, root: str, first: int | None = None,
                          last: int | None = None) -> DataFrame:
    """Suffix counts kept apart per full prefix path."""
    return _named(P.suffix_counts_by_path(retail_nodes(spark, root, first, last)), _RETAIL)


def conditional_subsets(spark: SparkSession, root: str, item: int = 49, path: str | None = None,
                        max_size: int | None = None, first: int | None = None, last: int | None = None) -> DataFrame:
    """Every subset of the prefix path of each node of one product."""
    return _named(P.conditional_subsets(retail_nodes(spark, root, first, last), item, path, max_size), _RETAIL)


def conditional_patterns(spark: SparkSession, root: str, min_size: int = 2, max_size: int | None = 5,
                         min_count: int | None = None, max_count: int | None = None, first: int | None = None,
                         last: int | None = None) -> DataFrame:
    """Support of each product with each subset of its prefix paths, within bounds."""
    nodes = retail_nodes(spark, root, first, last)
    return _named(P.conditional_patterns(nodes, min_size, max_size, min_count, max_count), _RETAIL)


def repeated_path_patterns(spark: SparkSession, root: str, min_path_count: int = 2, min_size: int = 4,
                           first: int | None = None, last: int | None = None) -> DataFrame:
    """Subset supports from prefix paths seen in several orders, weighted by them."""
    return _named(P.repeated_path_patterns(retail_nodes(spark, root, first, last), min_path_count, min_size), _RETAIL)


def conditional_item_support(spark: SparkSession, root: str, min_count: int | None = None,
                             max_count: int | None = None, first: int | None = None,
                             last: int | None = None) -> DataFrame:
    """Pair support of each product with each earlier product of its paths."""
    return _named(P.conditional_item_support(retail_nodes(spark, root, first, last), min_count, max_count), _RETAIL)


def annotate_path_items(spark: SparkSession, root: str, min_count: int | None = None, max_count: int | None = None,
                        first: int | None = None, last: int | None = None) -> DataFrame:
    """Every node's path items tagged with the pair's support."""
    return _named(P.annotate_path_items(retail_nodes(spark, root, first, last), min_count, max_count), _RETAIL)


def pruned_paths(spark: SparkSession, root: str, min_count: int = 51, first: int | None = None,
                 last: int | None = None) -> DataFrame:
    """Per product and path: the path items with enough pair support, and a weighted frequency."""
    return _named(P.pruned_paths(retail_nodes(spark, root, first, last), min_count), _RETAIL)


def pruned_patterns(spark: SparkSession, root: str, min_item: int | None = None, max_item: int | None = 300,
                    min_size: int = 4, min_count: int = 2, first: int | None = None,
                    last: int | None = None) -> DataFrame:
    """Long patterns counted after dropping path items outside a pair-support band."""
    nodes = retail_nodes(spark, root, first, last)
    return _named(P.pruned_patterns(nodes, min_item, max_item, min_size, min_count), _RETAIL)


def prefix_tree(spark: SparkSession, root: str, min_support: float = 0.0, first: int | None = None,
                last: int | None = None) -> DataFrame:
    """Prefix tree as rows: node count and depth per product and path."""
    tx = retail_transactions(spark, root, first, last)
    return _named(P.prefix_tree(P.nodes(tx), P.transaction_count(tx), min_support), _RETAIL)


def path_match_count(spark: SparkSession, root: str, anchor: int = 40, min_item: int = 40,
                     pattern: str = "null:.*:20:.*:30:.*", first: int | None = None,
                     last: int | None = None) -> DataFrame:
    """Nodes whose path text matches a pattern, in orders holding an anchor product."""
    tx = retail_transactions(spark, root, first, last)
    return P.path_match_count(P.nodes(tx), tx, anchor, min_item, pattern)


# ---- itemsets, patterns and rules -----------------------------------------

def _by_order(lines: DataFrame) -> DataFrame:
    """The lines with those of an order together, in parts that stay small enough for all their itemsets."""
    return lines.repartition(shuffle_parts(lines.sparkSession), "orderID")


def fact_itemset(spark: SparkSession, root: str, min_size: int = 2, max_size: int = 6) -> DataFrame:
    """Every product subset of size two to six of every order basket, with its hash ID."""
    return I.fact_itemset(_by_order(line_keys(spark, root)), min_size, max_size)


def itemset_support(spark: SparkSession, root: str, ids: Sequence[str] | None = None, first: int | None = None,
                    last: int | None = None, customer: str | None = None) -> DataFrame:
    """Orders per itemset, optionally limited to IDs, months or one customer."""
    return I.itemset_support(I.fact_itemset(_by_order(line_keys(spark, root))), ids, first, last, customer)


def product_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Support, both confidences and lift of every pair bought together."""
    return I.product_pair_affinity(line_keys(spark, root))


def approx_frequent_pairs(spark: SparkSession, root: str, min_share: float = 0.005) -> DataFrame:
    """Pairs bought together in at least ``min_share`` of orders, with their share."""
    return I.frequent_pairs(line_keys(spark, root), min_share)


def _baskets(tx: DataFrame) -> DataFrame:
    """Per-transaction item sets, checkpointed once: FP-growth and the basket total both read them."""
    checkpoint_root(tx.sparkSession)
    return R.baskets(tx).checkpoint(eager=True)


def _patterns(tx: DataFrame, min_support: float, max_size: int | None) -> DataFrame:
    return R.frequent_patterns(R.frequent_itemsets(_baskets(tx), min_support, max_size))


def frequent_patterns(spark: SparkSession, root: str, min_support: float = 0.01, max_size: int | None = None,
                      first: int | None = None, last: int | None = None) -> DataFrame:
    """Frequent product itemsets of two or more items with a stable hash ID."""
    return _patterns(retail_transactions(spark, root, first, last), min_support, max_size)


def txn_frequent_patterns(spark: SparkSession, root: str, min_support: float = 0.01,
                          max_size: int | None = None) -> DataFrame:
    """Frequent item-code itemsets of the generic transactions."""
    return _patterns(txn_transactions(spark, root), min_support, max_size)


def pattern_size_stats(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """Per itemset size: number of frequent patterns, mean and largest support."""
    return R.pattern_size_stats(frequent_patterns(spark, root, min_support))


def _rule_counts(tx: DataFrame, min_support: float, min_confidence: float,
                 basket_rows: DataFrame | None = None) -> DataFrame:
    basket_rows = _baskets(tx) if basket_rows is None else basket_rows
    itemsets = R.frequent_itemsets(basket_rows, min_support)
    return R.rule_counts(itemsets, basket_rows.agg(F.count(F.lit(1))).scalar(), min_confidence)


def association_rules(spark: SparkSession, root: str, min_support: float = 0.01, min_confidence: float = 0.5,
                      first: int | None = None, last: int | None = None) -> DataFrame:
    """Association rules between product sets with support, confidence, lift, conviction."""
    counted = _rule_counts(retail_transactions(spark, root, first, last), min_support, min_confidence)
    return R.with_rule_metrics(counted).select(*R.RULE_COLUMNS)


def rule_backtest(spark: SparkSession, root: str, cutoff: date = CUTOFF, min_support: float = 0.01,
                  min_confidence: float = 0.5) -> DataFrame:
    """Rules mined from the orders before ``cutoff``, and how each held in those from then on."""
    lines = line_keys(spark, root)

    def side(earlier: bool) -> DataFrame:
        dated = F.col("orderDate") < F.lit(cutoff)
        return P.as_transactions(lines.where(dated if earlier else ~dated), "orderID", "productID", "orderDate")

    rules = R.with_rule_metrics(_rule_counts(side(True), min_support, min_confidence))
    return R.backtest(rules, R.baskets(side(False)).select("items"))


def monthly_pair_trend(spark: SparkSession, root: str) -> DataFrame:
    """Month by month support and lift of every pair of products bought together."""
    return I.monthly_pair_trend(line_keys(spark, root))


def txn_association_rules(spark: SparkSession, root: str, min_support: float = 0.01,
                          min_confidence: float = 0.5) -> DataFrame:
    """Association rules between item-code sets of the generic transactions."""
    counted = _rule_counts(txn_transactions(spark, root), min_support, min_confidence)
    return R.with_rule_metrics(counted).select(*R.RULE_COLUMNS)


def top_rules(spark: SparkSession, root: str, k: int = 20, min_support: float = 0.01, min_confidence: float = 0.5,
              first: int | None = None, last: int | None = None) -> DataFrame:
    """The strongest ``k`` rules, labelled by the sign of their correlation."""
    return R.top_rules(_rule_counts(retail_transactions(spark, root, first, last), min_support, min_confidence), k)


def basket_recommendations(spark: SparkSession, root: str, min_support: float = 0.01, min_confidence: float = 0.5,
                           first: int | None = None, last: int | None = None) -> DataFrame:
    """Per order: consequents of the rules its basket triggers, minus what it holds."""
    basket_rows = _baskets(retail_transactions(spark, root, first, last))
    counted = _rule_counts(None, min_support, min_confidence, basket_rows)
    return R.recommendations(basket_rows, counted).withColumnRenamed("tid", "orderID")
