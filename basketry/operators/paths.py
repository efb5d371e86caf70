"""Item support and prefix-path mining over any transaction table.

A transaction table here has three columns: ``tid`` (the transaction),
``item`` (an orderable item code, null items ignored) and ``ts`` (its time).
``as_transactions`` maps a table onto them; results use the same names and
the jobs rename them for their tables.

The *prefix path* of an item in a transaction is the list of the
transaction's smaller items in ascending order; a *node* is one
(transaction, item, path) row.  Node analyses first count equal
(item, path) pairs, so a popular path is expanded once with a weight rather
than once per transaction: the shuffle then carries one row per distinct
path and per task, however skewed the paths are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.subsets import expand_subsets, frequent_subsets

ROOT = "null"
SEP = ":"


def as_transactions(df: DataFrame, tid: str, item: str, ts: str) -> DataFrame:
    """Select and rename a table's transaction, item and time columns."""
    return df.select(F.col(tid).alias("tid"), F.col(item).alias("item"), F.col(ts).alias("ts"))


def transaction_count(tx: DataFrame) -> Column:
    """Number of distinct transactions, as a scalar subquery column."""
    return tx.agg(F.countDistinct("tid")).scalar()


def item_support(tx: DataFrame) -> DataFrame:
    """Per item: transactions containing it and the total number of transactions."""
    pairs = tx.where(F.col("item").isNotNull()).select("tid", "item").distinct()
    return (pairs.groupBy("item").agg(F.count(F.lit(1)).alias("support_count"))
            .withColumn("total_transactions", transaction_count(tx)))


def frequent_items(support: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Items whose share of transactions is at least ``min_support``."""
    ratio = F.col("support_count") / F.col("total_transactions")
    return (support.withColumn("support_ratio", ratio.cast("double"))
            .where(F.col("support_ratio") >= F.lit(float(min_support)))
            .withColumn("min_support_threshold", F.lit(float(min_support))))


def top_frequent_items(frequent: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most supported items (ties by item) with rank and percentage."""
    order = [F.col("support_count").desc(), F.col("item").asc()]
    top = frequent.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "item",
                      "support_count", "support_ratio",
                      (F.col("support_ratio") * 100.0).alias("support_percentage"))


def path_text(items: Column) -> Column:
    """``null`` followed by ``:item`` for each element."""
    return F.array_join(F.concat(F.array(F.lit(ROOT)), F.transform(items, lambda x: x.cast("string"))), SEP)


def decode_path(path: Column, item_type: str = "int") -> Column:
    """Items of a stored path text, root removed; an empty array for the root alone."""
    parts = F.split(path, SEP)
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
                       lambda x: x.cast(item_type))


def nodes(tx: DataFrame, min_support: float = 0.0) -> DataFrame:
    """Prefix-path node rows of a transaction table.

    Items kept are those of ``frequent_items`` at ``min_support`` (all when it
    is 0).  Per transaction the distinct kept items, ascending, get
    positions 1, 2, ...; each node carries its path text, depth, frequency 1,
    the earliest time of the transaction's rows and the path as a typed
    array (``path_items``) for the analyses below.
    """
    rows = tx
    keep = F.col("item").isNotNull()
    if min_support > 0:
        frequent = frequent_items(item_support(tx), min_support).select("item", F.lit(True).alias("__keep"))
        rows = tx.join(frequent, "item", "left")
        keep = keep & F.col("__keep").isNotNull()
    baskets = rows.groupBy("tid").agg(F.sort_array(F.collect_set(F.when(keep, F.col("item")))).alias("items"),
                                      F.min("ts").alias("ts"))
    exploded = baskets.select("tid", "ts", "items", F.posexplode("items").alias("pos", "item"))
    path_items = F.slice(F.col("items"), 1, F.col("pos"))
    return exploded.select(
        "tid", "item", (F.col("pos") + 1).cast("int").alias("item_position"),
        path_text(path_items).alias("path"), (F.col("pos") + 1).cast("int").alias("path_depth"),
        F.lit(1).alias("frequency"), "ts", path_items.alias("path_items"))


def with_path_items(stored: DataFrame, item_type: str = "int") -> DataFrame:
    """Add ``path_items`` to a node table read back from storage."""
    if "path_items" in stored.columns:
        return stored
    return stored.withColumn("path_items", decode_path(F.col("path"), item_type))


def path_weights(node_rows: DataFrame, *extra: str) -> DataFrame:
    """Number of nodes per distinct (item, path), the unit every analysis expands."""
    return node_rows.groupBy("item", "path_items", *extra).agg(F.count(F.lit(1)).alias("w"))


def suffix_counts(node_rows: DataFrame) -> DataFrame:
    """Nodes per (item, contiguous suffix of the path); empty paths contribute nothing."""
    pw = path_weights(node_rows).where(F.size("path_items") >= 1)
    j = F.explode(F.sequence(F.lit(1), F.size("path_items"))).alias("j")
    sfx = pw.select("item", "path_items", "w", j)
    sfx = sfx.select("item", F.expr("slice(path_items, j, size(path_items) - j + 1)").alias("suffix"), "w")
    return sfx.groupBy("item", "suffix").agg(F.sum("w").cast("bigint").alias("node_count"))


def suffix_counts_by_path(node_rows: DataFrame) -> DataFrame:
    """Suffix counts kept apart per full path: nodes per (item, path, suffix)."""
    pw = path_weights(node_rows, "path").where(F.size("path_items") >= 1)
    j = F.explode(F.sequence(F.lit(1), F.size("path_items"))).alias("j")
    sfx = pw.select("item", "path", "path_items", "w", j)
    return sfx.select("item", "path", F.expr("slice(path_items, j, size(path_items) - j + 1)").alias("suffix"),
                      F.col("w").cast("bigint").alias("node_count"))


def conditional_subsets(node_rows: DataFrame, item, path: str | None = None,
                        max_size: int | None = None) -> DataFrame:
    """Every non-empty subset (up to ``max_size``) of the path of each node of one item."""
    chosen = node_rows.where(F.col("item") == F.lit(item))
    if path is not None:
        chosen = chosen.where(F.col("path") == F.lit(path))
    chosen = chosen.select("tid", "item", "path", "path_items")
    return expand_subsets(chosen, "path_items", "subset", 1, max_size).select("tid", "item", "path", "subset")


def _bounded(df: DataFrame, col: str, lo, hi) -> DataFrame:
    if lo is not None:
        df = df.where(F.col(col) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(col) <= F.lit(hi))
    return df


def conditional_patterns(node_rows: DataFrame, min_size: int = 2, max_size: int | None = 5,
                         min_count: int | None = None, max_count: int | None = None) -> DataFrame:
    """Support of each item with each subset of its paths (sizes in range), within count bounds.

    The count of (item, S) equals the number of transactions containing S
    and the item, because each transaction has one node per item.
    """
    pw = path_weights(node_rows)
    subs = expand_subsets(pw, "path_items", "subset", min_size, max_size)
    counted = subs.groupBy("item", "subset").agg(F.sum("w").cast("bigint").alias("support"))
    return _bounded(counted, "support", min_count, max_count)


def repeated_path_patterns(node_rows: DataFrame, min_path_count: int = 2, min_size: int = 4) -> DataFrame:
    """Subset counts from (item, path) pairs seen in at least ``min_path_count`` nodes, weighted by them."""
    pw = path_weights(node_rows).where(F.col("w") >= F.lit(min_path_count))
    pw = pw.where(F.size("path_items") >= F.lit(min_size))
    subs = expand_subsets(pw, "path_items", "subset", min_size, None)
    return subs.groupBy("item", "subset").agg(F.sum("w").cast("bigint").alias("support"))


def pair_counts(node_rows: DataFrame) -> DataFrame:
    """Nodes per (item, earlier path item): the support of the pair."""
    pw = path_weights(node_rows)
    pairs = pw.select("item", F.explode("path_items").alias("path_item"), "w")
    return pairs.groupBy("item", "path_item").agg(F.sum("w").cast("bigint").alias("pair_count"))


def conditional_item_support(node_rows: DataFrame, min_count: int | None = None,
                             max_count: int | None = None) -> DataFrame:
    """Pair support of each item with each earlier item, within optional bounds."""
    return _bounded(pair_counts(node_rows), "pair_count", min_count, max_count)


def annotate_path_items(node_rows: DataFrame, min_count: int | None = None,
                        max_count: int | None = None) -> DataFrame:
    """One row per node and path item, carrying the pair's unfiltered support."""
    counts = pair_counts(node_rows).withColumnRenamed("pair_count", "item_support_count")
    exploded = node_rows.select("tid", "item", "path", F.explode("path_items").alias("path_item"))
    joined = exploded.join(counts, ["item", "path_item"])
    return _bounded(joined, "item_support_count", min_count, max_count) \
        .select("tid", "item", "path", "path_item", "item_support_count")


def pruned_paths(node_rows: DataFrame, min_count: int = 51) -> DataFrame:
    """Per (item, path): the path items whose pair support reaches ``min_count``.

    ``path_frequency`` is the number of nodes with that (item, path) times
    the number of kept items; pairs with no kept item are absent.
    """
    counts = pair_counts(node_rows).where(F.col("pair_count") >= F.lit(min_count))
    pw = path_weights(node_rows, "path")
    exploded = pw.select("item", "path", "w", F.explode("path_items").alias("path_item"))
    kept = exploded.join(counts, ["item", "path_item"])
    per = kept.groupBy("item", "path").agg(F.sort_array(F.collect_set("path_item")).alias("kept_items"),
                                           F.max("w").alias("w"))
    return per.select("item", "path", "kept_items",
                      (F.col("w") * F.size("kept_items")).cast("bigint").alias("path_frequency"))


def pruned_patterns(node_rows: DataFrame, min_item: int | None = None, max_item: int | None = 300,
                    min_size: int = 4, min_count: int = 2) -> DataFrame:
    """Long patterns counted after dropping path items whose pair support is outside a band.

    For each node only the path items whose pair support with the node's
    item lies in ``[min_item, max_item]`` are kept; every subset of at least
    ``min_size`` kept items counts once for (item, subset).  Rows with a
    support of at least ``min_count`` are returned, highest support first.
    """
    counts = _bounded(pair_counts(node_rows), "pair_count", min_item, max_item).select("item", "path_item")
    pw = path_weights(node_rows)
    exploded = pw.select("item", "path_items", "w", F.explode("path_items").alias("path_item"))
    kept = exploded.join(counts, ["item", "path_item"])
    per_path = kept.groupBy("item", "path_items").agg(F.sort_array(F.collect_list("path_item")).alias("kept"),
                                                      F.max("w").alias("w"))
    per_kept = (per_path.where(F.size("kept") >= F.lit(min_size))
                .groupBy("item", "kept").agg(F.sum("w").alias("w")))
    return (frequent_subsets(per_kept, "item", "kept", "w", min_size, min_count)
            .orderBy(F.col("support").desc(), F.col("item").asc(), F.col("subset").asc()))


def prefix_tree(node_rows: DataFrame, transactions: Column, min_support: float = 0.0) -> DataFrame:
    """Per (item, path): node count and depth, keeping counts of at least ``min_support * N``."""
    tree = node_rows.groupBy("item", "path").agg(F.sum("frequency").cast("bigint").alias("support_count"),
                                                 F.max("path_depth").cast("int").alias("path_depth"))
    return tree.where(F.col("support_count") >= transactions * F.lit(float(min_support)))


def path_match_count(node_rows: DataFrame, tx: DataFrame, anchor=40, min_item=40,
                     pattern: str = "null:.*:20:.*:30:.*") -> DataFrame:
    """Distinct nodes with item >= ``min_item`` whose path text matches ``pattern``,
    within transactions holding ``anchor``."""
    anchored = tx.where(F.col("item") == F.lit(anchor)).select("tid").distinct()
    hits = (node_rows.where((F.col("item") >= F.lit(min_item)) & F.col("path").rlike(pattern))
            .join(anchored, "tid", "left_semi").select("tid", "path", "item").distinct())
    return hits.agg(F.count(F.lit(1)).alias("node_count"))


# DuckDB statements over the silver lines (orders as transactions), used by the tests.
_NODES_SQL = """
, b AS (SELECT orderID, list_sort(list(DISTINCT productID)) AS items, min(orderDate) AS orderDate
        FROM silver GROUP BY orderID)
, nodes AS (
  SELECT orderID, items[pos] AS productID, CAST(pos AS INTEGER) AS item_position,
         array_to_string(list_concat(['null'], CAST(items[1:pos - 1] AS VARCHAR[])), ':') AS path,
         CAST(pos AS INTEGER) AS path_depth, 1 AS frequency, orderDate, items[1:pos - 1] AS path_items
  FROM (SELECT *, unnest(range(1, len(items) + 1)) AS pos FROM b))"""


def _over_nodes(sql: str) -> str:
    from basketry.operators.cleaning import with_silver
    return with_silver(_NODES_SQL + sql)


ITEM_SUPPORT_SQL = _over_nodes("""
SELECT productID, count(*) AS support_count, (SELECT count(DISTINCT orderID) FROM silver) AS total_transactions
FROM nodes GROUP BY productID""")
PREFIX_PATHS_SQL = _over_nodes("""
SELECT orderID, productID, item_position, path, path_depth, frequency, orderDate FROM nodes""")
PATH_ARRAYS_SQL = _over_nodes("SELECT orderID, productID, path, path_items FROM nodes")
SUFFIX_COUNTS_SQL = _over_nodes("""
SELECT productID, path_items[j:] AS suffix, count(*) AS node_count
FROM (SELECT *, unnest(range(1, len(path_items) + 1)) AS j FROM nodes) GROUP BY 1, 2""")
SUFFIX_COUNTS_BY_PATH_SQL = _over_nodes("""
SELECT productID, path, path_items[j:] AS suffix, count(*) AS node_count
FROM (SELECT *, unnest(range(1, len(path_items) + 1)) AS j FROM nodes) GROUP BY 1, 2, 3""")
CONDITIONAL_ITEM_SUPPORT_SQL = _over_nodes("""
SELECT productID, path_item, count(*) AS pair_count
FROM (SELECT productID, unnest(path_items) AS path_item FROM nodes) GROUP BY 1, 2""")
ANNOTATE_PATH_ITEMS_SQL = _over_nodes("""
, x AS (SELECT orderID, productID, path, unnest(path_items) AS path_item FROM nodes)
, c AS (SELECT productID, path_item, count(*) AS item_support_count FROM x GROUP BY 1, 2)
SELECT x.orderID, x.productID, x.path, x.path_item, c.item_support_count FROM x JOIN c USING (productID, path_item)""")
PRUNED_PATHS_SQL = _over_nodes("""
, x AS (SELECT productID, path, unnest(path_items) AS path_item FROM nodes)
, c AS (SELECT productID, path_item, count(*) AS pair_count FROM x GROUP BY 1, 2)
, occ AS (SELECT productID, path, count(*) AS occurrences FROM nodes GROUP BY 1, 2)
, kept AS (SELECT DISTINCT x.productID, x.path, x.path_item FROM x JOIN c USING (productID, path_item)
           WHERE c.pair_count >= 51)
SELECT k.productID, k.path, list_sort(list(k.path_item)) AS kept_items,
       CAST(any_value(o.occurrences) * count(*) AS BIGINT) AS path_frequency
FROM kept k JOIN occ o USING (productID, path) GROUP BY 1, 2""")
PREFIX_TREE_SQL = _over_nodes("""
SELECT productID, path, count(*) AS support_count, max(path_depth) AS path_depth FROM nodes GROUP BY 1, 2""")
PATH_MATCH_COUNT_SQL = _over_nodes("""
SELECT count(*) AS node_count FROM (
  SELECT DISTINCT orderID, path, productID FROM nodes
  WHERE productID >= 40 AND regexp_matches(path, 'null:.*:20:.*:30:.*')
    AND orderID IN (SELECT orderID FROM silver WHERE productID = 40))""")
FREQUENT_ITEMS_SQL = f"""
SELECT productID, support_count, total_transactions, support_count / total_transactions AS support_ratio,
       0.01 AS min_support_threshold
FROM ({ITEM_SUPPORT_SQL}) WHERE support_count / total_transactions >= 0.01"""
TOP_FREQUENT_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY support_count DESC, productID) AS INTEGER) AS rank, productID, support_count,
       support_ratio, 100.0 * support_ratio AS support_percentage
FROM ({FREQUENT_ITEMS_SQL}) ORDER BY support_count DESC, productID LIMIT 10"""


def _conditional_patterns_sql() -> str:
    from basketry.operators.itemsets import ITEMSET_SUPPORT_SQL
    return f"""
SELECT itemset[len(itemset)] AS productID, itemset[1:len(itemset) - 1] AS subset, support_count AS support
FROM ({ITEMSET_SUPPORT_SQL}) WHERE itemset_size BETWEEN 3 AND 6"""


# The support of an item with a subset of its path is the order count of the
# whole itemset, so sizes 2-5 of subsets are the itemsets of sizes 3-6.
CONDITIONAL_PATTERNS_SQL = _conditional_patterns_sql()

# Generic transactions: items compared exactly, null items ignored.
TXN_ITEM_SUPPORT_SQL = """
SELECT item_id, count(DISTINCT transaction_id) AS support_count,
       (SELECT count(DISTINCT transaction_id) FROM txn_lines) AS total_transactions
FROM txn_lines WHERE item_id IS NOT NULL GROUP BY item_id"""
TXN_FREQUENT_ITEMS_SQL = f"""
SELECT item_id, support_count, total_transactions, support_count / total_transactions AS support_ratio,
       0.01 AS min_support_threshold
FROM ({TXN_ITEM_SUPPORT_SQL}) WHERE support_count / total_transactions >= 0.01"""
TXN_TOP_FREQUENT_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY support_count DESC, item_id) AS INTEGER) AS rank, item_id, support_count,
       support_ratio, 100.0 * support_ratio AS support_percentage
FROM ({TXN_FREQUENT_ITEMS_SQL}) ORDER BY support_count DESC, item_id LIMIT 10"""
TXN_PREFIX_PATHS_SQL = """
WITH b AS (SELECT transaction_id, list_sort(list(DISTINCT item_id) FILTER (WHERE item_id IS NOT NULL)) AS items,
                  min("timestamp") AS ts FROM txn_lines GROUP BY transaction_id)
SELECT transaction_id, items[pos] AS item_id, CAST(pos AS INTEGER) AS item_position,
       array_to_string(list_concat(['null'], items[1:pos - 1]), ':') AS path, CAST(pos AS INTEGER) AS path_depth,
       1 AS frequency, ts AS "timestamp"
FROM (SELECT *, unnest(range(1, len(items) + 1)) AS pos FROM b)"""

# Subsets of a path enumerated by bit masks: mask m keeps the items whose bit is set.
_MASKED = "list_filter(path_items, lambda x, i: ((m >> (i - 1)) & 1) = 1)"
CONDITIONAL_SUBSETS_SQL = _over_nodes(f"""
SELECT orderID, productID, path, {_MASKED} AS subset
FROM (SELECT *, unnest(range(1, (CAST(1 AS BIGINT) << len(path_items)))) AS m
      FROM nodes WHERE productID = 49 AND len(path_items) > 0)""")
REPEATED_PATH_PATTERNS_SQL = _over_nodes(f"""
, pw AS (SELECT productID, path_items, count(*) AS w FROM nodes GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT productID, {_MASKED} AS subset, CAST(sum(w) AS BIGINT) AS support
FROM (SELECT *, unnest(range(1, (CAST(1 AS BIGINT) << len(path_items)))) AS m FROM pw WHERE len(path_items) >= 4)
WHERE bit_count(m) >= 4 GROUP BY 1, 2""")
PRUNED_PATTERNS_SQL = _over_nodes("""
, pairs AS (SELECT productID, unnest(path_items) AS path_item FROM nodes)
, c AS (SELECT productID, path_item, count(*) AS pair_count FROM pairs GROUP BY 1, 2)
, pw AS (SELECT productID, path_items, count(*) AS w FROM nodes GROUP BY 1, 2)
, k AS (SELECT e.productID, e.path_items, any_value(e.w) AS w, list_sort(list(e.path_item)) AS kept
        FROM (SELECT productID, path_items, w, unnest(path_items) AS path_item FROM pw) e
        JOIN c USING (productID, path_item) WHERE c.pair_count <= 300 GROUP BY 1, 2)
SELECT productID, list_filter(kept, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS subset, CAST(sum(w) AS BIGINT) AS support
FROM (SELECT *, unnest(range(1, (CAST(1 AS BIGINT) << len(kept)))) AS m FROM k WHERE len(kept) >= 4)
WHERE bit_count(m) >= 4 GROUP BY 1, 2 HAVING sum(w) >= 2""")
