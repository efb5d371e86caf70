import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from basketry.functions.subsets import expand_subsets
from basketry.operators import paths as P
from basketry.operators import rules as R
from basketry.plans import jobs, retail
from basketry.plans import mining as M


def test_month_range_counts_only_orders_of_those_months(spark, small):
    lines = retail.silver_lines(spark, small).select("orderID", "orderDate", "productID").collect()
    within = {(r["orderID"], r["productID"]) for r in lines if (2024, 5) <= (r["orderDate"].year, r["orderDate"].month) <= (2024, 6)}
    expected = {p: sum(q == p for _, q in within) for _, p in within}
    got = M.item_support(spark, small, first=202405, last=202406).collect()
    assert expected and {r["productID"]: r["support_count"] for r in got} == expected
    assert {r["total_transactions"] for r in got} == {len({o for o, _ in within})}


def test_stored_nodes_give_the_paths_of_fresh_ones(spark, small, tmp_path):
    jobs.refresh_paths(spark, small, str(tmp_path / "nodes"))
    stored = M.stored_nodes(spark, str(tmp_path / "nodes"))
    fresh = M.retail_nodes(spark, small)
    assert sorted(P.suffix_counts(stored).collect()) == sorted(P.suffix_counts(fresh).collect())
    may = M.stored_nodes(spark, str(tmp_path / "nodes"), 202405)
    assert {(r["ts"].year, r["ts"].month) for r in may.select("ts").distinct().collect()} == {(2024, 5)}
    assert may.count() == fresh.where("year(ts) = 2024 AND month(ts) = 5").count()


# Ten small baskets of letter items, a worked example with known answers.
TEN_BASKETS = ["ABCDE", "ABFG", "BCH", "ACDEIJ", "FH", "ABGK", "CDH", "ABEIJ", "BFGK", "ACH"]


@pytest.fixture(scope="module")
def ten(spark):
    rows = [Row(tid=t + 1, item=ch, ts=None) for t, basket in enumerate(TEN_BASKETS) for ch in basket]
    return spark.createDataFrame(rows, "tid long, item string, ts timestamp_ntz")


def test_ten_basket_item_support(ten):
    got = {r["item"]: (r["support_count"], r["total_transactions"]) for r in P.item_support(ten).collect()}
    assert got == {"A": (6, 10), "B": (6, 10), "C": (5, 10), "D": (3, 10), "E": (3, 10), "F": (3, 10),
                   "G": (3, 10), "H": (4, 10), "I": (2, 10), "J": (2, 10), "K": (2, 10)}


def test_ten_basket_itemsets_and_rules(ten):
    itemsets = R.frequent_itemsets(R.baskets(ten), 0.2)
    sizes = {r["itemset_size"]: r["c"] for r in itemsets.groupBy("itemset_size").agg(F.count("*").alias("c")).collect()}
    assert sizes == {1: 11, 2: 21, 3: 12, 4: 2}
    quads = sorted("".join(r["itemset"]) for r in itemsets.where("itemset_size = 4").collect())
    assert quads == ["ACDE", "AEIJ"]
    counted = R.rule_counts(itemsets, P.transaction_count(ten), 0.5)
    rules = R.with_rule_metrics(counted)
    assert rules.count() == 114
    assert rules.where(F.size("consequent") == 1).count() == 76
    ab = rules.where((F.col("antecedent") == F.array(F.lit("A"))) & (F.col("consequent") == F.array(F.lit("B")))).first()
    assert ab["confidence"] == pytest.approx(2 / 3)
    assert ab["lift"] == pytest.approx(10 / 9)
    assert ab["conviction"] == pytest.approx(1.2)


def test_ten_basket_prefix_nodes(ten):
    nodes = P.nodes(ten).where("tid = 3").orderBy("item_position").collect()
    assert [(r["item"], r["path"], r["path_depth"]) for r in nodes] == [
        ("B", "null", 1), ("C", "null:B", 2), ("H", "null:B:C", 3)]


def test_ten_basket_suffix_and_pairs(ten):
    nodes = P.nodes(ten)
    sfx = P.suffix_counts(nodes)
    assert sfx.agg(F.sum("node_count")).first()[0] == 63
    assert sfx.where("item = 'C' AND suffix = array('A')").first()["node_count"] == 2
    cond = P.conditional_patterns(nodes, 1, None)
    assert cond.where("item = 'C' AND subset = array('A')").first()["support"] == 3
    pairs = {(r["path_item"] + r["item"]): r["pair_count"] for r in P.conditional_item_support(nodes, 3).collect()}
    assert pairs == {"AB": 4, "AC": 3, "AE": 3, "BG": 3, "CD": 3, "CH": 3}


def test_conditional_patterns_equal_itemset_support(spark, small):
    """Support of (subset + item) from paths equals order counts of the whole itemset."""
    cond = M.conditional_patterns(spark, small, 1, 5)
    whole = cond.select(F.array_sort(F.concat("subset", F.array("productID"))).alias("itemset"), "support")
    support = M.itemset_support(spark, small).select("itemset", F.col("support_count").alias("support"))
    assert whole.exceptAll(support).count() == 0
    assert support.exceptAll(whole).count() == 0


def test_fpgrowth_patterns_equal_brute_force(spark, small):
    """Frequent patterns at a low threshold equal itemset support counted per order."""
    n = M.item_support(spark, small).first()["total_transactions"]
    got = M.frequent_patterns(spark, small, 0.004).select("itemset", "support_count")
    brute = (M.itemset_support(spark, small).where(F.col("support_count") >= n * 0.004)
             .select("itemset", "support_count"))
    assert got.where("size(itemset) <= 6").exceptAll(brute).count() == 0
    assert brute.exceptAll(got).count() == 0


def test_rules_and_recommendations(spark, small):
    rules = M.association_rules(spark, small, 0.004, 0.2)
    assert rules.count() > 0
    bad = rules.where((F.col("confidence") < 0.2) | (F.size(F.array_intersect("antecedent", "consequent")) > 0))
    assert bad.count() == 0
    top = M.top_rules(spark, small, 5, 0.004, 0.2).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    recs = M.basket_recommendations(spark, small, 0.004, 0.2)
    assert recs.where(F.size("recommended") == 0).count() == 0


def test_ten_basket_prefix_tree_and_subsets(spark, ten):
    nodes = P.nodes(ten)
    tree = P.prefix_tree(nodes, P.transaction_count(ten), 0.0)
    assert tree.count() == 29
    above_one = {(r["item"], r["path"]): r["support_count"] for r in tree.where("support_count > 1").collect()}
    assert above_one == {("A", "null"): 6, ("B", "null:A"): 4, ("B", "null"): 2, ("C", "null:A"): 2}
    subsets = expand_subsets(R.baskets(ten), "items", "itemset", 2, 6)
    assert subsets.count() == 155
    assert subsets.select("itemset").distinct().count() == 113


def test_ten_basket_share_of_a_and_b(spark, ten):
    baskets = R.baskets(ten)
    both = baskets.where(F.array_contains("items", "A") & F.array_contains("items", "B")).count()
    assert 100.0 * both / baskets.count() == 40.0
