from pyspark.sql import functions as F

from basketry.functions.orders import yyyymm
from basketry.plans import mining, retail
from basketry.plans.common import silver


def test_customer_estimates_within_five_percent(spark, odd):
    est = {r["yyyymm"]: r["customers_est"] for r in retail.approx_distinct_customers_by_month(spark, odd).collect()}
    exact = {r[0]: r[1] for r in silver(spark, odd).groupBy(yyyymm(F.col("orderDate")))
             .agg(F.countDistinct("customerID")).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n, (month, est[month], n)


def test_pattern_size_stats_summarise_patterns(spark, small):
    patterns = mining.frequent_patterns(spark, small, 0.01)
    stats = {r["itemset_size"]: (r["pattern_count"], r["max_support"]) for r in
             mining.pattern_size_stats(spark, small, 0.01).collect()}
    expected = {r[0]: (r[1], r[2]) for r in patterns.groupBy("itemset_size")
                .agg(F.count("*"), F.max("support_count")).collect()}
    assert stats == expected


def test_top_rule_labels_follow_lift(spark, small):
    rows = mining.top_rules(spark, small, 50, 0.004, 0.2).collect()
    assert rows
    for r in rows:
        if r["relationship_type"] == "Positive correlation":
            assert r["lift"] > 1 - 1e-12
        elif r["relationship_type"] == "Negative correlation":
            assert r["lift"] < 1 + 1e-12
    keys = [(-r["confidence"], -r["lift"], r["antecedent"], r["consequent"]) for r in rows]
    assert keys == sorted(keys)
