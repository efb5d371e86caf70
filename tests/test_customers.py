import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.operators import customers, rules
from basketry.plans import mining, retail

from tests.conftest import data_root
from tests.oracle import duck

LINES = "customerID string, productID int, orderDate date, quantity int"


def test_purchases_of_one_day_have_no_order(spark):
    day = [dt.date(2024, 5, d) for d in (1, 2, 3)]
    # Made-up customers: one buys 1 and 2 together and 1 again later, one buys 2 after 1.
    rows = [("a", 1, day[0], 1), ("a", 2, day[0], 1), ("a", 1, day[2], 1), ("", 1, day[0], 1), ("", 2, day[1], 1), ("c", 9, day[0], 1)]
    got = sorted(tuple(r) for r in customers.next_purchase_pairs(spark.createDataFrame(rows, LINES)).collect())
    assert got == [(1, 1, 1, 1 / 3, 0.5), (1, 2, 1, 1 / 3, 0.5), (2, 1, 1, 1 / 3, 0.5)]


def test_loads_add_up(spark, small):
    rows = retail.reconcile_loads(spark, small)
    assert rows.where("line_count != invalid_count + superseded_count + kept_count").isEmpty()
    kept, lines = rows.agg(F.sum("kept_count"), F.sum("line_count")).first()
    assert kept == retail.silver_lines(spark, small).count()
    assert lines == spark.read.parquet(f"{small}/order_lines.parquet").count()


BOUGHT = """
WITH s AS (SELECT DISTINCT try_cast(replace(orderID, 'ORD-', '') AS INT) AS o, customerID, productID, orderdate AS d FROM order_lines
           WHERE quantity > 0 AND salesamount >= 0 AND productName IS NOT NULL AND o IS NOT NULL),
b AS (SELECT DISTINCT customerID, productID FROM s WHERE d < DATE '2025-04-01' AND customerID IS NOT NULL AND productID IS NOT NULL)"""


def test_recommendations_are_new_and_hit(spark):
    root = data_root("sf0.01")
    got = retail.customer_recommendations(spark, root).toPandas()
    _, rows = duck(root, BOUGHT + "SELECT customerID, productID FROM b")
    bought = set(rows)
    later = set(duck(root, BOUGHT + "SELECT customerID, productID FROM s WHERE d >= DATE '2025-04-01'")[1])
    products = duck(root, BOUGHT + "SELECT productID FROM b GROUP BY 1 ORDER BY count(*) DESC, 1")[1]
    products = [p for p, in products]
    assert set(got.customerID) == {c for c, _ in bought}
    offers = {c: g.sort_values("rank") for c, g in got.groupby("customerID")}
    for g in offers.values():
        assert list(g["rank"]) == list(range(1, 11)) and g.productID.is_unique and g.score.is_monotonic_decreasing
    pairs = set(zip(got.customerID, got.productID))
    assert not pairs & bought
    baseline = 0
    for customer in offers:
        popular = (p for p in products if (customer, p) not in bought)
        baseline += sum((customer, next(popular)) in later for _ in range(10))
    assert baseline >= 100 and len(pairs & later) >= 0.7 * baseline


def test_recommendations_do_not_look_ahead(spark):
    # Made-up purchases of a small catalogue.
    past = [(f"c{i % 7}", i % 5 + i // 11, dt.date(2025, 3, 1), 1) for i in range(40)]
    future = [("c1", 3, dt.date(2025, 4, 1), 1), ("new", 99, dt.date(2025, 5, 1), 1)]
    found = [sorted(tuple(r) for r in customers.customer_recommendations(spark.createDataFrame(rows, LINES), k=3).collect())
             for rows in (past, past + future)]
    assert found[0] == found[1] and found[0]


def test_rules_are_held_against_later_baskets(spark):
    found = spark.createDataFrame([([1], [2], 0.9, 1.1), ([1, 2], [3], 0.8, 1.2), ([7], [1], 0.7, 1.3)],
                                  "antecedent array<int>, consequent array<int>, confidence double, lift double")
    later = spark.createDataFrame([([1, 2],), ([1, 2],), ([1, 3],), ([2, 3],), ([1, 2, 3],)], "items array<int>")
    got = {tuple(r["antecedent"]): tuple(r)[4:] for r in rules.backtest(found, later).collect()}
    assert got == {(1,): (4, 0.75, pytest.approx(0.75 / 0.8)), (1, 2): (3, pytest.approx(1 / 3), pytest.approx(1 / 3 / 0.6)), (7,): (0, None, None)}


def test_backtest_lists_the_rules_of_earlier_orders(spark, small):
    got = mining.rule_backtest(spark, small, min_support=0.004, min_confidence=0.2)
    known = mining.association_rules(spark, small, 0.004, 0.2, first=202301, last=202503)
    columns = ["antecedent", "consequent", "confidence", "lift"]
    assert got.select(columns).exceptAll(known.select(columns)).isEmpty() and got.count() == known.count() > 0
