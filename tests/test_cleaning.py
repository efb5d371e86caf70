import datetime as dt

import pytest

from basketry.operators import cleaning as C

RAW = ("orderID string, orderdate date, productID int, productName string, customerID string, quantity int, "
       "salesamount double, batch_id bigint, source_file string")
D = dt.date(2024, 5, 1)


def test_order_text_rules(spark):
    texts = ["ORD-000012", " ORD-12", "ord-12", "ORD-12 ", "12", "ORD-x", "ORD-", "-7", "+8", "ORD-12a",
             "ORD-99999999999", None, "ORD-\t15\n"]
    df = spark.createDataFrame([(t,) for t in texts], "orderID string")
    got = [r[0] for r in C.clean_sales(df).collect()]
    assert got == [12, None, None, 12, 12, None, None, -7, 8, None, None, None, 15]


@pytest.fixture(scope="module")
def raw(spark):
    # Made-up raw lines covering each per-row rule, a replay and a correction.
    rows = [
        ("ORD-1", D, 1, "Tea", "c", 2, 3.0, 1, "f1"),
        ("ORD-1", D, 1, "Tea", "c", 2, 3.0, 1, "f1"),          # exact replay
        ("ORD-1", D, 1, "Tea", "c", 5, 7.5, 4, "f4"),          # later correction wins
        ("ORD-2", D, 2, "Milk", "", 1, 0.0, 2, "f2"),          # empty customer and zero amount are valid
        ("ORD-x", D, 3, "Rice", "c", 1, 1.0, 2, "f2"),
        ("ORD-3", None, 3, "Rice", "c", 1, 1.0, 2, "f2"),
        ("ORD-4", D, None, "Rice", "c", 1, 1.0, 2, "f2"),
        ("ORD-5", D, 3, None, "c", 1, 1.0, 2, "f2"),
        ("ORD-6", D, 3, "Rice", None, 1, 1.0, 2, "f2"),
        ("ORD-7", D, 3, "Rice", "c", None, 1.0, 2, "f2"),
        ("ORD-8", D, 3, "Rice", "c", 1, None, 2, "f2"),
        ("ORD-9", D, 3, "Rice", "c", 0, 1.0, 2, "f2"),
        ("ORD-10", D, 3, "Rice", "c", 1, -1.0, 2, "f2"),
        ("ORD-11", D, 3, "Rice", "c", -1, -1.0, 2, "f2"),
    ]
    return spark.createDataFrame(rows, RAW)


def test_silver_keeps_latest_valid_line(raw):
    got = sorted(tuple(r) for r in C.silver_lines(raw).collect())
    assert got == [(1, D, 1, "Tea", "c", 5, 7.5, 4), (2, D, 2, "Milk", "", 1, 0.0, 2)]


def test_quarantine_reasons_partition_the_input(raw):
    q = C.quarantine_invalid_lines(raw)
    reasons = [r["reason"] for r in q.orderBy("raw_orderID").collect()]
    assert sorted(reasons) == sorted(["bad_order_id", "null_orderDate", "null_productID", "null_productName",
                                      "null_customerID", "null_quantity", "null_salesamount",
                                      "quantity_not_positive", "amount_negative", "quantity_not_positive"])
    valid = C.clean_sales(raw).where(C.valid_line()).count()
    assert q.count() + valid == raw.count()
