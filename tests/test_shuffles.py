"""What moves through the shuffle: tables that grow with the sales move once, and small."""

import datetime as dt

from basketry import session
from basketry.functions.orders import yyyymm
from basketry.operators import cleaning, customers, rules
from basketry.sources.files import clustered_write

RAW = ("orderID string, orderdate date, productID int, productName string, customerID string, quantity int, "
       "salesamount double, batch_id bigint, source_file string")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def raw_lines(spark):
    # Made-up lines: ten orders of three products, a few per month.
    rows = [(f"ORD-{o}", dt.date(2024, 1 + o % 3, 2), p, f"P{p}", f"c{o % 4}", 1, 2.0, 1, "f")
            for o in range(10) for p in range(o % 3, o % 3 + 3)]
    return spark.createDataFrame(rows, RAW)


def test_stored_baskets_are_not_sent_to_every_task(spark):
    # Made-up baskets and one rule.
    stored = spark.createDataFrame([(1, [1, 2]), (2, [1, 3]), (3, [4])], "tid int, items array<int>").checkpoint()
    rule = spark.createDataFrame([([1], [2])], "antecedent array<int>, consequent array<int>")
    got = rules.recommendations(stored, rule)
    assert "Broadcast" not in plan(got)
    assert [tuple(r) for r in got.collect()] == [(2, [2])]


def test_offers_of_a_customer_arise_in_one_place(spark):
    got = customers.customer_recommendations(cleaning.silver_lines(raw_lines(spark)), k=2)
    above, below = plan(got).split("hashpartitioning(customerID")
    assert "Join" in above and "Join" not in below and "hashpartitioning" not in above + below
    assert got.where("rank > 2").isEmpty() and not got.isEmpty()


def test_larger_tables_are_dealt_to_more_parts(spark, tmp_path, monkeypatch):
    raw_lines(spark).write.parquet(str(tmp_path / "lines"))
    stored = spark.read.parquet(str(tmp_path / "lines"))
    want = sorted(map(str, cleaning.silver_lines(stored).collect()))
    assert session.parts_for(stored) == [] == session.parts_for(stored.checkpoint())
    monkeypatch.setattr(session, "PART_BYTES", 100)
    parts, = session.parts_for(stored)
    assert parts > session.shuffle_parts(spark)
    lines = cleaning.silver_lines(stored)
    assert f", {parts})" in plan(lines)
    assert sorted(map(str, lines.collect())) == want


def test_clustered_rows_of_larger_tables_are_dealt_to_more_parts(spark, tmp_path, monkeypatch):
    lines = cleaning.silver_lines(raw_lines(spark)).where("orderDate = '2024-01-02'")
    lines.write.parquet(str(tmp_path / "lines"))
    stored = spark.read.parquet(str(tmp_path / "lines"))
    monkeypatch.setattr(session, "PART_BYTES", 100)
    got = clustered_write(stored, str(tmp_path / "fact"))
    assert len(got.inputFiles()) > session.shuffle_parts(spark)
    assert sorted(map(str, got.drop("yyyymm").collect())) == sorted(map(str, stored.collect()))
