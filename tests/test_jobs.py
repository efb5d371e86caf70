import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketry.plans import jobs, mining, retail
from basketry.sources import files

from tests.oracle import assert_same


def test_warehouse_rerun_replaces_tables(spark, small, tmp_path):
    out = str(tmp_path / "wh")
    first = {r["table_name"]: r["row_count"] for r in jobs.warehouse_build(spark, small, out).collect()}
    again = {r["table_name"]: r["row_count"] for r in jobs.warehouse_build(spark, small, out).collect()}
    assert set(first) == set(jobs.WAREHOUSE_TABLES)
    assert first == again
    assert any(d.startswith("yyyymm=") for d in os.listdir(os.path.join(out, "fact_sales")))
    assert_same(jobs.warehouse_build(spark, small, out), small, jobs.WAREHOUSE_BUILD_SQL)


def test_clustered_write_drops_stale_months(spark, small, tmp_path):
    out = str(tmp_path / "fact")
    fact = retail.fact_sales(spark, small)
    files.clustered_write(fact, out)
    files.clustered_write(fact.where(F.col("orderDate") < dt.date(2023, 8, 1)), out)
    months = sorted(d for d in os.listdir(out) if d.startswith("yyyymm="))
    assert months == ["yyyymm=202307"]


def test_pattern_mining_job_writes_every_table(spark, small, tmp_path):
    out = str(tmp_path / "mine")
    rules = jobs.pattern_mining_job(spark, small, out, 0.004, 0.2)
    for name in ("frequent_items", "efp_table", "fp_table", "frequent_patterns", "rules"):
        assert os.path.isdir(os.path.join(out, name))
    direct = mining.association_rules(spark, small, 0.004, 0.2)
    assert rules.exceptAll(direct).count() == 0 and direct.exceptAll(rules).count() == 0


HEADER = "orderID,orderdate,productID,productName,customerID,quantity,salesamount"


def _arrive(spark, landing, **files):
    """Put CSV files into the landing folder; returns their arrivals."""
    os.makedirs(os.path.join(landing, "store 1+"), exist_ok=True)
    names = [f"store 1+/{name}.csv" for name in files]
    for name, lines in zip(names, files.values()):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
    return spark.createDataFrame([(n,) for n in names], "file_name string")


def _written(spark, out):
    rows = spark.read.parquet(os.path.join(out, "cleaned_raw", "retails"))
    return sorted(tuple(r) for r in rows.select("orderID", "productID", "productName", "quantity", "salesamount").collect())


def test_etl_writes_clean_input(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Made-up, valid order lines.
    arrivals = _arrive(spark, landing, a=[HEADER, "ORD-000001,2024-09-28,4,Cheese,c-1,3,272.37",
                                          "ORD-000001,2024-09-28,49,Mushrooms,c-1,5,306.45"])
    report = jobs.retail_etl(spark, landing, arrivals, out)
    assert report.count() == 24 and report.where("NOT passed").count() == 0
    want = [(1, 4, "Cheese", 3, 272.37), (1, 49, "Mushrooms", 5, 306.45)]
    assert _written(spark, out) == want
    assert jobs.retail_etl(spark, landing, arrivals.unionAll(arrivals), out).count() == 24
    assert _written(spark, out) == want
    # Another made-up file arrives, and then nothing but it is read.
    more = _arrive(spark, landing, b=[HEADER, "ORD-000002,2024-09-28,4,Cheese,c-1,1,90.0"])
    os.remove(os.path.join(landing, arrivals.first()[0]))
    jobs.retail_etl(spark, landing, arrivals.unionAll(more), out)
    assert _written(spark, out) == [*want, (2, 4, "Cheese", 1, 90.0)]


def test_etl_finds_columns_by_header(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Made-up lines; the second file has its columns in another order, and one more.
    arrivals = _arrive(spark, landing, a=[HEADER, "ORD-1,2024-09-28,4,Cheese,c-1,9,2"], b=[
        "till,salesamount,quantity,orderID,orderdate,productID,customerID,productName",
        '7,2,9,ORD-2,2024-09-28,49,c-1,"Mushrooms, ""fresh""\nand clean"'])
    jobs.retail_etl(spark, landing, arrivals, out)
    assert _written(spark, out) == [(1, 4, "Cheese", 9, 2.0), (2, 49, 'Mushrooms, "fresh"\nand clean', 9, 2.0)]


def test_etl_reports_a_missing_column(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Made-up lines; one file spells a column differently.
    arrivals = _arrive(spark, landing, a=[HEADER, "ORD-1,2024-09-28,4,Cheese,c-1,9,2"],
                       b=[HEADER.replace("productName", "productname"), "ORD-2,2024-09-28,4,Cheese,c-1,9,2"])
    with pytest.raises(jobs.ValidationFailed) as failure:
        jobs.retail_etl(spark, landing, arrivals, out)
    report = {(r["check"], r["column_name"]): r["violations"] for r in failure.value.report.collect()}
    assert len(report) == 24 and report["present", "productName"] == 1 and report["nulls", "productName"] == 2
    assert not os.path.exists(os.path.join(out, "cleaned_raw"))


def test_etl_rejects_invalid_input(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Made-up lines with a malformed order number and a negative amount.
    arrivals = _arrive(spark, landing, a=[HEADER, "ORD-x,2024-09-28,4,Cheese,c-1,3,272.37",
                                          "ORD-000002,2024-09-28,49,Mushrooms,c-1,5,-1.0"])
    with pytest.raises(jobs.ValidationFailed) as failure:
        jobs.retail_etl(spark, landing, arrivals, out)
    report = {(r["check"], r["column_name"]): r["violations"] for r in failure.value.report.collect()}
    assert report[("nulls", "orderID")] == 1 and report[("amount_non_negative", "salesamount")] == 1
    assert not os.path.exists(os.path.join(out, "cleaned_raw"))


def test_etl_fails_without_lines(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    arrivals = _arrive(spark, landing, a=[HEADER])
    with pytest.raises(ValueError):
        jobs.retail_etl(spark, landing, arrivals.limit(0), out)
    with pytest.raises(ValueError):
        jobs.retail_etl(spark, landing, arrivals, out)
