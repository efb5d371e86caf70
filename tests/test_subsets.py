from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketry.functions.subsets import expand_subsets


def brute(items, lo, hi):
    hi = len(items) if hi is None else hi
    return sorted(tuple(c) for k in range(max(lo, 1), hi + 1) for c in combinations(items, k))


@pytest.mark.parametrize("lo,hi", [(1, None), (2, None), (4, None), (2, 6), (1, 1), (3, 3), (2, 2), (5, 4)])
def test_subsets_equal_brute_force(spark, lo, hi):
    # Made-up baskets, including an empty one and a wide one.
    baskets = [[], [7], [1, 2], [3, 5, 9], list(range(10, 22)), [2, 4, 6, 8, 10]]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "k int, items array<int>")
    got = expand_subsets(df, "items", "s", lo, hi).groupBy("k").agg(F.collect_list("s").alias("ss")).collect()
    by_key = {r["k"]: sorted(tuple(x) for x in r["ss"]) for r in got}
    for i, b in enumerate(baskets):
        assert by_key.get(i, []) == brute(b, lo, hi)


def test_string_items_keep_order(spark):
    df = spark.createDataFrame([(["A", "B", "C"],)], "items array<string>")
    got = sorted(tuple(r["s"]) for r in expand_subsets(df, "items", "s", 2, None).collect())
    assert got == [("A", "B"), ("A", "B", "C"), ("A", "C"), ("B", "C")]
