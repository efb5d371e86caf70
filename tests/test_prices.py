import pytest

from basketry.functions.prices import price_bounds
from basketry.operators import prices as P
from basketry.plans import quotes as Q

from tests.oracle import assert_same

EXAMPLES = [
    (None, None, None), ("", None, None), ("$", None, None), ("0-0", None, None), ("100k", None, None),
    ("free", None, None), ("  ", None, None), ("$$", 100000.0, 200000.0), ("$$$", 200000.0, 500000.0),
    ("₫100–200K", 100000.0, 200000.0), ("₫1–100,000", 1.0, 100000.0), ("50.000", 50000.0, 50000.0),
    ("1.5K", 15000.0, 15000.0), ("0", 0.0, 0.0), ("500K+", 500000.0, 1000000.0), (" 12K ", 12000.0, 12000.0),
    ("12-62K", 12000.0, 62000.0), ("12K+", 12000.0, 512000.0),
]


def test_price_examples(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in EXAMPLES], "price_text string")
    lo, hi = price_bounds(df["price_text"])
    got = [(r[0], r[1], r[2]) for r in df.select("price_text", lo, hi).collect()]
    assert got == EXAMPLES


@pytest.mark.parametrize("job,sql", [(Q.normalize_price_ranges, P.NORMALIZE_PRICE_RANGES_SQL),
                                     (Q.price_range_by_product, P.PRICE_RANGE_BY_PRODUCT_SQL)])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_duckdb(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), root, sql)
