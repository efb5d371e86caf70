"""Plan shape: filters reach the scan, no Python evaluation, no cartesian products."""

import contextlib
import io

import pytest

from basketry.plans import mining, quotes, retail

READ_ONLY_JOBS = [
    retail.clean_sales, retail.validate_sales, retail.null_counts, retail.range_violations, retail.duplicate_keys,
    retail.dependency_violations, retail.table_profile, retail.month_filter, retail.month_line_count,
    retail.monthly_sales, retail.segment_sales, retail.repeat_customers, retail.product_line_counts, retail.product_extremes,
    retail.top_products_by_sales, retail.top_products_by_quantity, retail.daily_sales, retail.unit_prices,
    retail.approx_distinct_customers_by_month, retail.dim_products, retail.dim_date, retail.dim_product_group,
    retail.fact_sales, retail.dim_customer, retail.baskets_by_month, retail.baskets_by_date, retail.basket_bitmaps,
    retail.copurchase_share, retail.copurchase_share_join, retail.copurchase_share_bitmap,
    retail.copurchase_share_baskets, retail.monthly_copurchase_trend,
    mining.item_support, mining.frequent_items, mining.top_frequent_items, mining.prefix_paths, mining.path_arrays,
    mining.suffix_counts, mining.suffix_counts_by_path, mining.conditional_subsets, mining.conditional_patterns,
    mining.repeated_path_patterns, mining.conditional_item_support, mining.annotate_path_items, mining.pruned_paths,
    mining.pruned_patterns, mining.prefix_tree, mining.path_match_count, mining.fact_itemset,
    mining.itemset_support, mining.product_pair_affinity, mining.approx_frequent_pairs,
    mining.txn_item_support, mining.txn_frequent_items, mining.txn_top_frequent_items, mining.txn_prefix_paths,
    quotes.normalize_price_ranges, quotes.price_range_by_product,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_or_cartesian(spark, small, job):
    plan = _plan(job(spark, small))
    assert not [f for f in FORBIDDEN if f in plan], plan


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_month_filter_reaches_the_scan(spark, small):
    plan = _formatted(retail.month_line_count(spark, small, 202405))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(orderdate,2024-05-01)" in plan
    assert "LessThan(orderdate,2024-06-01)" in plan


def test_copurchase_prunes_to_the_period(spark, small):
    plan = _formatted(retail.copurchase_share(spark, small))
    assert "GreaterThanOrEqual(orderdate,2024-05-01)" in plan


def test_projection_is_pruned(spark, small):
    plan = _formatted(retail.product_line_counts(spark, small))
    assert "ReadSchema" in plan and "source_file" not in plan
