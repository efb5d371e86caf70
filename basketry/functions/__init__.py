"""Column expressions shared by the operators."""

from basketry.functions.orders import (clean_order_id, hex_md5, in_months, itemset_key,
                                       month_start, next_month_start, strip_edges, yyyymm)
from basketry.functions.prices import price_bounds
from basketry.functions.subsets import expand_subsets

__all__ = ["clean_order_id", "hex_md5", "in_months", "itemset_key", "month_start",
           "next_month_start", "strip_edges", "yyyymm", "price_bounds", "expand_subsets"]
