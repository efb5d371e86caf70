"""Free-text shop price quotes to numeric (min, max) prices.

The rules, applied in order:

* null or empty text gives no price;
* delete the dong sign, commas and dots (dots are thousands separators),
  turn an en dash into a hyphen and trim white space;
* exactly ``$$`` is 100,000..200,000 and ``$$$`` is 200,000..500,000;
* an upper-case ``K`` anywhere multiplies both ends by 1,000; then every ``K``
  and ``+`` is deleted;
* ``a-b`` is a range, except that both ends zero gives no price;
* a single number is both ends; with a ``+`` the maximum is 500,000 higher;
* anything else gives no price.

Everything is a built-in column expression, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.orders import strip_edges

# Symbol-coded price bands: (text, minimum, maximum).
PRICE_BANDS = (("$$", 100000.0, 200000.0), ("$$$", 200000.0, 500000.0))
THOUSAND_MARK = "K"
OPEN_ENDED_MARK = "+"
OPEN_ENDED_SPAN = 500000.0
_RANGE = r"^([0-9]+)-([0-9]+)$"
_SINGLE = r"^([0-9]+)$"


def price_bounds(text: Column) -> tuple[Column, Column]:
    """Return ``(price_min, price_max)`` double columns for a price text column."""
    norm = strip_edges(F.replace(F.translate(text, "₫,.", ""), F.lit("–"), F.lit("-")))
    mult = F.when(text.contains(THOUSAND_MARK), F.lit(1000.0)).otherwise(F.lit(1.0))
    plus = text.contains(OPEN_ENDED_MARK)
    bare = F.translate(norm, THOUSAND_MARK + OPEN_ENDED_MARK, "")

    lo_r = F.regexp_extract(bare, _RANGE, 1).try_cast("double")
    hi_r = F.regexp_extract(bare, _RANGE, 2).try_cast("double")
    one = F.regexp_extract(bare, _SINGLE, 1).try_cast("double")
    is_range = bare.rlike(_RANGE)
    is_single = bare.rlike(_SINGLE)
    zero_range = is_range & (lo_r == 0) & (hi_r == 0)

    lo = hi = None
    for band, band_lo, band_hi in PRICE_BANDS:
        lo = (F.when(norm == band, F.lit(band_lo)) if lo is None
              else lo.when(norm == band, F.lit(band_lo)))
        hi = (F.when(norm == band, F.lit(band_hi)) if hi is None
              else hi.when(norm == band, F.lit(band_hi)))
    empty = text.isNull() | (text == "")
    lo = F.when(empty, F.lit(None)).otherwise(
        lo.when(zero_range, F.lit(None))
          .when(is_range, lo_r * mult)
          .when(is_single, one * mult))
    hi = F.when(empty, F.lit(None)).otherwise(
        hi.when(zero_range, F.lit(None))
          .when(is_range, hi_r * mult)
          .when(is_single & plus, one * mult + OPEN_ENDED_SPAN)
          .when(is_single, one * mult))
    return lo.cast("double"), hi.cast("double")
