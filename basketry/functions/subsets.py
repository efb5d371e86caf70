"""Bounded subset expansion of sorted arrays.

``expand_subsets`` turns each row holding an ascending array into one row per
subset whose size lies in ``[min_size, max_size]``.  The subsets are built one
level at a time with ``explode``: a row either stops (the subset is emitted)
or is extended by one later element.  Every step is a narrow ``Generate`` in
the same stage, and no basket is skipped or truncated however wide it is.
``frequent_subsets`` gives only those subsets that occur often enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import checkpoint_root

_STOP = -1


def expand_subsets(df: DataFrame, items: str, out: str = "subset", min_size: int = 1,
                   max_size: int | None = None) -> DataFrame:
    """One row per input row and non-empty subset of ``items`` within the size range.

    ``items`` must hold distinct elements in the order the subsets should keep
    (ascending for itemsets).  ``max_size=None`` means no upper bound: every
    subset is then produced, by steps over bit masks.  All other
    columns of ``df`` are carried along.
    """
    if min_size < 1:
        min_size = 1
    if max_size is None:
        return _all_subsets(df, items, out, min_size)
    if max_size < min_size:
        return df.withColumn(out, F.array().cast(df.schema[items].dataType)).limit(0)

    elem_type = df.schema[items].dataType
    tmp_last, tmp_done, tmp_pick = "__sub_last", "__sub_done", "__sub_pick"
    cur = (df.withColumn(out, F.array().cast(elem_type))
             .withColumn(tmp_last, F.lit(-1))
             .withColumn(tmp_done, F.lit(False)))
    n = F.size(F.col(items))
    size = F.size(F.col(out))
    for _ in range(max_size):
        can_stop = F.when(size >= min_size, F.array(F.lit(_STOP))).otherwise(F.array().cast("array<int>"))
        can_grow = F.when((size < max_size) & (F.col(tmp_last) + 1 <= n - 1),
                          F.sequence(F.col(tmp_last) + 1, n - 1)).otherwise(F.array().cast("array<int>"))
        options = F.when(F.col(tmp_done), F.array(F.lit(_STOP))).otherwise(F.concat(can_stop, can_grow))
        cur = cur.withColumn(tmp_pick, F.explode(options))
        grow = F.col(tmp_pick) != _STOP
        cur = (cur.withColumn(out, F.when(grow, F.concat(F.col(out), F.array(F.col(items)[F.col(tmp_pick)])))
                              .otherwise(F.col(out)))
                  .withColumn(tmp_last, F.when(grow, F.col(tmp_pick)).otherwise(F.col(tmp_last)))
                  .withColumn(tmp_done, F.col(tmp_done) | ~grow)
                  .drop(tmp_pick))
    # Rows not yet stopped after the last level hold exactly max_size items.
    return cur.where(F.size(F.col(out)) >= min_size).drop(tmp_last, tmp_done)


# Elements that one step decides on: a row holds 2 ** _STEP masks at most.
_STEP = 10


def _all_subsets(df: DataFrame, items: str, out: str, min_size: int) -> DataFrame:
    """Every subset of at least ``min_size`` elements, one row each, via bit masks.

    A mask says which elements of the next ``_STEP`` are in.  One ``explode`` for
    each such run of elements keeps every row small.  The number of rows still
    doubles with each element, as the result does: use ``frequent_subsets`` where
    only subsets that repeat are wanted.
    """
    widest = df.agg(F.max(F.size(items))).first()[0] or 0
    cur = df.withColumn(out, F.array().cast(df.schema[items].dataType))
    tmp = "__sub_mask"
    for start in range(0, widest, _STEP):
        part = F.slice(F.col(items), start + 1, _STEP)
        masks = F.sequence(F.lit(0), F.pow(F.lit(2), F.size(part)).cast("int") - 1)
        cur = cur.withColumn(tmp, F.explode(masks))
        cur = cur.withColumn(out, F.concat(out, F.filter(part, lambda x, i: F.bit_get(F.col(tmp), i) == 1)))
    return cur.where(F.size(out) >= min_size).drop(tmp)


def frequent_subsets(df: DataFrame, key: str, items: str, weight: str, min_size: int, min_count: int) -> DataFrame:
    """Subsets of at least ``min_size`` items whose summed weight reaches ``min_count``: key, subset, support.

    Grows subsets one item at a time within each ``key``.  Support only falls as a
    subset grows, so one that is too rare is dropped with all that it would grow
    into, and a wide row costs no more than its repeated part.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(key, items, weight, F.array().cast(df.schema[items].dataType).alias("subset"), F.lit(-1).alias("last"))
    found, size = None, 0
    while True:
        size += 1
        later = F.when(F.col("last") + 1 < F.size(items), F.sequence(F.col("last") + 1, F.size(items) - 1))
        rows = rows.withColumn("last", F.explode(later))
        rows = rows.withColumn("subset", F.concat("subset", F.array(F.col(items)[F.col("last")])))
        counts = (rows.groupBy(key, "subset").agg(F.sum(weight).cast("bigint").alias("support"))
                  .where(F.col("support") >= F.lit(min_count)).checkpoint())
        if size >= min_size:
            found = counts if found is None else found.unionAll(counts)
        if counts.isEmpty():
            return found if found is not None else counts
        rows = rows.join(counts.select(key, "subset"), [key, "subset"], "left_semi").select(key, items, weight, "subset", "last").checkpoint()
