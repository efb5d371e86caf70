"""Cleaning of raw order lines into the validated, deduplicated silver table.

Raw order lines (as landed from store files) carry the order number as text,
the date column as ``orderdate`` and all the defects of hand-typed data.
``clean_sales`` fixes the shape row for row; ``silver_lines`` keeps the valid
rows and resolves repeated line keys (exact replays and later corrections)
so that the latest load batch wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.orders import clean_order_id
from basketry.session import parts_for

# The line key of an order line and the seven columns of the line schema.
LINE_KEY = ("orderID", "orderDate", "customerID", "productID")
LINE_COLUMNS = ("orderID", "orderDate", "productID", "productName", "customerID",
                "quantity", "salesamount")
SILVER_COLUMNS = LINE_COLUMNS + ("batch_id",)

# Per-row rules of a valid line, in the order a failure is reported:
# (reason, column, test) where the test is "null", "not_positive" or "negative".
QUARANTINE_REASONS = (
    ("bad_order_id", "orderID", "null"),
    ("null_orderDate", "orderDate", "null"),
    ("null_productID", "productID", "null"),
    ("null_productName", "productName", "null"),
    ("null_customerID", "customerID", "null"),
    ("null_quantity", "quantity", "null"),
    ("null_salesamount", "salesamount", "null"),
    ("quantity_not_positive", "quantity", "not_positive"),
    ("amount_negative", "salesamount", "negative"),
)


def _broken(column: str, test: str) -> Column:
    col = F.col(column)
    if test == "null":
        return col.isNull()
    if test == "not_positive":
        return col <= 0
    return col < 0


def clean_sales(raw: DataFrame) -> DataFrame:
    """Rename ``orderdate`` to ``orderDate`` and parse the order text to an int.

    One output row per input row; a malformed order number becomes null.
    Every other column passes through unchanged and in place.
    """
    cols = []
    for name in raw.columns:
        if name == "orderID":
            cols.append(clean_order_id(F.col("orderID")).alias("orderID"))
        elif name == "orderdate":
            cols.append(F.col("orderdate").alias("orderDate"))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def first_failure() -> Column:
    """The name of the first per-row rule a cleaned line breaks, else null."""
    expr = None
    for reason, column, test in QUARANTINE_REASONS:
        broken = _broken(column, test)
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr


def valid_line(but: str | None = None) -> Column:
    """True for a cleaned line that passes every per-row rule, those on the column ``but`` aside."""
    ok = F.lit(True)
    for _, column, test in QUARANTINE_REASONS:
        if column != but:
            ok = ok & ~F.coalesce(_broken(column, test), F.lit(False))
    return ok


def latest_per_key(df: DataFrame, keys, order_by, meet_by=None, parts=()) -> DataFrame:
    """One row per key value: the row with the greatest ``order_by`` tuple; nulls sort lowest inside it.

    Few rows repeat a key, so they are not merged before the shuffle: each task would have
    to sort its whole part of the input for it.  Rows meet by ``meet_by``, some of the keys
    (default all), and stay together by it for what follows.  ``parts`` may hold the number
    of parts they are dealt to.
    """
    keys = list(keys)
    df = df.repartition(*parts, *(meet_by or keys))
    rest = [c for c in df.columns if c not in keys]
    order_by = list(order_by)
    tail = [c for c in rest if c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + tail]).alias("__w")
    out = df.groupBy(*keys).agg(F.max(packed).alias("__w"))
    return out.select(*[F.col(c) for c in keys], *[F.col("__w." + c).alias(c) for c in order_by + tail]) \
        .select(*df.columns)


def silver_lines(raw: DataFrame) -> DataFrame:
    """Valid, deduplicated order lines: the silver table.

    A line is valid when its order number parses, no line column is null,
    the quantity is positive and the amount is not negative.  Among valid
    lines with the same (orderID, orderDate, customerID, productID) the one of
    the highest batch wins; ties go to the greatest name, then quantity, then
    amount, so exact replays collapse.

    The lines of an order come together, so that baskets and other tables made per order
    need no further shuffle.  A larger table is dealt to more parts, so a task's share stays small.
    """
    return latest_per_key(valid_lines(raw), LINE_KEY, ("batch_id", "productName", "quantity", "salesamount"), ["orderID"],
                          parts_for(raw))


def valid_lines(raw: DataFrame) -> DataFrame:
    """Every valid cleaned line, all versions (before deduplication).

    Rules on stored columns reach the scan.  The parsed order number is tested by an
    ``explode`` of none or one value: a filter would be moved below the projection
    that parses it, and the parser would run twice per row.
    """
    cleaned = clean_sales(raw).select(*SILVER_COLUMNS).where(valid_line(but="orderID"))
    number = F.explode(F.when(F.col("orderID").isNotNull(), F.array("orderID")))
    return cleaned.select(number.alias("orderID"), *SILVER_COLUMNS[1:])


def quarantine_invalid_lines(raw: DataFrame) -> DataFrame:
    """The raw lines that break a per-row rule, tagged with the first broken rule.

    Columns are returned as stored, with the original order text as
    ``raw_orderID``; together with the valid lines they are exactly the input.
    """
    cleaned = clean_sales(raw.withColumn("raw_orderID", F.col("orderID")))
    tagged = cleaned.withColumn("reason", first_failure())
    return tagged.where(F.col("reason").isNotNull()).select(
        "raw_orderID", F.col("orderDate").alias("orderdate"), "productID", "productName",
        "customerID", "quantity", "salesamount", "batch_id", "source_file", "reason")


def upsert_latest(current: DataFrame | None, batch: DataFrame,
                  keys=LINE_KEY, version: str = "batch_id",
                  tie_break=("productName", "quantity", "salesamount", "source_file")) -> DataFrame:
    """Merge a batch of cleaned lines into the current table, latest version winning.

    One row per key value (null keys equal each other): the highest
    ``version``, ties to the greatest ``tie_break`` values with nulls lowest.
    The merge is associative, commutative and idempotent, so merging batches
    one at a time, in any order or twice, equals taking all rows at once.
    """
    rows = batch if current is None else current.unionByName(batch)
    return latest_per_key(rows, keys, (version,) + tuple(tie_break))


# The silver table stated in DuckDB SQL over the raw ``order_lines`` table; the
# tests compare ``silver_lines`` with it and other statements build on it.
SILVER_SQL = r"""
WITH trimmed AS (
  SELECT *, regexp_replace(CASE WHEN starts_with(orderID, 'ORD-') THEN substr(orderID, 5)
                                ELSE orderID END, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS order_text
  FROM order_lines
), cleaned AS (
  SELECT CASE WHEN regexp_full_match(order_text, '[+-]?[0-9]+') THEN TRY_CAST(order_text AS INTEGER) END
           AS orderID,
         orderdate AS orderDate, productID, productName, customerID, quantity, salesamount, batch_id
  FROM trimmed
)
SELECT orderID, orderDate, productID, productName, customerID, quantity, salesamount, batch_id
FROM cleaned
WHERE orderID IS NOT NULL AND orderDate IS NOT NULL AND productID IS NOT NULL
  AND productName IS NOT NULL AND customerID IS NOT NULL AND quantity IS NOT NULL
  AND salesamount IS NOT NULL AND quantity > 0 AND salesamount >= 0
QUALIFY row_number() OVER (PARTITION BY orderID, orderDate, customerID, productID
                           ORDER BY batch_id DESC, productName DESC, quantity DESC, salesamount DESC) = 1
"""


def with_silver(sql: str) -> str:
    """Prefix a DuckDB statement with the silver table as a CTE named ``silver``."""
    return f"WITH silver AS ({SILVER_SQL})\n{sql}"


# The quarantined rows stated in DuckDB SQL, used by the tests.
QUARANTINE_SQL = r"""
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS clean_id
  FROM (SELECT *, regexp_replace(CASE WHEN starts_with(orderID, 'ORD-') THEN substr(orderID, 5) ELSE orderID END,
                                 '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t FROM order_lines))
SELECT orderID AS raw_orderID, orderdate, productID, productName, customerID, quantity, salesamount, batch_id,
       source_file,
       CASE WHEN clean_id IS NULL THEN 'bad_order_id' WHEN orderdate IS NULL THEN 'null_orderDate'
            WHEN productID IS NULL THEN 'null_productID' WHEN productName IS NULL THEN 'null_productName'
            WHEN customerID IS NULL THEN 'null_customerID' WHEN quantity IS NULL THEN 'null_quantity'
            WHEN salesamount IS NULL THEN 'null_salesamount' WHEN quantity <= 0 THEN 'quantity_not_positive'
            WHEN salesamount < 0 THEN 'amount_negative' END AS reason
FROM c
WHERE clean_id IS NULL OR orderdate IS NULL OR productID IS NULL OR productName IS NULL OR customerID IS NULL
   OR quantity IS NULL OR salesamount IS NULL OR quantity <= 0 OR salesamount < 0"""
