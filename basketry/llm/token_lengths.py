"""Exact length histogram of encoded documents and what follows from it.

How many tokens a corpus has under any context limit depends only on how many
documents have each length.  Documents are counted by encoded length once; sums
over the histogram then answer totals, quantiles and truncated totals for every
limit without touching the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.encoding import encoder, tokenizer_file
from basketry.llm.shared import read_table, stored

#: Lengths that one task of the suffix sums takes.
_BLOCK = 4096

#: DuckDB statement of the sums over a table ``lengths(n_tokens)`` of encoded lengths.
LENGTH_SUMS_SQL = """
WITH h AS (SELECT n_tokens, count(*) AS documents FROM lengths GROUP BY n_tokens),
     s AS (SELECT *, sum(documents) OVER up AS within_limit, sum(n_tokens * documents) OVER up AS whole,
                  sum(documents) OVER () AS n, sum(n_tokens * documents) OVER () AS total
           FROM h WINDOW up AS (ORDER BY n_tokens))
SELECT n_tokens, documents, n - within_limit AS longer_documents, total - whole AS longer_tokens,
       whole + n_tokens * (n - within_limit) AS truncated_tokens,
       total - whole - n_tokens * (n - within_limit) AS lost_tokens, within_limit / n AS quantile
FROM s
"""


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens of each text, in the column n_tokens; null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            counts = [len(x) for x in encode(x.as_py() for x in batch.column(0))]
            yield pa.record_batch({"n_tokens": pa.array(counts, pa.int64())})

    return docs.select("text").mapInArrow(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Documents per encoded length: at most one row for each length there is."""
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """For every length L in the histogram, what a context limit of L tokens means.

    longer_documents and longer_tokens are suffix sums over the lengths above L;
    truncated_tokens is what stays when each text is cut at L, lost_tokens what
    goes, and quantile the share of documents of at most L tokens.  Limits between
    two lengths follow from the next smaller one: ``truncated_tokens + (limit - L) *
    longer_documents``.  An empty histogram gives no rows.
    """
    blocks = histogram.withColumns({"tokens": F.col("n_tokens") * F.col("documents"),
                                    "block": F.floor(F.col("n_tokens") / _BLOCK)})
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    later = (blocks.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
             .select("block", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_later") for c in "dt"],
                     *[F.sum(c).over(Window.partitionBy()).alias(f"{c}_all") for c in "dt"]))
    inside = (Window.partitionBy("block").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))

    def suffix(column: str, later: str):
        return F.coalesce(F.sum(column).over(inside), F.lit(0)) + F.col(later)

    limit, longer = F.col("n_tokens"), F.col("longer_documents")
    return (blocks.join(F.broadcast(later), "block")
            .withColumns({"longer_documents": suffix("documents", "d_later"),
                          "longer_tokens": suffix("tokens", "t_later")})
            .select("n_tokens", "documents", "longer_documents", "longer_tokens",
                    (F.col("t_all") - F.col("longer_tokens") + limit * longer).alias("truncated_tokens"),
                    (F.col("longer_tokens") - limit * longer).alias("lost_tokens"),
                    ((F.col("d_all") - longer) / F.col("d_all")).alias("quantile")))


def document_length_totals(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Limit totals over the encoded lengths of all documents."""
    lengths = token_lengths(read_table(spark, root, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return limit_totals(stored(length_histogram(lengths), "length-histogram"))
