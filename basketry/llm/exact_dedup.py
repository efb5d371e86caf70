"""Exact copies found by polynomial fingerprints that combine.

A text is read as chunks of bytes.  The fingerprint of a chunk is a polynomial in
a fixed base modulo a prime; shifting it by the bytes that follow and adding up
gives the fingerprint of the whole, whichever tasks the chunks were hashed in.
So the longest document costs no task more than a chunk at a time.  Equal
fingerprints only nominate copies: their texts are then compared chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.shared import any_columns, read_table, stored, with_row_key

CHUNK = 1 << 16
PRIME = (1 << 31) - 1
#: Two bases give two independent polynomials, 62 bits together.
BASES = (1_000_003, 998_244_353)

#: DuckDB statement of the report over a table ``documents``.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY coalesce(text, '') ORDER BY doc_id DESC) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def chunk_fingerprint(data: bytes, base: int, prime: int = PRIME) -> int:
    """Polynomial of up to ``CHUNK`` bytes: the first byte has the highest power."""
    powers = _powers(base, prime)
    return int(np.frombuffer(data, np.uint8).astype(np.int64) @ powers[CHUNK - len(data):] % prime)


def combine(left: int, right: int, right_bytes: int, base: int, prime: int = PRIME) -> int:
    """Fingerprint of two texts end to end, from their own."""
    return (left * pow(base, right_bytes, prime) + right) % prime


_POWERS: dict[tuple[int, int], np.ndarray] = {}


def _powers(base: int, prime: int) -> np.ndarray:
    if (base, prime) not in _POWERS:
        powers = [1]
        for _ in range(CHUNK - 1):
            powers.append(powers[-1] * base % prime)
        _POWERS[base, prime] = np.array(powers[::-1], np.int64)
    return _POWERS[base, prime]


def _chunks(text: Column) -> Column:
    """The bytes of a text in pieces of ``CHUNK``; an empty text is one empty piece."""
    data, size = text.cast("binary"), F.octet_length(text)
    last = F.greatest(F.lit(0), F.floor((size - 1) / CHUNK)).cast("int")
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.substring(data, i * CHUNK + 1, F.lit(CHUNK)))


def fingerprints(keyed: DataFrame, prime: int = PRIME) -> DataFrame:
    """One row per row of ``keyed`` (row_key, doc_id, text): its fingerprint and SHA-256.

    The chunk rows need no order and no common task: their shifted fingerprints
    are summed.
    """
    def shifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, after = batch.column("chunk"), batch.column("after").to_pylist()
            sums = [[combine(chunk_fingerprint(x.as_py(), base, prime), 0, n, base, prime)
                     for x, n in zip(data, after)] for base in BASES]
            kept = batch.drop_columns(["chunk", "after"])
            for name, values in zip(("f0", "f1"), sums):
                kept = kept.append_column(name, pa.array(values, pa.int64()))
            yield kept

    text = F.coalesce("text", F.lit(""))
    chunks = (keyed.select("row_key", "doc_id", F.octet_length(text).cast("long").alias("bytes"),
                           F.sha2(text, 256).alias("text_sha256"), F.posexplode(_chunks(text)).alias("n", "chunk"))
              .withColumn("after", F.greatest(F.lit(0), F.col("bytes") - (F.col("n") + 1) * CHUNK)).drop("n"))
    kinds = dict(chunks.drop("chunk", "after").dtypes)
    schema = ", ".join(f"{n} {t}" for n, t in kinds.items()) + ", f0 long, f1 long"
    return (chunks.mapInArrow(shifted, schema).groupBy(*kinds)
            .agg((F.sum("f0") % prime).alias("f0"), (F.sum("f1") % prime).alias("f1")))


def copy_groups(docs: DataFrame, prime: int = PRIME) -> tuple[DataFrame, DataFrame]:
    """``docs`` with row keys, and for each row key its group of equal texts.

    The groups hold row_key, doc_id, keep_id, group_size, kept and text_sha256.
    Null texts count as empty.  The largest doc_id stays; of rows that share it,
    one.  Null ids stay only where a group has no other.
    """
    keyed = with_row_key(docs)
    key = ["f0", "f1", "bytes"]
    prints = stored(fingerprints(keyed, prime), "fingerprints")
    pairs = prints.groupBy(*key).agg(F.min("row_key").alias("first"), F.max("row_key").alias("last"))
    # stored: a join of two plain shuffles is split where one text has very many copies
    pairs = stored(pairs.filter("first != last").drop("last"), "copied")
    members = prints.join(pairs, key).select("row_key", *key, (F.col("row_key") == F.col("first")).alias("is_first"))
    chunks = stored(keyed.select("row_key", "text").join(members.hint("merge"), "row_key")
                    .select(*key, "is_first", F.posexplode(_chunks(F.coalesce("text", F.lit("")))).alias("n", "chunk")),
                    "compared-chunks")
    first = chunks.filter("is_first").select(*key, "n", F.col("chunk").alias("expected"))
    clashes = stored(chunks.filter("NOT is_first").join(first, [*key, "n"]).filter("chunk != expected")
                     .select(*key).distinct(), "clashes")
    if not clashes.isEmpty():  # different texts share a fingerprint: tell them apart by their digests
        clash = clashes.withColumn("clash", F.lit(True))
        prints = prints.join(clash, key, "left")
    else:
        prints = prints.withColumn("clash", F.lit(None).cast("boolean"))
    prints = prints.withColumn("digest", F.when(F.col("clash"), F.col("text_sha256")).otherwise("")).drop("clash")
    key.append("digest")
    groups = stored(prints.groupBy(*key).agg(F.max(F.struct("doc_id", "row_key")).alias("keep"),
                                             F.count("*").alias("group_size")), "groups")
    return keyed, prints.join(groups, key).select(
        "row_key", "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row_key") == F.col("keep.row_key")).alias("kept"), "text_sha256")


@any_columns
def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once, with all their columns."""
    keyed, groups = copy_groups(docs)
    return keyed.join(groups.filter("NOT kept").select("row_key").hint("merge"), "row_key", "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every document, and which one stays."""
    return copy_groups(read_table(spark, root, "documents").select("doc_id", "text"))[1].drop("row_key")
