"""Shards along a Hilbert curve, so files can be skipped by any metadata column.

Language, source and length of a document are quantised to the cells of a cube.
The Hilbert curve visits neighbouring cells one after another, so a run of
documents in curve order has a narrow range in each dimension at once, and the
minima and maxima that Parquet keeps let a reader skip most files.  Runs of nearly
equal size become the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.shared import read_table, running_totals, stored

#: Bits per dimension; the cube has 2 ** (3 * BITS) cells.
BITS = 4


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Place on the Hilbert curve of a cell with coordinates below ``2 ** bits``.

    From the top bit down, the orthant fixes how the curve inside it is turned and
    mirrored; the Gray code of the bits that remain gives the place.
    """
    x, size = list(point), len(point)
    for bit in range(bits - 1, 0, -1):
        high = 1 << bit
        for i in range(size):
            if x[i] & high:
                x[0] ^= high - 1
            else:
                swap = (x[0] ^ x[i]) & (high - 1)
                x[0] ^= swap
                x[i] ^= swap
    flips, place = 0, 0
    for bit in range(bits - 1, -1, -1):
        for value in x:
            flips ^= value >> bit & 1
            place = place << 1 | flips
    return place


def _cell(lang: Column, source: Column, length: Column) -> Column:
    """Number of a document's cell: four bits each of language, source and length.

    Names are dealt to cells by their hash and lengths by half powers of two; null
    names and lengths have cells of their own kind (the hash of an empty name, length 0).
    """
    name = [F.pmod(F.xxhash64(F.coalesce(x, F.lit(""))), F.lit(1 << BITS)) for x in (lang, source)]
    size = F.greatest(F.coalesce(length, F.lit(0)), F.lit(0))
    steps = F.least(F.greatest(F.floor(2 * F.log2(size + 1)) - 12, F.lit(0)), F.lit((1 << BITS) - 1))
    return (name[0] * (1 << 2 * BITS) + name[1] * (1 << BITS) + steps).cast("int")


def hilbert_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into a shard and a place there: shard, slot, curve, size, text_crc32, doc_id.

    Shards are runs of the curve of nearly equal size in bytes (UTF-8, plus one for
    each document).  Documents with equal texts stay together, at the first cell
    that any of them has, so a boundary is off its ideal place by at most half the
    size of one text's copies.  Null texts count as empty.  An empty table gives an
    empty result.
    """
    side = range(1 << BITS)
    places = F.array(*[F.lit(hilbert_index((a, b, c), BITS)) for a in side for b in side for c in side])
    text = F.coalesce("text", F.lit(""))
    slim = stored(docs.select(
        F.col("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"), _cell(F.col("lang"), F.col("source"), F.col("n_chars")).alias("cell")), "sizes")
    same = ["text_key", "text_crc32"]
    texts = stored(slim.groupBy(*same).agg(F.min(F.element_at(places, F.col("cell") + 1)).alias("curve"),
                                           F.sum("size").alias("bytes")), "texts")
    texts = stored(running_totals(texts, ["curve", *same], {"before": "bytes"}), "cuts")
    total = texts.agg(F.sum("bytes")).first()[0] or 1
    middle = F.col("before") + F.col("bytes") / 2
    texts = texts.select(*same, "curve", F.floor(middle * shards / total).cast("int").alias("shard"))
    placed = stored(slim.join(texts, same).withColumn("one", F.lit(1)), "placed")
    ordered = running_totals(placed, ["shard", "curve", *same, "doc_id"], {"rank": "one"})
    sizes = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    first = F.create_map(*[F.lit(x) for s in range(shards) for x in (s, sum(n for k, n in sizes.items() if k < s))])
    return ordered.withColumn("slot", F.col("rank") - first[F.col("shard")]).select(
        "doc_id", "size", "text_crc32", "shard", "slot", "curve")


def write_shards(docs: DataFrame, placed: DataFrame, folder: str) -> None:
    """Write the documents as one folder per shard, each sorted along the curve.

    ``docs`` must have unique ids.  Readers that filter on language, source or
    length then skip the row groups whose ranges do not match.
    """
    (docs.join(placed.select("doc_id", "shard", "slot"), "doc_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .drop("slot").write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near equal bytes over all documents."""
    return hilbert_shards(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")
