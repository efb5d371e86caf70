"""Near copies by fingerprints whose bits are votes of word shingles.

Texts that share most of their shingles have fingerprints that differ in few bits.
Two fingerprints within ``radius`` bits have a value within half the radius of both:
each one is sent to every value in its half ball, and those that meet there are
linked.  No pair of close fingerprints is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.components import components
from basketry.llm.shared import read_table, stored

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42

#: Bytes of a text whose words are held at once.
_SLICE = 1_000_000
_SPACE = re.compile(rb"[\t-\r ]")


def _word_slices(data: bytes) -> Iterator[list[bytes]]:
    at = 0
    while at < len(data):
        cut = _SPACE.search(data, at + _SLICE)
        end = cut.start() if cut else len(data)
        yield data[at:end].split()
        at = end


def fingerprint(data: bytes, width: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half of the hashes of the text's shingles.

    Letters A-Z count as small.  Shingles count as often as they occur; a text of
    fewer words is one shingle, a text without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    votes, total, words = np.zeros(64, np.int64), 0, []

    def vote(shingles: Iterator[tuple[bytes, ...]]) -> int:
        hashes = np.array([xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        np.add(votes, bits.sum(axis=0, dtype=np.int64), out=votes)
        return len(hashes)

    for some in _word_slices(data.lower()):
        words += some
        total += vote(zip(*(words[i:] for i in range(width))))
        words = words[max(0, len(words) - width + 1):]
    if words and not total:
        total = vote(iter([tuple(words)]))
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a long holding the 64 bits) of every row of ``docs``; a null text counts as empty."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", width) for text in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "fingerprint": np.array(found, np.uint64).view(np.int64)})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(each, "doc_id long, fingerprint long"))


def close_links(points: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links a, b that join all of ``points`` (node, fingerprint; each fingerprint once) within ``radius`` bits.

    ``radius`` is even.  All fingerprints that meet at a value are within the radius
    of each other, so each is linked to the smallest node there instead of to all.
    They are at most as many as a half ball has values: 65 for a radius of two.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    masks = [sum(1 << bit for bit in bits) for n in range(radius // 2 + 1) for bits in combinations(range(64), n)]
    ball = F.lit(np.array(masks, np.uint64).view(np.int64))
    sent = points.select("node", "fingerprint",
                         F.explode(F.transform(ball, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("value"))
    met = (sent.groupBy("value").agg(F.collect_list(F.struct("node", "fingerprint")).alias("all"))
           .filter(F.size("all") > 1).select(F.array_min("all").alias("least"), F.explode("all").alias("other"))
           .filter("least.node != other.node").distinct())
    near = F.bit_count(F.col("least.fingerprint").bitwiseXOR(F.col("other.fingerprint"))) <= radius
    return met.filter(near).select(F.col("other.node").alias("a"), F.col("least.node").alias("b"))


def fingerprint_groups(docs: DataFrame, radius: int = RADIUS, width: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that can be reached over links of at most
    ``radius`` differing bits, the row's own included.  Null, empty and blank texts
    share fingerprint zero and are linked like others.  Repeated rows stay.  A row
    with a null doc_id names no component: if no other row has its fingerprint, its
    component_id is null.  Other columns are not read; an empty table gives no rows.

    Equal fingerprints meet once, so a text with many copies costs no more than one.
    """
    rows = stored(fingerprints(docs, width), "fingerprints")
    points = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "points")
    joined = components(close_links(points.filter("node IS NOT NULL"), radius))
    # stored, so that both sides of the last join are plain shuffles and a frequent fingerprint can be split
    named = stored(points.join(joined, "node", "left")
                   .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "named")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return fingerprint_groups(read_table(spark, root, "documents"))
