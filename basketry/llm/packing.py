"""Best-fit packing of documents into sequences, planned on lengths alone.

Which documents share a sequence depends only on their lengths, and there are at
most ``capacity`` different ones.  Best fit therefore runs over the length
histogram: one decision places as many equal pieces as there are equal gaps.  The
plan is a short list of slots; the pieces of each length then take its slots in
the order of their rank.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.encoding import encoder, tokenizer_file
from basketry.llm.shared import read_table, running_totals, stored, with_row_key

_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Encode every text, add the end token and cut what is longer than ``capacity``.

    Returns doc_id, piece (from 0), start, length and ids (little-endian unsigned
    32-bit).  All pieces but the first are full, so a document leaves at most one
    gap.  Null texts are empty and have the end token alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(x.as_py() for x in batch.column(1))):
                ids = np.append(ids, end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, n, i, j - i, ids[i:j].tobytes())
                         for n, (i, j) in enumerate(zip(cuts, cuts[1:]))]
                held += len(ids)
                if held > 1_000_000:
                    yield table(rows)
                    rows, held = [], 0
            if rows:
                yield table(rows)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "ids"]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over counts of lengths from 1 to ``capacity``.

    Returns slots (length, first_rank, last_rank, first_sequence, offset): the
    pieces of a length with ranks in that range lie at the offset in consecutive
    sequences.  Sequences that are filled alike stay one run, so the plan is short
    whatever the counts are.
    """
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, sequences)
    slots, opened = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            gap = min((g for g in runs if g >= length), default=capacity)
            if gap not in runs:
                new = -(-left // (capacity // length))
                runs[capacity].append((opened, new))
                opened += new
            first, many = runs[gap].pop()
            # equal pieces fill one sequence before they go on to the next
            each = min(gap // length, left)
            filled = min(many, left // each)
            for n in range(each):
                slots.append((length, rank, rank + filled - 1, first, capacity - gap + n * length))
                rank += filled
            left -= each * filled
            if many > filled:
                runs[gap].append((first + filled, many - filled))
            if gap > each * length:
                runs[gap - each * length].append((first, filled))
            if not runs[gap]:
                del runs[gap]
    return slots


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give each piece a sequence and a place there: sequence_id and offset.

    ``pieces`` is a stored table with doc_id, piece and a length from 1 to
    ``capacity``; its other columns stay.  Pieces that agree in all of length,
    doc_id and piece take their slots in any order.  Places are found without the
    other columns, so token ids are moved once.  The driver sees the length
    histogram only.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(plan_slots(counts, capacity),
                                  "length long, first_rank long, last_rank long, first_sequence long, offset long")
    shorter, before = {}, 0
    for length in sorted(counts):
        shorter[length], before = before, before + counts[length]
    slots = slots.join(spark.createDataFrame(list(shorter.items()), "length long, shorter long"), "length")
    keyed = with_row_key(pieces, "_row")
    ranked = running_totals(keyed.select("_row", "length", "doc_id", "piece", F.lit(1).alias("_one")),
                            ["length", "doc_id", "piece"], {"_rank": "_one"})
    slots = F.broadcast(slots.withColumnRenamed("length", "_length"))  # a few rows for each length
    rank = F.col("_rank") - F.col("shorter")
    places = (ranked.join(slots, (F.col("length") == F.col("_length")) & rank.between(F.col("first_rank"), F.col("last_rank")))
              .select("_row", (F.col("first_sequence") + rank - F.col("first_rank")).alias("sequence_id"), "offset"))
    return keyed.join(places.hint("shuffle_hash"), "_row").select(*pieces.columns, "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """Join the packed ids: sequence_id and the token ids of its pieces in order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most capacity pieces
    return (packed.groupBy("sequence_id").agg(pieces.alias("p"))
            .select("sequence_id", F.aggregate("p", F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids")))


def document_packing(spark: SparkSession, root: str, tokenizer: str | None = None,
                     end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Where each piece of every document goes, with a checksum of its ids."""
    packed = packed_documents(read_table(spark, root, "documents"), tokenizer, end_id, capacity)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2,
                     capacity: int = 1024) -> DataFrame:
    """Cut and pack the texts of ``docs``, with the token ids; see ``token_pieces`` and ``pack``."""
    pieces = token_pieces(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id, capacity)
    return pack(stored(pieces, "pieces", compression="zstd"), capacity)
