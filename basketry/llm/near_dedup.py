"""Near copies by BagMinHash signatures over the multiset of word shingles.

A text is the multiset of its runs of five words.  Every shingle starts Poisson
processes on a hierarchy of weight ranges, [0, 1), [1, 2), [2, 4) and so on; each
point has a time, a register and a weight, and counts if the shingle occurs often
enough to reach that weight.  A register keeps its earliest point, so two texts
agree in a register with a probability of exactly their weighted Jaccard
similarity.  Points after the time by which all registers are taken cannot
matter and are never drawn, so a long text costs little more than its shingles.

Signatures are cut into bands, and texts that share a band are candidates.  Those
that the whole signature finds close are verified by the overlap of their multisets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.components import components
from basketry.llm.shared import any_columns, read_table, stored, with_row_key

WORDS = 5
SIMILARITY = 0.8
#: At similarity 0.8 one of the bands agrees with a probability of 0.9995.
BANDS, ROWS = 32, 7

#: Registers of the finer signature that only candidates get.
FINE = 1024

#: Members of a bucket that are compared in one go.
BLOCK = 2048

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Words(dict):
    """Hash of each word as written, without case and outer punctuation; 0 if nothing is left."""

    keep = 1_000_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.keep:
            self.clear()
        bare = word
        if not word.isalnum():
            letters = [i for i, c in enumerate(word) if c.isalnum()]
            bare = word[letters[0]:letters[-1] + 1] if letters else ""
        self[word] = value = xxhash.xxh3_64_intdigest(bare) | 1 if bare else 0
        return value


_WORDS = _Words()


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles, ascending, and how often each occurs.

    Words are told apart without case and outer punctuation.  A text of fewer than
    five words is one shingle; one without any word is a shingle of its own, so it
    is near only to its exact copies.
    """
    text = text or ""
    words = text.lower().split()
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    hashes = hashes[hashes != 0]
    if not len(hashes):
        return np.array([xxhash.xxh3_64_intdigest(text, 1)], np.uint64), np.ones(1, np.int64)
    size = min(WORDS, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        runs = _mixed(runs * _MULTIPLIER + hashes[i:i + len(runs)])
    return np.unique(runs, return_counts=True)


def signature(items: np.ndarray, counts: np.ndarray, registers: int = BANDS * ROWS) -> np.ndarray:
    """Earliest point of each register; equal in two multisets with the probability of their similarity."""
    weight = int(counts.sum())
    until = registers * (np.log(registers) + 4) / weight
    while True:
        out = np.full(registers, np.inf)
        low = 0
        while low < counts.max():
            high = max(1, 2 * low)
            above = counts > low
            _draw(out, items[above], counts[above], low, high, until)
            low = high
        if np.isfinite(out).all():
            return out
        until *= 2


def _draw(out: np.ndarray, items: np.ndarray, counts: np.ndarray, low: int, high: int, until: float) -> None:
    """Add the points of one weight range up to a time."""
    seeds = _mixed(items + _mixed(np.array([low], np.uint64)))
    times, rate = np.zeros(len(items)), high - low
    block, number = max(1, int(until * rate)), 1
    while len(seeds):
        steps = np.arange(number, number + block, dtype=np.uint64) * _MULTIPLIER
        bits = _mixed(seeds[:, None] + steps)
        waits = -np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / rate
        at = times[:, None] + np.cumsum(waits, axis=1)
        seen = at <= until
        more = _mixed(bits[seen])
        register = (more & np.uint64(0xFFFFFFFF)) % np.uint64(len(out))
        if high > 1:
            heights = low + (more >> np.uint64(32)).astype(np.float64) * 2.0 ** -32 * rate
            within = heights < np.broadcast_to(counts[:, None], at.shape)[seen]
            np.minimum.at(out, register[within].astype(np.int64), at[seen][within])
        else:
            np.minimum.at(out, register.astype(np.int64), at[seen])
        on = at[:, -1] <= until
        seeds, counts, times, number = seeds[on], counts[on], at[on, -1], number + block


def bands(points: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in points.view(np.uint64).reshape(BANDS, ROWS).T:
        keys = _mixed(keys * _MULTIPLIER + column)
    return keys


def least_estimate(similarity: float, registers: int) -> float:
    """Four standard errors below a similarity: hardly any estimate for it is lower."""
    return similarity - 4 * (similarity * (1 - similarity) / registers) ** 0.5


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    return both / (a[1].sum() + b[1].sum() - both)


def _signed(keyed: DataFrame) -> DataFrame:
    """Each row's fingerprint of the whole multiset, its band keys and a byte of each register."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, keys, short = [], [], []
            for text in batch.column("text"):
                items, counts = shingles(text.as_py())
                prints.append(int(_mixed(_mixed(items) * counts.astype(np.uint64)).sum(dtype=np.uint64)
                                  .astype(np.int64)))
                points = signature(items, counts)
                keys.append(bands(points).view(np.int64))
                short.append(_mixed(points.view(np.uint64)).astype(np.uint8).tobytes())
            out = batch.drop_columns(["text"]).append_column("node", pa.array(prints, pa.int64()))
            flat = pa.array(np.concatenate(keys) if keys else np.empty(0, np.int64))
            steps = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS)
            out = out.append_column("bands", pa.ListArray.from_arrays(steps, flat))
            yield out.append_column("short", pa.array(short, pa.binary()))

    columns = keyed.select("row_key", "doc_id", "text")
    kinds = ", ".join(f"{n} {t}" for n, t in columns.drop("text").dtypes)
    return columns.mapInArrow(sign, f"{kinds}, node long, bands array<long>, short binary")


def _multisets(texts: DataFrame) -> DataFrame:
    """Shingles of candidates, how often they occur, and a byte of each register of a finer signature."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(x.as_py()) for x in batch.column("text")]
            fine = [signature(*x, FINE).view(np.uint64) for x in found]
            yield pa.record_batch({"node": batch.column("node"),
                                   "fine": pa.array([_mixed(x).astype(np.uint8).tobytes() for x in fine], pa.binary()),
                                   "items": pa.array([x.tobytes() for x, _ in found], pa.binary()),
                                   "counts": pa.array([x.astype("<i4").tobytes() for _, x in found], pa.binary())})

    return texts.select("node", "text").mapInArrow(count, "node long, fine binary, items binary, counts binary")


def _verified(pairs: DataFrame, multisets: DataFrame, similarity: float) -> DataFrame:
    """Those pairs (a, b) whose multisets overlap enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [[np.frombuffer(x.as_py(), t) for x in batch.column(c)]
                    for c, t in (("ia", "<u8"), ("ca", "<i4"), ("ib", "<u8"), ("cb", "<i4"))]
            near = [overlap((i, c), (j, d)) >= similarity for i, c, j, d in zip(*data)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def side(x: str) -> DataFrame:
        return multisets.select(F.col("node").alias(x), F.col("items").alias(f"i{x}"), F.col("counts").alias(f"c{x}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(check, "a long, b long")


def _close(members: DataFrame, signatures: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of bucket members that are apart but whose signatures are close.

    ``members`` has band, number (the band's place), node and component, and
    ``signatures`` node, bands (the keys of all bands) and short and fine, a byte of
    each register.  Large buckets are cut into blocks and every two blocks meet in
    some task, which compares signatures in memory and hands on only what is close.
    A pair counts in the first band whose keys agree: bytes may agree by chance in a
    band that has no bucket for the pair.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("band", "i", "j")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for at, to in zip([0, *cuts], [*cuts, len(keys)]):
                if (own := keys[at].tolist()) != group:
                    yield from pairs(held)
                    group, held = own, []
                held.append(batch.slice(at, to - at))
        yield from pairs(held)

    def pairs(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(x.num_rows for x in held) < 2:
            return
        rows = pa.Table.from_batches(held)
        node, component, block, number = (rows.column(c).to_numpy() for c in ("node", "component", "block", "number"))
        short, fine = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint8).reshape(len(node), -1)
                       for c in ("short", "fine"))
        keys = pc.list_flatten(rows.column("bands")).to_numpy().reshape(len(node), BANDS)
        two = block.min() != block.max()
        for k in range(len(node) - 1):
            others = np.flatnonzero((component[k + 1:] != component[k]) & ((block[k + 1:] != block[k]) | (not two))) + k + 1
            same = short[others] == short[k]
            others = others[same.mean(axis=1) >= least_estimate(similarity, BANDS * ROWS)]
            others = others[(keys[others] == keys[k]).argmax(axis=1) == number[k]]
            found = node[others[(fine[others] == fine[k]).mean(axis=1) >= least_estimate(similarity, FINE)]]
            if len(found):
                yield pa.record_batch({"a": np.minimum(found, node[k]), "b": np.maximum(found, node[k])})

    sizes = members.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                        F.min("component").alias("p"), F.max("component").alias("q"))
    dealt = (members.join(sizes.filter("p != q").drop("p", "q"), "band").join(signatures, "node")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "block", "number", "node", "component", "bands", "short", "fine"))
    key = ["band", "i", "j"]
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "a long, b long").distinct()


def near_classes(docs: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """``docs`` with row keys, and for each row key its class of near copies.

    The classes hold row_key, doc_id, class_id (smallest doc_id), class_size and
    kept (true for one row of each class).  Texts are linked when their multisets
    overlap by ``similarity`` and a band agrees; classes are what links connect.

    Equal multisets are one node.  First every member of a bucket is held against
    the one that shares the most buckets with others, which is as a rule the text
    that the others were copied from.  What is still apart then is compared with all
    other members by signature, so no candidate is left out.
    """
    keyed = with_row_key(docs)
    signed = stored(_signed(keyed), "signatures")
    buckets = stored(signed.select("node", F.posexplode("bands").alias("number", "band")).distinct(), "all-buckets")
    crowded = buckets.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    buckets = stored(buckets.join(crowded, "band"), "buckets")
    chosen = stored(signed.join(buckets.select("node").distinct(), "node", "left_semi").groupBy("node")
                    .agg(F.min("row_key").alias("row_key"), F.min("short").alias("short"),
                         F.min("bands").alias("bands")), "candidates")
    multisets = stored(_multisets(keyed.select("row_key", "text").join(chosen.drop("short", "bands").hint("merge"), "row_key")), "multisets")

    central = buckets.groupBy("node").agg(F.sum("members").alias("meets"))
    members = buckets.select("band", "node").join(central, "node")
    lead = members.groupBy("band").agg(F.max(F.struct("meets", "node"))["node"].alias("lead"))
    stars = (members.join(lead, "band").filter("node != lead")
             .select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")).distinct())
    stars = stored(stars, "stars")
    links = stored(_verified(stars, multisets, similarity), "near-pairs")
    labels = components(links)
    members = buckets.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    signatures = chosen.select("node", "short", "bands").join(multisets.select("node", "fine"), "node")
    close = _close(members, signatures, similarity).join(stars, ["a", "b"], "left_anti")
    more = stored(_verified(close, multisets, similarity), "near-pairs")
    if not more.isEmpty():
        labels = components(links.unionAll(more))

    rows = stored(signed.select("row_key", "doc_id", "node").join(labels, "node", "left")
                  .withColumn("component", F.coalesce("component", "node")), "labelled-rows")
    # stored: a join of two plain shuffles is split where one class is very large
    classes = stored(rows.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("keep"),
        F.count("*").alias("class_size")), "classes")
    return keyed, rows.join(classes, "component").select(
        "row_key", "doc_id", F.col("keep.doc_id").alias("class_id"), "class_size",
        (F.col("row_key") == F.col("keep.row_key")).alias("kept"))


@any_columns
def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each class of near copies, with all its columns."""
    keyed, classes = near_classes(docs)
    return keyed.join(classes.filter("NOT kept").select("row_key").hint("merge"), "row_key", "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_classes(read_table(spark, root, "documents").select("doc_id", "text"))[1].drop("row_key")
