import itertools
import random

import duckdb
import numpy as np
import pytest

from basketry.llm import exact_dedup, near_dedup
from basketry.llm.components import components


def report(docs, **more):
    _, groups = exact_dedup.copy_groups(docs, **more)
    return sorted(tuple(r) for r in groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect())


def test_fingerprints_combine():
    data = random.Random(1).randbytes(1000)
    for base in exact_dedup.BASES:
        whole = exact_dedup.chunk_fingerprint(data, base)
        parts = exact_dedup.chunk_fingerprint(data[:300], base), exact_dedup.chunk_fingerprint(data[300:], base)
        assert exact_dedup.combine(*parts, 700, base) == whole
        assert whole == sum(b * pow(base, 999 - i, exact_dedup.PRIME) for i, b in enumerate(data)) % exact_dedup.PRIME


@pytest.mark.parametrize("prime", [exact_dedup.PRIME, 2])  # two residues: nearly every pair clashes
def test_exact_copies_match_sql(spark, corpus, prime):
    long = "é" * exact_dedup.CHUNK
    texts = ["a b", None, "", "a b", "A b", long, long + "x", long, "ab ", "x", "y", "x"]
    docs = corpus(texts)
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    want = con.sql(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert report(docs, prime=prime) == sorted(want)


def test_repeated_rows_keep_one(corpus):
    docs = corpus(["same", "other"])
    twice = docs.unionAll(docs)
    assert [r[3] for r in report(twice)].count(True) == 2
    kept = exact_dedup.drop_copies(twice)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_empty_tables(corpus):
    none = corpus(["x"]).limit(0)
    assert report(none) == []
    assert near_dedup.drop_near_copies(none).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (102, 101), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys((100, 101, 102), 100)}


def test_signature_estimates_weighted_overlap():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    base = [draw.choice(words) for _ in range(800)]
    for share in (0.02, 0.1):
        other = [draw.choice(words) if draw.random() < share else w for w in base]
        a, b = near_dedup.shingles(" ".join(base)), near_dedup.shingles(" ".join(other * 2))
        same = np.mean(near_dedup.signature(*a, 4096) == near_dedup.signature(*b, 4096))
        assert abs(same - near_dedup.overlap(a, b)) < 0.04


def test_near_copies_match_all_pairs(corpus):
    draw = random.Random(5)
    texts = [None, "", "", "!!", "one two", "One, two!"]
    for _ in range(12):
        base = [f"w{draw.randrange(500)}" for _ in range(120)]
        for edits in (0, 1, 2, 4, 9):
            new = list(base)
            for _ in range(edits):
                new[draw.randrange(120)] = "edited"
            texts.append(" ".join(new))
    found = {r.doc_id: r.class_id for r in near_dedup.near_classes(corpus(texts))[1].collect()}
    sets = [near_dedup.shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if near_dedup.overlap(sets[a], sets[b]) >= near_dedup.SIMILARITY:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    assert [found[i] for i in range(len(texts))] == group


def test_blocks_of_a_large_bucket_all_meet(corpus, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base[:40] + [f"own{k}"] + base[40:]) for k in range(12)]
    classes = near_dedup.near_classes(corpus(texts))[1].collect()
    assert {r.class_id for r in classes} == {0} and sum(r.kept for r in classes) == 1


def test_pairs_meet_where_band_keys_agree(spark):
    """Two signatures agree in every byte, but only the sixth band has the same key."""
    keys = [[100 * node + i for i in range(near_dedup.BANDS)] for node in (1, 2)]
    keys[0][5] = keys[1][5] = 7
    short, fine = bytes(near_dedup.BANDS * near_dedup.ROWS), bytes(near_dedup.FINE)
    members = spark.createDataFrame([(7, 5, 1, 1), (7, 5, 2, 2)], "band long, number int, node long, component long")
    signatures = spark.createDataFrame([(n, k, short, fine) for n, k in zip((1, 2), keys)],
                                       "node long, bands array<long>, short binary, fine binary")
    assert [tuple(r) for r in near_dedup._close(members, signatures, 0.8).collect()] == [(1, 2)]
