import hashlib
import math
import random
import re

import numpy as np
import pytest
import xxhash

from basketry.llm import centroids, simhash

VECTORS = "vec_id long, embedding array<float>, cluster string"


def plain_fingerprint(text, width=3):
    data = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())
    words = re.findall(rb"[^\x20\x09-\x0D]+", data)
    shingles = [words[i:i + width] for i in range(len(words) - width + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    return smallest


def test_fingerprints_of_texts(monkeypatch):
    draw = random.Random(2)
    texts = ["", " \n", "One", "one  two", "ÉTÉ A b", "a b c", *(" ".join(draw.choices("abcDé", k=n)) for n in (3, 50, 400))]
    want = [plain_fingerprint(t) for t in texts]
    assert [simhash.fingerprint(t.encode()) for t in texts] == want
    monkeypatch.setattr(simhash, "_SLICE", 5)  # shingles reach over slices
    assert [simhash.fingerprint(t.encode()) for t in texts] == want


@pytest.mark.parametrize("radius", [2, 4])
def test_links_reach_all_close_fingerprints(spark, radius):
    draw = random.Random(radius)
    points = {0}
    for _ in range(60):
        near = draw.choice(sorted(points))
        points.add(near ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 6))))
    points = dict(enumerate(sorted(points)))
    frame = spark.createDataFrame([(n, int(np.uint64(f).astype(np.int64))) for n, f in points.items()], "node long, fingerprint long")
    links = {(r.a, r.b) for r in simhash.close_links(frame, radius).collect()}
    assert all((points[a] ^ points[b]).bit_count() <= radius for a, b in links)
    assert (plain_components(points, lambda a, b: (a, b) in links or (b, a) in links)
            == plain_components(points, lambda a, b: (points[a] ^ points[b]).bit_count() <= radius))


def test_odd_radius_is_refused(spark):
    with pytest.raises(ValueError):
        simhash.close_links(spark.createDataFrame([], "node long, fingerprint long"), 3)


def test_document_groups_match_plain_version(spark, corpus):
    draw = random.Random(4)
    base = draw.choices([f"w{i}" for i in range(400)], k=600)
    texts = [None, "", " ", "lone", "lone", "x " * 150_000]
    for n in range(25):
        words = list(base)
        words[draw.randrange(600)] = f"new{n}"
        texts.append(" ".join(words))
    docs = corpus(texts, first=10)
    docs = docs.unionAll(docs.filter("doc_id = 13")).withColumn("fingerprint", docs.lang).withColumn("node", docs.lang)
    prints = {10 + i: plain_fingerprint(t) for i, t in enumerate(texts)}
    group = plain_components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = sorted(tuple(r) for r in simhash.fingerprint_groups(docs).collect())
    assert got == sorted((i, f"{prints[i]:016x}", group[i]) for i in [*prints, 13])
    assert len(set(group.values())) < len(texts) - 5
    assert simhash.fingerprint_groups(docs.limit(0)).collect() == []


def test_rows_without_id_name_no_component(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (None, "other words here")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in simhash.fingerprint_groups(docs).collect()}
    assert got == {(None, 5), (5, 5), (None, None)}


def plain_groups(rows, k, rounds, size):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    places = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(places)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for j in range(len(places)):
            own = [v for (_, v), (_, at) in zip(kept, found) if at == j]
            if own:
                places[j] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    total = sum(d for d, _ in found)
    return sorted((i, j, d, sum(e for e, at in found if at == j), total,
                   hashlib.sha256(",".join(map(str, places[j])).encode()).hexdigest())
                  for (i, _), (d, j) in zip(kept, found))


@pytest.mark.parametrize("count", [3, 80])  # fewer vectors than centroids, and more
def test_centroid_groups_match_plain_version(spark, count):
    draw = random.Random(count)
    rows = [(i, [float(np.float32(draw.gauss(i % 4, 0.4))) for _ in range(6)]) for i in range(count)]
    rows += [(500, rows[0][1]), rows[1], (501, None), (502, [1.0]), (503, [None] * 6), (504, [math.nan] * 6), (505, [math.inf] * 6)]
    frame = spark.createDataFrame([(*r, "more") for r in rows], VECTORS)
    got = sorted(tuple(r) for r in centroids.centroid_groups(frame, k=7, rounds=3, size=6).collect())
    assert got == plain_groups(rows, 7, 3, 6)


def test_no_vectors(spark):
    assert centroids.centroid_groups(spark.createDataFrame([(1, None, "")], VECTORS)).collect() == []
