import random
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from basketry.llm import bpe_automaton, packing, token_files, token_lengths
from basketry.llm.encoding import Encoder, tokenizer_file
from basketry.session import scratch_dir

ODD = ["a  b   c \n d\n \n e\t f ", None, "", " ", "x 's it's  'll <|endoftext|> b\x1c c \x1c d", "word, word. word!? 9,9 .. .,",
       "ΣΑΣ ß İ é 日本語 !!!!! aaaaaaaaaaaa", " a  b", "one two three " * 900]


def library(name):
    return Tokenizer.from_file(tokenizer_file(name))


def test_cached_encoder_equals_library():
    path = tokenizer_file("byte_bpe_50k.json")
    own = [x.tolist() for x in Encoder(path, keep=5).encode(ODD * 2)]
    assert own == [x.ids for x in library("byte_bpe_50k.json").encode_batch([t or "" for t in ODD * 2], add_special_tokens=False)]


def test_automaton_equals_library():
    draw = random.Random(2)
    texts = [t or "" for t in ODD] + ["".join(draw.choices("aeinrstlo", k=draw.randint(1, 25))) for _ in range(3000)]
    own, other = bpe_automaton.WordTokenizer(tokenizer_file("word_bpe_49k.json")), library("word_bpe_49k.json")
    for text, want in zip(texts, other.encode_batch(texts, add_special_tokens=False)):
        ids = own.encode(text)
        assert ids.tolist() == want.ids
        assert own.decode(ids) == other.decode(want.ids, skip_special_tokens=False)


def test_files_give_back_all_ids(spark, corpus):
    docs, folder = corpus(ODD), scratch_dir(spark, "files")
    manifest = token_files.write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), end_id=2, length=16)
    got = sorted(tuple(r) for r in token_files.read_token_files(manifest, folder).collect())
    want, start = [], 0
    for i, x in enumerate(library("byte_bpe_50k.json").encode_batch([t or "" for t in ODD], add_special_tokens=False)):
        ids = np.array([*x.ids, 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    file = manifest.orderBy("part").first()["file"]
    table = token_files.open_sequences(f"{folder.removeprefix('file:')}/{file}.sequences.arrow")
    assert table.schema.field("ids").type.list_size == 16
    assert token_files.read_token_files(manifest.limit(0), folder).count() == 0


@pytest.mark.parametrize("capacity", [10, 64])
def test_plan_equals_best_fit_piece_by_piece(capacity):
    draw = random.Random(capacity)
    counts = {n: draw.randint(1, 50) for n in range(1, capacity + 1)}
    used = defaultdict(list)
    for length, first, last, sequence, offset in packing.plan_slots(counts, capacity):
        counts[length] -= last - first + 1
        for i in range(last - first + 1):
            used[sequence + i].append((offset, length))
    assert not any(counts.values())
    for places in used.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    gaps = []  # best fit, piece by piece
    for length in sorted((n for places in used.values() for _, n in places), reverse=True):
        gap = min((g for g in gaps if g >= length), default=None)
        if gap is None:
            gap = capacity
        else:
            gaps.remove(gap)
        gaps.append(gap - length)
    assert len(used) == len(gaps)


def test_equal_pieces_fill_one_sequence_before_the_next():
    slots = packing.plan_slots({6: 1, 4: 7, 3: 4}, 16)
    assert max(first + high - low for _, low, high, first, _ in slots) == 2


def test_packed_sequences_hold_every_token(spark, corpus):
    docs = corpus(ODD).unionAll(corpus(ODD))  # repeated ids too
    pieces = packing.stored(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 2, 50), "pieces")
    packed = packing.pack(pieces, 50)
    rows = packed.collect()
    assert len(rows) == pieces.count() and len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    joined = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    for r in rows:
        assert joined[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == r.ids
        assert r.length == 50 or r.piece == 0
    assert packing.pack(pieces.limit(0), 50).count() == 0


def test_packed_documents_keep_their_tokens(spark, corpus):
    packed = packing.packed_documents(corpus(ODD), capacity=50)
    ids = defaultdict(bytes)
    for r in packed.orderBy("doc_id", "start").collect():
        ids[r.doc_id] += r.ids
    want = library("byte_bpe_50k.json").encode_batch([t or "" for t in ODD], add_special_tokens=False)
    assert [np.frombuffer(ids[i], "<u4").tolist() for i in range(len(ODD))] == [[*x.ids, 2] for x in want]


def test_packing_report_has_checksums_of_the_ids(spark, corpus):
    root = scratch_dir(spark, "corpus")
    corpus(ODD).write.parquet(f"{root}/documents.parquet")
    got = {r.doc_id: r.ids_crc32 for r in packing.document_packing(spark, root, capacity=5000).collect()}
    want = library("byte_bpe_50k.json").encode_batch([t or "" for t in ODD], add_special_tokens=False)
    assert got == {i: zlib.crc32(np.array([*x.ids, 2], "<u4").tobytes()) for i, x in enumerate(want)}


def test_length_totals_match_sql(spark, monkeypatch):
    monkeypatch.setattr(token_lengths, "_BLOCK", 8)
    draw = random.Random(4)
    lengths = spark.createDataFrame([(draw.randrange(60),) for _ in range(300)], "n_tokens long")
    con = duckdb.connect()
    con.register("lengths", lengths.toPandas())
    want = sorted(tuple(map(float, r)) for r in con.sql(token_lengths.LENGTH_SUMS_SQL).fetchall())
    got = token_lengths.limit_totals(token_lengths.length_histogram(lengths)).collect()
    assert np.allclose(sorted(tuple(map(float, r)) for r in got), want)
    assert token_lengths.limit_totals(token_lengths.length_histogram(lengths.limit(0))).count() == 0
