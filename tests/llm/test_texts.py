import itertools
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from basketry.llm import neighbours, sharding, surrogates, toxicity


def test_hilbert_curve_steps_to_a_neighbour():
    cells = sorted(itertools.product(range(8), repeat=3), key=lambda c: sharding.hilbert_index(c, 3))
    assert [sharding.hilbert_index(c, 3) for c in cells] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(*two)) == 1 for two in zip(cells, cells[1:]))


def test_shards_are_even_and_keep_copies_together(corpus):
    draw = random.Random(1)
    texts = [None, "", *["x" * draw.randint(1, 60) + str(i) for i in range(400)], *["copy"] * 30]
    rows = sharding.hilbert_shards(corpus(texts), 4).collect()
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    assert len(rows) == len(texts) and max(size.values()) - min(size.values()) <= 30 * 5
    assert len({r.shard for r in rows if texts[r.doc_id] == "copy"}) == 1
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.hilbert_shards(corpus(["x"]).limit(0)).count() == 0


def test_neighbours_are_exact_at_factor_one(spark):
    draw = np.random.default_rng(1)
    points = np.round(draw.normal(size=(700, 4)), 1)
    points[20:40] = points[0]  # ties
    odd = [(700, None), (701, [0.0] * 4), (702, [math.nan, 1.0, 1.0, 1.0]), (703, [None, 1.0, 1.0, 1.0]), (None, [1.0] * 4), (704, [3.0, 4.0])]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, table.filter("vec_id % 50 = 0"), k=5, shard_rows=300)
    got = {q: [r.vec_id for r in rows] for q, rows in itertools.groupby(found.orderBy("query_id", "rank").collect(), lambda r: r.query_id)}
    assert sorted(got) == list(range(0, 700, 50))
    for q, ids in got.items():
        far = np.sqrt(((points - points[q]) ** 2).sum(1))
        far[q] = np.inf
        assert ids == np.lexsort((np.arange(700), far))[:5].tolist()


def test_vectors_of_a_small_table_are_not_their_own_neighbours(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in (1, 2, 4)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, table).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [
        (1, 2, 1.0), (1, 4, 3.0), (2, 1, 1.0), (2, 4, 2.0), (4, 2, 2.0), (4, 1, 3.0)]


def test_surrogates_are_consistent_and_distinct(corpus):
    texts = ["Mr. John Smith met Mrs. Anna Smith; J.Smith@x.org, j.smith@x.org", "Mr. Smith: (212) 555-1234 or 212-555-1234", None, "",
             "Госпожа Анна Петрова at 10.1.2.3", "nothing here, 12 of 30", *[f"call +1 (200) 555-{i:04}" for i in range(300)]]
    docs = corpus(texts)
    new = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "k").collect()}
    assert len(new) == len(texts) and new[2].text is None and new[3].text == "" and new[5].text == texts[5]
    a = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs\. (\w+na) (\w+); (\S+@\S+\.org), (\S+)", new[0].text)
    assert a[2] == a[4] and a[5].lower() == a[6] and "Smith" not in new[0].text
    b = re.fullmatch(r"Mr\. (\w+): \((\d{3})\) (\d{3})-(\d{4}) or (\S+)", new[1].text)
    assert b[1] == a[2] and "-".join(b.group(2, 3, 4)) == b[5]
    assert re.fullmatch(r"Госпожа [А-Я][а-я]+на [А-Я][а-я]+ at \d+\.\d+\.\d+\.\d+", new[4].text)
    assert len({new[i].text for i in range(6, 306)}) == 300 and all(r.n_chars in (None, len(r.text or "")) for r in new.values())


def test_people_and_numbers_keep_one_surrogate(spark):
    """Made-up people and numbers, each in several spellings."""
    texts = ["Mr. John Smith met Mr. Smith. Later John Smith left. SMITH's hat, O'Smith.", "Mrs. Smith and Mr. John",
             "Mr. Juan Carlos Maria de la Cruz Lopez came. Juan Lopez Cruz", "Mr. Γιώργος Παππάς", "John Smith, the baker",
             "+1 212-555-1234 or +12125551234 or 212-555-1234", "4111 1111 1111 1111 and 4111111111111111", "Mr. " + "Word " * 30_000]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], "doc_id long, text string, row_key string, new string")
    out = surrogates.replace_personal_data(docs, "k")
    assert out.columns == docs.columns and {(r.row_key, r.new) for r in out.collect()} == {("a", "b")}
    new = {r.doc_id: r.text for r in out.collect()}
    john, smith = re.match(r"Mr\. (\w+ron) (\w+) met", new[0]).groups()
    assert new[0] == f"Mr. {john} {smith} met Mr. {smith}. Later {john} {smith} left. {smith.upper()}'s hat, O'Smith."
    assert new[1] == f"Mrs. {smith} and Mr. {john}"
    juan, *_, cruz, lopez = re.fullmatch(r"Mr\. (\w+) (\w+) (\w+) de la (\w+) (\w+) came\. \1 \5 \4", new[2]).groups()
    assert not {"Juan", "Carlos", "Maria", "Cruz", "Lopez"} & set(re.findall(r"\w+", new[2])) and len({juan, cruz, lopez}) == 3
    assert re.fullmatch(r"Mr\. [Α-Ω][α-ω]+ρον [Α-Ω][α-ω]+", new[3]) and new[4] == texts[4]
    numbers = [re.sub(r"\D", "", n) for n in new[5].split(" or ")]
    assert numbers[0] == numbers[1] == "1" + numbers[2] and "5551234" not in numbers[0]
    cards = [re.sub(r"\D", "", n) for n in new[6].split(" and ")]
    digits = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(cards[0]))]
    assert cards[0] == cards[1] != "4111111111111111" and sum(d - 9 * (d > 9) for d in digits) % 10 == 0
    assert "Word" not in new[7]


def test_clashing_surrogates_are_drawn_again(spark):
    values = spark.createDataFrame([("card", str(i)) for i in range(60)], "kind string, identity string")
    # short values of one kind: many draws meet, and half the range is taken by real values
    drawn = surrogates.surrogate_table(values.filter(F.length("identity") == 2).limit(40), "k").collect()
    assert len(drawn) == len({r.drawn for r in drawn}) == 40
    assert not {r.drawn for r in drawn} & {r.identity for r in drawn}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_finds_terms_within_an_edit():
    draw = random.Random(6)
    terms = sorted({"".join(draw.choices("abc", k=draw.randint(3, 8))) for _ in range(30)})
    lexicon = toxicity.Lexicon(terms)
    for _ in range(3000):
        word = "".join(draw.choices("abcd", k=draw.randint(1, 9)))
        near = [(distance(word, t), i) for i, t in enumerate(terms) if distance(word, t) <= (len(t) >= 5)]
        assert lexicon.match(word) == ((min(near)[1], min(near)[0]) if near else None)


def test_toxicity_learns_terms_and_context(spark, corpus):
    draw = random.Random(7)
    filler = [f"plain{i}" for i in range(50)]
    texts = [" ".join(draw.choices(filler, k=20) + ["grumbleface"] * (i % 4 == 0)) for i in range(200)]  # invented insult
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn(corpus(texts), labels)
    assert model.terms == ["grumbleface"]
    new = corpus(["a Grumblefase!", "they wrote \"grumbleface\" there", "plain1 plain2", None, ""])
    score = [r.toxicity for r in toxicity.score_texts(new, model).orderBy("doc_id").collect()]
    assert score[0] > 0.7 > score[1] > score[2] == score[3] == score[4]
    unlearned = toxicity.learn(corpus(texts), labels.limit(0))
    assert toxicity.score_texts(new, unlearned).count() == 5


def test_quotation_is_told_from_abuse(corpus):
    """Made-up sentences around an invented insult."""
    model = toxicity.Model(["grumbleface"], [5.0], [4.0], -3.0)
    abuse = ["you are a grumbleface", "you grumbleface he said", "in a word you grumbleface", "she said you are a grumbleface",
             "what \"fine\" work, grumbleface, \"really\""]
    quoted = ["she wrote of a grumbleface", "the word \"grumbleface\" is old", "a «silly grumbleface», so it read"]
    score = {r.text: r.toxicity for r in toxicity.score_texts(corpus(abuse + quoted), model).collect()}
    assert min(score[t] for t in abuse) > toxicity.THRESHOLD > max(score[t] for t in quoted)
    docs = corpus(abuse + quoted).withColumnsRenamed({"lang": "toxicity", "source": "measures"})
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == sorted(quoted)


def test_weights_follow_the_labels():
    draw = np.random.default_rng(3)
    found = np.column_stack([draw.choice([0.0, 5.0], 400), draw.choice([0.0, 5.0], 400), np.zeros(400), np.zeros(400)])
    bias, weights = toxicity.fit_weights(found, (found[:, 0] > 0).astype(int), 0.0)
    assert bias < -2 and bias + 5 * weights[0] > 2 and weights[1] < 0.1
    assert toxicity.fit_weights(found[:0], np.array([]), -1.0) == (-1.0, toxicity.START)


def test_terms_joined_to_other_text_are_found(corpus):
    """Made-up insults inside words with punctuation."""
    model = toxicity.Model(["grumbleface", "snorkwad"], [5.0, 5.0], [4.0, 4.0], -3.0)
    texts = ["grumbleface/plain", "the grumbleface's hat", "snorkwad", "snorkwad/grumbleface", "plain/other"]
    score = [r.toxicity for r in toxicity.score_texts(corpus(texts), model).orderBy("doc_id").collect()]
    assert score[3] > score[0] == score[1] == score[2] > toxicity.THRESHOLD > score[4]


def test_short_mail_addresses_never_run_out_of_surrogates(spark):
    """Made-up addresses that use up every pair of letters."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [(i, f"{a}@{b}.com") for i, (a, b) in enumerate((a, b) for a in letters for b in letters)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    new = [r["text"] for r in surrogates.replace_personal_data(docs, "s").collect()]
    assert len(set(new)) == len(texts) and not set(new) & {t for _, t in texts}
    assert all(t.count("@") == 1 and t.endswith(".com") for t in new)
