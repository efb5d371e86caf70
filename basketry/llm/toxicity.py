"""Abusive texts found by a learned lexicon that tolerates misspelling.

Terms come from labelled texts: words that toxic ones hold far more often than
chance allows.  They form a trie.  A Levenshtein automaton runs along with it, so
one pass over the letters of a word finds the terms within an edit of it.  The
words around each find tell whether it is quoted, reported or aimed at a reader.
How much each of these counts is fitted to the labels.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from basketry.llm.shared import any_columns, read_table, stored

#: Labelled texts that the lexicon is learned from, at most (about).
SAMPLE = 20_000
THRESHOLD = 0.7

#: Words on each side of a term that tell quotation from abuse.
WINDOW = 4
#: Verbs that report what somebody else said, and words that address a reader.
_REPORTS = frozenset("said says wrote writes called calls quoted quote dit écrit sagte schrieb dijo escribió".split())
_READERS = frozenset("you your you're du dein dich sie tu vous votre tú usted eres".split())
_OPEN, _CLOSE = "\"'“”„«‘’", "\"'“”»’‘"

#: What a text's finds are weighed by: the strongest open one, how far a quoted one is above
#: it, further terms, the strongest one aimed at a reader.  Labels move the weights from here.
START = (1.0, 0.3, 0.25, 0.2)
#: How many labelled texts it takes, about, to move a weight.
FIRMNESS = 2.0

#: DuckDB statement of the word counts over tables ``documents`` and ``labels``.
TERM_COUNTS_SQL = """
WITH words AS (SELECT DISTINCT doc_id, toxic, unnest(regexp_split_to_array(lower(text), '[^\\p{L}\\p{N}]+')) AS word
               FROM documents JOIN labels USING (doc_id))
SELECT word, count(*) FILTER (toxic = 1) AS toxic_docs, count(*) FILTER (toxic = 0) AS clean_docs
FROM words WHERE word != '' GROUP BY word
"""


class Lexicon:
    """Trie of terms, run together with a Levenshtein automaton.

    A state is the set of trie nodes reached, each with the edits it took.  States
    and their steps are worked out when first needed and then looked up.  Terms
    shorter than ``fuzzy_from`` letters must match exactly.
    """

    def __init__(self, terms: list[str], edits: int = 1, fuzzy_from: int = 5):
        self.terms, self.edits = terms, edits
        self.next: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.exact = [True]  # nodes that lead to short terms only
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.exact.append(True)
                self.exact[node] &= len(term) < fuzzy_from
                node = self.next[node][letter]
            self.exact[node] &= len(term) < fuzzy_from
            self.ends[node] = number
        self.short = {i for i, t in enumerate(terms) if len(t) < fuzzy_from}
        self.start = self._closed({0: 0})
        self.steps: dict[frozenset, dict[str, frozenset]] = {}

    def _closed(self, reached: dict[int, int]) -> frozenset:
        """Add what is reached by leaving out letters of terms."""
        todo = list(reached)
        for node in todo:
            cost = reached[node] + 1
            if cost <= self.edits:
                for child in self.next[node].values():
                    if not self.exact[child] and cost < reached.get(child, self.edits + 1):
                        reached[child] = cost
                        todo.append(child)
        return frozenset(reached.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        reached: dict[int, int] = {}
        for node, cost in state:
            for child, more in [(node, 1), *((c, x != letter) for x, c in self.next[node].items())]:
                if cost + more <= self.edits and not (more and self.exact[child]):
                    reached[child] = min(reached.get(child, cost + more), cost + more)
        return self._closed(reached)

    def match(self, word: str) -> tuple[int, int] | None:
        """The closest term and its edits, or None."""
        state = self.start
        for letter in word:
            steps = self.steps.setdefault(state, {})
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            if not state:
                return None
        found = [(cost, self.ends[node]) for node, cost in state
                 if node in self.ends and not (cost and self.ends[node] in self.short)]
        if not found:
            return None
        cost, term = min(found)
        return term, cost


class _Matches(dict):
    """Terms found in each word as written, with their edits.

    Case and outer punctuation do not count.  Where punctuation is left inside, the
    parts between are matched too.
    """

    keep = 1_000_000

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon

    def __missing__(self, word: str) -> tuple[tuple[int, int], ...]:
        if len(self) >= self.keep:
            self.clear()
        bare = _bare(word)
        parts = {bare} if bare.isalnum() else {bare, *_INNER.split(bare)}
        self[word] = found = tuple(sorted(set(filter(None, map(self.lexicon.match, parts)))))
        return found


_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_INNER = re.compile(r"[\W_]+")


def _bare(word: str) -> str:
    return word if word.isalnum() else _EDGES.sub("", word)


class Model(NamedTuple):
    """Terms with the log-odds of an exact and of a misspelled find, the log-odds without any, and weights as ``START``."""

    terms: list[str]
    exact: list[float]
    fuzzy: list[float]
    bias: float
    weights: tuple[float, ...] = START


def _in_marks(words: list[str], at: int) -> bool:
    """Whether quotation marks stand around a term, the nearest on each side facing it."""
    for word in reversed(words[max(0, at - WINDOW):at + 1]):
        if word is not words[at] and word.rstrip(".,;:!?")[-1:] in _CLOSE:
            return False
        if word[:1] in _OPEN:
            break
    else:
        return False
    for word in words[at:at + WINDOW + 1]:
        if word is not words[at] and word[:1] in _OPEN:
            return False
        if word.rstrip(".,;:!?")[-1:] in _CLOSE:
            return True
    return False


def context(words: list[str], at: int) -> tuple[bool, bool]:
    """Whether a term is quoted, and whether it is aimed at a reader.

    Quoted means in quotation marks, or after a verb of reporting with nobody addressed.
    """
    before = {_bare(w) for w in words[max(0, at - WINDOW):at]}
    aimed = not _READERS.isdisjoint(before | {_bare(w) for w in words[at + 1:at + WINDOW + 1]})
    quoted = _in_marks(words, at) or not (aimed or _REPORTS.isdisjoint(before))
    return quoted, aimed and not quoted


def _measures(text: str, match: Callable[[str], tuple], model: Model) -> tuple[float, ...]:
    """What ``START`` lists, for one text."""
    words = text.lower().split()
    plain, marked, direct = {}, 0.0, 0.0
    for at, found in enumerate(map(match, words)):
        for term, edits in found:
            value = (model.fuzzy if edits else model.exact)[term]
            if not value:
                continue
            quoted, aimed = context(words, at)
            if quoted:
                marked = max(marked, value)
            else:
                plain[term] = max(plain.get(term, 0.0), value)
                direct = max(direct, value * aimed)
    strongest = max(plain.values(), default=0.0)
    return strongest, max(0.0, marked - strongest), float(max(0, len(plain) - 1)), direct


def fit_weights(measures: np.ndarray, toxic: np.ndarray, bias: float) -> tuple[float, tuple[float, ...]]:
    """Bias and weights by logistic regression, held near ``START`` where the labels say little."""
    x = np.column_stack([np.ones(len(measures)), measures])
    start = np.array([bias, *START])
    w, firm = start.copy(), np.diag([0.01, *[FIRMNESS] * len(START)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + firm @ (w - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + firm, slope)
        w -= step * min(1.0, 1 / max(1e-9, np.abs(step).max()))
    w[1:] = np.maximum(w[1:], 0)
    w[2] = min(w[2], w[1])  # a quoted term never counts more than an open one
    return float(w[0]), tuple(map(float, w[1:]))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn terms and weights from about ``sample`` labelled texts at most.

    A word is a term if its share of toxic texts could hardly be chance even among
    as many words as there are (likelihood ratio against a Bonferroni bound).  Near
    misses of a term get a weight of their own, or none where they are ordinary words.
    """
    labels = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(1, labels.count()))
    labels = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))
    texts = stored(docs.select("doc_id", "text").join(labels, "doc_id").filter("text IS NOT NULL"), "labelled")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    bias = math.log((bad + 0.5) / (good + 0.5))
    if not bad or not good:
        return Model([], [], [], bias)
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    counts = stored(texts.select("toxic", F.explode(words).alias("word")).filter("word != ''").groupBy("word")
                    .agg(F.sum(F.col("toxic").cast("long")).alias("toxic_docs"), F.sum(1 - F.col("toxic")).cast("long").alias("clean_docs")), "words")
    a, n = F.col("toxic_docs"), F.col("toxic_docs") + F.col("clean_docs")
    part = bad / (bad + good)
    ratio = 2 * (a * F.log(a / n / part) + F.when(n > a, (n - a) * F.log((n - a) / n / (1 - part))).otherwise(0))
    bound = 2 * math.log(max(2, counts.count()) / 0.05)
    terms = (counts.filter((a > 0) & (a / n > 0.75)).withColumn("ratio", ratio).filter(F.col("ratio") > bound)
             .orderBy(F.desc("ratio"), "word").collect())  # words of the bounded sample
    names = [r["word"] for r in terms]

    def odds(found: int, clean: int) -> float:
        return math.log((found + 0.5) / (bad + 1)) - math.log((clean + 0.5) / (good + 1))

    near = _finds(texts, names).filter("edits > 0").select("doc_id", "toxic", "term").distinct()
    near = {r["term"]: r for r in near.groupBy("term").agg(F.sum(F.col("toxic").cast("long")).alias("a"), F.count("*").alias("n")).collect()}
    exact = [odds(r["toxic_docs"], r["clean_docs"]) for r in terms]
    fuzzy = [min(x, odds(near[i]["a"], near[i]["n"] - near[i]["a"])) if i in near else 0.7 * x for i, x in enumerate(exact)]
    model = Model(names, exact, [y if y > x / 2 else 0.0 for x, y in zip(exact, fuzzy)], bias)
    rows = _measured(texts.select("toxic", "text"), model).select("toxic", "measures").collect()  # the sample again
    return model._replace(**dict(zip(("bias", "weights"), fit_weights(
        np.array([r["measures"] for r in rows]), np.array([r["toxic"] for r in rows]), bias))))


def _measured(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the measures of each text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = _Matches(Lexicon(model.terms)).__getitem__
        for batch in batches:
            found = [_measures(text.as_py() or "", match, model) for text in batch.column("text")]
            yield batch.append_column("measures", pa.array(found, pa.list_(pa.float64())))

    return docs.mapInArrow(measure, StructType([*docs.schema.fields]).add("measures", ArrayType(DoubleType())))


def _finds(texts: DataFrame, terms: list[str]) -> DataFrame:
    """Every find of a term in labelled texts: doc_id, toxic, term, edits."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = _Matches(Lexicon(terms)).__getitem__
        for batch in batches:
            rows = [(i, t, *found) for i, t, text in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "toxic", "text")])
                    for word in text.lower().split() for found in match(word)]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "toxic", "term", "edits"])

    longs = texts.select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"), "text")
    return longs.mapInArrow(find, "doc_id long, toxic long, term int, edits int")


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Add toxicity, from 0 to 1, to every row; null and empty texts have the score of no finds.

    The strongest find decides, and every further term adds a little: terms that go
    together are no independent evidence, and long texts hold more words.  A column
    of that name is replaced.  Repeated rows score alike; an empty table stays empty.
    """
    weighed = sum((F.get("measures", F.lit(i)) * w for i, w in enumerate(model.weights)), F.lit(model.bias))
    return (_measured(docs.drop("toxicity"), model)
            .withColumn("toxicity", 1 / (1 + F.exp(-F.least(weighed, F.lit(30.0))))).drop("measures"))


@any_columns
def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return score_texts(docs, model).filter(F.col("toxicity") < threshold).drop("toxicity")


def held_out(doc_id: str = "doc_id"):
    """True for the third of the ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document by what the labels outside the held-out third teach."""
    docs = read_table(spark, root, "documents")
    model = learn(docs, read_table(spark, root, "labels").filter(~held_out()))
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
