"""Byte-pair encoding by an automaton over tokens, compiled from the merges.

The automaton accepts exactly those token sequences that byte-pair encoding can
give.  It begins as one state that every single symbol leads back to.  The merges
then change it one after another: once ``a b`` is merged, ``b`` can no longer
follow ``a``, so ``a`` leads to a copy of its state without that arc, and the new
token leads to where ``b`` leads.  A text has one accepted sequence only, so a
word is encoded in one pass over its symbols, by following arcs; the arcs' labels
spell the text again.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.encoding import tokenizer_file
from basketry.llm.shared import read_table


class MergeAutomaton:
    """States are copies in a tree: each lacks one arc more than the one it was copied from."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.start = 0
        self.copied, self.lacks = [-1], [-1]  # state copied, token that no longer leaves
        self.leads = dict.fromkeys(vocabulary.values(), 0)
        self.made: dict[int, int] = {}  # token: number of the state that its merge added
        self.first: dict[int, int] = {}  # token: left half
        self.arcs: dict[int, bool] = {}
        for a, b in merges:
            left, right, both = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if both in self.made or not self._follows(self.leads[left], right):
                continue  # another merge always comes first
            state = len(self.copied)
            after = self.leads[right]
            self.copied.append(self.leads[left])
            self.lacks.append(right)
            self.leads[left] = state
            self.leads[both], self.made[both], self.first[both] = after, state, left
        merged = {a + b for a, b in merges}
        self.words: dict = {}  # letters of the tokens that can occur, as a trie; None holds the token
        for text, token in vocabulary.items():
            if token in self.made or text not in merged:
                node = self.words
                for symbol in _symbols(text):
                    node = node.setdefault(symbol, {})
                node[None] = token

    def _follows(self, state: int, token: int) -> bool:
        """Whether a state has an arc for a token.

        A token has the arcs that its left half had when the two were merged.
        """
        since = {token: len(self.copied)}
        while token in self.first:
            since[self.first[token]] = self.made[token]
            token = self.first[token]
        while state > 0:
            if self.lacks[state] in since and state <= since[self.lacks[state]]:
                return False
            state = self.copied[state]
        return True

    def encode(self, word: str) -> list[int]:
        """The accepted tokens of a word, its last letter marked by ``ending``.

        Long tokens are tried first.  As one sequence at most leads to any place in
        the word, a place that led nowhere is never tried again.
        """
        size, arcs, seen = len(word), self.arcs, set()
        at, state, trail, choices = 0, self.start, [], self._tokens(word, 0)
        while at < size:
            while choices:
                to, token = choices.pop()
                if to in seen:
                    continue
                key = state << 20 | token
                arc = arcs.get(key)
                if arc is None:
                    arc = arcs[key] = self._follows(state, token)
                if arc:
                    seen.add(to)
                    trail.append((at, state, token, choices))
                    at, state = to, self.leads[token]
                    choices = self._tokens(word, at) if to < size else []
                    break
            else:
                at, state, _, choices = trail.pop()
        return [token for _, _, token, _ in trail]

    def _tokens(self, word: str, at: int) -> list[tuple[int, int]]:
        """Tokens that the letters from a place on spell, each with its end, longest last."""
        node, found = self.words, []
        while at < len(word) and (node := node.get(word[at])) is not None:
            at += 1
            if None in node:
                found.append((at, node[None]))
        return found


_END = "</w>"


def ending(letters: str) -> str:
    """Letters of a word or token whose last one ends a word: that one becomes another letter."""
    return letters[:-1] + chr(ord(letters[-1]) + 0x1000)


def _symbols(token: str) -> str:
    return ending(token[:-len(_END)]) if token.endswith(_END) and len(token) > len(_END) else token


def byte_letters() -> list[str]:
    """A visible letter for each byte: itself if it is one in Latin-1, else the next from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


#: White space of Unicode; Python's own split takes four control characters too.
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_CONTROLS = re.compile(r"[\x1c-\x1f]")


class WordTokenizer:
    """Encode and decode texts by the automaton of a tokenizer file with word ends.

    Such a tokenizer lowers case, drops white space and splits words by a pattern
    before it merges.  Ids are kept for up to ``keep`` distinct words as written.
    """

    def __init__(self, path: str, keep: int = 500_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["end_of_word_suffix"] != _END or spec["decoder"] is not None:
            raise ValueError(f"{path} is no tokenizer with word ends")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        names = {**{i: t for t, i in model["vocab"].items()}, **{i: t for t, i in self.special.items()}}
        self.labels = [names.get(i, "") for i in range(max(names) + 1)]
        self.path, self.keep, self.known = path, keep, {}

    @cached_property
    def automaton(self) -> MergeAutomaton:
        """Compiled when first needed: tasks that only decode do without it."""
        with open(self.path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        return MergeAutomaton(model["vocab"], [tuple(m) for m in model["merges"]])

    def _word(self, written: str) -> bytes:
        words = self.split(written)
        if words == [written]:
            letters = written if written.isascii() and written.isprintable() else "".join(
                [self.letters[b] for b in written.encode()])
            found = np.array(self.automaton.encode(ending(letters)), "<i4").tobytes()
        else:  # marks come off, so the words inside are shared
            found = b"".join([self.known.get(w) or self._word(w) for w in words])
        self.known[written] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; null is empty."""
        if len(self.known) > self.keep:
            self.known.clear()
        parts = self.cut.split(text or "") if self.cut else [text or ""]
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.array([self.special[part]], "<i4").tobytes())
                continue
            part = unicodedata.normalize("NFC", part)
            part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
            words = _BLANKS.split(part) if _CONTROLS.search(part) else part.split()
            known = self.known
            out += [known[w] if w in known else self._word(w) for w in words]
        return np.frombuffer(b"".join(out), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the ids' arcs; word ends stay visible, as the tokenizer has no decoder."""
        return " ".join(map(self.labels.__getitem__, ids.tolist()))


_TOKENIZERS: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer for a file; Spark's Python workers keep it between tasks."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and the ids of each text; null and empty texts have none."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # bounds the ids held at once
                some = batch.slice(at, 500)
                ids = [tokenizer.encode(x.as_py()) for x in some.column("text")]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.record_batch({"doc_id": some.column("doc_id"),
                                       "ids": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """Add decoded, the text that the ids in ``encoded`` (doc_id, ids) spell."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        for batch in batches:
            ids = batch.column("ids")
            flat, ends = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
            texts = [tokenizer.decode(flat[i:j]) for i, j in zip(ends, ends[1:])]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def document_word_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digests of every document's ids, and of the text decoded from them."""
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    both = decode_ids(encode_texts(read_table(spark, root, "documents"), path), path)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
