"""Token ids of whole texts by a public tokenizer file, one Arrow batch at a time."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

#: A byte-level pre-tokenizer always starts a new piece at a space before
#: something visible, so texts can be cut there and the parts encoded alone.
_CUT = re.compile(r" (?=\S)")
_SPACE = re.compile(r"\s")
_MARKS = ".,;:!?"

#: Characters handled at once; bounds the memory that cut texts take.
_SLICE_CHARS = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Parts(dict):
    """Numbers of the parts of texts; an unseen part gets the next number and waits for its ids."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, part: str) -> int:
        self.new.append(part)
        self[part] = number = len(self)
        return number


class Encoder:
    """Encode texts exactly as the tokenizer does on whole texts.

    Words repeat, so ids are kept for up to ``keep`` distinct parts and only new
    parts go through the tokenizer; the memory is emptied when it is full.
    Tokenizers that are not plainly byte-level, and texts that hold an added
    token's string, are encoded whole.
    """

    def __init__(self, path: str, keep: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        self.plain = (spec["normalizer"] is None and split.get("type") == "ByteLevel"
                      and split.get("use_regex", True) and not split.get("add_prefix_space"))
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.starts = np.zeros(self.size, bool)  # ids whose token begins with a space
        for token, number in self.tokenizer.get_vocab().items():
            self.starts[number] = token.startswith("\u0120")
        self.keep = keep
        self.forget()

    def forget(self) -> None:
        self.parts, self.ids, self.marks = _Parts(), [], {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _learn(self) -> None:
        """Fill in the ids of the parts that are new.

        Closing marks after a word are always a piece of their own, so such a
        part is put together from the word and the marks.  Words are encoded
        many at once: each starts where a token begins with a space.
        """
        parts, ids, closed, words, lone = self.parts, self.ids, [], [], []
        for part in parts.new:  # grows by the words that closing marks leave
            word = part.rstrip(_MARKS)
            if word != part and word[-1:].isalnum():
                closed.append((parts[part], parts[word], part[len(word):]))
            elif part.isalnum() or not _SPACE.search(part):
                words.append(part)
            else:
                lone.append(part)
        parts.new = []
        ids += [b""] * (len(parts) - len(ids))
        for part, found in zip(lone, self._whole([" " + x for x in lone])):
            ids[parts[part]] = found
        joined = [" " + " ".join(words[at:at + 50]) for at in range(0, len(words), 50)]
        if joined:
            found = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
            flat = np.concatenate([np.array(x.ids, self.dtype) for x in found])
            cuts = (np.flatnonzero(self.starts[flat]) * flat.itemsize).tolist()
            data = flat.tobytes()
            for part, i, j in zip(words, cuts, [*cuts[1:], len(data)], strict=True):
                ids[parts[part]] = data[i:j]
        for part, word, marks in closed:
            if marks not in self.marks:
                self.marks[marks] = self._whole([marks])[0]
            ids[part] = ids[word] + self.marks[marks]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text in turn; null counts as empty."""
        held, chars = [], 0
        for text in texts:
            held.append(text or "")
            chars += len(held[-1])
            if chars >= _SLICE_CHARS:
                yield from self._slice(held)
                held, chars = [], 0
        yield from self._slice(held)

    def _slice(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self.parts) > self.keep:
            self.forget()
        heads, tails, number = [], [], self.parts.__getitem__
        for text in texts:
            if self.plain and not any(x in text for x in self.added):
                head, *parts = _CUT.split(text)
            else:
                head, parts = text, ()
            heads.append(head)
            tails.append(list(map(number, parts)))
        self._learn()
        ids = self.ids.__getitem__
        for head, tail in zip(self._whole(heads), tails):
            yield np.frombuffer(head + b"".join(map(ids, tail)), self.dtype)


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; Spark's Python workers keep it between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
