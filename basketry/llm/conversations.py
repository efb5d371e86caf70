"""Cheapest repair of damaged conversations, with an audit of every edit.

A sound conversation may open with a system turn and then alternates between user and
assistant, ending with an assistant.  Rows are kept, given another role, deleted or
inserted at a cost.  One pass over the rows of a conversation carries, for each state
of that pattern, the cheapest edits that lead there; of equally cheap ones those
whose initials come first.  Edit sequences are linked nodes that share their
beginnings, so none is ever copied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.shared import stored

PRIME = (1 << 61) - 1
BASE = 1_000_003

#: White space that no turn may consist of.
SPACE = " \t\n\x0b\f\r"

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: States: nothing yet, after a system turn, after a user, after an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_TO = {"u": ((_START, _SYSTEM, _ASSISTANT), _USER, "user"), "a": ((_USER,), _ASSISTANT, "assistant")}
#: What one state can cost over another and still win: two inserted turns to close a
#: pair, one more to open it again, and a deleted system turn.
_HOPELESS = 3 * INSERT + DELETE

#: Nodes held before edits that no later row can change are handed on.
NODES = 100_000
_BATCH = 10_000


class EditPaths:
    """Edit sequences as nodes, each with its letter, a hash of all letters so far and its 1st, 2nd, 4th ... ancestor."""

    def __init__(self, prime: int = PRIME):
        self.prime = prime
        self.letters, self.hashes, self.depths, self.ancestors, self.edits = [""], [0], [0], [[]], [None]
        self._equal: set[tuple[int, int]] = set()

    def add(self, parent: int, letter: str, edit: tuple | None = None) -> int:
        above, power = [parent], 0
        while power < len(self.ancestors[above[-1]]):
            above.append(self.ancestors[above[-1]][power])
            power += 1
        self.letters.append(letter)
        self.hashes.append((self.hashes[parent] * BASE + ord(letter)) % self.prime)
        self.depths.append(self.depths[parent] + 1)
        self.ancestors.append(above)
        self.edits.append(edit)
        return len(self.letters) - 1

    def _lift(self, node: int, depth: int) -> int:
        while self.depths[node] > depth:
            power = (self.depths[node] - depth).bit_length() - 1
            node = self.ancestors[node][power]
        return node

    def _difference(self, a: int, b: int) -> tuple[int, int] | None:
        """First differing nodes of two sequences of one length, letter by letter back to where they part."""
        found, start = None, (a, b)
        while a != b and (a, b) not in self._equal:
            if self.letters[a] != self.letters[b]:
                found = a, b
            a, b = self.ancestors[a][0], self.ancestors[b][0]
        if not found:
            self._equal.add(start)
        return found

    def precedes(self, a: int, b: int) -> bool:
        """Whether the letters of ``a`` come before those of ``b``.

        Hashes of ancestors find the longest common beginning; as hashes can clash, it is then compared itself.
        """
        depth = min(self.depths[a], self.depths[b])
        x, y = self._lift(a, depth), self._lift(b, depth)
        if self.hashes[x] != self.hashes[y]:
            for power in reversed(range(len(self.ancestors[x]))):
                if power < len(self.ancestors[x]):  # fewer, once lifted
                    up, over = self.ancestors[x][power], self.ancestors[y][power]
                    if self.hashes[up] != self.hashes[over]:
                        x, y = up, over
            found = self._difference(self.ancestors[x][0], self.ancestors[y][0]) or (x, y)
        else:
            found = self._difference(x, y)
        if found:
            return self.letters[found[0]] < self.letters[found[1]]
        return self.depths[a] < self.depths[b]

    def path(self, node: int, top: int = 0) -> list[int]:
        """Nodes from below ``top`` down to ``node``."""
        nodes = []
        while node != top:
            nodes.append(node)
            node = self.ancestors[node][0]
        return nodes[::-1]

    def shared(self, nodes: list[int]) -> int:
        """The last node that all of ``nodes`` come from."""
        while len(set(nodes)) > 1:
            deepest = max(nodes, key=self.depths.__getitem__)
            nodes = [self.ancestors[n][0] if n == deepest else n for n in nodes]
        return nodes[0]


class Repair:
    """The cheapest edits of one conversation, whose rows come in order through ``row``."""

    def __init__(self, prime: int = PRIME, nodes: int = NODES):
        self.prime, self.limit, self.nodes = prime, nodes, nodes
        self.paths = EditPaths(prime)
        self.live = self._with_inserts({_START: (0, 0)})

    def _cheapest(self, offers: list[tuple[int, int, str, tuple]]) -> tuple[int, int]:
        least = min(o[0] for o in offers)
        best = None
        for cost, parent, letter, edit in offers:
            if cost == least:
                node = self.paths.add(parent, letter, edit) if letter else parent
                if best is None or self.paths.precedes(node, best):
                    best = node
        return least, best

    def _with_inserts(self, live: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        for sources, to, role in _TO.values():
            offers = [(live[s][0] + INSERT, live[s][1], "I", (role, INSERT, None)) for s in sources if s in live]
            if to in live:
                offers.append((*live[to], "", None))
            if offers:
                live = live | {to: self._cheapest(offers)}
        least = min(cost for cost, _ in live.values())
        return {s: found for s, found in live.items() if found[0] <= least + _HOPELESS}

    def row(self, initial: str, must_go: bool, truncated: bool, key: tuple) -> Iterator[tuple]:
        """Take the next row; gives the edits that are settled."""
        offers = {s: [(cost + DELETE, node, "D", (None, DELETE, key))] for s, (cost, node) in self.live.items()}
        for state, (cost, node) in self.live.items() if not must_go else ():
            extra = TRUNCATED if truncated else 0
            if initial == "s" and state == _START:
                offers.setdefault(_SYSTEM, []).append((cost + extra, node, "K", (None, extra, key)))
            for letter, (sources, to, role) in _TO.items():
                if state in sources:
                    if letter == initial:
                        offers.setdefault(to, []).append((cost + extra, node, "K", (None, extra, key)))
                    offers.setdefault(to, []).append((cost + REROLE + extra, node, "R", (role, REROLE + extra, key)))
        self.live = self._with_inserts({s: self._cheapest(o) for s, o in offers.items()})
        if len(self.paths.letters) > self.limit:
            yield from self._settle()

    def _settle(self) -> Iterator[tuple]:
        """Hand on what all live sequences begin with, and keep only what they add to it."""
        old, top = self.paths, self.paths.shared([node for _, node in self.live.values()])
        yield from self._edits(old.path(top))
        self.paths, moved = EditPaths(self.prime), {top: 0}
        for _, node in self.live.values():
            for n in old.path(node, top):
                if n not in moved:
                    moved[n] = self.paths.add(moved[old.ancestors[n][0]], old.letters[n], old.edits[n])
        self.live = {s: (cost, moved[node]) for s, (cost, node) in self.live.items()}
        self.limit = max(self.nodes, 2 * len(moved))

    def _edits(self, nodes: list[int]) -> Iterator[tuple]:
        for n in nodes:
            yield self.paths.letters[n], *self.paths.edits[n]

    def end(self) -> Iterator[tuple]:
        """The remaining edits."""
        offers = [(*self.live[s], "", None) for s in (_START, _ASSISTANT) if s in self.live]
        yield from self._edits(self.paths.path(self._cheapest(offers)[1]))


def faults(rows: DataFrame) -> DataFrame:
    """Slim rows with their first fault: blank, duplicate (of role and text in an earlier row) or truncated, else null.

    Rows of a conversation are ordered by turn (null first), then role and a hash of the text.
    ``file`` and ``row`` say where in ``rows``, a stored table, the text is.
    """
    text = F.rtrim("text", F.lit(SPACE))
    slim = rows.select(
        "conv_id", "turn", "role", F.unhex(F.sha2("text", 256)).alias("digest"),
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
        (text == "").alias("blank"), (~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    first = (slim.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn", "file", "row")).alias("at"))
             .select("at.file", "at.row", F.lit(True).alias("first")))
    return slim.join(first, ["file", "row"], "left").withColumn(
        "fault", F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate")
        .when(F.col("truncated"), "truncated")).drop("first", "blank", "truncated")


_ORDER = ("conv_id", "turn", "role", "digest", "file", "row")


def planned_edits(checked: DataFrame, prime: int = PRIME, nodes: int = NODES) -> DataFrame:
    """The cheapest edits of every conversation, in order: conv_id, at, edit, new_role, cost, file, row.

    The rows of a conversation stream through one task, a few dozen bytes each.
    """
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("conv_id", "at", "edit", "new_role", "cost", "file", "row")
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
        out, now, repair, at = [], None, None, 0

        def note(edits: Iterator[tuple]) -> None:
            nonlocal at
            for letter, role, cost, key in edits:
                out.append((now[0], at, letter, role, cost, *(key or (None, None))))
                at += 1

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for conv, role, fault, *key in zip(*(batch.column(c).to_pylist()
                                                 for c in ("conv_id", "role", "fault", "file", "row"))):
                if now != (conv,):
                    if repair:
                        note(repair.end())
                    now, repair, at = (conv,), Repair(prime, nodes), 0
                note(repair.row(role[:1], fault in ("blank", "duplicate"), fault == "truncated", tuple(key)))
                if len(out) >= _BATCH:
                    yield batch_of(out)
                    out = []
        if repair:
            note(repair.end())
        if out:
            yield batch_of(out)

    return (checked.repartition("conv_id").sortWithinPartitions(*_ORDER).mapInArrow(
        plan, "conv_id long, at long, edit string, new_role string, cost long, file long, row long"))


def apply_edits(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """The edits with the role and text that each leaves: conv_id, at, edit, role, text; both null where a row goes."""
    stay = F.col("edit").isin("K", "R")
    texts = rows.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
                        "role", "text")
    kept = edits.filter(stay).join(texts, ["file", "row"]).withColumn("role", F.coalesce("new_role", "role"))
    others = edits.filter(~stay).select(
        "conv_id", "at", "edit", F.col("new_role").alias("role"), F.when(F.col("edit") == "I", "").alias("text"))
    return kept.select("conv_id", "at", "edit", "role", "text").unionByName(others)


def _written_out(applied: DataFrame) -> DataFrame:
    """Per conversation the initials of its edits, and a digest of what they leave, one text at a time."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, letters, sha, begun = None, [], None, False

        def done() -> pa.RecordBatch:
            return pa.record_batch({"conv_id": pa.array(now, pa.int64()), "audit": ["".join(letters)],
                                    "repaired_sha256": [sha.hexdigest()]})

        for batch in batches:
            for conv, edit, turn in zip(*(batch.column(c) for c in ("conv_id", "edit", "turn"))):
                if now != (conv.as_py(),):
                    if now:
                        yield done()
                    now, letters, sha, begun = (conv.as_py(),), [], hashlib.sha256(), False
                letters.append(edit.as_py())
                if turn.is_valid:
                    sha.update(b"\n" * begun + turn.as_py())
                    begun = True
        if now:
            yield done()

    return (applied.withColumn("turn", F.concat("role", F.lit(":"), "text").cast("binary"))
            .select("conv_id", "at", "edit", "turn").repartition("conv_id").sortWithinPartitions("conv_id", "at")
            .mapInArrow(digest, "conv_id long, audit string, repaired_sha256 string"))


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit and
    repaired_sha256.  Every row counts under its first fault.  ``gaps`` are turn numbers
    missing between the lowest and the highest; ``illegal`` counts neighbours whose
    roles may not follow each other.  ``audit`` has the initials of Keep, Rerole, Delete
    and Insert; ``repaired_sha256`` is taken over the repaired ``role:text`` lines.

    A null role or text counts as empty, rows with a null conv_id are one conversation, a
    null turn comes first.  A repeated row is a duplicate.  Other columns are not read.
    An empty table gives no rows.
    """
    rows = stored(conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")), "turns")
    checked = stored(faults(rows), "checked-turns")
    edits = stored(planned_edits(checked), "edits")
    number = {f: F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")}
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    before = F.lag(F.left("role", F.lit(1))).over(Window.partitionBy("conv_id").orderBy(*_ORDER[1:]))
    pair = F.concat(before, F.left("role", F.lit(1)))  # null for the first row
    counts = (checked.withColumn("misplaced", ~pair.isin("su", "ua", "au")).groupBy("conv_id")
              .agg(F.coalesce(span, F.lit(0)).alias("gaps"), *number.values(),
                   F.count_if("misplaced").alias("illegal")))
    parts = [edits.groupBy("conv_id").agg(F.sum("cost").alias("cost")), _written_out(apply_edits(rows, edits))]
    for part in parts:
        part = part.withColumnRenamed("conv_id", "of")
        counts = counts.join(part, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return counts.select("conv_id", "gaps", *number, "illegal", "cost", "audit", "repaired_sha256")
