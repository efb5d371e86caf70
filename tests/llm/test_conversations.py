import hashlib
import heapq
import random
import re

import pytest

from basketry.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(rows):
    """Cheapest edits of (initial, must_go, truncated) rows, searched by cost and then by initials."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit
        if (i, last) in seen:
            continue
        seen.add((i, last))
        follow = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        heapq.heappush(heap, (cost + 5, audit + "I", i, follow))
        if i < len(rows):
            initial, must_go, truncated = rows[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last))
            if not must_go:
                if initial == follow or (initial == "s" and last == ""):
                    heapq.heappush(heap, (cost + 5 * truncated, audit + "K", i + 1, initial))
                heapq.heappush(heap, (cost + 1 + 5 * truncated, audit + "R", i + 1, follow))


@pytest.mark.parametrize("prime", [C.PRIME, 3])  # three hashes: nearly every comparison clashes
@pytest.mark.parametrize("nodes", [C.NODES, 10])
def test_repair_is_cheapest_and_first(prime, nodes):
    draw = random.Random(5)
    for n in [*range(12)] * 40 + [300]:
        rows = [(draw.choice("suaux"), draw.random() < 0.2, draw.random() < 0.2) for _ in range(n)]
        repair, edits = C.Repair(prime, nodes), []
        for i, row in enumerate(rows):
            edits += repair.row(*row, (i,))
        edits += repair.end()
        assert (sum(e[2] for e in edits), "".join(e[0] for e in edits)) == plain_repair(rows), rows
        assert [e[3] for e in edits if e[0] != "I"] == [(i,) for i in range(n)]


def test_settled_edits_leave_memory():
    repair = C.Repair(nodes=200)
    given = sum(len(list(repair.row("ua"[i % 2], False, False, (i,)))) for i in range(20_000))
    assert given > 19_000 and len(repair.paths.letters) < 400


def plain_report(rows):
    """The report of one conversation, stated row by row."""
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1], r[2] or "", hashlib.sha256((r[3] or "").encode()).digest()))
    seen, checked, number = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, _, role, text in order:
        role, text = role or "", text or ""
        visible = re.sub(r"[\x20\x09-\x0D]+", "", text)
        fault = ("blank" if not visible else "duplicate" if (role, text) in seen
                 else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            number[fault] += 1
        checked.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = plain_repair(checked)
    turns = {r[1] for r in rows if r[1] is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(checked, checked[1:]))
    left, last, i = [], "", 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else (order[i][2] or "", order[i][3] or "")
        i += edit != "I"
        if edit != "D":
            if edit != "K":
                role = "assistant" if last == "u" else "user"
            last = role[:1]
            left.append(f"{role}:{text}")
    return (rows[0][0], gaps, *number.values(), illegal, cost, audit,
            hashlib.sha256("\n".join(left).encode()).hexdigest())


def test_report_matches_plain_version(spark):
    draw, rows = random.Random(8), []
    # Made-up turns, damaged in every way a row can be.
    texts = ["Well then.", "Is it so?", "cut off", "", " \t\n", None, "Ça va!", "end. \r\n", "x" * 200_000 + "."]
    for conv in [*range(60), None]:
        for turn in range(draw.randrange(1, 9)):
            row = (conv, draw.choice([turn, turn, turn + 2, None]),
                   draw.choice(["user", "assistant", "system", "tool", None]), draw.choice(texts))
            rows += [row] * draw.choice([1, 1, 1, 2])
    frame = spark.createDataFrame([(*r, "more") for r in rows], SCHEMA + ", edit string")
    want = [plain_report([r for r in rows if r[0] == conv]) for conv in [*range(60), None]]
    got = [tuple(r) for r in C.repair_report(frame).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_no_conversations(spark):
    assert C.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
