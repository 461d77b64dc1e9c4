"""Turn repair against a search over all edits, cheapest first.  The chat turns are made up for the test."""

from __future__ import annotations

import heapq
import random

import pytest

from casement.llm.turn_repair import repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, kind int"
TEXTS = ["Good.", "Yes!", "no end", " ", "", "Is it?", "Good. \n", None, " "]


def search(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired turns of the cheapest way, by trying all in order of cost and edits."""
    said, faults = set(), []
    for row in rows:
        body = row[1].strip(" \t\n\v\f\r")
        faults.append("gone" if not body or row in said else "cut" if body[-1] not in ".!?" else "")
        said.add(row)
    names = {"u": "user", "a": "assistant"}
    todo, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, k, role, out = heapq.heappop(todo)
        if k == len(rows) and role in ("", "a"):
            return cost, edits, list(out)
        if (k, role) in done:
            continue
        done.add((k, role))
        wanted = "a" if role == "u" else "u"
        heapq.heappush(todo, (cost + 2, edits + "I", k, wanted, (*out, names[wanted] + ":")))
        if k == len(rows):
            continue
        heapq.heappush(todo, (cost + 3, edits + "D", k + 1, role, out))
        if faults[k] != "gone":
            own, more = rows[k][0][:1], int(faults[k] == "cut")
            heapq.heappush(todo, (cost + 2 + more, edits + "R", k + 1, wanted, (*out, f"{names[wanted]}:{rows[k][1]}")))
            if own == wanted or (own == "s" and not role):
                heapq.heappush(todo, (cost + more, edits + "K", k + 1, own, (*out, ":".join(rows[k]))))


def repaired(edits: list) -> tuple[int, str, list[str]]:
    edits = sorted(edits, key=lambda r: (r.place, r.step))
    return sum(r.cost for r in edits), "".join(r.edit for r in edits), [f"{r.role}:{r.text}" for r in edits if r.edit != "D"]


@pytest.mark.parametrize("block_turns", [2, 1024])
def test_repairs_are_the_cheapest(spark, block_turns):
    draw = random.Random(5)
    rows = []
    for conversation in [*range(60), None]:
        for turn in range(draw.choice([1, 2, 5, 9, 30])):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            rows.append((conversation, draw.choice([turn, turn, turn, None, 3]), role, draw.choice(TEXTS) and f"{draw.randrange(40)} {draw.choice(TEXTS) or ''}", "x", 1))
    rows += [(7, 1, "user", text, "x", 1) for text in TEXTS + TEXTS]
    found = {}
    for row in repair_turns(spark.createDataFrame(rows, SCHEMA), block_turns).collect():
        found.setdefault(row.conv_id, []).append(row)
    assert set(found) == {r[0] for r in rows}
    for conversation, edits in found.items():
        own = [(r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conversation]
        assert repaired(edits) == search([r[2:] for r in sorted(own)])
        assert sum(r.edit != "I" for r in edits) == len(own)


def test_faults_and_fits(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "cut of"), (1, 3, "system", "\t")]
    edits = repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    own = sorted((r.turn, r.edit, r.fault, r.fits) for r in edits if r.edit != "I")
    assert own == [(0, "K", None, True), (1, "D", "duplicate", False), (2, "K", "truncated", True), (3, "D", "blank", False)]


def test_no_turns(spark):
    assert repair_turns(spark.createDataFrame([], SCHEMA)).collect() == []
