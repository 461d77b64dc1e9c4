"""Near-duplicate groups against all pairs of documents.  The texts are made up for the test."""

from __future__ import annotations

import random

from casement.llm.signature_join import near_duplicates

SCHEMA = "doc_id long, text string, n int, component_id long, pairs string"


def shingles(text: str | None) -> frozenset:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in text.translate({k: " " for k in range(9, 14)}).split(" ") if w]
    return frozenset(tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))) if words else frozenset()


def groups(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))

    def top(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[top(a)] = top(b)
    least = {}
    for k, row in enumerate(rows):
        if row[0] is not None:
            least[top(k)] = min(least.get(top(k), row[0]), row[0])
    return [(row[0], len(s), least.get(top(k)), row[0] == least.get(top(k))) for k, (row, s) in enumerate(zip(rows, sets))]


def changed(words: list[str], edits: int, draw: random.Random) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return words


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(11)
    rows = []
    for size, edits, copies in [(120, 7, 250), (60, 3, 40), (12, 1, 30), (300, 12, 60), (200, 30, 40)]:
        base = [f"w{draw.randrange(10**6)}" for _ in range(size)]
        texts = [base]
        for _ in range(copies):  # some copies are copies of copies, so that groups form chains
            texts.append(changed(draw.choice(texts[-3:] + [base]), draw.randrange(edits + 1), draw))
        rows += [" ".join(t) for t in texts]
        variant = base[: size * 3 // 4] + [f"w{draw.randrange(10**6)}" for _ in range(size // 3)]
        rows += [" ".join(changed(variant, draw.randrange(3), draw)) for _ in range(copies // 2)]
    rows += [rows[3], rows[3].upper(), rows[40], "", "", None, None, " \t", "one", "One", "two words", "a b c", "a  b\nc", "ß é"]
    ids = draw.sample(range(10**6), len(rows))
    rows = [(i, text, 0, 1, "x") for i, text in zip(ids, rows)]
    rows += [rows[0], rows[-1], (None, rows[5][1], 0, 1, "x"), (None, "alone without an id", 0, 1, "x"), (None, None, 0, 1, "x")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    order = lambda r: tuple((x is None, x or 0) for x in r)
    expected = groups(rows)
    own = [(i, n, i if c is None else c, (i is None and c is None) or k) for i, n, c, k in expected]
    assert sorted(map(tuple, found), key=order) == sorted(own, key=order)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
