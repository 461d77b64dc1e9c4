"""Hard negatives against a plain sort of all rows for every anchor."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casement.llm import hard_negatives as module
from casement.llm.hard_negatives import hard_negatives, score_bounds

SCHEMA = "vec_id long, label int, embedding array<float>, score string, rank int"


def listed(rows: list[tuple], anchor) -> set[tuple]:
    usable = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            usable[i] = min(usable.get(i, row), row)
    out = set()
    for a, (label, vector) in usable.items():
        if anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, k) for i, (k, v) in usable.items() if i != a)
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                near = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
                out |= {(a, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(near[:10])}
    return out


@pytest.mark.parametrize("anchors_at_once", [7, 1000])
def test_matches_a_plain_sort(spark, monkeypatch, anchors_at_once):
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = []
    for i in range(900):
        spread = draw.choice([0.0, 0.05, 0.4])
        size = draw.choice([0.1, 1.0, 30.0])
        rows.append((i, draw.randrange(4), [size * (x + draw.gauss(0, spread)) for x in draw.choice(centres)], "x", 0))
    rows += [(5, 0, [1.0] * 6, "x", 0), (5, 0, [1.0] * 6, "x", 0), (None, 1, [1.0] * 6, "x", 0), (901, None, [1.0] * 6, "x", 0)]
    rows += [(902, 1, None, "x", 0), (903, 1, [1.0, None], "x", 0), (904, 1, [math.nan] * 6, "x", 0), (905, 1, [math.inf] * 6, "x", 0)]
    rows += [(910, 1, [0.0] * 6, "x", 0), (920, 1, [2.0, 1.0], "x", 0), (930, 9, [1.0] * 6, "x", 0), (940, 1, [], "x", 0)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, anchors_at_once=anchors_at_once).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == listed(rows, lambda i: i % 10 == 0)


def test_bounds_hold_and_leave_tiles_out():
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    rows = object.__new__(module._Rows)
    rows.vector = np.floor(256 * (centres[np.arange(600) // 100] + 0.1 * draw.normal(size=(600, 8)))).astype(np.int64)
    rows.norm, units = np.linalg.norm(rows.vector, axis=1), centres / np.linalg.norm(centres, axis=1, keepdims=True)
    rows.angles = np.arccos(np.clip(rows.vector @ units.T / rows.norm[:, None], -1, 1))
    scores, apart = rows.vector @ rows.vector.T, 0
    for at in range(0, 600, 50):
        low, high = score_bounds(rows, rows.part(slice(at, at + 50)))
        assert (scores[:, at : at + 50] >= low[:, None]).all() and (scores[:, at : at + 50] <= high[:, None]).all()
        apart += (high < 0.5 * rows.norm**2).mean() / 12
    assert apart > 0.5


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
