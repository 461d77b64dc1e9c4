"""Exact quantiles against NumPy, over values from all corners of the double range."""

from __future__ import annotations

import math
import struct

import numpy as np
import pytest

from casement.operators.quantiles import column_medians, digits, exact_quantiles

PROBS = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p83": 0.83, "highest": 1.0}


def values() -> list[float]:
    draw = np.random.default_rng(4)
    raw = [struct.unpack("d", b)[0] for b in (draw.integers(0, 2**64, dtype=np.uint64).tobytes() for _ in range(400))]
    powers = [s * 2.0**e for e in (-1074, -1022, -3, 0, 1, 52, 53, 1023) for s in (1, -1)]
    beside = [math.nextafter(p, q) for p in powers for q in (0, math.copysign(math.inf, p))]
    return [x for x in raw + powers + beside + [0.0, -0.0, 5e-324, 1.7976931348623157e308] if math.isfinite(x)]


def test_digits_order_like_the_values(spark):
    df = spark.createDataFrame([(x,) for x in values()], "v double")
    rows = sorted(df.select("v", *digits(df["v"])).collect())
    keys = [tuple(r[1:]) for r in rows]
    assert keys == sorted(keys)
    assert all((a == b) == (x[0] == y[0]) for a, b, x, y in zip(keys, keys[1:], rows, rows[1:]))


@pytest.mark.parametrize("partitions", [1, 7])
def test_quantiles_equal_numpy(spark, partitions):
    draw = np.random.default_rng(9)
    groups = {
        "wide": [float(x) for x in draw.lognormal(0, 40, 301)] + [-3.5, 0.0],
        "close": [1.7e9 + k / 1e6 for k in draw.integers(0, 10**6, 500).tolist()],
        "ties": [7.0] * 200 + [8.0, 9.0],
        "one": [-2.25],
        None: [1.0, 2.0, 3.0, 10.0],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("ties", None), ("ties", math.nan), ("none", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double").repartition(partitions), "v", PROBS, ["g"]).collect()
    assert {r["g"] for r in found} == set(groups)
    for r in found:
        assert r["_n"] == len(groups[r["g"]])
        np.testing.assert_allclose([r[name] for name in PROBS], np.quantile(groups[r["g"]], list(PROBS.values())), rtol=1e-12)


def test_infinite_values_and_no_values(spark):
    df = spark.createDataFrame([(-math.inf,), (1.0,), (math.inf,), (math.inf,)], "v double")
    row = exact_quantiles(df, "v", {"lowest": 0.0, "second": 1 / 3, "highest": 1.0}).first()
    assert (row["lowest"], row["second"], row["highest"]) == (-math.inf, 1.0, math.inf)
    assert exact_quantiles(df.where("false"), "v", {"m": 0.5}).collect() == [(None, None)]
    assert column_medians(df.where("false"), ["v"]) == {"v": None}
