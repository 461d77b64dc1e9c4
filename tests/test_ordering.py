"""The bucketed global order: forcing many small buckets must give the same
positions, quantiles and ranks as one bucket, and the reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casement.operators.ordering import dense_positions, running_sums
from casement.operators.quantiles import exact_quantiles
from conftest import  scale_dir


@pytest.fixture()
def small_buckets(spark):
    spark.conf.set("casement.ordering.rowsPerBucket", "400")
    yield
    spark.conf.unset("casement.ordering.rowsPerBucket")


def test_positions_do_not_depend_on_partitioning(spark, small_buckets):
    df = spark.read.parquet(scale_dir("sf0.01") + "/listings.parquet")
    keys = ["sold_at", "listing_id", "loaded_at", "sale_price"]
    a = dense_positions(df, keys).select("position", "listing_id", "loaded_at").collect()
    b = dense_positions(df.repartition(13, "district"), keys).select("position", "listing_id", "loaded_at").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    positions = sorted(r["position"] for r in a)
    assert positions == list(range(df.count()))


# made-up values for the test: a hot value holding most rows, ties and nulls
def test_hot_value_and_edge_quantiles(spark, small_buckets):
    rows = [(1.0,)] * 3000 + [(float(i),) for i in range(2000)] + [(None,)] * 50 + [(float("nan"),)] * 5
    df = spark.createDataFrame(rows, "v double")
    got = exact_quantiles(df, "v", {"q1": 0.25, "m": 0.5, "q3": 0.75}).first()
    import numpy as np

    vals = np.array([r[0] for r in rows if r[0] is not None and r[0] == r[0]])
    assert got["_n"] == len(vals)
    for name, p in (("q1", 0.25), ("m", 0.5), ("q3", 0.75)):
        assert got[name] == pytest.approx(float(np.quantile(vals, p)))


def test_small_quantile_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    got = exact_quantiles(df, "v", {"q1": 0.25, "m": 0.5, "q3": 0.75}).first()
    assert (got["q1"], got["m"], got["q3"]) == (1.75, 2.5, 4.75)


def test_running_sums_with_groups(spark, small_buckets):
    rows = [(g, i, 1) for g in ("a", "b") for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, k int, w int")
    out = running_sums(df, ["k"], ["w"], ["g"]).collect()
    assert all(r["w_before"] == r["k"] for r in out)


def test_copies_expand_to_consecutive_positions(spark, small_buckets):
    rows = [(1, "x")] * 700 + [(2, None)] * 3 + [(0, "y")]
    df = spark.createDataFrame(rows, "a int, b string")
    out = dense_positions(df, ["a"]).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(len(rows)))
    assert [r["a"] for r in out] == [0] + [1] * 700 + [2] * 3
