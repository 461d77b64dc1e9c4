"""Forests are grown from counts over all rows, whatever the size of the table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from casement.ml import growing
from casement.ml.training import forest


@pytest.fixture(scope="module")
def rows(spark):
    """Made up for the test: two features decide the label, two are noise."""
    x = [F.rand(k) for k in range(3)]
    found = spark.range(6000).select("id", *[v.alias(f"x{k}") for k, v in enumerate(x)], (F.col("id") % 2).cast("double").alias("x3"))
    found = found.select("id", array_to_vector(F.array("x0", "x1", "x2", "x3")).alias("features"), (F.col("x0") + F.col("x1") > 1).cast("double").alias("label"))
    return found.repartition(3, "id").sortWithinPartitions("id")


def _accuracy(model, rows):
    return model.transform(rows).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


@pytest.mark.parametrize("task_rows, depth", [(200_000, 6), (500, 6), (500, 30)])
def test_forest_is_whole_however_it_is_grown(rows, monkeypatch, tmp_path, task_rows, depth):
    monkeypatch.setattr(growing, "TASK_ROWS", task_rows)
    model = forest(10, depth).fit(rows)
    assert _accuracy(model, rows) >= (0.999 if depth == 30 else 0.95)
    assert model.featureImportances.toArray()[:2].sum() > 0.8
    model.write().save(f"{tmp_path}/forest")
    nodes = rows.sparkSession.read.parquet(f"{tmp_path}/forest/data").select("treeID", "nodeData.*").collect()
    node = {(r["treeID"], r["id"]): r for r in nodes}
    assert len(node) == len(nodes) and len({r["treeID"] for r in nodes}) == 10
    for r in nodes:
        if r["leftChild"] >= 0:
            sides = [node[r["treeID"], r[side]]["impurityStats"] for side in ("leftChild", "rightChild")]
            assert np.allclose(np.sum(sides, axis=0), r["impurityStats"])


def test_no_task_keeps_training_rows(rows, monkeypatch):
    """Between two levels of a large table nothing stays in memory, and a level moves counts only."""
    monkeypatch.setattr(growing, "TASK_ROWS", 500)
    kept = rows.sparkSession.sparkContext._jsc.getPersistentRDDs().size()
    monkeypatch.setattr(growing, "_finish_nodes", None)
    found = []
    split = growing._split_level

    def watched(*args):
        split(*args)
        found.append(rows.sparkSession.sparkContext._jsc.getPersistentRDDs().size())

    monkeypatch.setattr(growing, "_split_level", watched)
    forest(3, 4).fit(rows)
    assert found == [kept] * 4


def test_leaves_keep_their_least_size(rows):
    model = forest(5, 30, 40).fit(rows)
    assert all(t.numNodes > 3 for t in model.trees)
    path = forest(5, 30, 40).grown(rows)
    counts = rows.sparkSession.read.parquet(f"{path}/data").select("nodeData.rawCount").collect()
    assert min(r["rawCount"] for r in counts) >= 40


def test_rare_values_get_limits_of_their_own():
    values = np.concatenate([np.zeros(9000), np.arange(1, 1001)])
    limits = growing.bin_limits(values, 64)
    assert len(limits) <= 63 and limits[0] == 0.5 and len(limits) > 5
    assert growing.bin_limits(np.array([0.0, 0.0, 1.0]), 64).tolist() == [0.5]
    assert growing.bin_limits(np.zeros(5), 64).tolist() == []
