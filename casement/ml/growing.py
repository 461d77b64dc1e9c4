"""Growing random forests over any number of rows.

Feature values become numbers of bins once, and the binned rows are stored.  Large nodes are
split level by level: each task counts the classes per node, candidate feature and bin over
all its rows, tree after tree, and the counts are added up for each tree.  So what moves
depends on the nodes and not on the rows, and no task keeps rows.  Nodes of a tree without a
near depth limit are finished elsewhere once they are small: their rows are gathered in one
task, which grows everything below them.

The result is a saved ``RandomForestClassificationModel``.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casement.session import run_dir, stored

#: Rows that the limits between bins are taken from; every row is used for growing.
BIN_ROWS = 20_000
#: Rows of a node that one task can finish.
TASK_ROWS = 200_000
#: Trees of at most this depth are split level by level to the end, unless all rows fit in a task.
NEAR_DEPTH = 12

# How often a bootstrap sample has a row, for each of 65,536 equally likely draws.
_TIMES = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)

_NODE = "tree int, top int, id int, no double, yes double, left int, feature int, threshold double, gain double"


def bin_limits(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins`` - 1 limits between distinct values, with about as many values between each two.

    After a value that fills several bins the limits lie closer, so that rarer values are told apart."""
    distinct, counts = np.unique(values, return_counts=True)
    between = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return between
    stride, below, limits = len(values) / bins, np.cumsum(counts), []
    for i in range(len(between)):
        target = stride * (len(limits) + 1)
        if len(limits) < bins - 1 and abs(below[i] - target) < abs(below[i + 1] - target):
            limits.append(between[i])
    return np.array(limits)


def sampled_limits(rows: DataFrame, bins: int, seed: int) -> list[np.ndarray]:
    """The limits between the bins of each of ``features array<double>``, by about ``BIN_ROWS`` rows."""
    n = rows.count()
    if not n:
        raise ValueError("trees need training rows")
    seen = (rows.select("features").sample(min(1.0, BIN_ROWS / n), seed) if n > BIN_ROWS else rows.select("features")).toArrow()
    x = seen.column("features").combine_chunks().flatten().to_numpy().reshape(len(seen), -1)
    return [bin_limits(v, bins) for v in x.T]


class Tree:
    """Nodes in the order in which they were found; a right child follows its left one.

    ``open`` has the nodes that may still be split."""

    def __init__(self) -> None:
        self.counts = np.zeros((1, 2))
        self.left, self.feature, self.cut = (np.full(1, -1) for _ in range(3))
        self.gain = np.full(1, -1.0)
        self.open = np.zeros(1, int)

    def split(self, found: Splits, min_leaf: int, last: bool) -> np.ndarray:
        """Split the open nodes where that gains; returns the first child of each, or -1."""
        self.counts[self.open] = found.counts
        gains = found.gain > 1e-12
        parents, size = self.open[gains], len(self.left)
        children = np.full(len(self.open), -1)
        children[gains] = size + 2 * np.arange(len(parents))
        self.left[parents], self.feature[parents], self.cut[parents] = children[gains], found.feature[gains], found.cut[gains]
        self.gain[parents] = found.gain[gains]
        below = np.stack([found.below[gains], found.counts[gains] - found.below[gains]], axis=1).reshape(-1, 2)
        self.counts = np.concatenate([self.counts, below])
        more = np.full(len(below), -1)
        self.left, self.feature, self.cut = (np.concatenate([a, more]) for a in (self.left, self.feature, self.cut))
        self.gain = np.concatenate([self.gain, np.full(len(below), -1.0)])
        mixed = (below.min(axis=1) > 0) & (below.sum(axis=1) >= 2 * min_leaf) & (not last)
        self.open = size + np.flatnonzero(mixed)
        return children

    def find(self, x: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The lowest node that each of the rows ``row`` reaches."""
        node, values, first = np.zeros(len(row), int), x.ravel(), row * x.shape[1]
        # a leaf is its own child on both sides
        leaf = self.left < 0
        left, cut = np.where(leaf, np.arange(len(leaf)), self.left), np.where(leaf, 255, self.cut).astype(np.uint8)
        feature = np.maximum(self.feature, 0)
        while True:
            after = left.take(node)
            after += values.take(first + feature.take(node)) > cut.take(node)
            if (after == node).all():
                return node
            node = after


@dataclass
class Splits:
    """The best split of each node: ``below`` has the class counts of its left side, ``counts`` those of the node."""

    gain: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Growth:
    """Settings and bin limits of a forest, the same in every task."""

    limits: list[np.ndarray]
    trees: int
    depth: int
    min_leaf: int
    seed: int

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, v) for c, v in zip(self.limits, x.T)], axis=1).astype(np.uint8)

    def sample(self, tree: int, block: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Which rows of a block the tree's bootstrap sample has, and how often."""
        draw = np.random.default_rng([self.seed, tree, block])
        times = _TIMES[np.frombuffer(draw.bytes(2 * rows), np.uint16)]
        row = np.flatnonzero(times > 0)
        return row, times[row].astype(float)

    def candidates(self, nodes: int, *key: int) -> tuple[np.ndarray, np.ndarray, int]:
        """A random choice of features for each node, the place of their first bin in the counts, and the number of places."""
        draw, features = np.random.default_rng([self.seed, *key]), len(self.limits)
        orders = draw.permuted(np.tile(np.arange(features), (min(nodes, 1024), 1)), axis=1)
        chosen = orders[:, : math.ceil(math.sqrt(features))]
        if nodes > len(chosen):
            chosen = chosen[draw.integers(0, len(chosen), nodes)]
        widths = np.array([len(c) + 1 for c in self.limits])[chosen]
        ends = np.cumsum(widths).reshape(widths.shape)
        return chosen, ends - widths, int(ends[-1, -1])

    def best(self, counts: np.ndarray, chosen: np.ndarray, start: np.ndarray) -> Splits:
        """The split of each node with the largest gain in Gini impurity, by the counts (a row for each class)."""
        first, places = start.ravel(), counts.shape[1]
        widths = np.diff(np.append(first, places))
        whole = np.add.reduceat(counts, first, axis=1)
        below = np.cumsum(counts, axis=1)
        below -= np.repeat(below[:, first] - counts[:, first], widths, axis=1)
        above = np.repeat(whole, widths, axis=1) - below
        n_below, n_above = below[0] + below[1], above[0] + above[1]
        least = max(self.min_leaf, 1)
        pure = (below[0] ** 2 + below[1] ** 2) / np.maximum(n_below, 1) + (above[0] ** 2 + above[1] ** 2) / np.maximum(n_above, 1)
        pure[(n_below < least) | (n_above < least)] = -1
        node = start[:, 0]
        top = np.maximum.reduceat(pure, node)
        ties = np.flatnonzero(pure == np.repeat(top, np.diff(np.append(node, places))))
        place = ties[np.searchsorted(ties, node)]
        part = np.searchsorted(first, place, side="right") - 1
        total = whole[:, :: start.shape[1]]
        n = np.maximum(total[0] + total[1], 1)
        gain = np.where(top < 0, -1.0, top / n - (total[0] ** 2 + total[1] ** 2) / n**2)
        return Splits(gain, chosen.ravel()[part], place - first[part], below[:, place].T, total.T)

    def finish(self, table: pa.Table) -> pa.Table:
        """Grow all that is below one node from its rows."""
        number, top, depth = (table.column(c)[0].as_py() for c in ("tree", "top", "depth"))
        y, w, x = (np.concatenate([np.frombuffer(v.as_py(), np.uint8) for v in table.column(c)]) for c in ("y", "w", "x"))
        x, w, row = x.reshape(len(y), -1), w.astype(float), np.arange(len(y))
        tree, at = Tree(), np.zeros(len(y), int)
        while len(tree.open) and depth < self.depth:
            chosen, start, places = self.candidates(len(tree.open), number, top, depth)
            found = self.best(count_classes(x, y, row, w.take(row), at, chosen, start, places), chosen, start)
            depth += 1
            children = tree.split(found, self.min_leaf, depth == self.depth)
            place = np.full(len(tree.left), -1)
            place[tree.open] = np.arange(len(tree.open))
            child = children.take(at)
            goes_right = x.ravel().take(row * x.shape[1] + found.feature.take(at)) > found.cut.take(at)
            at = np.where(child < 0, -1, place.take(child + goes_right))
            row, at = row[at >= 0], at[at >= 0]
        return self.table(number, np.full(len(tree.left), top), tree, np.arange(len(tree.left)))

    def table(self, number: int, top: np.ndarray, tree: Tree, ids: np.ndarray) -> pa.Table:
        """Nodes of a tree as rows of ``_NODE``."""
        limits = np.concatenate([*self.limits, [0.0]])
        first = np.cumsum([0, *map(len, self.limits)])
        split = tree.left[ids] >= 0
        threshold = limits[np.where(split, first[tree.feature[ids]] + tree.cut[ids], len(limits) - 1)]
        columns = [np.full(len(ids), number, np.int32), top.astype(np.int32), ids.astype(np.int32), *tree.counts[ids].T,
                   tree.left[ids].astype(np.int32), tree.feature[ids].astype(np.int32), threshold, tree.gain[ids]]
        return pa.table(columns, names=[c.split()[0] for c in _NODE.split(", ")])


def count_classes(x: np.ndarray, y: np.ndarray, row: np.ndarray, w: np.ndarray, at: np.ndarray, chosen: np.ndarray, start: np.ndarray, places: int) -> np.ndarray:
    """Class counts in every bin of the candidate features, over the rows ``row`` that are in the nodes ``at``, ``w`` times each."""
    place = chosen.take(at, axis=0)
    place += (row * x.shape[1])[:, None]
    cell = start.take(at, axis=0)
    cell += x.ravel().take(place)
    cell += (y.take(row) * np.int64(places))[:, None]
    return np.bincount(cell.ravel(), np.repeat(w, cell.shape[1]), 2 * places).reshape(2, -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for x, y in zip(batch.column("x"), batch.column("y")):
            y = np.frombuffer(y.as_py(), np.uint8)
            yield np.frombuffer(x.as_py(), np.uint8).reshape(len(y), -1), y


def _split_level(blocks: DataFrame, growth: Growth, trees: list[Tree], level: int) -> None:
    """Split the open nodes of all trees by the counts over all rows."""
    shared = blocks.sparkSession.sparkContext.broadcast(trees)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans, totals = {}, {}
        for number, tree in enumerate(shared.value):
            if len(tree.open):
                place = np.full(len(tree.left), -1)
                place[tree.open] = np.arange(len(tree.open))
                plans[number] = place, *growth.candidates(len(tree.open), number, level)
        for x, y in _blocks(batches):
            block = zlib.crc32(x)
            for number, (place, *plan) in plans.items():
                row, w = growth.sample(number, block, len(x))
                at = place.take(shared.value[number].find(x, row))
                left = np.flatnonzero(at >= 0)
                found = count_classes(x, y, row.take(left), w.take(left), at.take(left), *plan)
                totals[number] = totals[number] + found if number in totals else found
        for number, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([total.astype(np.int64).tobytes()])], ["tree", "counts"])

    def choose(table: pa.Table) -> pa.Table:
        number = table.column("tree")[0].as_py()
        counts = sum(np.frombuffer(c.as_py(), np.int64).reshape(2, -1) for c in table.column("counts")).astype(float)
        chosen, start, _ = growth.candidates(len(shared.value[number].open), number, level)
        s = growth.best(counts, chosen, start)
        columns = [np.full(len(s.gain), number, np.int32), np.arange(len(s.gain), dtype=np.int32), s.gain, s.feature.astype(np.int32), s.cut.astype(np.int32), *s.below.T, *s.counts.T]
        return pa.table(columns, names=["tree", "place", "gain", "feature", "cut", "no_below", "yes_below", "no", "yes"])

    kinds = "tree int, place int, gain double, feature int, cut int, no_below double, yes_below double, no double, yes double"
    found = blocks.mapInArrow(count, "tree int, counts binary").groupBy("tree").applyInArrow(choose, kinds).toArrow().sort_by([("tree", "ascending"), ("place", "ascending")])
    column = {c: found.column(c).to_numpy() for c in found.column_names}
    for number, tree in enumerate(trees):
        if len(tree.open):
            own = slice(*np.searchsorted(column["tree"], [number, number + 1]))
            gain, feature, cut, *counts = (column[c][own] for c in found.column_names[2:])
            tree.split(Splits(gain, feature, cut, np.stack(counts[:2], axis=1), np.stack(counts[2:], axis=1)), growth.min_leaf, level + 1 == growth.depth)
    shared.unpersist()


def _finish_nodes(blocks: DataFrame, growth: Growth, trees: list[Tree], waiting: list[dict[int, int]]) -> DataFrame:
    """Everything below the nodes ``waiting`` (with their depth), one task for each node."""
    session = blocks.sparkSession
    shared = session.sparkContext.broadcast((trees, waiting))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, waiting = shared.value
        for x, y in _blocks(batches):
            block = zlib.crc32(x)
            for number, tree in enumerate(trees):
                row, w = growth.sample(number, block, len(x))
                at = tree.find(x, row)
                parts = [(top, depth, np.flatnonzero(at == top)) for top, depth in waiting[number].items()]
                parts = [p for p in parts if len(p[2])]
                columns = [pa.array([number] * len(parts), pa.int32()), *(pa.array([p[k] for p in parts], pa.int32()) for k in (0, 1))]
                kept = [(x[row[p[2]]], y[row[p[2]]], w[p[2]].astype(np.uint8)) for p in parts]
                columns += [pa.array([k[c].tobytes() for k in kept], pa.binary()) for c in range(3)]
                yield pa.RecordBatch.from_arrays(columns, ["tree", "top", "depth", "x", "y", "w"])

    parts = min(sum(map(len, waiting)), 8 * session.sparkContext.defaultParallelism)
    dealt = blocks.mapInArrow(deal, "tree int, top int, depth int, x binary, y binary, w binary")
    return stored(dealt.repartition(parts, "tree", "top").groupBy("tree", "top").applyInArrow(lambda rows: growth.finish(rows), _NODE), "lower_nodes")


def grow(rows: DataFrame, growth: Growth) -> DataFrame:
    """All nodes of a forest over ``features array<double>, label double``, as rows of ``_NODE`` with ids per tree."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = growth.binned(batch.column("features").flatten().to_numpy().reshape(len(batch), -1))
                y = batch.column("label").to_numpy().astype(np.uint8)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]), pa.array([y.tobytes()])], ["x", "y"])

    session = rows.sparkSession
    blocks = stored(rows.mapInArrow(pack, "x binary, y binary"), "binned_rows")
    n = blocks.agg(F.sum(F.octet_length("y"))).first()[0]
    small = TASK_ROWS if n <= TASK_ROWS or growth.depth > NEAR_DEPTH else 0
    trees, waiting = [Tree() for _ in range(growth.trees)], [{} for _ in range(growth.trees)]
    for tree in trees:
        tree.counts[0, 0] = n
    for level in range(growth.depth + 1):
        for tree, later in zip(trees, waiting):
            fits = tree.counts[tree.open].sum(axis=1) <= small
            later.update(dict.fromkeys(tree.open[fits].tolist(), level))
            tree.open = tree.open[~fits]
        if level == growth.depth or not any(len(t.open) for t in trees):
            break
        _split_level(blocks, growth, trees, level)

    done = [np.setdiff1d(np.arange(len(t.left)), list(later)) for t, later in zip(trees, waiting)]
    upper = pa.concat_tables([growth.table(k, ids, t, ids) for k, (t, ids) in enumerate(zip(trees, done))])
    upper = session.createDataFrame(upper, _NODE)
    if not any(waiting):
        return upper
    lower = _finish_nodes(blocks, growth, trees, waiting)
    # the root of a finished part keeps the id of its node; the others follow the upper nodes, part after part
    sizes = session.createDataFrame([(k, len(t.left)) for k, t in enumerate(trees)], "tree int, upper int")
    before = Window.partitionBy("tree").orderBy("top").rowsBetween(Window.unboundedPreceding, -1)
    parts = lower.groupBy("tree", "top").agg((F.count(F.lit(1)) - 1).alias("size")).join(F.broadcast(sizes), "tree")
    shift = (F.col("upper") - 1 + F.coalesce(F.sum("size").over(before), F.lit(0))).cast("int")
    moved = lower.join(F.broadcast(parts.select("tree", "top", shift.alias("shift"))), ["tree", "top"]).withColumns({
        "id": F.when(F.col("id") == 0, F.col("top")).otherwise(F.col("id") + F.col("shift")),
        "left": F.when(F.col("left") < 0, -1).otherwise(F.col("left") + F.col("shift")),
    })
    return upper.unionByName(moved.drop("shift"))


class ForestClassifier(RandomForestClassifier):
    """``RandomForestClassifier`` for two classes and numeric features, grown as this module says.

    Each node chooses among a random square root of the features, by Gini impurity."""

    def grown(self, dataset: DataFrame) -> str:
        """Grow the forest; returns where its model is saved."""
        session = dataset.sparkSession
        rows = dataset.select(vector_to_array(self.getFeaturesCol()).alias("features"), F.col(self.getLabelCol()).cast("double").alias("label"))
        limits = sampled_limits(rows, self.getMaxBins(), self.getSeed())
        nodes = grow(rows, Growth(limits, self.getNumTrees(), self.getMaxDepth(), self.getMinInstancesPerNode(), self.getSeed()))

        # a forest of the same settings over two kinds of rows is saved, and gets the grown nodes
        path = run_dir(session, "steps", "forest")
        two = [(Vectors.dense([float(k % 2)] * len(limits)), float(k % 2)) for k in range(40)]
        super()._fit(session.createDataFrame(two, [self.getFeaturesCol(), self.getLabelCol()]).coalesce(1)).write().save(path)
        is_split, n_rows = F.col("left") >= 0, F.col("no") + F.col("yes")
        node = F.struct(
            "id", (F.col("yes") > F.col("no")).cast("double").alias("prediction"),
            (1 - (F.col("no") * F.col("no") + F.col("yes") * F.col("yes")) / (n_rows * n_rows)).alias("impurity"),
            F.array("no", "yes").alias("impurityStats"), n_rows.cast("long").alias("rawCount"), "gain",
            F.col("left").alias("leftChild"), F.when(is_split, F.col("left") + 1).otherwise(-1).alias("rightChild"),
            F.struct(
                F.col("feature").alias("featureIndex"),
                F.when(is_split, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
                F.lit(-1).alias("numCategories"),
            ).alias("split"),
        )
        nodes.select(F.col("tree").alias("treeID"), node.alias("nodeData")).write.mode("overwrite").parquet(f"{path}/data")
        return path

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        return RandomForestClassificationModel.load(self.grown(dataset))
