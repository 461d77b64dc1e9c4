"""Hard negatives of labelled vectors, with tiles of rows left out by their angles.

Every row stores its angle to some reference directions.  By the triangle inequality on
the sphere the angle between two rows lies between the difference and the sum of their
angles to the same direction.  The cosines of these limits times the norms bound the score
of an anchor with a whole tile of neighbouring rows; only tiles whose bounds overlap a
wanted range of scores are scored, in exact integers.

Anchors are read in portions of limited size.  Each portion meets all rows where they
lie, so rows are never sent around; a task hands on the best few of each anchor only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casement.llm.storage import saved

TILE_ROWS = 256
#: Widening of angles in radians, and of scores in proportion, that covers all rounding.
ANGLE_SLACK, SCORE_SLACK = 1e-6, 1e-9
_ROW = "vec_id long, label long, vector binary, norm double, angles binary, nearest int, distance double"


def _packed(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), width)


class _Directions:
    """Adds norms and angles to rows of ``vec_id, label, vector``."""

    def __init__(self, vectors: list[list[int]], width: int) -> None:
        self.width = width
        rows = self._filled(vectors)
        norms = np.linalg.norm(rows, axis=1, keepdims=True)
        self.units = (rows / np.where(norms > 0, norms, 1))[norms[:, 0] > 0]
        if not len(self.units):
            self.units = np.eye(1, width)

    def _filled(self, vectors: list[list[int]]) -> np.ndarray:
        out = np.zeros((len(vectors), self.width), dtype=np.int64)
        for row, vector in zip(out, vectors):
            row[: len(vector)] = vector
        return out

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = self._filled(batch.column("vector").to_pylist())
            norms = np.linalg.norm(rows.astype(float), axis=1)
            cosines = (rows @ self.units.T) / np.where(norms > 0, norms, 1)[:, None]
            angles = np.arccos(np.clip(cosines, -1, 1))
            columns = [batch.column("vec_id"), batch.column("label"), _packed(rows), pa.array(norms), _packed(angles),
                       pa.array(angles.argmin(axis=1), pa.int32()), pa.array(angles.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "vector", "norm", "angles", "nearest", "distance"])


class _Rows:
    """Unpacked rows of an Arrow table or batch."""

    def __init__(self, table: pa.Table | pa.RecordBatch, width: int, directions: int) -> None:
        self.id, self.label, self.norm = (table.column(c).to_numpy() for c in ("vec_id", "label", "norm"))
        self.vector = _matrix(table.column("vector"), np.int64, width)
        self.angles = _matrix(table.column("angles"), float, directions)

    def part(self, which: slice) -> _Rows:
        out = object.__new__(_Rows)
        out.__dict__ = {k: v[which] for k, v in self.__dict__.items()}
        return out


def score_bounds(anchors: _Rows, tile: _Rows) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any row of a tile."""
    low, high, own = tile.angles.min(axis=0), tile.angles.max(axis=0), anchors.angles
    least = np.maximum(np.maximum(low - own, own - high), 0).max(axis=1)
    far = np.clip(np.pi - own, low, high)  # where the upper limit is greatest
    most = np.minimum(own + far, 2 * np.pi - own - far).min(axis=1)
    near, away = np.cos(np.maximum(least - ANGLE_SLACK, 0)), np.cos(np.minimum(most + ANGLE_SLACK, np.pi))
    short, long = tile.norm.min(), tile.norm.max()
    slack = SCORE_SLACK * anchors.norm * long + 1
    return anchors.norm * away * np.where(away > 0, short, long) - slack, anchors.norm * near * np.where(near > 0, long, short) + slack


def _scores(anchors: _Rows, tile: _Rows) -> np.ndarray:
    if anchors.norm.max(initial=0) * tile.norm.max(initial=0) < 2**52:  # exact in floating point, and much faster
        return (anchors.vector.astype(float) @ tile.vector.T.astype(float)).astype(np.int64)
    return anchors.vector @ tile.vector.T


class _Best:
    """The ``keep`` highest scores of each owner so far, ties by smaller id."""

    def __init__(self, owners: int, keep: int) -> None:
        self.keep = keep
        self.owner = self.score = self.id = np.zeros(0, dtype=np.int64)
        self.least = np.full(owners, np.iinfo(np.int64).min)

    def add(self, owner: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(owner):
            return
        owner, score, ids = (np.concatenate(x) for x in ((self.owner, owner), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, ~score, owner))
        owner = owner[order]
        begin = np.searchsorted(owner, owner)
        place = np.arange(len(owner)) - begin
        kept = place < self.keep
        self.owner, self.score, self.id = owner[kept], score[order][kept], ids[order][kept]
        full = place == self.keep - 1
        self.least[owner[full]] = score[order][full]


class _Search:
    """Best rows of each anchor within score ranges; runs on Arrow batches of stored rows.

    ``low`` and ``high`` have a row for each anchor and a column for each of its ranges.
    """

    def __init__(self, anchors: _Rows, low: np.ndarray, high: np.ndarray, same_label: bool, keep: int) -> None:
        self.anchors, self.low, self.high, self.same_label, self.keep = anchors, low, high, same_label, keep

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, ranges = self.low.shape
        best = _Best(count * ranges, self.keep)
        for batch in batches:
            rows = _Rows(batch, self.anchors.vector.shape[1], self.anchors.angles.shape[1])
            for at in range(0, len(rows.id), TILE_ROWS):
                self._tile(rows.part(slice(at, at + TILE_ROWS)), best, ranges)
        owner, which = best.owner // ranges, best.owner % ranges
        columns = [pa.array(self.anchors.id[owner]), pa.array(which, pa.int32()), pa.array(best.id), pa.array(best.score)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "range", "vec_id", "score"])

    def _tile(self, tile: _Rows, best: _Best, ranges: int) -> None:
        least, most = score_bounds(self.anchors, tile)
        low = np.maximum(self.low, best.least.reshape(-1, ranges))
        overlap = (most[:, None] >= low) & (least[:, None] <= self.high)
        needed = np.flatnonzero(overlap.any(axis=1))
        if not len(needed):
            return
        anchors = self.anchors.part(needed)
        scores = _scores(anchors, tile)
        fits = (anchors.label[:, None] == tile.label) == self.same_label
        fits &= anchors.id[:, None] != tile.id
        for k in range(ranges):
            a, b = np.nonzero(fits & (scores >= low[needed, k, None]) & (scores <= self.high[needed, k, None]))
            best.add(needed[a] * ranges + k, scores[a, b], tile.id[b])


def _ranked(found: DataFrame, keep: int) -> DataFrame:
    """The best of all tasks: ``keep`` for each anchor and range, with their rank from 1."""
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    directions: int = 16,
    anchors_at_once: int = 16_384,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in a range of scores.

    Takes ``vec_id, label, embedding``; ``is_anchor`` is a condition on them.  A component x
    becomes floor(scale * x), and a score is the integer inner product with the anchor.
    Higher scores come first, ties by smaller id.  Positives have the anchor's label;
    negatives have another and a score from ``percent[0]`` to ``percent[1]`` percent of the
    positive's.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Rows with a null id, label or vector, or with a component that is null or not finite,
    take no part.  Of rows with the same id, that with the least label and vector takes part.
    A short vector counts as filled up with zeros.  Scores have to fit into 64 bits.  Fewer
    rows than asked for are all returned; an anchor without positives has no result, and a
    negative positive score has no range.  Other columns are ignored; an empty table gives
    an empty result.

    The reference directions are ``directions`` rows chosen by the hash of their id; they
    change the speed only.  ``anchors_at_once`` bounds the anchors that a task holds.
    """
    spark = rows.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(F.forall("embedding", finite))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = usable.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("anchor")).alias("row"))
    usable = saved(usable.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")

    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(directions).select("vector").collect()
    measure = _Directions([r["vector"] for r in chosen], width)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = usable.select("vec_id", "label", "vector").mapInArrow(measure, _ROW)
    stored = stored.repartitionByRange(parts, "nearest", "distance", "vec_id").sortWithinPartitions("nearest", "distance", "vec_id")
    stored = saved(stored, "measured_vectors")
    picked = saved(stored.join(usable.where("anchor").select("vec_id"), "vec_id", "left_semi"), "anchors")

    found = []
    portions = max(1, -(-picked.count() // anchors_at_once))
    for portion in range(portions):
        table = picked.where(F.pmod(F.xxhash64("vec_id"), F.lit(portions)) == portion).toArrow()
        found.append(_of_anchors(stored, _Rows(table.combine_chunks(), width, len(measure.units)), positives, negatives, percent))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _of_anchors(stored: DataFrame, anchors: _Rows, positives: int, negatives: int, percent: tuple[int, int]) -> DataFrame:
    kind = "anchor_id long, range int, vec_id long, score long"
    everything = np.full((len(anchors.id), 1), np.iinfo(np.int64).max)
    near = stored.mapInArrow(_Search(anchors, ~everything, everything, True, positives), kind)
    near = saved(_ranked(near, positives), "positives")

    # the range of scores that each positive sets; no range where an anchor has fewer positives
    low, high = np.ones((2, len(anchors.id), positives), dtype=np.int64)
    high[:] = 0
    order = np.argsort(anchors.id)
    table = near.select("anchor_id", "rank", "score").toArrow()
    owner, rank, score = (table.column(c).to_numpy() for c in table.column_names)
    at = (order[np.searchsorted(anchors.id, owner, sorter=order)], rank - 1)
    low[at], high[at] = -(-score * percent[0] // 100), score * percent[1] // 100
    away = stored.mapInArrow(_Search(anchors, low, high, False, negatives), kind)
    away = saved(_ranked(away, negatives), "negatives").alias("n")
    same = (F.col("n.anchor_id") == F.col("p.anchor_id")) & (F.col("n.range") == F.col("p.rank") - 1)
    return away.join(near.alias("p"), same).select(
        "n.anchor_id", F.col("p.vec_id").alias("positive_id"), F.col("n.rank").cast("int").alias("rank"), F.col("n.vec_id").alias("negative_id"),
        F.col("p.score").alias("positive_score"), F.col("n.score").alias("negative_score"),
    )
