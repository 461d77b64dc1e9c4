"""Document quality: fixed rules, and an isolation forest on the same statistics.

The forest splits the space of rule statistics at random.  A document that few
splits separate from the rest is unusual.  How unusual a document may be comes from
labelled rows: the limit leaves nearly all good ones in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from casement.llm.storage import saved
from casement.llm.words import NEW_LINE, WHITE_SPACE, TextBlock, mix, text_blocks, window_hashes, words_of

WINDOW = 5
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_KIND = StructType([StructField(c, LongType()) for c in STATISTICS])
SCORE_STEPS = 10_000


def block_statistics(block: TextBlock) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of a block."""
    def within(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(marked[block.data], dtype=np.int64)))
        return sums[block.bounds[1:]] - sums[block.bounds[:-1]]

    def repeats(row: np.ndarray, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, number, count = np.unique(hashed ^ mix(row.astype(np.uint64), 5), return_inverse=True, return_counts=True)
        return number, count

    words = words_of(block, False)
    first, row, hashed = window_hashes(words, block.rows, WINDOW, False)
    number, count = repeats(row, hashed)
    again = first[count[number] > 1] if len(first) else first
    edge = np.zeros(len(words.row) + WINDOW + 1, dtype=np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + WINDOW, -1)
    covered = words.row[np.cumsum(edge)[: len(words.row)] > 0]

    lines = words_of(block, False, NEW_LINE)
    filled = np.concatenate(([0], np.cumsum(~WHITE_SPACE[block.data])))
    keep = filled[lines.end] > filled[lines.start]
    number, count = repeats(lines.row[keep], lines.hash[keep])
    distinct = np.zeros(len(count), dtype=np.int64)
    distinct[number] = lines.row[keep]
    per_row = lambda rows: np.bincount(rows, minlength=block.rows)
    copies = per_row(lines.row[keep]) - per_row(distinct)
    return np.stack([per_row(words.row), within(_CODE_POINT & ~WHITE_SPACE), within(_SYMBOL), copies, per_row(covered)], axis=1)


@arrow_udf(_KIND)
def text_statistics(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Counts of a whole text: words, code points in words, symbols ``#*$%&|<>``, lines equal
    to an earlier one, and words in five-word windows found more than once."""
    for column in columns:
        parts = [block_statistics(b) for b in text_blocks(column, 2_000_000)]
        rows = np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)), dtype=np.int64)
        yield pa.StructArray.from_arrays([pa.array(rows[:, k], pa.int64()) for k in range(rows.shape[1])], list(STATISTICS))


def rule_ratios(rows: np.ndarray) -> np.ndarray:
    """What the forest looks at: code points and symbols per word.

    Both are taken as if 50 more words of usual length stood in the text, so that
    a short text isn't unusual by chance.  Repetition has a fixed rule already.
    """
    words = rows[:, 0] + 50
    return np.stack([(rows[:, 1] + 250) / words, rows[:, 2] / words], axis=1)


@dataclass
class IsolationForest:
    """Random trees as arrays: ``feature``, ``cut`` and the first child of each node; leaves have feature -1."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    expected: float

    def score(self, points: np.ndarray) -> np.ndarray:
        """0 to 1; the shorter a point's mean path, the higher."""
        total = np.zeros(len(points))
        for feature, cut, child, depth in self.trees:
            node = np.zeros(len(points), dtype=np.int64)
            while len(inner := np.flatnonzero(feature[node] >= 0)):
                at = node[inner]
                node[inner] = child[at] + (points[inner, feature[at]] >= cut[at])
            total += depth[node]
        return 2.0 ** (-total / (len(self.trees) * self.expected))


def _mean_path(n: int) -> float:
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def fit_forest(points: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 5) -> IsolationForest:
    """Grow trees on random samples.  A split falls anywhere in a feature's range over all
    points, so values beyond those of a node's own points are set apart early."""
    rng = np.random.default_rng(seed)
    sample = min(sample, len(points))
    limit = max(1, int(np.ceil(np.log2(max(sample, 2)))))
    low, high = points.min(axis=0), points.max(axis=0)
    grown = []
    for _ in range(trees):
        feature, cut, child, depth = [-1], [0.0], [0], [0.0]
        todo = [(0, points[rng.choice(len(points), sample, replace=False)], 0, low.copy(), high.copy())]
        while todo:
            node, own, level, a, b = todo.pop()
            open_features = np.flatnonzero(b > a)
            if level >= limit or len(own) <= 1 or not len(open_features):
                depth[node] = level + _mean_path(len(own))
                continue
            k = int(rng.choice(open_features))
            at = rng.uniform(a[k], b[k])
            feature[node], cut[node], child[node] = k, at, len(feature)
            right = own[:, k] >= at
            for side in (False, True):
                x, y = a.copy(), b.copy()
                (x if side else y)[k] = at
                todo.append((len(feature), own[right == side], level + 1, x, y))
                feature.append(-1), cut.append(0.0), child.append(0), depth.append(0.0)
        grown.append((np.array(feature), np.array(cut), np.array(child), np.array(depth)))
    return IsolationForest(grown, max(_mean_path(sample), 1.0))


def _scorer(forest: IsolationForest):
    @arrow_udf("int")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = np.stack([column.field(c).to_numpy(zero_copy_only=False) for c in STATISTICS], axis=1)
            yield pa.array((forest.score(rule_ratios(rows)) * SCORE_STEPS).astype(np.int32))

    return score


def base_failed(stats: Column) -> Column:
    """Fewer than 10 words, or more than a fifth of them in repeated windows."""
    return (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])


def rate_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    good_col: str = "quality",
    good_lost: float = 0.001,
    sample_rows: int = 20_000,
) -> DataFrame:
    """Decide for every document whether to keep it.

    Returns one row per input row: ``doc_id``, the ``STATISTICS``, ``base_failed``, ``anomaly``
    (0 to 1) and ``kept``, which is false if a fixed rule fails or the anomaly is above
    the limit.  The limit is the lowest at which at most ``good_lost`` of all labelled good
    documents that pass the rules are lost.

    The forest is fitted on at most about ``sample_rows`` labelled rows, chosen by
    hash; the limit comes from all labelled rows.  A null text has no words and
    fails.  Rows with a null label or id are rated but not learned from; without
    any usable label only the rules decide.  Equal rows get equal results.
    """
    rows = saved(docs.select(F.col(id_col).alias("doc_id"), text_statistics(F.col(text_col).cast("string")).alias("stats")), "statistics")
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(good_col).cast("int").alias("good")).where("good is not null and doc_id is not null")
    known = known.groupBy("doc_id").agg(F.min("good").alias("good"))
    learned = saved(rows.join(known, "doc_id").where(~base_failed(F.col("stats"))).select("doc_id", "stats", "good"), "labelled")
    total = learned.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1_000_000))
    chosen = learned.where(draw < int(min(1.0, sample_rows / max(total, 1)) * 1_000_000)).orderBy(F.xxhash64("doc_id"), "doc_id")
    points = np.array([tuple(r["stats"]) for r in chosen.select("stats").collect()], dtype=np.float64).reshape(-1, len(STATISTICS))
    if not len(points):
        rated = rows.withColumn("score", F.lit(0))
        limit = SCORE_STEPS
    else:
        score = _scorer(fit_forest(rule_ratios(points)))
        rated = rows.withColumn("score", score("stats"))
        counts = learned.withColumn("score", score("stats")).where("good > 0").groupBy("score").agg(F.count(F.lit(1)).alias("n")).collect()
        limit = score_limit({r["score"]: r["n"] for r in counts}, good_lost)
    failed = base_failed(F.col("stats"))
    return rated.select(
        "doc_id", "stats.*", failed.alias("base_failed"), (F.col("score") / SCORE_STEPS).alias("anomaly"), (~failed & (F.col("score") <= limit)).alias("kept")
    )


def score_limit(good: dict[int, int], lost: float) -> int:
    """The lowest score that at most a share ``lost`` of the good rows exceed."""
    allowed, above = lost * sum(good.values()), 0
    for score in sorted(good, reverse=True):
        above += good[score]
        if above > allowed:
            return score
    return SCORE_STEPS
