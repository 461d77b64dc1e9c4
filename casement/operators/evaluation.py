"""Evaluation of scored tables: confusion counts, per-class report, exact ROC
area and curve, threshold sweep, regression error and a paired bootstrap.

Every operator takes a table with a group column (usually the model name), a
0/1 label and a score, so it evaluates any model's output.  Rows are first
reduced to one row per (group, distinct score) with positive and negative
counts; ranks come from the bucketed running sums, so no evaluation needs a
window over a whole model's rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casement.operators.ordering import running_sums
from casement.session import stored


def _ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the ratio is undefined."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_matrix(scored: DataFrame, group: str, label: str, prob: str, threshold: float = 0.5) -> DataFrame:
    """Counts per (group, actual, predicted) with empty cells kept as 0;
    predicted is 1 when the score is at least the threshold."""
    pred = (F.col(prob) >= threshold).cast("int")
    counts = scored.groupBy(group, F.col(label).cast("int").alias("actual"), pred.alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in (0, 1) for p in (0, 1)])
    groups = scored.select(group).distinct().select(group, F.inline(cells))
    return groups.join(counts, [group, "actual", "predicted"], "left").select(
        group, "actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def classification_report(scored: DataFrame, group: str, label: str, prob: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and
    weighted averages (undefined ratios are 0)."""
    y = F.col(label).cast("int")
    p = (F.col(prob) >= threshold).cast("int")
    c = scored.groupBy(group).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def f1(pr: Column, rc: Column) -> Column:
        return _ratio(2 * pr * rc, pr + rc)

    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)
    rows = F.array(
        F.struct(F.lit("0").alias("row_name"), p0.alias("precision"), r0.alias("recall"), f1(p0, r0).alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("row_name"), p1.alias("precision"), r1.alias("recall"), f1(p1, r1).alias("f1"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("row_name"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), n.alias("support")),
        F.struct(
            F.lit("macro avg").alias("row_name"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
            ((f1(p0, r0) + f1(p1, r1)) / 2).alias("f1"), n.alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("row_name"), _ratio(p0 * s0 + p1 * s1, n).alias("precision"),
            _ratio(r0 * s0 + r1 * s1, n).alias("recall"), _ratio(f1(p0, r0) * s0 + f1(p1, r1) * s1, n).alias("f1"),
            n.alias("support"),
        ),
    )
    out = c.select(group, F.inline(rows))
    return out.select(group, "row_name", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support"))


def score_counts(scored: DataFrame, groups: Sequence[str], label: str, prob: str, weight: Column | None = None) -> DataFrame:
    """One row per (groups, distinct score) with (weighted) positives and
    negatives; partial aggregation makes a heavily tied score one row."""
    w = F.lit(1) if weight is None else weight
    y = F.col(label).cast("int")
    return scored.groupBy(*groups, F.col(prob).alias("_s")).agg(
        F.sum(F.when(y == 1, w).otherwise(0)).alias("_pos"),
        F.sum(F.when(y == 0, w).otherwise(0)).alias("_neg"),
    )


def auc_from_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Exact ROC area per group from score counts: every positive scores
    against the negatives strictly below it, plus half the tied ones."""
    ranked = running_sums(counts, ["_s"], ["_neg"], groups)
    agg = ranked.groupBy(*groups).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2.0)).alias("_wins"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return agg.select(*groups, "positives", "negatives", auc.alias("auc"))


def roc_auc(scored: DataFrame, group: str, label: str, prob: str) -> DataFrame:
    out = auc_from_counts(score_counts(scored, [group], label, prob), [group])
    return out.select(
        group, F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"), "auc",
    )


def roc_curve(scored: DataFrame, group: str, label: str, prob: str) -> DataFrame:
    """ROC points per group: the origin, then one point per distinct score
    from highest to lowest; a point whose neighbours share its fpr, or share
    its tpr, lies on a straight segment and is dropped."""
    counts = score_counts(scored, [group], label, prob).withColumn("_neg_s", -F.col("_s")).withColumn("_one", F.lit(1))
    counts = stored(counts, "score_counts")
    ranked = running_sums(counts, ["_neg_s"], ["_pos", "_neg", "_one"], [group])
    totals = counts.groupBy(group).agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N"))
    pts = ranked.join(totals, group).select(
        group,
        (F.col("_one_before") + 1).alias("idx"),
        F.col("_s").alias("threshold"),
        F.try_divide((F.col("_neg_before") + F.col("_neg")).cast("double"), F.col("N")).alias("fpr"),
        F.try_divide((F.col("_pos_before") + F.col("_pos")).cast("double"), F.col("P")).alias("tpr"),
    )
    origin = totals.select(group, F.lit(0).cast("long").alias("idx"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    pts = pts.unionByName(origin)
    # neighbours by an equi-join on the point index, not by a window
    prev = pts.select(group, (F.col("idx") + 1).alias("idx"), F.col("fpr").alias("pf"), F.col("tpr").alias("pt"))
    nxt = pts.select(group, (F.col("idx") - 1).alias("idx"), F.col("fpr").alias("nf"), F.col("tpr").alias("nt"))
    j = pts.join(prev, [group, "idx"], "left").join(nxt, [group, "idx"], "left")
    inner = F.col("pf").isNotNull() & F.col("nf").isNotNull()
    same_f = (F.col("pf") == F.col("fpr")) & (F.col("nf") == F.col("fpr"))
    same_t = (F.col("pt") == F.col("tpr")) & (F.col("nt") == F.col("tpr"))
    kept = j.where(~(inner & (same_f | same_t))).select(group, "idx", "threshold", "fpr", "tpr").withColumn("_k", F.lit(1))
    stepped = running_sums(kept, ["idx"], ["_k"], [group])
    return stepped.select(group, F.col("_k_before").cast("int").alias("step"), "threshold", "fpr", "tpr")


def threshold_sweep(scored: DataFrame, group: str, label: str, prob: str,
                    thresholds: Sequence[float] = (0.3, 0.4, 0.5, 0.6, 0.7)) -> DataFrame:
    """Precision, recall and F1 of class 1 per threshold (predict 1 when
    score >= threshold) from one aggregate; ``best`` marks the highest F1,
    ties to the lower threshold."""
    y = F.col(label).cast("int")
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += [
            F.count_if((y == 1) & (F.col(prob) >= t)).alias(f"tp{i}"),
            F.count_if((y == 0) & (F.col(prob) >= t)).alias(f"fp{i}"),
            F.count_if((y == 1) & (F.col(prob) < t)).alias(f"fn{i}"),
        ]
    wide = scored.groupBy(group).agg(*aggs)
    structs = []
    for i, t in enumerate(thresholds):
        tp, fp, fn = F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}")
        pr, rc = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
        structs.append(F.struct(F.lit(float(t)).alias("threshold"), pr.alias("precision"), rc.alias("recall"),
                                _ratio(2 * pr * rc, pr + rc).alias("f1")))
    long = wide.select(group, F.inline(F.array(*structs)))
    w = Window.partitionBy(group).orderBy(F.desc("f1"), F.asc("threshold"))  # one row per threshold
    return long.select(group, "threshold", "precision", "recall", "f1", (F.row_number().over(w) == 1).alias("best"))


def regression_metrics(scored: DataFrame, group: str, target: str, estimate: str) -> DataFrame:
    """n, mean squared error and R² (against the population variance of the
    targets in those rows; null when it is 0)."""
    err = F.pow(F.col(estimate) - F.col(target), 2)
    agg = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse"), F.var_pop(F.col(target).cast("double")).alias("_v")
    )
    return agg.select(group, F.col("n").cast("bigint").alias("n"), "mse",
                      F.when(F.col("_v") > 0, 1 - F.col("mse") / F.col("_v")).alias("r2"))


def poisson_weights(keys: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """Bootstrap weights, a row for each key and a column for each replicate.

    A weight is Poisson(1) distributed and depends on nothing but seed, replicate and key."""
    salts = np.random.SeedSequence(seed).generate_state(replicates, np.uint64) | np.uint64(1)
    mixed = keys.astype(np.uint64)[:, None] * salts
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    uniform = (mixed ^ (mixed >> np.uint64(32))) / 2.0**64
    limits = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])
    return np.searchsorted(limits[limits < 1], uniform, side="right").astype(float)


class _WeightedWins:
    """For every replicate: how often positives outscore negatives, over rows in score order.

    Takes Arrow batches of ``side, score, label, hash``, ordered by side and score, and returns
    for each side its positives, its negatives and the wins among them (ties count half)."""

    def __init__(self, replicates: int, seed: int) -> None:
        self.replicates, self.seed = replicates, seed

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # per side: the sums of all scores but the last, and that score with its own sums
        state: dict[int, list] = {}
        for batch in batches:
            side, score, label, key = (batch.column(c).to_numpy() for c in ("side", "score", "label", "hash"))
            for s in np.unique(side):
                rows = np.flatnonzero(side == s)
                self._add(state.setdefault(int(s), [np.zeros((3, self.replicates)), None, None]), score[rows], label[rows], key[rows])
        for s, (sums, last, tied) in state.items():
            positive, negative, wins = self._closed(sums, tied[None])
            columns = [pa.array([s], pa.int32()), pa.array([last]), *(pa.array([x], pa.list_(pa.float64())) for x in (positive, negative, wins))]
            yield pa.RecordBatch.from_arrays(columns, ["side", "score", "positive", "negative", "wins"])

    def _add(self, state: list, score: np.ndarray, label: np.ndarray, key: np.ndarray) -> None:
        starts = np.flatnonzero(np.concatenate(([True], score[1:] != score[:-1])))
        weights = poisson_weights(key, self.replicates, self.seed)
        tied = np.stack([np.add.reduceat(weights * (label == c)[:, None], starts, axis=0) for c in (1, 0)], axis=1)
        if state[1] is not None:
            if state[1] == score[0]:
                tied[0] += state[2]
            else:
                tied = np.concatenate((state[2][None], tied))
        state[:] = self._closed(state[0], tied[:-1]), score[-1], tied[-1]

    @staticmethod
    def _closed(sums: np.ndarray, tied: np.ndarray) -> np.ndarray:
        """Add scores with all their rows, each as its weighted positives and negatives."""
        positive, negative = tied[:, 0], tied[:, 1]
        below = sums[1] + np.cumsum(negative, axis=0) - negative
        return np.stack([sums[0] + positive.sum(axis=0), sums[1] + negative.sum(axis=0), sums[2] + (positive * (below + negative / 2)).sum(axis=0)])


def bootstrap_auc_diff(
    scored: DataFrame, key: str, group: str, label: str, prob: str, first: str, second: str,
    replicates: int = 500, seed: int = 42,
) -> DataFrame:
    """Paired bootstrap of AUC(first) - AUC(second).

    Rows are first paired into one row per key holding both models' scores.
    Each replicate then gives every key a Poisson(1) weight by a hash of
    (seed, replicate, key), shared by both models, so the pair stays paired.
    This is the Poisson form of the bootstrap: it needs no global row positions
    and converges to the resampling distribution as n grows.

    Rows are dealt into ranges of scores.  A task holds the weights of a batch of
    its rows for all replicates at once and returns only sums; what a range wins
    against lower ranges follows from these sums.  Replicates holding one class
    only are skipped."""
    pairs = scored.groupBy(key).agg(
        F.first(F.col(label)).alias("_y"),
        F.max(F.when(F.col(group) == first, F.col(prob))).alias("_p1"),
        F.max(F.when(F.col(group) == second, F.col(prob))).alias("_p2"),
    ).where(F.col("_p1").isNotNull() & F.col("_p2").isNotNull())
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"_p{s}").cast("double").alias("score")) for s in (1, 2)])
    rows = pairs.select(F.col("_y").cast("int").alias("label"), F.xxhash64(key).alias("hash"), F.inline(sides))
    ranges = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(ranges, "side", "score").sortWithinPartitions("side", "score")
    kinds = "side int, score double, positive array<double>, negative array<double>, wins array<double>"
    parts = rows.mapInArrow(_WeightedWins(replicates, seed), kinds)

    each = parts.select("side", "score", F.posexplode(F.arrays_zip("positive", "negative", "wins")).alias("r", "s")).select("side", "score", "r", "s.*")
    lower = Window.partitionBy("side", "r").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    wins = F.col("wins") + F.col("positive") * F.coalesce(F.sum("negative").over(lower), F.lit(0.0))
    aucs = each.withColumn("wins", wins).groupBy("r", "side").agg(F.try_divide(F.sum("wins"), F.sum("positive") * F.sum("negative")).alias("auc"))
    diffs = aucs.groupBy("r").agg(F.sum(F.when(F.col("side") == 1, F.col("auc")).otherwise(-F.col("auc"))).alias("diff"), F.count("auc").alias("n"))
    # as many values as replicates, so the built-in percentile will do
    out = diffs.where("n = 2").agg(
        F.count(F.lit(1)).alias("replicates_used"), F.avg("diff").alias("mean_diff"),
        F.percentile("diff", 0.025).alias("lo"), F.percentile("diff", 0.975).alias("hi"),
    )
    return out.withColumn("excludes_zero", (F.col("lo") > 0) | (F.col("hi") < 0))
