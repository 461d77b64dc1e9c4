"""Training, tuning and evaluation jobs for the listing price models.

Inputs are the current listings (latest delivered version per listing) with
the above-median label and the seeded hold-out split.  Their features are
prepared once per input table, by statistics of the training rows, and stored;
every model job reads that table.  Fitted pipelines are saved under the
session's shared folder; the value classifier is trained once per input table
and reused by the scoring and explanation jobs.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casement.ml import training as T
from casement.ml.forests import cut_forest_scores, read_nodes
from casement.operators import features
from casement.operators.evaluation import roc_auc
from casement.plans.listing_quality import current
from casement.session import finished_run, input_fingerprint, job_dir, mark_finished, parts_for, path_exists, run_dir, separate_session, stored
from casement.sources.tables import read_listings, read_table, table_path

ID = "listing_id"
# Part of every saved model's path: a change to the features or the model
# settings gets a new folder instead of reusing an older fit.
MODEL_LAYOUT = "v7"


def model_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current listings with label and split.

    They are stored first: the median and the split each take several passes, and finding
    the current version of every listing moves all their columns.  Only what features are
    made of is kept."""
    columns = [ID, "sale_price", *T.NUMERIC, *T.CATEGORICAL]
    listings = read_listings(spark, base_dir)
    with parts_for(listings):
        cur = stored(current(listings).select(columns), "current_listings")
    split = features.split_of_unique(cur.where(F.col(ID).isNotNull()), ID)
    labelled = features.above_median_label(cur, "sale_price").where(F.col(ID).isNotNull())
    return labelled.withColumns({"label": F.col("label").cast("double"), "split": split})


@dataclass(frozen=True)
class Prepared:
    """Stored model input: ``listings`` as they are, ``rows`` with their features, and the fitted stages between them."""

    folder: str
    listings: DataFrame
    rows: DataFrame
    stages: list

    def part(self, split: str) -> DataFrame:
        """Rows of one side of the split."""
        return self.rows.where(F.col("split") == split)

    def training_parts(self) -> DataFrame:
        """The training rows dealt out for fits that go over them many times."""
        return T.dealt(self.part("train"))

    def unit(self, fitted: Model) -> PipelineModel:
        """A fitted model together with the preparation of its features."""
        return PipelineModel([*self.stages, fitted])


def prepared(spark: SparkSession, base_dir: str) -> Prepared:
    """The stored model input of a listings table; made and stored when absent."""
    folder = _model_path(spark, base_dir, "model_input")
    done = finished_run(spark, folder)
    if done is None:
        done = f"{folder}/run-{uuid.uuid4().hex[:12]}"
        model_input(spark, base_dir).write.parquet(f"{done}/listings")
        listings = spark.read.parquet(f"{done}/listings")
        unit = Pipeline(stages=T.featurizer()).fit(listings.where(F.col("split") == "train"))
        unit.transform(listings).select(ID, "split", "label", "sale_price", "features").write.parquet(f"{done}/rows")
        unit.write().save(f"{done}/unit")
        names = list(enumerate(T.feature_names(unit)))
        spark.createDataFrame(names, "position int, feature string").coalesce(1).write.parquet(f"{done}/feature_names")
        mark_finished(spark, done)
    return Prepared(done, spark.read.parquet(f"{done}/listings"), spark.read.parquet(f"{done}/rows"), PipelineModel.load(f"{done}/unit").stages)


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prepared features of every current listing with its split, label and price."""
    return prepared(spark, base_dir).rows.select(
        ID, "split", F.col("label").cast("int").alias("label"), "sale_price", vector_to_array("features").alias("features")
    )


def _model_path(spark: SparkSession, base_dir: str, name: str) -> str:
    return job_dir(spark, "models", MODEL_LAYOUT, input_fingerprint(spark, table_path(base_dir, "listings")), name)


def _run_path(spark: SparkSession, base_dir: str, name: str) -> str:
    return run_dir(spark, "models", MODEL_LAYOUT, input_fingerprint(spark, table_path(base_dir, "listings")), name)


def value_classifier(spark: SparkSession, base_dir: str) -> PipelineModel:
    """The saved above-median classifier (median fill, scaling, indicators and
    a 100-tree forest of depth 10); trained and saved when absent."""
    folder = _model_path(spark, base_dir, "value_classifier")
    done = finished_run(spark, folder)
    if done is None:
        data = prepared(spark, base_dir)
        done = f"{folder}/run-{uuid.uuid4().hex[:12]}"
        data.unit(T.forest(100, 10).fit(data.training_parts())).write().save(done)
        mark_finished(spark, done)
    return PipelineModel.load(done)


def _summary_row(spark: SparkSession, columns: str, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, columns)


def train_value_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    data = prepared(spark, base_dir)
    test = data.part("test")
    acc, auc = T.accuracy_and_auc(T.score(value_classifier(spark, base_dir).stages[-1], test))
    return _summary_row(spark, "n_train bigint, n_test bigint, test_auc double, test_accuracy double",
                        [(data.part("train").count(), test.count(), auc, acc)])


def _train_test_metrics(fitted: Model, data: Prepared) -> tuple[float, float, float]:
    tr_acc, _ = T.accuracy_and_auc(T.score(fitted, data.part("train")))
    te_acc, te_auc = T.accuracy_and_auc(T.score(fitted, data.part("test")))
    return tr_acc, te_acc, te_auc


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    fitted = value_classifier(spark, base_dir).stages[-1]
    return _summary_row(spark, "train_accuracy double, test_accuracy double, test_auc double",
                        [_train_test_metrics(fitted, prepared(spark, base_dir))])


def gradient_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    data = prepared(spark, base_dir)
    fitted = T.boosting().fit(data.part("train"))
    return _summary_row(spark, "train_accuracy double, test_accuracy double, test_auc double",
                        [_train_test_metrics(fitted, data)])


TREE_VARIANTS = {
    "unlimited": dict(depth=30, impurity="gini", min_leaf=1),
    # a node needs 20 rows to split: MLlib bounds the child size instead,
    # so each side keeping at least 10 rows stands in for it
    "depth5_min20": dict(depth=5, impurity="gini", min_leaf=10),
    "gini5": dict(depth=5, impurity="gini", min_leaf=1),
    "entropy5": dict(depth=5, impurity="entropy", min_leaf=1),
}


def decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    data = prepared(spark, base_dir)

    def fit(item):
        name, kw = item
        return (name, *_train_test_metrics(T.tree(**kw).fit(data.training_parts()), data))

    rows = T.parallel_map(fit, list(TREE_VARIANTS.items()))
    return _summary_row(spark, "variant string, train_accuracy double, test_accuracy double, test_auc double", rows)


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    data = prepared(spark, base_dir)
    train, test = data.training_parts(), data.part("test")
    n = data.part("train").count()
    rows = []
    for c in (1.0, 0.01):
        scored = T.score(T.logistic(c, n).fit(train), test)
        acc, auc = T.accuracy_and_auc(scored)
        y, p = F.col("label"), F.col("pred")
        r = scored.agg(
            F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"),
        ).first()
        prec = r["tp"] / (r["tp"] + r["fp"]) if r["tp"] + r["fp"] else 0.0
        rec = r["tp"] / (r["tp"] + r["fn"]) if r["tp"] + r["fn"] else 0.0
        rows.append((c, auc, prec, rec, acc))
    return _summary_row(spark, "c double, test_auc double, precision double, recall double, accuracy double", rows)


def _regression_eval(fitted: Model, test: DataFrame) -> tuple[int, float, float]:
    pred = fitted.transform(test)
    r = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("prediction") - F.col("sale_price"), 2)).alias("mse"),
        F.var_pop(F.col("sale_price").cast("double")).alias("v"),
    ).first()
    r2 = 1 - r["mse"] / r["v"] if r["v"] else None
    return r["n"], r["mse"], r2


def _fit_linear(data: Prepared, alpha: float) -> Model:
    train = data.part("train")
    if alpha == 0:
        return T.linear(0.0).fit(train)
    # MLlib's normal-equation solver divides the label by its std, so the
    # summed-error penalty alpha maps to regParam = alpha * std(y) / n
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(F.col("sale_price").cast("double")).alias("s")).first()
    return T.linear(alpha * stats["s"] / stats["n"]).fit(train)


def ols_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    data = prepared(spark, base_dir)
    n, mse, r2 = _regression_eval(_fit_linear(data, 0.0), data.part("test"))
    return _summary_row(spark, "n_train bigint, n_test bigint, test_mse double, test_r2 double", [(data.part("train").count(), n, mse, r2)])


def ridge_regression(spark: SparkSession, base_dir: str, alpha: float = 1.0) -> DataFrame:
    data = prepared(spark, base_dir)
    model = _fit_linear(data, alpha)
    n, mse, r2 = _regression_eval(model, data.part("test"))
    _, cxx, cxy = T.gram_sums(data.part("train"), "sale_price")
    exact = T.ridge_exact(cxx, cxy, alpha)
    gap = float(np.max(np.abs(model.coefficients.toArray() - exact)) / np.max(np.abs(exact)))
    return _summary_row(spark, "alpha double, n_test bigint, test_mse double, test_r2 double, max_weight_gap double",
                        [(alpha, n, mse, r2, gap)])


def train_price_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    data = prepared(spark, base_dir)
    rows = []
    for name, alpha in (("ols", 0.0), ("ridge", 1.0)):
        fitted = _fit_linear(data, alpha)
        data.unit(fitted).write().save(_run_path(spark, base_dir, "price_" + name))
        rows.append((name, *_regression_eval(fitted, data.part("test"))))
    return _summary_row(spark, "model string, n_test bigint, test_mse double, test_r2 double", rows)


def top_coefficients(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    data = prepared(spark, base_dir)
    fitted = _fit_linear(data, 0.0)
    names = T.feature_names(data.unit(fitted))
    coefs = fitted.coefficients.toArray()
    ranked = sorted(zip(names, coefs), key=lambda t: (-abs(t[1]), t[0]))[:k]
    rows = [(i + 1, name, float(c), float(abs(c))) for i, (name, c) in enumerate(ranked)]
    return _summary_row(spark, "rank int, feature string, coefficient double, abs_coef double", rows)


def _importances(model: PipelineModel) -> list[tuple[str, float]]:
    names = T.feature_names(model)
    imp = model.stages[-1].featureImportances.toArray()
    return list(zip(names, [float(x) for x in imp]))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = sorted(_importances(value_classifier(spark, base_dir)), key=lambda t: (-t[1], t[0]))
    n = len(pairs)
    rows = []
    for i, (name, imp) in enumerate(pairs):
        rank = i + 1
        group = "top" if rank <= 5 else ("bottom" if rank > n - 5 else None)
        rows.append((name, imp, rank, group))
    return _summary_row(spark, "feature string, importance double, rank int, group string", rows)


def feature_ablation(spark: SparkSession, base_dir: str, drop: int = 5) -> DataFrame:
    data = prepared(spark, base_dir)
    full = value_classifier(spark, base_dir)
    pairs = _importances(full)
    dropped = [name for name, _ in sorted(pairs, key=lambda t: (t[1], t[0]))[:drop]]
    kept = [i for i, (name, _) in enumerate(pairs) if name not in dropped]
    slicer = VectorSlicer(inputCol="features", outputCol="kept", indices=kept)
    test = slicer.transform(data.part("test"))
    reduced = T.forest(100, 10).setFeaturesCol("kept").fit(slicer.transform(data.training_parts()))
    _, red_auc = T.accuracy_and_auc(T.score(reduced, test))
    _, full_auc = T.accuracy_and_auc(T.score(full.stages[-1], test))
    return spark.createDataFrame(
        [(dropped, full_auc, red_auc, full_auc - red_auc)],
        "dropped array<string>, full_auc double, reduced_auc double, delta double",
    )


def _folds(spark: SparkSession, base_dir: str, train: DataFrame) -> DataFrame:
    return features.stratified_folds(train.select(ID, "label"), ID, "label", 5, "fold")


FAMILIES = {
    "logistic": lambda n: T.logistic(1.0, n),
    "tree": lambda n: T.tree(5),
    "forest": lambda n: T.forest(100, 10),
    "boosting": lambda n: T.boosting(),
}


def _fold_features(spark: SparkSession, base_dir: str, k: int = 5) -> dict[int, tuple[DataFrame, DataFrame]]:
    """Per fold: the featurizer fitted on the other folds only (its medians,
    means, stds and levels come from those rows), applied to both sides and
    stored, so every estimator tried on the fold reads the same features."""
    train = prepared(spark, base_dir).listings.where(F.col("split") == "train")
    tagged = stored(train.join(_folds(spark, base_dir, train).select(ID, "fold"), ID), "folds")
    path = _run_path(spark, base_dir, "fold_features")

    def prepare(fold: int) -> tuple[DataFrame, DataFrame]:
        rest = tagged.where(F.col("fold") != fold)
        unit = Pipeline(stages=T.featurizer()).fit(rest)
        unit.transform(tagged).select(ID, "label", "features", (F.col("fold") == fold).alias("held")).write.parquet(f"{path}/{fold}")
        rows = spark.read.parquet(f"{path}/{fold}")
        return tuple(rows.where(side).drop("held") for side in ("NOT held", "held"))

    return dict(enumerate(T.parallel_map(prepare, range(k), parallelism=k)))


def cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = _fold_features(spark, base_dir)
    jobs = [(family, fold) for family in FAMILIES for fold in range(5)]

    def one(job):
        family, fold = job
        rest, held = feats[fold]
        return T.accuracy_and_auc(T.score(FAMILIES[family](rest.count()).fit(T.dealt(rest)), held))[1]

    aucs = T.parallel_map(one, jobs, parallelism=8)
    rows = []
    for family in FAMILIES:
        vals = np.array([a for (f, _), a in zip(jobs, aucs) if f == family])
        rows.append((family, 5, float(vals.mean()), float(vals.std())))
    return _summary_row(spark, "family string, folds int, mean_auc double, std_auc double", rows)


TREES, DEPTHS, MIN_LEAVES = (50, 100, 200), (5, 10, 0), (1, 5)


def grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score 18 forest settings by five-fold AUC, refit the best on all
    training rows, save it and store its held-out AUC beside it.

    Only the leaf sizes need fits of their own: for each of them and each fold,
    one forest of the most trees and unlimited depth is read at every depth and
    at every number of its first trees."""
    feats = _fold_features(spark, base_dir)
    path = _run_path(spark, base_dir, "grid_search")
    unlimited = {d: d or T.MAX_DEPTH for d in DEPTHS}

    def score(job: tuple[int, int]) -> None:
        leaf, fold = job
        rest, held = feats[fold]
        nodes = read_nodes(spark, T.forest(max(TREES), T.MAX_DEPTH, leaf).grown(T.dealt(rest)))
        scored = cut_forest_scores(held, nodes, TREES, list(unlimited.values()), ["label"])
        scored.withColumns({"min_leaf": F.lit(leaf), "fold": F.lit(fold)}).write.parquet(f"{path}/scores/{leaf}-{fold}")

    jobs = [(leaf, fold) for leaf in MIN_LEAVES for fold in range(5)]
    T.parallel_map(score, jobs, parallelism=8)
    scored = spark.read.parquet(*[f"{path}/scores/{leaf}-{fold}" for leaf, fold in jobs])
    setting = F.struct("trees", "max_depth", "min_leaf", "fold")
    aucs = roc_auc(scored.select(setting.alias("setting"), "label", "prob"), "setting", "label", "prob")
    found = {tuple(r[:3]): r["auc"] for r in aucs.groupBy("setting.trees", "setting.max_depth", "setting.min_leaf").agg(F.avg("auc").alias("auc")).collect()}
    rows = [(t, d, leaf, found[t, unlimited[d], leaf]) for t in TREES for d in DEPTHS for leaf in MIN_LEAVES]
    best = min(rows, key=lambda r: (-r[3], r[0], unlimited[r[1]], r[2]))

    data = prepared(spark, base_dir)
    fitted = T.forest(best[0], unlimited[best[1]], best[2]).fit(data.training_parts())
    data.unit(fitted).write().save(f"{path}/best")
    _, auc = T.accuracy_and_auc(T.score(fitted, data.part("test")))
    spark.createDataFrame([(*best[:3], auc)], "trees int, max_depth int, min_leaf int, test_auc double").write.parquet(f"{path}/best_test_auc")
    rows = [(*r, r == best) for r in rows]
    return _summary_row(spark, "trees int, max_depth int, min_leaf int, mean_auc double, is_best boolean", rows)


def learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest fitted on nested prefixes of the training rows in seeded shuffle
    order (a prefix is a rank threshold, computed without a global window)."""
    from casement.functions.columns import portable_hash
    from casement.operators.ordering import running_sums

    listings = prepared(spark, base_dir).listings
    train, test = (listings.where(F.col("split") == side) for side in ("train", "test"))
    n = train.count()
    keyed = train.withColumn("_h", portable_hash("shuffle", F.col(ID))).withColumn("_one", F.lit(1))
    ranked = stored(running_sums(keyed, ["_h", ID], ["_one"], n=n).drop("_h", "_one"), "shuffled_training_rows")

    def one(fraction: float):
        rows = int(math.floor(fraction * n + 1e-9))
        prefix = ranked.where(F.col("_one_before") < rows).drop("_one_before")
        unit = Pipeline(stages=T.featurizer()).fit(prefix)
        seen = stored(unit.transform(prefix).select(ID, "label", "features"), "prefix_features")
        model = T.forest(100, 10).fit(T.dealt(seen))
        tr = T.accuracy_and_auc(T.score(model, seen))[1]
        te = T.accuracy_and_auc(T.score(model, unit.transform(test)))[1]
        return (fraction, rows, tr, te)

    rows = T.parallel_map(one, [0.2, 0.4, 0.6, 0.8, 1.0])
    return _summary_row(spark, "fraction double, train_rows bigint, train_auc double, test_auc double", rows)


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out metrics of every model variant, in long form."""
    rows = []
    for name, frame in (("ols", ols_regression), ("ridge", ridge_regression)):
        r = frame(spark, base_dir).first()
        rows.append((name, "test_r2", r["test_r2"]))
    for r in logistic_regression(spark, base_dir).collect():
        name = "logit_c1" if r["c"] == 1.0 else "logit_c0.01"
        rows += [(name, "test_auc", r["test_auc"]), (name, "accuracy", r["accuracy"])]
    for r in decision_tree(spark, base_dir).collect():
        name = {"unlimited": "tree_unlimited", "depth5_min20": "tree_depth5", "gini5": "tree_gini5", "entropy5": "tree_entropy5"}[r["variant"]]
        rows += [(name, "train_accuracy", r["train_accuracy"]), (name, "test_accuracy", r["test_accuracy"]), (name, "test_auc", r["test_auc"])]
    for name, frame in (("forest", random_forest), ("boosting", gradient_boosting)):
        r = frame(spark, base_dir).first()
        rows += [(name, "train_accuracy", r["train_accuracy"]), (name, "test_accuracy", r["test_accuracy"]), (name, "test_auc", r["test_auc"])]
    return _summary_row(spark, "variant string, metric string, value double", rows)


def fitted_preprocess_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test listings scored by the persisted unit (fill, scale, indicators,
    forest) after a save and reload."""
    test = prepared(spark, base_dir).listings.where(F.col("split") == "test")
    model = value_classifier(spark, base_dir)
    return T.predict(model, test).select(ID, "prob", "pred")


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score current listings with the fitted unit, save it, load it in a
    new session and score again."""
    data = prepared(spark, base_dir)
    model = data.unit(T.forest(100, 10).fit(data.training_parts()))
    path = _run_path(spark, base_dir, "roundtrip")
    model.write().save(f"{path}/unit")
    with separate_session(spark) as fresh:
        listings = fresh.read.parquet(f"{data.folder}/listings")
        T.predict(PipelineModel.load(f"{path}/unit"), listings).select(ID, F.col("prob").alias("prob_after")).write.parquet(f"{path}/scores")
    before = T.predict(model, data.listings).select(ID, F.col("prob").alias("prob_before"))
    joined = before.join(spark.read.parquet(f"{path}/scores"), ID)
    return joined.select(ID, "prob_before", "prob_after", (F.col("prob_before") == F.col("prob_after")).alias("same"))


def batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every current listing with the saved classifier, write the
    scores as a table and return the table as written."""
    model = value_classifier(spark, base_dir)
    listings = read_listings(spark, base_dir)
    scored = T.predict(model, current(listings)).select(ID, "prob", "pred")
    path = _run_path(spark, base_dir, "batch_scores")
    with parts_for(listings):
        scored.write.parquet(path)
    return spark.read.parquet(path)


def due_for_scoring(listings: DataFrame, scores: DataFrame) -> DataFrame:
    """Listings without a score (``reason`` unscored) or delivered anew after their latest one (changed).

    ``listings`` has one row per listing_id with its ``loaded_at``; ``scores`` has
    ``listing_id, scored_at``, any number per listing.  Equal times are not due."""
    latest = scores.groupBy(ID).agg(F.max("scored_at").alias("scored_at"))
    reason = F.when(F.col("scored_at").isNull(), "unscored").when(F.col("scored_at") < F.col("loaded_at"), "changed")
    return listings.join(latest, ID, "left").withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("scored_at")


def refresh_scores(spark: SparkSession, base_dir: str, model_name: str = "forest_v3") -> DataFrame:
    """Score what is due and add it to the score log; returns the rows of this run.

    Earlier scores are those of ``listing_scores`` and of the log, which belongs to the
    folder of tables and only grows.  So a second run finds nothing due until a newer
    version of a listing is delivered."""
    log = job_dir(spark, "score_log", hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16])
    known = F.col("prob").isNotNull() & ~F.isnan("prob") & (F.col("model_name") == model_name)
    earlier = read_table(spark, base_dir, "listing_scores").where(known).select(ID, "scored_at")
    if path_exists(spark, log):
        earlier = earlier.union(spark.read.parquet(log).select(ID, "scored_at"))
    listings = read_listings(spark, base_dir)
    due = due_for_scoring(current(listings), earlier)
    # never before the version that was scored, whatever the clocks say
    scored_at = F.greatest(F.current_timestamp(), F.col("loaded_at").cast("timestamp"))
    run = uuid.uuid4().hex
    scored = T.predict(value_classifier(spark, base_dir), due)
    with parts_for(listings):
        scored.select(ID, "reason", "prob", "pred", scored_at.alias("scored_at"), F.lit(run).alias("run")).write.mode("append").parquet(log)
    return spark.read.parquet(log).where(F.col("run") == run).select(ID, "reason", "prob", "pred")
