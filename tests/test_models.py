"""Model jobs at the small scale: every result must land in its quality band,
fits must match exact solutions where one exists, and a saved model must
score identically after reloading."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from casement.ml import training as T
from casement.operators import features
from casement.plans import listing_quality, modelling
from casement.session import separate_session, shared_dir
from conftest import scale_dir

BASE = "sf0.01"


@pytest.fixture(scope="module")
def base():
    return scale_dir(BASE)


def test_value_classifier(spark, base):
    r = modelling.train_value_classifier(spark, base).first()
    n = listing_quality.current_listings(spark, base).count()
    assert r["n_test"] == math.ceil(0.2 * n) and r["n_train"] == n - r["n_test"]
    assert r["test_auc"] >= 0.93 and r["test_accuracy"] >= 0.85


def test_forest_and_boosting(spark, base):
    f = modelling.random_forest(spark, base).first()
    assert f["test_auc"] >= 0.93 and f["test_accuracy"] >= 0.85 and f["train_accuracy"] >= f["test_accuracy"]
    g = modelling.gradient_boosting(spark, base).first()
    assert g["test_auc"] >= 0.93 and g["test_accuracy"] >= 0.85


def test_decision_trees(spark, base):
    rows = {r["variant"]: r for r in modelling.decision_tree(spark, base).collect()}
    assert set(rows) == {"unlimited", "depth5_min20", "gini5", "entropy5"}
    assert rows["unlimited"]["train_accuracy"] >= 0.99
    assert all(rows[v]["test_accuracy"] >= 0.8 for v in ("depth5_min20", "gini5", "entropy5"))
    def gap(r):
        return r["train_accuracy"] - r["test_accuracy"]

    assert gap(rows["unlimited"]) > gap(rows["depth5_min20"])


def _newton_logistic(x, y, c):
    """Minimise C * sum(log loss) + |w|^2 / 2 with an unpenalised intercept."""
    n, p = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(p + 1)
    reg = np.eye(p + 1) / c
    reg[-1, -1] = 0.0
    for _ in range(100):
        z = xa @ w
        mu = 1 / (1 + np.exp(-z))
        grad = xa.T @ (mu - y) + reg @ w
        hess = xa.T @ (xa * (mu * (1 - mu))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def _objective(x, y, w, c):
    z = np.hstack([x, np.ones((len(x), 1))]) @ w
    loss = np.sum(np.logaddexp(0, z) - y * z)
    return c * loss + 0.5 * np.sum(w[:-1] ** 2)


def test_logistic_regression_reaches_its_minimum(spark, base):
    rows = {r["c"]: r for r in modelling.logistic_regression(spark, base).collect()}
    assert set(rows) == {1.0, 0.01} and all(r["test_auc"] >= 0.93 for r in rows.values())
    train = modelling.prepared(spark, base).part("train")
    n = train.count()
    feats = train.select(vector_to_array("features").alias("x"), "label").collect()
    for c in (1.0, 0.01):
        x = np.array([r["x"] for r in feats])
        y = np.array([r["label"] for r in feats])
        lr = T.logistic(c, n).fit(train)
        fitted = np.append(lr.coefficients.toArray(), lr.intercept)
        exact = _newton_logistic(x, y, c)
        best, got = _objective(x, y, exact, c), _objective(x, y, fitted, c)
        assert (got - best) / abs(best) <= 1e-6


def test_linear_models(spark, base):
    ols = modelling.ols_regression(spark, base).first()
    assert ols["test_r2"] >= 0.85
    ridge = modelling.ridge_regression(spark, base).first()
    assert ridge["max_weight_gap"] <= 1e-6 and ridge["test_r2"] >= 0.85
    both = {r["model"]: r for r in modelling.train_price_regression(spark, base).collect()}
    assert abs(both["ols"]["test_r2"] - both["ridge"]["test_r2"]) < 0.01
    top = modelling.top_coefficients(spark, base).collect()
    names = [r["feature"] for r in top]
    assert set(names) <= {"overall_qual", "gr_liv_area", "year_built", "total_bsmt_sf"}
    assert names[0] in ("overall_qual", "gr_liv_area") and top[0]["coefficient"] > 0


def test_importance_and_ablation(spark, base):
    imp = modelling.feature_importance(spark, base).collect()
    assert all(r["importance"] >= 0 for r in imp)
    assert abs(sum(r["importance"] for r in imp) - 1) <= 1e-9
    assert {r["feature"] for r in imp if r["rank"] <= 2} == {"overall_qual", "gr_liv_area"}
    ab = modelling.feature_ablation(spark, base).first()
    assert len(set(ab["dropped"])) == 5 and not {"overall_qual", "gr_liv_area"} & set(ab["dropped"])
    assert abs(ab["delta"]) <= 0.02


def test_saved_model_scores_identically(spark, base):
    rt = modelling.model_roundtrip(spark, base).collect()
    assert all(r["same"] for r in rt)
    assert len(rt) == listing_quality.current_listings(spark, base).select("listing_id").distinct().count()
    scores = modelling.batch_score(spark, base)
    assert scores.count() == len(rt)
    assert scores.where((F.col("pred") == 1) != (F.col("prob") >= 0.5)).count() == 0


def test_unit_learns_from_training_rows_only(spark, base):
    listings = modelling.prepared(spark, base).listings
    train, test = (listings.where(F.col("split") == side) for side in ("train", "test"))
    unit = modelling.value_classifier(spark, base)
    a = T.predict(unit, test).select("listing_id", "prob")
    # made-up change for the test: drop half of the test rows and alter the rest
    fewer = test.where(F.col("listing_id") % 2 == 0).withColumn("lot_area", F.lit(None).cast("double"))
    refit = Pipeline(stages=T.featurizer()).fit(train)
    assert refit.stages[1].getOrDefault("medians") == unit.stages[1].getOrDefault("medians")
    b = T.predict(unit, test.where(F.col("listing_id") % 2 == 1)).select("listing_id", F.col("prob").alias("p2"))
    joined = a.join(b, "listing_id").where(F.col("prob") != F.col("p2")).count()
    assert joined == 0
    c = T.predict(unit, fewer)
    assert c.count() == fewer.count() and c.where("prob is null").count() == 0
    fp = modelling.fitted_preprocess_forest(spark, base)
    assert fp.where((F.col("prob") < 0) | (F.col("prob") > 1)).count() == 0


def test_cross_validation_learning_curve_and_comparison(spark, base):
    cv = {r["family"]: r for r in modelling.cross_validate(spark, base).collect()}
    assert set(cv) == {"logistic", "tree", "forest", "boosting"}
    assert all(r["mean_auc"] >= 0.9 and r["std_auc"] <= 0.03 and r["folds"] == 5 for r in cv.values())
    lc = modelling.learning_curve(spark, base).orderBy("fraction").collect()
    n_train = modelling.prepared(spark, base).part("train").count()
    assert [r["train_rows"] for r in lc] == [int(math.floor(f * n_train + 1e-9)) for f in (0.2, 0.4, 0.6, 0.8, 1.0)]
    assert all(r["test_auc"] >= 0.9 for r in lc) and lc[-1]["test_auc"] >= lc[0]["test_auc"] - 0.01
    cmp_rows = modelling.model_comparison(spark, base).collect()
    variants = {r["variant"] for r in cmp_rows}
    assert variants == {"ols", "ridge", "logit_c1", "logit_c0.01", "tree_unlimited", "tree_depth5", "tree_gini5",
                        "tree_entropy5", "forest", "boosting"}
    assert all(r["value"] is not None and -1 <= r["value"] <= 1 for r in cmp_rows)


def test_grid_search(spark, base):
    rows = modelling.grid_search(spark, base).collect()
    assert len(rows) == 18 and sum(r["is_best"] for r in rows) == 1
    stored = spark.read.parquet(f"{shared_dir(spark)}/casement/models/*/*/grid_search/*/best_test_auc").collect()
    assert all(r["test_auc"] >= 0.93 for r in stored)
    best = [r for r in rows if r["is_best"]][0]
    assert best["mean_auc"] == max(r["mean_auc"] for r in rows) and best["mean_auc"] >= 0.93


def test_feature_matrix(spark, base):
    rows = modelling.feature_matrix(spark, base).collect()
    assert len({r["listing_id"] for r in rows}) == len(rows) == listing_quality.current_listings(spark, base).count()
    x = np.array([r["features"] for r in rows if r["split"] == "train"])
    spread = x.std(axis=0)
    assert np.abs(x.mean(axis=0)).max() < 1e-9 and ((np.abs(spread - 1) < 1e-9) | (spread == 0)).all()


def test_only_due_listings_are_scored(spark, base):
    first = modelling.refresh_scores(spark, base).collect()
    every = {r["listing_id"]: (r["prob"], r["pred"]) for r in modelling.batch_score(spark, base).collect()}
    assert first and all(every[r["listing_id"]] == (r["prob"], r["pred"]) for r in first)
    assert len({r["listing_id"] for r in first}) == len(first)
    assert modelling.refresh_scores(spark, base).count() == 0


def test_due_listings(spark):
    listings = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (4, 5)], "listing_id long, loaded_at int")
    scores = spark.createDataFrame([(1, 3), (1, 9), (2, 5), (3, 4), (3, 2), (8, 1)], "listing_id long, scored_at int")
    found = modelling.due_for_scoring(listings, scores)
    assert {(r["listing_id"], r["reason"]) for r in found.collect()} == {(3, "changed"), (4, "unscored")}


def test_separate_session(spark):
    spark.range(3).createOrReplaceTempView("only_here")
    with separate_session(spark) as fresh:
        assert type(spark).active() is fresh
        assert not fresh.catalog.tableExists("only_here")
    assert type(spark).active() is spark


def test_model_input_moves_no_listing_for_its_label_or_split(spark, base):
    found = modelling.model_input(spark, base)
    assert "hashpartitioning(listing_id" not in found._jdf.queryExecution().toString()
    own = {r["listing_id"]: r["split"] for r in features.hash_split(found, "listing_id").collect()}
    assert {r["listing_id"]: r["split"] for r in found.collect()} == own


def test_model_input_keeps_only_what_features_are_made_of(spark, base):
    kept = {*T.NUMERIC, *T.CATEGORICAL, "listing_id", "sale_price", "label", "split"}
    assert set(modelling.model_input(spark, base).columns) == kept


def test_split_of_few_rows(spark):
    for n in (0, 1, 2, 7):
        rows = spark.range(n).withColumnRenamed("id", "listing_id")
        split = rows.select("listing_id", features.split_of_unique(rows, "listing_id").alias("split"))
        assert sorted(split.collect()) == sorted(features.hash_split(rows, "listing_id").collect())


def test_training_parts_are_even_and_bounded(spark, monkeypatch):
    monkeypatch.setattr(T, "LEAST_ROWS", 100)
    monkeypatch.setattr(T, "MOST_ROWS", 1000)
    one_file = spark.range(20_000).withColumnRenamed("id", "listing_id").coalesce(1)
    sizes = [r["count"] for r in T.dealt(one_file).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) % spark.sparkContext.defaultParallelism == 0 and max(sizes) < 1.2 * 1000
    assert T.dealt(one_file.limit(50)).rdd.getNumPartitions() == 1


def test_each_row_is_scored_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def score(x):
        seen.add(1)
        return x / 100

    rows = spark.range(100).select((F.col("id") >= 50).cast("double").alias("label"), F.udf(score, "double")("id").alias("prob"))
    assert T.accuracy_and_auc(rows.withColumn("pred", (F.col("prob") >= 0.5).cast("int"))) == (1.0, 1.0)
    assert seen.value == 100


def test_jobs_leave_nothing_cached(spark, base):
    modelling.ols_regression(spark, base).collect()
    listing_quality.describe_numeric(spark, base).collect()
    listing_quality.row_index(spark, base).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
