"""Model inputs, training and scoring for the listing price models.

The solvers and single trees are MLlib's; forests are grown by
``casement.ml.growing`` and boosted trees by ``casement.ml.boosting``.  All run as distributed jobs over the training rows;
the driver only sees fitted parameters (one number per feature or tree node).  Fitted state of the preprocessing lives in
the persistable stages of ``casement.ml.stages``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casement.functions.columns import parse_decimal
from casement.ml.boosting import BoostingClassifier
from casement.ml.growing import ForestClassifier
from casement.ml.stages import TabularFeaturizer
from casement.operators.evaluation import roc_auc
from casement.session import stored

NUMERIC = [
    "overall_qual", "overall_cond", "year_built", "total_bsmt_sf", "gr_liv_area", "full_bath",
    "bedrooms", "garage_cars", "pool_area", "misc_val", "lot_area",
]
CATEGORICAL = ["district", "bldg_type", "house_style", "sale_condition"]
TEXT_NUMBERS = ["overall_cond"]
SEED = 42
# MLlib grows no deeper trees; stands for an unlimited depth.
MAX_DEPTH = 30
# Tree growth: more node statistics per pass over the data (fewer passes for
# deep trees) and node ids cached with the rows instead of shipping trees to
# every task.
TREE_MEMORY_MB = 1024
# Rows in a part of the training rows: worth a task of its own, and kept by one task at most.
LEAST_ROWS, MOST_ROWS = 50_000, 200_000


class ParseDecimalText(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replace text columns by their value as a number (null when the trimmed
    text is not an ASCII decimal number)."""

    inputCols = Param(Params._dummy(), "inputCols", "text columns", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = set(self.getOrDefault(self.inputCols))
        return dataset.select(*[parse_decimal(F.col(c)).alias(c) if c in cols else F.col(c) for c in dataset.columns])


def featurizer() -> list:
    return [ParseDecimalText(inputCols=TEXT_NUMBERS), TabularFeaturizer(numericCols=NUMERIC, categoricalCols=CATEGORICAL, outputCol="features")]


def forest(trees: int = 100, depth: int = 10, min_leaf: int = 1) -> ForestClassifier:
    return ForestClassifier(
        featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth,
        minInstancesPerNode=min_leaf, featureSubsetStrategy="sqrt", seed=SEED, maxBins=64,
    )


def boosting() -> BoostingClassifier:
    return BoostingClassifier(featuresCol="features", labelCol="label", maxIter=100, maxDepth=3, stepSize=0.1, seed=SEED, maxBins=64)


def tree(depth: int = 5, impurity: str = "gini", min_leaf: int = 1) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=depth, impurity=impurity,
                                  minInstancesPerNode=min_leaf, seed=SEED, maxBins=64,
                                  maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True)


def logistic(c: float, n_train: int) -> LogisticRegression:
    """C times the summed log loss plus half the squared weights equals, after
    dividing by C n, MLlib's mean loss plus regParam / 2 times the squared
    weights with regParam = 1 / (C n)."""
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / (c * n_train), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, maxIter=1000, tol=1e-10)


def class1_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prob", vector_to_array("probability")[1])


def score(model: Model, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows with prepared features, plus prob (class 1) and pred (1 when prob >= threshold)."""
    scored = class1_probability(model.transform(rows))
    return scored.select(*rows.columns, "prob", (F.col("prob") >= threshold).cast("int").alias("pred"))


def predict(model: PipelineModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Input columns, unchanged, plus prob (class 1) and pred (1 when prob >=
    threshold).  Columns the pipeline parses in place are carried through
    under another name and restored."""
    parsed = [c for c in TEXT_NUMBERS if c in df.columns]
    out = score(model, df.select("*", *[F.col(c).alias("__raw_" + c) for c in parsed]), threshold)
    cols = [F.col("__raw_" + c).alias(c) if c in parsed else F.col(c) for c in df.columns]
    return out.select(*cols, "prob", "pred")


def accuracy_and_auc(scored: DataFrame) -> tuple[float, float | None]:
    """Accuracy at 0.5 and exact AUC of a frame with label, prob and pred (one small
    row returns to the driver).  The model scores every row once."""
    scored = stored(scored.select(F.lit(0).alias("_g"), "label", "prob", "pred"), "scores")
    acc = scored.agg(F.avg((F.col("pred") == F.col("label")).cast("double"))).first()[0]
    return acc, roc_auc(scored, "_g", "label", "prob").first()["auc"]


def dealt(rows: DataFrame, key: str = "listing_id") -> DataFrame:
    """Training rows in even parts, for fits that keep them and go over them many times.

    A part has at most ``MOST_ROWS`` rows.  Few rows make few parts, as each pass would be
    mostly start-up; many make as many as the cores, or a multiple, so that none waits."""
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    parts = min(1 + n // LEAST_ROWS, cores * max(1, -(-n // (cores * MOST_ROWS))))
    return rows.repartition(parts, key).sortWithinPartitions(key)


def feature_names(model: PipelineModel) -> list[str]:
    for st in model.stages:
        if hasattr(st, "feature_names"):
            return st.feature_names()
    raise ValueError("pipeline has no featurizer")


def linear(reg_param: float = 0.0) -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol="sale_price", regParam=reg_param, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, solver="normal")


def gram_sums(featurized: DataFrame, target: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count and centred normal-equation sums (X'X, X'y).

    Each task adds up one matrix of the products of all its rows; the matrices are summed
    cell by cell.  The plan is the same for any number of features, and the driver gets one
    number for each pair of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(len(batch), -1)
            total = total + x.T @ x
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["cells"])

    row = F.concat(F.array(F.lit(1.0), F.col(target).cast("double")), vector_to_array("features"))
    cells = featurized.select(row.alias("x")).mapInArrow(partial, "cells array<double>").select(F.posexplode("cells"))
    sums = np.array([r["s"] for r in cells.groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()])
    sums = sums.reshape(math.isqrt(len(sums)), -1)
    n, s = sums[0, 0], sums[0]
    centred = sums - np.outer(s, s) / n
    return int(n), centred[2:, 2:], centred[2:, 1]


def ridge_exact(cxx, cxy, alpha: float):
    """Weights minimising summed squared error plus alpha times the squared
    weights, intercept unpenalised (solved on the p x p centred system)."""
    return np.linalg.solve(cxx + alpha * np.eye(cxx.shape[0]), cxy)


def parallel_map(fn, items: Sequence, parallelism: int = 4) -> list:
    """Run independent fits concurrently: each submits its own Spark jobs, so
    the cluster schedules them side by side."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(fn, items))
