"""Persistable pipeline stages whose fitted state differs from MLlib's own:

- ``ExactMedianImputer``: fills nulls and NaN with the exact (interpolated)
  training median; MLlib's ``Imputer`` uses an approximate quantile.
- ``PopulationScaler``: centres and divides by the population std of the
  training rows (x - mean when the std is 0); ``StandardScaler`` uses the
  sample std and does not centre by default.
- ``DropFirstEncoder``: 0/1 indicator columns for every level but the first in
  code point order; unseen levels and nulls give all zeros.  MLlib's encoder
  drops the last index instead.

Fitted state lives in Params, so ``DefaultParamsWritable`` saves it and the
stages travel inside a saved ``PipelineModel``.  Transforms are plain column
expressions and run in whole-stage code generation.
"""

from __future__ import annotations

import json
import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casement.operators.quantiles import column_medians


def _nan_free(x: float | None) -> float:
    return float("nan") if x is None else float(x)


class _HasStats(Params):
    stats = Param(Params._dummy(), "stats", "fitted numbers per input column", typeConverter=TypeConverters.toListFloat)
    extra = Param(Params._dummy(), "extra", "second list of fitted numbers", typeConverter=TypeConverters.toListFloat)


class ExactMedianImputerModel(Model, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, stats=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        medians = dict(zip(self.getInputCols(), self.getOrDefault(self.stats)))
        cols = []
        for f in dataset.schema.fields:
            if f.name in medians:
                c = F.col(f.name).cast("double")
                c = F.when(~F.isnan(c), c)
                m = medians[f.name]
                cols.append((c if math.isnan(m) else F.coalesce(c, F.lit(m))).alias(f.name))
            else:
                cols.append(F.col(f.name))
        return dataset.select(*cols)


class ExactMedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ExactMedianImputerModel:
        cols = self.getInputCols()
        med = column_medians(dataset, cols)
        return ExactMedianImputerModel(inputCols=cols, stats=[_nan_free(med[c]) for c in cols])


class PopulationScalerModel(Model, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, stats=None, extra=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = dict(zip(self.getInputCols(), self.getOrDefault(self.stats)))
        stds = dict(zip(self.getInputCols(), self.getOrDefault(self.extra)))
        cols = []
        for f in dataset.schema.fields:
            if f.name in means:
                m, s = means[f.name], stds[f.name]
                c = F.col(f.name).cast("double")
                if math.isnan(m):
                    cols.append(c.alias(f.name))
                elif math.isnan(s) or s == 0:
                    cols.append((c - F.lit(m)).alias(f.name))
                else:
                    cols.append(((c - F.lit(m)) / F.lit(s)).alias(f.name))
            else:
                cols.append(F.col(f.name))
        return dataset.select(*cols)


class PopulationScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        clean = dataset.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in cols])
        row = clean.agg(*[F.avg(c).alias("m" + str(i)) for i, c in enumerate(cols)],
                        *[F.stddev_pop(c).alias("s" + str(i)) for i, c in enumerate(cols)]).first()
        return PopulationScalerModel(
            inputCols=cols,
            stats=[_nan_free(row["m" + str(i)]) for i in range(len(cols))],
            extra=[_nan_free(row["s" + str(i)]) for i in range(len(cols))],
        )


class _HasLevels(Params):
    levels = Param(Params._dummy(), "levels", "JSON object: column -> sorted levels", typeConverter=TypeConverters.toString)


def fold_text(c):
    """Case- and space-insensitive form of a text value."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def fit_levels(dataset: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Distinct values per column in code point order.  They become one feature
    each, so a column has to have few of them; only they reach the driver."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in cols])
    found = dataset.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct().collect()
    return {c: sorted((r["v"] for r in found if r["c"] == c), key=lambda v: v.encode("utf-8")) for c in cols}


class DropFirstEncoderModel(Model, HasInputCols, _HasLevels, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, levels=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def level_map(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault(self.levels))

    def output_names(self) -> list[str]:
        return [f"{c}_{lv}" for c, lvls in self.level_map().items() for lv in lvls[1:]]

    def indicator_columns(self) -> list:
        out = []
        for c, lvls in self.level_map().items():
            for lv in lvls[1:]:
                out.append(F.coalesce((F.col(c) == F.lit(lv)).cast("double"), F.lit(0.0)).alias(f"{c}_{lv}"))
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select("*", *self.indicator_columns())


class DropFirstEncoder(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> DropFirstEncoderModel:
        cols = self.getInputCols()
        return DropFirstEncoderModel(inputCols=cols, levels=json.dumps(fit_levels(dataset, cols)))


class _HasFeatureSpec(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric input columns", typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "text input columns", typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "feature vector column", typeConverter=TypeConverters.toString)


class TabularFeaturizerModel(Model, _HasFeatureSpec, _HasStats, _HasLevels, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted median fill and drop-first indicators, all scaled by training mean
    and population std and assembled into one vector column."""

    medians = Param(Params._dummy(), "medians", "training medians", typeConverter=TypeConverters.toListFloat)
    shares = Param(Params._dummy(), "shares", "share of training rows at each indicator's level", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, outputCol=None, medians=None, stats=None, extra=None,
                 levels=None, shares=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _encoder(self) -> "DropFirstEncoderModel":
        return DropFirstEncoderModel(inputCols=self.getOrDefault(self.categoricalCols), levels=self.getOrDefault(self.levels))

    def feature_names(self) -> list[str]:
        return list(self.getOrDefault(self.numericCols)) + self._encoder().output_names()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from pyspark.ml.feature import VectorAssembler

        num = self.getOrDefault(self.numericCols)
        cat = self.getOrDefault(self.categoricalCols)
        # work on copies so the input columns come out unchanged
        work = ["__f_" + c for c in num]
        out = dataset.select("*", *[F.col(c).alias(w) for c, w in zip(num, work)])
        out = ExactMedianImputerModel(inputCols=work, stats=self.getOrDefault(self.medians)).transform(out)
        out = PopulationScalerModel(inputCols=work, stats=self.getOrDefault(self.stats), extra=self.getOrDefault(self.extra)).transform(out)
        # an indicator's mean is the share of its level, its std follows from that
        indicators = [
            (c - F.lit(p)) / F.lit(math.sqrt(p * (1 - p)) or 1.0)
            for c, p in zip(self._encoder().indicator_columns(), self.getOrDefault(self.shares))
        ]
        vec = F.array(*[F.col(w) for w in work], *indicators) if (work or indicators) else F.array()
        from pyspark.ml.functions import array_to_vector

        # a null numeric value only remains when a column had no training
        # values at all; it becomes NaN in the vector
        vec = F.transform(vec, lambda x: F.coalesce(x, F.lit(float("nan"))))
        return out.select(*dataset.columns, array_to_vector(vec).alias(self.getOrDefault(self.outputCol)))


class TabularFeaturizer(Estimator, _HasFeatureSpec, DefaultParamsReadable, DefaultParamsWritable):
    """Learns, from the rows it is fitted on only, the medians, means, stds
    and text levels, so every training set (or fold) gets its own."""

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> TabularFeaturizerModel:
        num = self.getOrDefault(self.numericCols)
        cat = self.getOrDefault(self.categoricalCols)
        imp = ExactMedianImputer(inputCols=num).fit(dataset)
        # a column without any training value is filled with 0
        medians = [0.0 if math.isnan(m) else m for m in imp.getOrDefault(imp.stats)]
        imp = ExactMedianImputerModel(inputCols=num, stats=medians)
        filled = imp.transform(dataset)
        sc = PopulationScaler(inputCols=num).fit(filled)
        enc = DropFirstEncoder(inputCols=cat).fit(dataset)
        indicators = enc.indicator_columns()
        shares = dataset.agg(*[F.avg(c) for c in indicators]).first() if indicators else []
        return TabularFeaturizerModel(
            numericCols=num, categoricalCols=cat, outputCol=self.getOrDefault(self.outputCol),
            medians=medians, stats=sc.getOrDefault(sc.stats), extra=sc.getOrDefault(sc.extra),
            levels=enc.getOrDefault(enc.levels), shares=[float(p or 0.0) for p in shares],
        )
