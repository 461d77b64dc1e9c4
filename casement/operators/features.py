"""Feature preparation: the above-median label, the seeded hold-out split,
stratified folds, standardisation and drop-first indicators.

Splits and folds are seeded by a portable hash of the key, never by
``randomSplit`` or a row position, so every model and target sees the same
rows however the data is partitioned, and adding keys moves a key across the
boundary only through the count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casement.functions.columns import nan_to_null, portable_hash
from casement.operators.ordering import dense_positions, running_sums
from casement.operators.quantiles import exact_quantiles


def above_median_label(df: DataFrame, value: str, label: str = "label") -> DataFrame:
    """Add ``label`` = 1 when value is strictly above the exact median of the
    column over all rows of ``df``, else 0."""
    med = exact_quantiles(df, value, {"_m": 0.5}).agg(F.max("_m").alias("_m"))
    return df.crossJoin(F.broadcast(med)).withColumn(
        label, F.coalesce((F.col(value) > F.col("_m")).cast("int"), F.lit(0))
    ).drop("_m")


def hash_split(keys: DataFrame, key: str, test_fraction: float = 0.2, tag: str = "split") -> DataFrame:
    """(key, split): the first ceil(test_fraction * n) distinct keys ordered by
    (h(tag, key), key) are 'test', the rest 'train'."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    hashed = distinct.withColumn("_h", portable_hash(tag, F.col(key))).withColumn("_one", F.lit(1))
    n = hashed.count()
    k = math.ceil(Fraction(str(test_fraction)) * n)
    ranked = running_sums(hashed, ["_h", key], ["_one"], n=n)
    return ranked.select(key, F.when(F.col("_one_before") < k, "test").otherwise("train").alias("split"))


def split_of_unique(rows: DataFrame, key: str, test_fraction: float = 0.2, tag: str = "split") -> Column:
    """The split of ``hash_split`` as a column of ``rows``, whose keys are unique and not null.

    The hashes are counted by their upper half, and only the keys that share the border's are
    sorted.  So no row is joined or moved for its split."""
    hashed = rows.select(portable_hash(tag, F.col(key)).alias("_h"), F.col(key).alias("_key"))
    upper = F.shiftright("_h", 16)
    counts = hashed.groupBy(upper.alias("_upper")).count().orderBy("_upper").collect()  # 65,536 rows at most
    before, k = 0, math.ceil(Fraction(str(test_fraction)) * sum(r["count"] for r in counts))
    for r in counts:
        if before + r["count"] > k:
            border = hashed.where(upper == r["_upper"]).orderBy("_h", "_key").offset(k - before).first()
            h = portable_hash(tag, F.col(key))
            is_test = (h < border["_h"]) | ((h == border["_h"]) & (F.col(key) < F.lit(border["_key"])))
            return F.when(is_test, "test").otherwise("train")
        before += r["count"]
    return F.lit("test")


def stratified_folds(labelled: DataFrame, key: str, label: str, folds: int = 5, tag: str = "fold") -> DataFrame:
    """(key, label, fold): within each label, keys ordered by (h(tag, key),
    key) are dealt to folds 0..k-1 in turn, so fold sizes per label differ by
    at most one."""
    hashed = labelled.select(key, F.col(label).cast("int").alias(label)).withColumn("_h", portable_hash(tag, F.col(key)))
    pos = dense_positions(hashed, ["_h", key], groups=[label], position_col="_pos")
    return pos.select(key, label, (F.col("_pos") % folds).cast("int").alias("fold"))


def scaling_stats(train: DataFrame, features: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population std of each feature over non-null training values
    (one pair per feature reaches the driver)."""
    types = {f.name: f.dataType for f in train.schema.fields}
    clean = train.select(*[nan_to_null(F.col(c), types[c]).cast("double").alias(c) for c in features])
    row = clean.agg(*[F.avg(c).alias("m_" + c) for c in features], *[F.stddev_pop(c).alias("s_" + c) for c in features]).first()
    return {c: (row["m_" + c], row["s_" + c]) for c in features}


def scaled(col: Column, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std, or x - mean when std is 0."""
    if mean is None:
        return F.lit(None).cast("double")
    centred = col.cast("double") - F.lit(mean)
    if not std:
        return centred
    return centred / F.lit(std)


def standard_scale_long(df: DataFrame, key: str, split: str, features: Sequence[str]) -> DataFrame:
    """(key, feature, split, z) with statistics from the 'train' rows only."""
    stats = scaling_stats(df.where(F.col(split) == "train"), features)
    types = {f.name: f.dataType for f in df.schema.fields}
    arr = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), scaled(nan_to_null(F.col(c), types[c]), *stats[c]).alias("z"))
            for c in features
        ]
    )
    return df.select(key, split, F.inline(arr)).select(key, "feature", split, "z")


def category_levels_sorted(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null levels of each text column in code point order.  The
    number of levels is bounded by the vocabulary, not by the row count."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in columns])
    rows = df.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct().collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        out[r["c"]].append(r["v"])
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in out.items()}


def indicator_names(levels: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """(column, level, feature name) for every level but the first."""
    return [(c, lv, f"{c}_{lv}") for c, lvls in levels.items() for lv in lvls[1:]]


def one_hot_long(df: DataFrame, position: str, key: str, columns: Sequence[str]) -> DataFrame:
    """(position, key, feature, value) drop-first indicators in long form."""
    levels = category_levels_sorted(df, columns)
    arr = F.array(
        *[
            F.struct(F.lit(name).alias("feature"), F.coalesce((F.col(c) == F.lit(lv)).cast("int"), F.lit(0)).alias("value"))
            for c, lv, name in indicator_names(levels)
        ]
    )
    return df.select(position, key, F.inline(arr))
