"""Profiling operators: moments, exact quartiles, skew, outlier fences,
correlation matrices, grouped statistics and chart tables.

Moments and correlation sums come from grouped aggregates over an unpivoted
(column or column pair, value) form, combined map-side; quantiles come from
``exact_quantiles``.  Per-column results are long tables
``(column_name, ...)``, small by construction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casement.functions.columns import nan_to_null
from casement.operators.ordering import running_sums
from casement.operators.quantiles import exact_quantiles, long_values
from casement.session import stored

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _clean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[nan_to_null(F.col(c), types[c]).cast("double").alias(c) for c in columns])


def adjusted_skew(n: Column, g1: Column, pop_std: Column) -> Column:
    """Bias-adjusted sample skewness g1 * sqrt(n(n-1)) / (n-2): null for fewer
    than three values, 0 for a constant column."""
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(pop_std == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, position, count, rows, mean, std, min, max, skew).

    Values are unpivoted to (column, value) and aggregated per column: the
    grouped aggregate combines map-side into one row per column and task,
    and stays small enough for generated code, unlike one aggregate with
    seven statistics for every column."""
    position = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    long = long_values(df, columns)
    v = F.col("value")
    out = long.groupBy("column_name").agg(
        F.count(v).alias("count"), F.count(F.lit(1)).alias("rows"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"), F.stddev_pop(v).alias("pstd"), F.min(v).alias("min"),
        F.max(v).alias("max"), F.skewness(v).alias("g1"),
    )
    return out.select(
        "column_name", position[F.col("column_name")].alias("position"), "count", "rows", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "max",
        adjusted_skew(F.col("count"), F.col("g1"), F.col("pstd")).alias("skew"),
    )


def quartiles(df: DataFrame, columns: Sequence[str], probs=None) -> DataFrame:
    probs = probs or QUARTILES
    return exact_quantiles(long_values(df, columns), "value", probs, ["column_name"])


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column."""
    m = moments(df, columns)
    q = quartiles(df, columns, {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("_n")
    return m.join(q, "column_name", "left").select(
        "column_name", F.col("count").cast("bigint").alias("count"), "mean", "std", "min",
        "q25", "q50", "q75", "max",
    )


def skew_ranking(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    m = moments(df, columns)
    rank = F.row_number().over(
        Window.orderBy(F.abs("skew").desc_nulls_last(), F.asc("position"))
    )  # one row per column: bounded by the schema
    return m.select("column_name", F.col("count").cast("bigint").alias("n"), "skew", rank.alias("rank"))


def iqr_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Tukey fences per column and counts of values strictly outside them;
    the percent is over all rows, nulls included."""
    q = quartiles(df, columns, {"q1": 0.25, "q3": 0.75})
    fences = q.select(
        "column_name", "q1", "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper"),
    )
    counts = _fence_counts(df, columns, fences)
    return counts.select(
        "column_name", "q1", "q3", "iqr", "lower", "upper", "outliers",
        F.try_divide(F.col("outliers") * 100.0, F.col("rows")).alias("outlier_pct"),
    )


def _fence_counts(df: DataFrame, columns: Sequence[str], fences: DataFrame) -> DataFrame:
    """Join per-column fences (one row per column, collected: bounded by the
    schema) back as literals and count values outside in one scan."""
    bounds = {r["column_name"]: (r["lower"], r["upper"]) for r in fences.select("column_name", "lower", "upper").collect()}
    clean = _clean(df, columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        lo, hi = bounds.get(c, (None, None))
        if lo is None:
            aggs.append(F.lit(None).cast("bigint").alias(c))
        else:
            aggs.append(F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(c))
    wide = clean.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("outliers")) for c in columns])
    counts = wide.select(F.col("_rows").alias("rows"), F.inline(pairs))
    return fences.join(counts, "column_name", "right")


def profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long profile (column_name, metric, value): count, null_pct, mean, std,
    min, q1, median, q3, max, skew, outliers."""
    m = moments(df, columns)
    q = quartiles(df, columns).drop("_n")
    fences = q.select(
        "column_name", "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper"),
    )
    counts = _fence_counts(df, columns, fences)
    joined = m.join(counts.drop("rows"), "column_name", "left")
    metrics = ["count", "null_pct", "mean", "std", "min", "q1", "median", "q3", "max", "skew", "outliers"]
    values = {
        "count": F.col("count").cast("double"),
        "null_pct": F.try_divide((F.col("rows") - F.col("count")) * 100.0, F.col("rows")),
        "outliers": F.col("outliers").cast("double"),
    }
    pairs = F.array(
        *[F.struct(F.lit(k).alias("metric"), values.get(k, F.col(k)).cast("double").alias("value")) for k in metrics]
    )
    return joined.select("column_name", F.inline(pairs))


def _pair_list(columns: Sequence[str], diagonal: bool = True):
    out = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i or (j == i and not diagonal):
                continue
            out.append((i, a, j, b))
    return out


def _quoted(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair on rows where both are present.

    Two scans: column means, then sums of the centred values per pair over
    the rows where both sides are present (the co-moment formula is
    shift-invariant, and centring on the overall mean keeps the sums well
    conditioned).  The result has one row per column pair, so r is finished
    on the driver.  Null for n < 2 or a constant side."""
    clean = _clean(df, columns)
    names = [f"c{i}" for i in range(len(columns))]
    renamed = clean.toDF(*names)
    means = renamed.selectExpr(*[f"avg({n}) AS {n}" for n in names]).first()
    centred = renamed.selectExpr(*[f"{n} - {float(means[n] or 0.0)!r} AS {n}" for n in names])
    pairs = _pair_list(names)
    # one (pair, x, y) tuple per column pair and row, kept where both are
    # present; the grouped sums combine map-side, so only one row per pair
    # and task is shuffled, and the small aggregate stays in generated code
    tuples = ", ".join(f"named_struct('p', {k}, 'x', {a}, 'y', {b})" for k, (i, a, j, b) in enumerate(pairs))
    long = centred.selectExpr(f"inline(array({tuples}))").where("x IS NOT NULL AND y IS NOT NULL")
    sums = long.groupBy("p").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
    ).collect()
    by_pair = {r["p"]: r for r in sums}
    out = []
    for k, (i, a, j, b) in enumerate(pairs):
        row = by_pair.get(k)
        n = row["n"] if row else 0
        r = None
        if n >= 2:
            sx, sy = row["sx"], row["sy"]
            sxx, syy, sxy = row["sxx"], row["syy"], row["sxy"]
            vx, vy = sxx - sx * sx / n, syy - sy * sy / n
            if row["varies"] and vx > 0 and vy > 0:
                r = 1.0 if i == j else max(-1.0, min(1.0, (sxy - sx * sy / n) / math.sqrt(vx * vy)))
        out.append((columns[i], columns[j], i, j, n, r))
        if i != j:
            out.append((columns[j], columns[i], j, i, n, r))
    return df.sparkSession.createDataFrame(out, "col_a string, col_b string, pos_a int, pos_b int, n bigint, r double")


def _partner_ranks(clean: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``pos, v, ranks``: the average rank of each value of a column among the rows
    where another column is present, for every other column.

    A rank depends only on which partner values are missing, so a column is put
    in order once, with a running count for each partner."""
    present = [F.col(c).isNotNull().cast("long").alias(f"w{i}") for i, c in enumerate(columns)]
    values = F.array(*[F.struct(F.lit(i).alias("pos"), F.col(c).alias("v")) for i, c in enumerate(columns)])
    weights = [f"w{i}" for i in range(len(columns))]
    counts = clean.select(*present, F.inline(values)).where(F.col("v").isNotNull()).groupBy("pos", "v").agg(*[F.sum(w).alias(w) for w in weights])
    ranked = running_sums(counts, ["v"], weights, ["pos"])
    return ranked.select("pos", "v", F.array(*[F.col(w + "_before") + (F.col(w) + 1) / 2.0 for w in weights]).alias("ranks"))


def _rank_products(ranked: DataFrame, k: int) -> DataFrame:
    """``pos_a, pos_b, n, sx, sxx, sxy, lo, hi``: sums over the rows where both columns are present.

    ``ranked`` has one array of ranks for each column, null where it has no value.  Each
    task adds up its own rows, so one set of sums for each task is shuffled."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, k, k))
        lo, hi = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for batch in batches:
            own = np.full((len(batch), k, k), np.nan)
            for i, column in enumerate(batch.columns):
                own[column.is_valid().to_numpy(zero_copy_only=False), i] = column.flatten().to_numpy().reshape(-1, k)
            both = ~np.isnan(own) & ~np.isnan(own.transpose(0, 2, 1))
            x = np.where(both, own, 0.0)
            total += [both.sum(axis=0), x.sum(axis=0), (x * x).sum(axis=0), (x * x.transpose(0, 2, 1)).sum(axis=0)]
            lo = np.minimum(lo, np.where(both, own, np.inf).min(axis=0, initial=np.inf))
            hi = np.maximum(hi, np.where(both, own, -np.inf).max(axis=0, initial=-np.inf))
        a, b = np.indices((k, k)).reshape(2, -1).astype(np.int32)
        cells = [pa.array(x.ravel()) for x in (*total, lo, hi)]
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *cells], ["pos_a", "pos_b", "n", "sx", "sxx", "sxy", "lo", "hi"])

    kinds = "pos_a int, pos_b int, n double, sx double, sxx double, sxy double, lo double, hi double"
    return ranked.mapInArrow(sums, kinds).groupBy("pos_a", "pos_b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sxx", "sxy")], F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )


def spearman_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Spearman rho of every ordered pair: ranks (ties averaged) are taken
    within the rows where both columns are present, then correlated.

    Each row gets the ranks of its values by a join for each column.  The rank
    tables have one row per distinct value; adaptive execution broadcasts the small
    ones, so mostly no row is shuffled."""
    clean = _clean(df, columns)
    ranks = stored(_partner_ranks(clean, columns), "partner_ranks")
    ranked = clean.toDF(*[f"v{i}" for i in range(len(columns))])
    for i in range(len(columns)):
        own = ranks.where(F.col("pos") == i).select(F.col("v").alias(f"v{i}"), F.col("ranks").alias(f"r{i}"))
        ranked = ranked.join(own, f"v{i}", "left").drop(f"v{i}")
    sums = _rank_products(ranked.select(*[f"r{i}" for i in range(len(columns))]), len(columns))
    other = sums.select(F.col("pos_b").alias("pos_a"), F.col("pos_a").alias("pos_b"), F.col("sx").alias("sy"), F.col("sxx").alias("syy"),
                        (F.col("lo") < F.col("hi")).alias("other_varies"))
    n = F.col("n")
    vx, vy = (F.col("s" + c * 2) - F.col("s" + c) * F.col("s" + c) / n for c in "xy")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    rho = F.when((n >= 2) & (F.col("lo") < F.col("hi")) & F.col("other_varies") & (vx > 0) & (vy > 0),
                 F.when(F.col("pos_a") == F.col("pos_b"), 1.0).otherwise(F.least(F.greatest(cov / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0))))
    allp = sums.join(other, ["pos_a", "pos_b"]).select("pos_a", "pos_b", n.alias("n"), rho.alias("rho"))
    names = F.array(*[F.lit(c) for c in columns])
    full = _all_pairs_frame(df, columns)
    return full.join(allp, ["pos_a", "pos_b"], "left").select(
        F.element_at(names, F.col("pos_a") + 1).alias("col_a"),
        F.element_at(names, F.col("pos_b") + 1).alias("col_b"),
        "pos_a", "pos_b",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "rho",
    )


def _all_pairs_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    rows = [(i, j) for i in range(len(columns)) for j in range(len(columns))]
    return df.sparkSession.createDataFrame(rows, "pos_a int, pos_b int")


def top_correlation(pearson: DataFrame) -> DataFrame:
    """Strongest |r| over distinct pairs, named with the later column first."""
    tri = pearson.where((F.col("pos_a") > F.col("pos_b")) & F.col("r").isNotNull())
    best = tri.orderBy(F.abs("r").desc(), "pos_a", "pos_b").limit(1)
    return best.select("col_a", "col_b", "r", F.abs("r").alias("abs_r"))


def correlation_divergence(pearson: DataFrame, spearman: DataFrame, top: int = 3) -> DataFrame:
    p = pearson.where(F.col("pos_a") < F.col("pos_b")).select("pos_a", "pos_b", "col_a", "col_b", F.col("r").alias("pearson"))
    s = spearman.where(F.col("pos_a") < F.col("pos_b")).select("pos_a", "pos_b", F.col("rho").alias("spearman"))
    j = p.join(s, ["pos_a", "pos_b"]).withColumn("gap", F.abs(F.col("spearman") - F.col("pearson")))
    j = j.where(F.col("gap").isNotNull())
    best = j.orderBy(F.desc("gap"), "pos_a", "pos_b").limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("gap"), "pos_a", "pos_b"))  # at most ``top`` rows
    return best.select("col_a", "col_b", "pearson", "spearman", "gap", rank.alias("rank"))


def group_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Mean, sample std and non-null count per group (null keys excluded),
    ranked by mean descending, ties by key."""
    g = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"), F.count(value).alias("count"))
    )
    w = Window.orderBy(F.desc_nulls_last("mean"), F.asc(key))  # one row per group
    return g.select(key, "mean", "std", "count", F.row_number().over(w).alias("rank"))


def group_extremes(stats: DataFrame, key: str) -> DataFrame:
    """Highest and lowest mean, highest spread and the ratio of the means."""
    s = stats.where(F.col("mean").isNotNull())
    # ties take the group first in code point order
    hi = s.orderBy(F.desc("mean"), F.asc(key)).limit(1).select(F.col(key).alias("top_mean_group"), F.col("mean").alias("top_mean"))
    lo = s.orderBy(F.asc("mean"), F.asc(key)).limit(1).select(F.col(key).alias("bottom_mean_group"), F.col("mean").alias("bottom_mean"))
    sd = (
        stats.where(F.col("std").isNotNull())
        .orderBy(F.desc("std"), F.asc(key)).limit(1)
        .select(F.col(key).alias("top_std_group"), F.col("std").alias("top_std"))
    )
    one = stats.sparkSession.range(1)
    out = one.join(hi, how="left").join(lo, how="left").join(sd, how="left")
    return out.select(
        "top_mean_group", "top_mean", "bottom_mean_group", "bottom_mean", "top_std_group", "top_std",
        F.when(F.col("bottom_mean") != 0, F.col("top_mean") / F.col("bottom_mean")).alias("mean_ratio"),
    )


def class_balance(labelled: DataFrame, label: str = "label", minority_pct: float = 35.0) -> DataFrame:
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_total"), F.min("count").alias("_min"))
    j = counts.crossJoin(F.broadcast(total))  # total is one row
    return j.select(
        F.col(label).cast("int").alias("label"),
        F.col("count").cast("bigint").alias("count"),
        (F.col("count") * 100.0 / F.col("_total")).alias("pct"),
        (F.col("_min") * 100.0 / F.col("_total") < minority_pct).alias("imbalanced"),
    )


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max]; the maximum falls in the last bin;
    empty bins are kept.  A constant column puts every value in bin 1."""
    x = F.col(value).cast("double")
    clean = df.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    rng = clean.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    )
    counted = clean.crossJoin(F.broadcast(rng)).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    edges = grid.select(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).when(F.col("bin") == bins, F.col("hi"))
        .otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
    )
    return edges.join(counted, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def density_curve(df: DataFrame, value: str, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density on an even grid over [min, max], bandwidth
    std * n^(-1/5), also scaled to histogram counts (n * bin width).

    Values are first reduced to distinct values with counts; each grid point
    then sums count * kernel over them.  The grid has a fixed size, so it is
    broadcast and every task evaluates its own values against it."""
    x = F.col(value).cast("double")
    clean = df.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = clean.agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"), F.stddev_samp("x").alias("sd")
    )
    grid = (
        df.sparkSession.range(points)
        .select(F.col("id").cast("int").alias("point"))
        .crossJoin(F.broadcast(stats))
        .select("point", "n", "lo", "hi", "sd",
                (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / (points - 1)).alias("g"))
    )
    values = clean.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    bw = F.col("sd") * F.pow(F.col("n"), -0.2)
    kernel = F.col("c") * F.exp(-F.pow((F.col("g") - F.col("x")) / bw, 2) / 2)
    sums = values.crossJoin(F.broadcast(grid)).groupBy("point").agg(F.sum(kernel).alias("k"))
    valid = (F.col("n") >= 2) & (F.col("sd") > 0)
    dens = F.col("k") / (bw * math.sqrt(2 * math.pi)) / F.col("n")
    out = grid.join(sums, "point", "left")
    return out.select(
        "point",
        F.when(valid, F.col("g")).alias("x"),
        F.when(valid, dens).alias("density"),
        F.when(valid, dens * F.col("n") * (F.col("hi") - F.col("lo")) / bins).alias("scaled"),
    )


def box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR of the box) and
    outlier counts per group, ranked by median descending, ties by key."""
    base = df.where(F.col(key).isNotNull()).select(key, F.col(value).cast("double").alias("v"))
    q = exact_quantiles(base, "v", QUARTILES, [key])
    fences = q.select(
        key, "q1", "median", "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    ).withColumn("lf", F.col("q1") - 1.5 * F.col("iqr")).withColumn("uf", F.col("q3") + 1.5 * F.col("iqr"))
    # distinct values with counts, not rows, meet the fences, so a group that
    # holds most rows stays short; adaptive execution broadcasts the fences
    # when they are small (counting them here would rerun the quantiles)
    j = base.groupBy(key, "v").agg(F.count(F.lit(1)).alias("c")).join(fences, key)
    inside = (F.col("v") >= F.col("lf")) & (F.col("v") <= F.col("uf"))
    agg = j.groupBy(key).agg(
        F.sum("c").alias("n"),
        F.min(F.when(inside, F.col("v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
        F.sum(F.when(F.col("v").isNotNull() & ~inside, F.col("c")).otherwise(0)).alias("outliers"),
    )
    out = fences.join(agg, key)
    w = Window.orderBy(F.desc("median"), F.asc(key))  # one row per group
    return out.select(
        key, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("bigint").alias("outliers"), F.row_number().over(w).alias("rank"),
    )
