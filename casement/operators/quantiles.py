"""Exact quantiles by linear interpolation at position p(n-1).

Spark's ``percentile`` is exact but keeps every distinct value of a group in one
aggregation buffer, and ``percentile_approx`` is not exact.  Here a value is seen as
four digits that order like the value itself: its sign, exponent and first fraction
bits, then 17 more fraction bits each.  A pass counts the rows for each digit and so
finds the digit that holds a wanted rank; the next pass looks only at the rows that
share it, and none is needed once they are all equal.  Values are never sorted,
cached or sent around: a pass shuffles one count for each task and digit.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casement.session import stored

#: Scaled to whole numbers, fractions have up to 55 bits: 4 in the first digit, 17 in each other.
SCALE_BITS, DIGIT_BITS, DIGITS = 53, 17, 4


def digits(v: Column) -> list[Column]:
    """Four whole numbers whose order, from the first on, is the order of doubles.

    The exponent comes from a logarithm.  It may be one too low or high beside a power
    of two, but never falls while the value grows, and the fraction is taken with the same
    exponent; so the order holds and no bit is lost.
    """
    endless = F.abs(v) == float("inf")
    size = F.when(endless, 0.0).otherwise(F.abs(v))
    exponent = F.when(endless, 1100).when(size == 0, -1100).otherwise(F.floor(F.log2(F.greatest(size, F.lit(5e-324))))).cast("int")
    shift = SCALE_BITS - exponent
    half = F.shiftright(shift, 1)  # in two steps, as one power of two can exceed the range of doubles
    fraction = (size * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), shift - half)).cast("long")
    rest = (DIGITS - 1) * DIGIT_BITS
    parts = [(exponent + 1101).cast("long") * 32 + F.shiftright(fraction, rest)]
    parts += [F.shiftright(fraction, rest - DIGIT_BITS * k) % 2**DIGIT_BITS for k in range(1, DIGITS)]
    return [F.when(v < 0, -part).otherwise(part) for part in parts]


def _rank(p: float, rounding: Callable[[Column], Column]) -> Column:
    """Zero-based rank of the value next to position p (n - 1)."""
    return rounding(F.lit(float(p)) * (F.col("_n") - 1)).cast("long")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    groups: Sequence[str] = (),
) -> DataFrame:
    """One row per group with at least one non-null, non-NaN value: the group
    columns, ``_n`` (number of values) and one double column per entry of
    ``probs`` (name -> probability in [0, 1]).  Without groups there is always
    one row, of nulls if there is no value."""
    groups = list(groups)
    v = F.col("_v")
    rows = df.select(*groups, F.col(value).cast("double").alias("_v")).where(v.isNotNull() & ~F.isnan(v))
    digit = digits(v)
    ranks = [_rank(p, side) for p in probs.values() for side in (F.floor, F.ceil)]
    targets = F.array(*[F.struct(F.lit(k).alias("_t"), rank.alias("_r")) for k, rank in enumerate(ranks)])
    counts = _counts(rows.withColumn("_d0", digit[0]), groups, ["_d0"])
    counts = counts.withColumn("_n", F.sum("_c").over(Window.partitionBy(*groups)))
    found = _holding_rank(counts.select("*", F.inline(targets)))
    for k in range(1, DIGITS):
        found = stored(found, "quantile_ranks")
        unequal = F.col("_low") < F.col("_v")
        keys = [*groups, *(f"_d{j}" for j in range(k))]
        open_digits = found.where(unequal).select(keys).distinct()
        if open_digits.isEmpty():
            break
        # the digits after the first are only computed for the rows that share it
        here = rows.withColumn("_d0", digit[0])
        here = _joined(here, open_digits.select(*groups, "_d0").distinct(), [*groups, "_d0"])
        here = here.withColumns({f"_d{j}": digit[j] for j in range(1, k + 1)})
        if k > 1:
            here = _joined(here, open_digits, keys)
        counts = _counts(here, keys, [f"_d{k}"])
        next_found = _holding_rank(_joined(counts, found.where(unequal).select(*keys, "_n", "_t", "_r"), keys))
        found = found.where(~unequal).withColumn(f"_d{k}", F.lit(None).cast("long")).unionByName(next_found)

    picked = found.groupBy(*groups).agg(
        F.first("_n").alias("_n"), *[F.max(F.when(F.col("_t") == k, v)).alias(f"_v{k}") for k in range(len(ranks))]
    )
    out = [*groups, "_n"]
    for k, (name, p) in enumerate(probs.items()):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_v{2 * k}"), F.col(f"_v{2 * k + 1}")
        out.append(F.when((frac == 0) | (lo == hi), lo).otherwise(lo + frac * (hi - lo)).alias(name))
    return picked.select(*out)


def _counts(rows: DataFrame, known: Sequence[str], digit: Sequence[str]) -> DataFrame:
    """Rows, least and greatest value for each digit, and the rows with lower digits (``_before``)."""
    counts = rows.groupBy(*known, *digit).agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_low"), F.max("_v").alias("_v"))
    lower = Window.partitionBy(*known).orderBy(*digit).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_before", F.coalesce(F.sum("_c").over(lower), F.lit(0)))


def _holding_rank(counts: DataFrame) -> DataFrame:
    """The digits that hold the wanted ranks; ``_r`` becomes the rank among their rows."""
    inside = F.col("_r") - F.col("_before")
    return counts.where((inside >= 0) & (inside < F.col("_c"))).withColumn("_r", inside).drop("_before", "_c")


def _joined(rows: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys``, where nulls match; the other columns of both sides stay."""
    renamed = known.withColumnsRenamed({c: "_k" + c for c in keys})
    same = F.lit(True)
    for c in keys:
        same = same & rows[c].eqNullSafe(F.col("_k" + c))
    return rows.join(renamed, same).drop(*["_k" + c for c in keys])


def long_values(df: DataFrame, columns: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """Unpivot ``columns`` into (name_col, value double); NaN becomes null."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias("value"))
            for c in columns
        ]
    )
    out = df.select(F.inline(pairs))
    return out.select(name_col, F.when(~F.isnan("value"), F.col("value")).alias("value"))


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column over its non-null, non-NaN values.  The
    result holds one number per column, so it is safe to bring to the driver."""
    if not columns:
        return {}
    med = exact_quantiles(long_values(df, columns), "value", {"median": 0.5}, ["column_name"])
    found = {r["column_name"]: r["median"] for r in med.collect()}
    return {c: found.get(c) for c in columns}
