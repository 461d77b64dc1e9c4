"""Global order without a single-partition window.

A window with no PARTITION BY clause moves the whole table into one task.  The
helpers here compute running sums and dense positions in a stated order while
every task sees only a slice of it:

1. Spark's range partitioning deals the rows into buckets by their keys; the
   number of buckets grows with the input, and the plan does not grow with it;
2. per-bucket totals (a tiny table) give each bucket its offset;
3. a window partitioned by bucket finishes the running sums.

Inputs are expected to have unique keys within each group: callers first
collapse exact copies or equal values into one row with a count, which is
what makes a hot value (one key holding a third of the rows) harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casement.session import stored

ROWS_PER_BUCKET_CONF = "casement.ordering.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 1_000_000
# Copies of one row are numbered in runs of this length.
COPIES_PER_RUN = 100_000


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value else default


def assign_buckets(df: DataFrame, keys: Sequence[str], n: int | None = None, bucket_col: str = "_bucket") -> DataFrame:
    """Add a range-bucket id over ``keys`` (ascending, nulls first).

    ``n`` is the number of rows or an upper bound of it.  There is a bucket per
    shuffle partition at least.  The result is stored: buckets are drawn up
    once, and every reader sees the same."""
    rows_per_bucket = _conf_int(df, ROWS_PER_BUCKET_CONF, DEFAULT_ROWS_PER_BUCKET)
    buckets = max(_conf_int(df, "spark.sql.shuffle.partitions", 1), -(-(df.count() if n is None else n) // rows_per_bucket))
    return stored(df.repartitionByRange(buckets, *keys).withColumn(bucket_col, F.spark_partition_id()), "ordered")


def bucket_offsets(bucketed: DataFrame, weights: Sequence[str], groups: Sequence[str] = (), suffix: str = "_off") -> DataFrame:
    """One row per group and bucket: the sum of each weight in it (``_tot``) and in
    the buckets before it (``suffix``)."""
    totals = bucketed.groupBy(*groups, "_bucket").agg(*[F.sum(w).alias(w + "_tot") for w in weights])
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("*", *[F.coalesce(F.sum(w + "_tot").over(earlier), F.lit(0)).alias(w + suffix) for w in weights])


def same_bucket(bucketed: DataFrame, other: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, Column]:
    """``other`` with its group and bucket columns renamed, and the condition that joins it; null groups match."""
    keys = [*groups, "_bucket"]
    renamed = other.withColumnsRenamed({k: "_o_" + k for k in keys})
    condition = F.lit(True)
    for k in keys:
        condition = condition & bucketed[k].eqNullSafe(F.col("_o_" + k))
    return renamed, condition


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    groups: Sequence[str] = (),
    suffix: str = "_before",
    n: int | None = None,
) -> DataFrame:
    """For each weight column w add ``w + suffix``: the sum of w over the rows
    of the same group that come strictly before this row in ``keys`` order
    (ascending, nulls first).  Keys must be unique within a group."""
    groups = list(groups)
    keys = list(keys)
    bucketed = assign_buckets(df, groups + keys, n)
    within = Window.partitionBy(*groups, "_bucket").orderBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    out = bucketed.select(
        "*",
        *[F.coalesce(F.sum(w).over(within), F.lit(0)).alias(w + "_local") for w in weights],
    )
    # one row per (group, bucket); adaptive execution measures it at run time
    # and broadcasts it when small
    offsets, same = same_bucket(out, bucket_offsets(bucketed, weights, groups), groups)
    return out.join(offsets, same).select(
        *df.columns,
        *[(F.col(w + "_local") + F.col(w + "_off")).alias(w + suffix) for w in weights],
    )


def dense_positions(
    df: DataFrame,
    keys: Sequence[str],
    groups: Sequence[str] = (),
    position_col: str = "position",
) -> DataFrame:
    """Add a dense zero-based position in ``keys`` order (then the remaining
    columns in table order, nulls first), numbered within ``groups``.  Rows
    equal in every column take consecutive positions.  The result does not
    depend on how the input is partitioned."""
    groups = list(groups)
    cols = df.columns
    order = list(keys) + [c for c in cols if c not in keys and c not in groups]
    # exact copies collapse into one row with a count (partial aggregation
    # before the shuffle, so a hot group of copies costs one row)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    ranked = running_sums(counted, order, ["_copies"], groups, n=df.count())
    first, last = F.col("_copies_before"), F.col("_copies_before") + F.col("_copies") - 1
    runs = ranked.withColumn("_run", F.explode(F.sequence(first, last, F.lit(COPIES_PER_RUN).cast("bigint"))))
    numbered = runs.withColumn(
        position_col, F.explode(F.sequence(F.col("_run"), F.least(last, F.col("_run") + COPIES_PER_RUN - 1)))
    )
    return numbered.select(*cols, F.col(position_col).cast("bigint").alias(position_col))
