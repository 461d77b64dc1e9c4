"""Cleaning operators: null triage, median filling, exact-copy handling, text
to number coercion, level dictionaries and robustness injections.

All operators take and return DataFrames and work on any schema; the listing
specific choices (which column is the id, which text holds a number) are
arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casement.functions.columns import (
    NUMERIC_TYPES,
    missing,
    nan_to_null,
    parse_decimal,
    portable_hash,
)
from casement.operators.ordering import dense_positions, running_sums
from casement.operators.quantiles import column_medians, exact_quantiles


def _small_table_rank(order: list) -> F.Column:
    # Rank over a table with one row per column of the input: its size is
    # bounded by the schema, so one task is enough.
    return F.row_number().over(Window.orderBy(*order))


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, position, null_count, row_count) for every column in one
    scan; NaN counts as null in floating columns."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(missing(F.col(f.name), f.dataType)).alias(f.name))
    wide = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i).alias("position"),
                F.col(f.name).cast("bigint").alias("null_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return wide.select(F.col("_rows").alias("row_count"), F.inline(pairs)).select(
        "column_name", "position", "null_count", "row_count"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percent of every column, ranked highest first (ties by
    column position)."""
    counts = null_counts(df).withColumn(
        "null_pct", F.try_divide(F.col("null_count") * 100.0, F.col("row_count"))
    )
    return counts.select(
        "column_name",
        "null_count",
        F.coalesce("null_pct", F.lit(0.0)).alias("null_pct"),
        _small_table_rank([F.desc("null_pct"), F.asc("position")]).alias("rank"),
    )


def null_triage(df: DataFrame, threshold_pct: float = 20.0, never_fill: Sequence[str] = ()) -> DataFrame:
    """Action per column: 'flag' above the threshold, 'impute' for numeric
    columns with some nulls at or under it, 'leave' otherwise.  Nothing is
    dropped: flagged columns stay in the table."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in never_fill]
    counts = null_counts(df).withColumn(
        "null_pct", F.coalesce(F.try_divide(F.col("null_count") * 100.0, F.col("row_count")), F.lit(0.0))
    )
    action = (
        F.when(F.col("null_pct") > threshold_pct, "flag")
        .when((F.col("null_pct") > 0) & F.col("column_name").isin(numeric or [""]), "impute")
        .otherwise("leave")
    )
    return counts.select("column_name", "null_pct", action.alias("action"), "position")


def fill_columns(df: DataFrame, threshold_pct: float = 20.0, never_fill: Sequence[str] = ()) -> list[str]:
    """Names of the columns ``null_triage`` marks for imputation (one small
    row per column reaches the driver)."""
    rows = null_triage(df, threshold_pct, never_fill).where(F.col("action") == "impute").collect()
    return [r["column_name"] for r in rows]


def impute_median(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    threshold_pct: float = 20.0,
    never_fill: Sequence[str] = (),
    widen: bool = False,
) -> DataFrame:
    """Replace nulls (and NaN) in numeric columns by each column's exact median.

    ``columns`` defaults to the triage choice.  Medians are computed over all
    rows, so copies count.  ``widen`` turns filled integer columns into doubles
    so that a median such as 2.5 is kept whole; otherwise a filled integer
    column keeps its type and the median is truncated toward zero."""
    if columns is None:
        columns = fill_columns(df, threshold_pct, never_fill)
    medians = column_medians(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in medians and medians[f.name] is not None:
            filled = F.coalesce(nan_to_null(c, f.dataType).cast("double"), F.lit(float(medians[f.name])))
            if isinstance(types[f.name], T.DoubleType) or widen:
                out.append(filled.alias(f.name))
            else:
                out.append(filled.cast(f.dataType).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def duplicate_count(df: DataFrame, key: str) -> DataFrame:
    """row_count, distinct_rows (over all columns, nulls and NaN equal),
    duplicate_rows and repeated_ids (keys held by more than one distinct row)."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("_versions") > 1).cast("bigint").alias("repeated_ids"),
    ).select(
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
        "repeated_ids",
    )


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One copy of each row equal in every column (hash aggregation with a
    map-side combine, so many copies of one row cost one row per task)."""
    return df.dropDuplicates()


def coerce_numeric(df: DataFrame, column: str, key: str) -> DataFrame:
    """(key, text as given, parsed value, integer value).  The integer value is
    the parsed value, or the median of all parsed values when it is missing,
    truncated toward zero."""
    parsed = df.select(key, column, parse_decimal(F.col(column)).alias("cond_value"))
    # a global aggregate always yields one row (null when nothing parses)
    med = exact_quantiles(parsed, "cond_value", {"m": 0.5}).agg(F.max("m").alias("m"))
    return parsed.crossJoin(F.broadcast(med)).select(
        key,
        column,
        "cond_value",
        F.coalesce("cond_value", "m").cast("bigint").alias("cond_int"),
    )


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sorted levels of each text column with zero-based codes (code point
    order) and the number of rows holding each level."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns])
    counted = (
        df.select(F.inline(pairs))
        .where(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("_one", F.lit(1))
    )
    ranked = running_sums(counted, ["level"], ["_one"], ["column_name"])
    return ranked.select(
        "column_name", "level", F.col("_one_before").cast("int").alias("code"), "row_count"
    )


def null_drift(df: DataFrame) -> DataFrame:
    """Null percent per column before and after dropping exact copies, each
    rounded half-to-even to 4 places; only columns whose percent changes."""
    before = null_counts(df).select(
        "column_name", "position",
        F.bround(F.try_divide(F.col("null_count") * 100.0, F.col("row_count")), 4).alias("before_pct"),
    )
    after = null_counts(drop_duplicates(df)).select(
        "column_name",
        F.bround(F.try_divide(F.col("null_count") * 100.0, F.col("row_count")), 4).alias("after_pct"),
    )
    joined = before.join(after, "column_name")
    return joined.select(
        "column_name", "before_pct", "after_pct",
        F.bround(F.col("after_pct") - F.col("before_pct"), 4).alias("change"),
    ).where(F.col("change") != 0)


def _table_positions(df: DataFrame) -> DataFrame:
    """Position of each row ordered by all columns ascending (nulls first)."""
    return dense_positions(df, df.columns, position_col="_pos")


def inject_nulls(df: DataFrame, column: str, fraction: float, tag: str | None = None) -> DataFrame:
    """Blank exactly floor(fraction * n) values of ``column``: the rows first by
    (h(tag, position), position).  Adds ``blanked``."""
    tag = tag or f"null:{column}"
    positioned = _table_positions(df).withColumn("_h", portable_hash(tag, F.col("_pos")))
    n = positioned.count()
    k = int(fraction * n)
    ranked = running_sums(positioned.withColumn("_one", F.lit(1)), ["_h", "_pos"], ["_one"], n=n)
    blanked = F.col("_one_before") < k
    target_type = df.schema[column].dataType
    cols = [
        F.when(blanked, F.lit(None).cast(target_type)).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
        for c in df.columns
    ]
    return ranked.select(*cols, blanked.alias("blanked"))


def inject_duplicates(df: DataFrame, fraction: float = 0.02, tag: str = "dup") -> DataFrame:
    """Append one more copy of floor(fraction * n) rows drawn without
    replacement: the rows first by (h(tag, position), position).  Adds ``copy``."""
    positioned = _table_positions(df).withColumn("_h", portable_hash(tag, F.col("_pos")))
    n = positioned.count()
    k = int(fraction * n)
    ranked = running_sums(positioned.withColumn("_one", F.lit(1)), ["_h", "_pos"], ["_one"], n=n)
    extra = ranked.where(F.col("_one_before") < k).select(*df.columns, F.lit(True).alias("copy"))
    return df.select(*df.columns, F.lit(False).alias("copy")).unionByName(extra)


def current_rows(df: DataFrame, key: str, latest: str, prefer_high: str, then_first: str) -> DataFrame:
    """One row per ``key``: the latest ``latest``; ties keep the larger
    ``prefer_high``, then the smaller ``then_first`` (nulls last), then the
    smallest remaining columns in table order.

    Written as a min over a struct per key: a partial aggregate combines
    map-side, so a key holding a third of the table still sends one row per
    task through the shuffle.  The row is read back from the struct, so each
    value moves once."""
    rest = [c for c in df.columns if c not in (key, latest, prefer_high, then_first)]
    types = {f.name: f.dataType for f in df.schema.fields}

    def negated(name: str):
        return -F.unix_micros(name) if isinstance(types[name], T.TimestampType) else -F.col(name)

    def restored(name: str, field: str):
        c = -F.col(f"_row.{field}")
        return F.timestamp_micros(c) if isinstance(types[name], T.TimestampType) else c.cast(types[name])

    sort_key = F.struct(
        negated(latest).alias("k1"),
        negated(prefer_high).alias("k2"),
        F.col(then_first).isNull().alias("k3"),
        F.col(then_first).alias("k4"),
        *[F.col(c).alias("r_" + c) for c in rest],
    )
    picked = df.groupBy(key).agg(F.min(sort_key).alias("_row"))
    values = {key: F.col(key), latest: restored(latest, "k1"), prefer_high: restored(prefer_high, "k2"), then_first: F.col("_row.k4")}
    return picked.select(*[values.get(c, F.col("_row.r_" + c)).alias(c) for c in df.columns])
