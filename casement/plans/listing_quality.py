"""Cleaning and profiling jobs over the raw listings feed.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected except per-column statistics, whose size is
bounded by the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casement.functions.columns import numeric_columns
from casement.operators import cleaning, profiling
from casement.operators.ordering import dense_positions
from casement.sources.tables import LISTING_CATEGORIES, read_listings, table_path

ID = "listing_id"
# Columns that are not model inputs: the id, the target, the sparse alley
# flag, free text and the two timestamps.
NON_FEATURES = ("listing_id", "sale_price", "alley", "remarks", "sold_at", "loaded_at")
ROW_ORDER = ["sold_at", "listing_id", "loaded_at", "sale_price"]


def _listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_listings(spark, base_dir)


def _numeric(df: DataFrame) -> list[str]:
    return numeric_columns(df, exclude=(ID,))


def select_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model feature columns by role, leaving out the id, target and named
    columns (absent names are ignored); timestamps are never features."""
    rows = []
    for f in spark.read.parquet(table_path(base_dir, "listings")).schema.fields:
        if f.name in NON_FEATURES:
            continue
        kind = f.dataType.typeName()
        if kind in ("long", "integer", "double", "float", "short", "byte"):
            rows.append((f.name, "numeric"))
        elif kind == "string":
            rows.append((f.name, "categorical"))
    data = [(name, i, role) for i, (name, role) in enumerate(rows)]
    return spark.createDataFrame(data, "column_name string, position int, role string")


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.null_profile(_listings(spark, base_dir))


def null_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.null_triage(_listings(spark, base_dir), 20.0, never_fill=(ID,)).select(
        "column_name", "null_pct", "action"
    )


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _listings(spark, base_dir)
    return cleaning.impute_median(df, threshold_pct=20.0, never_fill=(ID,))


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.duplicate_count(_listings(spark, base_dir), ID)


def drop_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.drop_duplicates(_listings(spark, base_dir))


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.coerce_numeric(_listings(spark, base_dir), "overall_cond", ID)


def category_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.category_levels(_listings(spark, base_dir), LISTING_CATEGORIES + ["alley"])


def null_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.null_drift(_listings(spark, base_dir))


def imputation_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """For the two most skewed numeric columns: skew, mean, median, nulls
    before and after filling with the median."""
    df = _listings(spark, base_dir)
    cols = _numeric(df)
    ranked = profiling.skew_ranking(df, cols).where(F.col("rank") <= 2)
    top = [r["column_name"] for r in ranked.orderBy("rank").collect()]
    m = profiling.moments(df, top).select("column_name", "skew", "mean", (F.col("rows") - F.col("count")).alias("nulls_before"))
    q = profiling.quartiles(df, top, {"median": 0.5}).select("column_name", "median")
    filled = cleaning.impute_median(df, columns=top)
    after = cleaning.null_counts(filled.select(*top)).select("column_name", F.col("null_count").alias("nulls_after"))
    out = m.join(q, "column_name", "left").join(after, "column_name").join(
        ranked.select("column_name", "rank"), "column_name"
    )
    return out.select(
        "column_name", "skew", "mean", "median", F.col("nulls_before").cast("bigint").alias("nulls_before"),
        F.col("nulls_after").cast("bigint").alias("nulls_after"), "rank",
    )


def inject_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    out = cleaning.inject_nulls(_listings(spark, base_dir), "gr_liv_area", 0.05)
    return out.select(ID, "gr_liv_area", "blanked")


def inject_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    out = cleaning.inject_duplicates(_listings(spark, base_dir), 0.02, "dup")
    return out.select(ID, "sale_price", "loaded_at", "copy")


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _listings(spark, base_dir)
    med = profiling.quartiles(df, ["sale_price"], {"m": 0.5}).agg(F.max("m").alias("m"))
    labelled = df.select("sale_price").crossJoin(F.broadcast(med)).select(
        (F.col("sale_price") > F.col("m")).cast("int").alias("label")
    )
    return profiling.class_balance(labelled)


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.histogram(_listings(spark, base_dir), "sale_price", 20)


def density_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.density_curve(_listings(spark, base_dir), "sale_price", 200, 20)


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.box_stats(_listings(spark, base_dir), "bldg_type", "sale_price")


def row_index(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _listings(spark, base_dir)
    pos = dense_positions(df, ROW_ORDER)
    return pos.select("position", ID, "sold_at", "loaded_at", "sale_price")


def top_k_prices(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most expensive distinct rows; a top-k report, so the limit is the
    feature (planned as a per-task top-k and one merge)."""
    df = cleaning.drop_duplicates(_listings(spark, base_dir))
    best = df.orderBy(F.desc("sale_price"), F.asc(ID), F.desc("loaded_at")).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("sale_price"), F.asc(ID), F.desc("loaded_at"))  # at most k rows
    return best.select(F.row_number().over(w).alias("rank"), ID, "district", "sale_price", "loaded_at")


def take_positions(spark: SparkSession, base_dir: str, positions=(10, 100, 500)) -> DataFrame:
    df = cleaning.drop_duplicates(_listings(spark, base_dir))
    pos = dense_positions(df, ROW_ORDER)
    return pos.where(F.col("position").isin(list(positions))).select("position", ID, "sold_at", "sale_price")


def shuffle_rows(spark: SparkSession, base_dir: str, tag: str = "shuffle") -> DataFrame:
    from casement.functions.columns import portable_hash

    df = cleaning.drop_duplicates(_listings(spark, base_dir))
    key = F.concat_ws("/", F.col(ID).cast("string"), F.unix_micros("loaded_at").cast("string"))
    keyed = df.withColumn("_h", portable_hash(tag, key))
    pos = dense_positions(keyed, ["_h", ID, "loaded_at", "sale_price"])
    return pos.select("position", ID, "loaded_at", "sale_price")


def table_overview(spark: SparkSession, base_dir: str, sample_rows: int = 5) -> DataFrame:
    """Row and column counts, type of each column and the first rows by key."""
    df = _listings(spark, base_dir)
    first = df.orderBy(ID, "loaded_at", "sale_price").limit(sample_rows)
    samples = first.agg(
        *[
            F.sort_array(
                F.collect_list(F.struct(F.col(ID).alias("a"), F.col("loaded_at").alias("b"), F.col("sale_price").alias("c"), F.col(c).cast("string").alias("v")))
            ).alias(c)
            for c in df.columns
        ]
    )
    n = df.count()
    rows = [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    meta = spark.createDataFrame(rows, "column_name string, position int, data_type string")
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.transform(F.col(c), lambda s: s["v"]).alias("sample_values")) for c in df.columns])
    long = samples.select(F.inline(arr))
    return meta.join(long, "column_name").select(
        "column_name", "position", "data_type", F.lit(n).cast("bigint").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"), "sample_values",
    )


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _listings(spark, base_dir)
    return profiling.describe_numeric(df, _numeric(df))


def skew_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _listings(spark, base_dir)
    return profiling.skew_ranking(df, _numeric(df))


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _listings(spark, base_dir)
    return profiling.iqr_outliers(df, ["sale_price", "lot_area", "gr_liv_area"])


def pearson_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _listings(spark, base_dir)
    return profiling.pearson_matrix(df, _numeric(df)).select("col_a", "col_b", "n", "r")


def spearman_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _listings(spark, base_dir)
    return profiling.spearman_matrix(df, _numeric(df)).select("col_a", "col_b", "n", "rho")


def top_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _listings(spark, base_dir)
    return profiling.top_correlation(profiling.pearson_matrix(df, _numeric(df)))


def correlation_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _listings(spark, base_dir)
    cols = _numeric(df)
    return profiling.correlation_divergence(profiling.pearson_matrix(df, cols), profiling.spearman_matrix(df, cols))


def group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.group_stats(_listings(spark, base_dir), "district", "sale_price")


def group_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = profiling.group_stats(_listings(spark, base_dir), "district", "sale_price")
    return profiling.group_extremes(stats, "district")


def profile_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _listings(spark, base_dir)
    return profiling.profile_numeric(df, _numeric(df))


def current_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return current(_listings(spark, base_dir))


def current(df: DataFrame) -> DataFrame:
    """Latest delivered version of each listing (ties: larger price, then
    remarks first with nulls last, then the other columns)."""
    return cleaning.current_rows(df, ID, "loaded_at", "sale_price", "remarks")


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text levels that differ only by case or surrounding white space, with
    row counts and the spelling the model features use for them (the most
    frequent one; ties to the first in code point order)."""
    from pyspark.sql import Window

    from casement.ml.stages import fold_text

    df = _listings(spark, base_dir)
    cols = LISTING_CATEGORIES + ["alley"]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in cols])
    counted = (
        df.select(F.inline(pairs)).where(F.col("level").isNotNull())
        .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("folded", fold_text(F.col("level")))
    )
    # one window partition per (column, folded spelling): a handful of levels
    per = Window.partitionBy("column_name", "folded")
    best = Window.partitionBy("column_name", "folded").orderBy(F.desc("row_count"), F.asc("level"))
    out = counted.select(
        "*", F.count(F.lit(1)).over(per).alias("_spellings"), F.first("level").over(best).alias("canonical")
    )
    return out.where(F.col("_spellings") > 1).select(
        "column_name", "folded", "level", F.col("row_count").cast("bigint").alias("row_count"), "canonical",
        (F.col("level") == F.col("canonical")).alias("is_canonical"),
    )


def delivery_lag(spark: SparkSession, base_dir: str, late_days: int = 30) -> DataFrame:
    """Per sale month (UTC): rows delivered, exact median delivery lag in hours,
    rows delivered more than ``late_days`` after the sale and rows whose
    delivery time is before the sale time."""
    from casement.operators.quantiles import exact_quantiles

    # the session's time zone has no say in where a month begins
    zone = F.current_timezone()
    month = F.from_utc_timestamp(F.date_trunc("month", F.to_utc_timestamp("sold_at", zone)), zone)
    df = _listings(spark, base_dir).select(
        month.alias("sale_month"),
        ((F.unix_micros("loaded_at") - F.unix_micros("sold_at")) / 3.6e9).alias("lag_hours"),
    )
    counts = df.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_hours") > late_days * 24).alias("late_rows"),
        F.count_if(F.col("lag_hours") < 0).alias("before_sale_rows"),
    )
    med = exact_quantiles(df, "lag_hours", {"median_lag_hours": 0.5}, ["sale_month"]).drop("_n")
    out = counts.join(med, "sale_month", "left")
    return out.select(
        "sale_month", F.col("rows").cast("bigint").alias("rows"), "median_lag_hours",
        F.col("late_rows").cast("bigint").alias("late_rows"), F.col("before_sale_rows").cast("bigint").alias("before_sale_rows"),
    )
