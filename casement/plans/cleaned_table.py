"""The cleaning recipe end to end, ingestion of deliveries and CSV export.

Every job that writes puts its table under the session's shared folder, in a
sub-folder named after the input table's fingerprint, and returns the table
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casement.functions.columns import parse_unsigned_decimal
from casement.operators import cleaning
from casement.operators.quantiles import exact_quantiles
from casement.session import input_fingerprint, job_dir, run_dir
from casement.sources import delivery
from casement.sources.tables import LISTINGS_SCHEMA, read_listings, table_path

ID = "listing_id"


def clean(df: DataFrame, threshold_pct: float = 20.0) -> DataFrame:
    """Triage nulls, fill numeric columns with medians over all rows (copies
    count), drop exact copies, then turn condition text into integers (bad
    text takes the median of the parsed values left after deduplication)."""
    filled = cleaning.impute_median(df, threshold_pct=threshold_pct, never_fill=(ID,), widen=True)
    distinct = cleaning.drop_duplicates(filled)
    parsed = distinct.withColumn("_cond", parse_unsigned_decimal(F.col("overall_cond")))
    med = exact_quantiles(parsed, "_cond", {"m": 0.5}).agg(F.max("m").alias("_m"))
    out = parsed.crossJoin(F.broadcast(med))
    cols = [
        F.coalesce(F.col("_cond"), F.col("_m")).cast("bigint").alias(c) if c == "overall_cond" else F.col(c)
        for c in df.columns
    ]
    return out.select(*cols)


def _out(spark: SparkSession, base_dir: str, name: str) -> str:
    """A fresh folder for this run's output of ``name``."""
    return run_dir(spark, "tables", input_fingerprint(spark, table_path(base_dir, "listings")), name)


def clean_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the recipe and write the cleaned table (replacing an older one)."""
    triage = cleaning.null_triage(read_listings(spark, base_dir), 20.0, never_fill=(ID,))
    report = _out(spark, base_dir, "null_triage_report")
    triage.write.parquet(report)
    target = _out(spark, base_dir, "clean_listings")
    clean(read_listings(spark, base_dir)).write.parquet(target)
    return spark.read.parquet(target)


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned listings as CSV and return the rows read back."""
    cleaned = clean(read_listings(spark, base_dir))
    target = _out(spark, base_dir, "clean_listings_csv")
    delivery.write_csv(cleaned, target)
    return delivery.read_csv(spark, target, cleaned.schema)


def ingest_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the listings delivery with its declared schema; an existing
    target is left untouched and returned as it is."""
    target = job_dir(spark, "tables", input_fingerprint(spark, table_path(base_dir, "listings")), "listings_ingested")
    return delivery.ingest(spark, table_path(base_dir, "listings"), target, LISTINGS_SCHEMA, "parquet")
