"""Table readers and the declared schemas of the house-sale tables.

Every reader takes the folder that holds the tables; nothing here names a
particular data location.  Reads are lazy Parquet scans, so Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("district", T.StringType()),
        T.StructField("bldg_type", T.StringType()),
        T.StructField("house_style", T.StringType()),
        T.StructField("overall_qual", T.LongType()),
        T.StructField("overall_cond", T.StringType()),
        T.StructField("year_built", T.LongType()),
        T.StructField("total_bsmt_sf", T.DoubleType()),
        T.StructField("gr_liv_area", T.LongType()),
        T.StructField("full_bath", T.LongType()),
        T.StructField("bedrooms", T.LongType()),
        T.StructField("garage_cars", T.DoubleType()),
        T.StructField("pool_area", T.DoubleType()),
        T.StructField("misc_val", T.DoubleType()),
        T.StructField("lot_area", T.DoubleType()),
        T.StructField("sale_condition", T.StringType()),
        T.StructField("alley", T.StringType()),
        T.StructField("sale_price", T.LongType()),
        T.StructField("sold_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("remarks", T.StringType()),
    ]
)

LISTING_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields]

# Text columns that describe the property (levels for dictionaries and indicators).
LISTING_CATEGORIES = ["district", "bldg_type", "house_style", "sale_condition"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw listings feed, columns in declared order and types."""
    df = read_table(spark, base_dir, "listings")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in LISTINGS_SCHEMA.fields])


def read_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_scores")


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "explain_requests")


def read_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "llm_replies")
