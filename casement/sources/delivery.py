"""Reading deliveries with a declared schema and writing tables and CSV.

CSV is read in permissive mode against the declared schema: a field that does
not parse as its type becomes null instead of failing the job.  CSV is written
RFC 4180 style (quotes doubled, multi-line fields quoted) so that reading it
back with the same options gives the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casement.session import finished_run
from casement.functions.columns import nan_to_null

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns in declared order and type; NaN in floating columns becomes
    null.  A value that does not convert becomes null."""
    cols = []
    for f in schema.fields:
        c = df[f.name].try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        cols.append(nan_to_null(c, f.dataType).alias(f.name))
    return df.select(*cols)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header.  With a schema, fields that do not parse become
    null; without one, types are inferred from the data (an extra pass, so
    pass a schema for large inputs).  Empty fields are missing values and
    NaN in floating columns becomes null."""
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE")
    if schema is not None:
        return conform(reader.schema(schema).csv(path), schema)
    raw = reader.option("inferSchema", "true").csv(path)
    return conform(raw, raw.schema)


def read_delivery(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        raw = spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "PERMISSIVE").csv(path)
    else:
        raw = spark.read.parquet(path)
    return conform(raw, schema)


def ingest(spark: SparkSession, source: str, target: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Write a delivery as a Parquet table in a new folder under ``target``,
    unless an earlier run finished one (then nothing is written); return it."""
    done = finished_run(spark, target)
    if done is None:
        done = f"{target.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
        read_delivery(spark, source, schema, fmt).write.parquet(done)
    return spark.read.schema(schema).parquet(done)


def write_csv(df: DataFrame, target: str) -> None:
    """Header line, no index column, nulls as empty fields.  The target must
    not exist: output is never written over an existing folder."""
    # an empty string is written as "" so that it reads back as empty text,
    # while an unquoted empty field reads back as null
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("emptyValue", '""').csv(target)


# Marks a quoted empty field while reading, so it can be told from an
# unquoted empty field (null); NUL never occurs as a whole text value.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv``: empty fields are null, quoted empty
    fields are empty text."""
    raw = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields
        ]
    )
