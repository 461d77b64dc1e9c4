"""Intermediate tables in the shared folder.

An intermediate that several later steps read is written once and read back, so
that a lost executor costs a re-read instead of a recomputation.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casement.session import run_dir

#: Largest table, in bytes of its column types, that ``joinable`` marks for broadcast.
BROADCAST_BYTES = 32_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and return the stored table."""
    path = run_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joinable(df: DataFrame, row_bytes: int | Column, limit_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if it is at most ``limit_bytes`` large.

    ``row_bytes`` is the size of a row, a number or an expression.  A larger table is
    returned as it is and joins by shuffle, where adaptive execution splits skewed keys.
    """
    size = df.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if size <= limit_bytes else df


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Send at most ``rows`` rows at once to Python workers inside the block.

    For steps over whole texts: a batch of Spark's usual 10,000 texts is held several
    times, by the executor and by each of its workers."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
