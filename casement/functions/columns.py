"""Column expressions shared by the jobs.  All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)
FLOAT_TYPES = (T.DoubleType, T.FloatType)

# An ASCII decimal number, optionally signed: digits with an optional fraction,
# or a bare fraction such as ".5".
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def portable_hash(tag: str, key: Column) -> Column:
    """First 8 hex digits of md5(tag + ':' + key as text), read as an integer in
    [0, 2^32).  Depends only on the key, never on partitioning, so seeded
    orders built from it are reproducible in any engine."""
    text = F.concat(F.lit(tag + ":"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def missing(c: Column, dtype: T.DataType) -> Column:
    """True when the value is null, or NaN in a floating column."""
    if isinstance(dtype, FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, FLOAT_TYPES):
        return F.when(~F.isnan(c), c)
    return c


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """bigint/int/double columns in table order, minus ``exclude``."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude
    ]


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only
    removes the space character)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def parse_decimal(c: Column) -> Column:
    """Parse text as a double when, after trimming white space, it is an ASCII
    decimal number; anything else (words, '1d', non-ASCII digits, empty) is null."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_unsigned_decimal(c: Column) -> Column:
    """Parse text as a double when, after trimming white space, it is ASCII digits
    and optionally a point and digits; signs, ``10.`` and ``.5`` give null."""
    t = strip_space(c)
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), t.try_cast("double"))
