"""Column profiles: rows, NULLs, distinct counts, ranges and lengths.

A whole table is profiled in one aggregation, so each column costs a few
accumulators per task rather than a pass of its own. Distinct counts use
HyperLogLog sketches (``hll_sketch_agg``), whose memory is fixed per column
however large the table grows: with 2**12 buckets, a few KB per column and
task and a relative error near 1.6%, well inside 10%. Each sketch is one
binary buffer, so a wide table keeps a small plan.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, ByteType, DataType,
                               DateType, DecimalType, DoubleType, FloatType, IntegerType,
                               LongType, MapType, ShortType, StringType, StructType,
                               TimestampNTZType, TimestampType)

from tablecraft.functions.dates import utc_wall_clock

# Fixed widths in bytes that Spark's statistics report for non-text types.
BYTE_WIDTHS = {
    BooleanType: 1, ByteType: 1, ShortType: 2, IntegerType: 4, LongType: 8,
    FloatType: 4, DoubleType: 8, DateType: 4, TimestampType: 8, TimestampNTZType: 8,
}


def is_atomic(dtype: DataType) -> bool:
    """Columns a profile covers: not structs, lists, maps or binary."""
    return not isinstance(dtype, (StructType, ArrayType, MapType, BinaryType))


def _byte_width(dtype: DataType) -> int | None:
    if isinstance(dtype, DecimalType):
        return 16 if dtype.precision > 18 else 8
    return BYTE_WIDTHS.get(type(dtype))


def _as_text(c: Column, dtype: DataType) -> Column:
    """A value as text; times in UTC so the text does not depend on the session."""
    if isinstance(dtype, TimestampType):
        return F.date_format(utc_wall_clock(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def _sketchable(c: Column, dtype: DataType) -> Column:
    """Sketches take whole numbers, text or bytes; other types go as their text."""
    if isinstance(dtype, (IntegerType, LongType, StringType, BinaryType)):
        return c
    if isinstance(dtype, (ByteType, ShortType)):
        return c.cast("int")
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, DateType):
        return F.unix_date(c)
    return _as_text(c, dtype)


def distinct_estimate(c: Column, dtype: DataType, lg_k: int = 12) -> Column:
    """Approximate count of distinct non-NULL values from a HyperLogLog sketch.

    Sketches skip empty text, which is a value here and so is counted beside them.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(c, dtype), lg_k))
    if isinstance(dtype, StringType):
        return estimate + F.coalesce(F.bool_or(c == ""), F.lit(False)).cast("bigint")
    return estimate


def profile(df: DataFrame, table_name: str | None = None, lg_k: int = 12,
            lengths: bool = False) -> DataFrame:
    """One row per atomic column of ``df``.

    min and max compare numbers and times as such and text in byte order; they
    are returned as text. With ``lengths``, avg_len (rounded up) and max_len
    are character lengths for text and byte widths for other types.
    """
    fields = [f for f in df.schema.fields if is_atomic(f.dataType)]
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"),
                 distinct_estimate(c, f.dataType, lg_k).alias(f"d{i}"),
                 F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        if lengths and isinstance(f.dataType, StringType):
            aggs += [F.ceil(F.avg(F.length(c))).cast("bigint").alias(f"al{i}"),
                     F.max(F.length(c)).cast("bigint").alias(f"ml{i}")]
    wide = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        parts = [F.lit(f.name).alias("column_name"),
                 F.col("rows").alias("row_count"),
                 F.col(f"n{i}").alias("null_count"),
                 F.col(f"d{i}").alias("distinct_count"),
                 _as_text(F.col(f"lo{i}"), f.dataType).alias("min"),
                 _as_text(F.col(f"hi{i}"), f.dataType).alias("max")]
        if lengths:
            if isinstance(f.dataType, StringType):
                al, ml = F.col(f"al{i}"), F.col(f"ml{i}")
            else:
                width = _byte_width(f.dataType)
                al = ml = F.lit(width).cast("bigint")
            parts += [al.alias("avg_len"), ml.alias("max_len")]
        entries.append(F.struct(*parts))
    out = wide.select(F.inline(F.array(*entries)))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def profile_many(tables: Mapping[str, DataFrame], lg_k: int = 12) -> DataFrame:
    """:func:`profile` for a set of tables, one block of rows per table."""
    return reduce(DataFrame.unionByName,
                  [profile(df, name, lg_k) for name, df in tables.items()])
