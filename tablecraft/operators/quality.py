"""Null handling and data-quality counts.

Counting runs as one aggregation per table: each task counts its rows and the
partial counts are merged, so a pass over a table costs one scan and a shuffle
of one small row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tablecraft.functions.arrays import row_null_count


def null_counts(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """NULLs per top-level column: (table_name, column_name, null_count, row_count).

    A struct or list that is itself NULL counts; NULLs inside it do not.
    NaN and empty text are values, not NULLs.
    """
    cols = df.columns
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    agg = df.agg(F.count(F.lit(1)).alias("row_count"), *aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"n{i}").alias("null_count"))
                     for i, c in enumerate(cols)])
    return agg.select(F.lit(table_name).cast("string").alias("table_name"),
                      F.inline(rows), "row_count")


def null_counts_many(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`null_counts` over a set of tables, one block of rows per table."""
    return reduce(DataFrame.unionByName,
                  [null_counts(df, name) for name, df in tables.items()])


def row_null_counts(df: DataFrame, id_col: str, table_name: str) -> DataFrame:
    """NULL columns in each row: (table_name, row_id, null_count)."""
    return df.select(F.lit(table_name).alias("table_name"),
                     F.col(id_col).alias("row_id"),
                     row_null_count(df.columns).alias("null_count"))


def fill_nulls(df: DataFrame, value: object = "999", subset: Sequence[str] | None = None,
               per_column: Mapping[str, object] | None = None) -> DataFrame:
    """Replace NULLs with ``value`` in columns whose type matches it.

    Text fills text columns only, numbers fill numeric columns only, as Spark's
    ``na.fill`` does. ``per_column`` overrides the value column by column.
    """
    own = df.na.fill(dict(per_column)) if per_column else df
    return own.na.fill(value, subset=list(subset) if subset else None)


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL, or NaN, in any (or any listed) column."""
    return df.na.drop("any", subset=list(subset) if subset else None)


def parse_coverage(df: DataFrame, parsed: Column) -> DataFrame:
    """One row: how many rows ``parsed`` is not NULL for, against all rows."""
    return df.agg(F.count(parsed).alias("parsed"), F.count(F.lit(1)).alias("total"))


def write_clean_copies(df: DataFrame, table_name: str, out_dir: str, value: str = "999"
                       ) -> list[tuple[str, str, int, int, int, int]]:
    """Save a copy of ``df`` with NULL text filled, and one without incomplete rows.

    They go to ``<out_dir>/filled/<table_name>`` and ``<out_dir>/complete/<table_name>``. A
    row is complete if no top-level column is NULL or NaN. Returns for each column: table,
    column, rows, NULLs filled, NULLs left and complete rows, all counted while the filled
    copy is written.
    """
    fields = df.schema.fields
    absent = {f.name: F.col(f"`{f.name}`").isNull() for f in fields}
    bad = [absent[f.name] | F.isnan(f"`{f.name}`") if isinstance(f.dataType, (DoubleType, FloatType))
           else absent[f.name] for f in fields]
    complete = ~reduce(Column.__or__, (F.coalesce(b, F.lit(True)) for b in bad))
    figures = Observation()
    (df.observe(figures, F.count(F.lit(1)).alias("rows"), F.count_if(complete).alias("complete"),
                *[F.count_if(absent[f.name]).alias(f"n{i}") for i, f in enumerate(fields)])
     .na.fill(value).write.parquet(f"{out_dir}/filled/{table_name}"))
    df.where(complete).write.parquet(f"{out_dir}/complete/{table_name}")
    seen = figures.get
    text = [isinstance(f.dataType, StringType) for f in fields]
    return [(table_name, f.name, seen["rows"], seen[f"n{i}"] * text[i], seen[f"n{i}"] * (not text[i]),
             seen["complete"]) for i, f in enumerate(fields)]
